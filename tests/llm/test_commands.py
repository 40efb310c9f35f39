"""End-to-end test of the corpus CLI commands, chained at the smallest scale factor."""

from sluicebox.cli import run_module
from sluicebox.llm import commands
from sluicebox.sources.tables import load_table


def test_commands_chain_end_to_end(spark, data_root, tmp_path):
    def input_path(name: str) -> str:
        return str(data_root / "sf0.001" / f"{name}.parquet")

    def load_output(name: str):
        return load_table(spark, str(tmp_path / name))

    labelled_df = spark.read.parquet(input_path("documents")).join(
        spark.read.parquet(input_path("labels")), "doc_id"
    )
    labelled_df.write.parquet(str(tmp_path / "labelled"))
    script = f"""learn-languages {input_path("documents")} ./languages
        identify-languages {input_path("documents")} ./languages ./identified
        learn-toxicity ./labelled ./toxicity
        score-toxicity ./identified ./toxicity ./scored
        deduplicate ./scored ./distinct
        scan ./distinct ./secrets
        redact ./distinct ./redacted
        fingerprint ./redacted ./sketches --scale 2
        fingerprint ./distinct ./originals --scale 1
        overlap ./sketches ./originals ./overlap --scale 2
        mix ./redacted src1=3,src2=1 ./mix --share 0.05
        pack ./mix/documents ./sequences --length 512
        shard ./mix/documents ./shards --length 512
        search {input_path("embeddings")} {input_path("embeddings")} ./hits --k 2
        archive {input_path("pages")} ./archive
        extract ./archive ./records
        fetch ./archive ./records ./fetched"""
    for line in script.splitlines():
        run_module(commands, line.replace(" ./", f" {tmp_path}/").split())

    assert (
        load_output("scored").count()
        > load_output("sketches").count()
        > load_output("mix/documents").count()
    )
    assert {row.source for row in load_output("mix/documents").collect()} == {
        "src1",
        "src2",
    }
    num_tokens = sum(len(row.ids) // 4 for row in load_output("sequences").collect())
    assert (
        num_tokens
        == sum(row.tokens for row in load_output("shards/manifest").collect())
        > 0
    )
    assert (
        load_output("hits").count()
        == 2 * spark.read.parquet(input_path("embeddings")).count()
    )
    assert (
        load_output("records").filter("payload IS NOT NULL").count()
        == spark.read.parquet(input_path("pages")).count()
    )
    assert (
        load_output("fetched").exceptAll(load_output("records")).isEmpty()
        and not load_output("fetched").isEmpty()
    )
    changed_ids = {
        row.doc_id for row in load_output("overlap").filter("shared < hashes").collect()
    }
    assert changed_ids and changed_ids <= {
        row.doc_id for row in load_output("secrets").collect()
    }
