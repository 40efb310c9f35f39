"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes the session, the previous stage's output and the input table directory. All stages except the last
return documents with the input schema. See the individual operators for edge case handling.

``python corpus_pipeline.py <tables> <output>`` runs ``prepare``, which persists the output of every stage.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, lit, zeroifnull

from sluicebox.cli import run_command
from sluicebox.llm.credentials import redact_secrets
from sluicebox.llm.language import fit_language_model, filter_known_languages
from sluicebox.llm.mixing import apply_mix, plan_mix
from sluicebox.llm.simhash import drop_near_duplicates
from sluicebox.llm.tables import read_corpus_table
from sluicebox.llm.two_fit import pack_documents, plan_packing
from sluicebox.operators.partitioning import spread
from sluicebox.scratch import store
from sluicebox.sources.tables import Table, save_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the documents' own labels and drop documents that match no known language."""
    return filter_known_languages(spread(docs), fit_language_model(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets and their linked identifiers and endpoints with a placeholder."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size. A document sampled twice produces two identical rows."""
    return apply_mix(docs, plan_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a position in a training sequence."""
    return plan_packing(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet to the cluster's shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def prepare(
    spark: SparkSession, tables: str, output: str, resume: bool = False
) -> None:
    """Convert the documents table into training sequences of token ids.

    Writes each stage's documents to a table named after the stage, plus the sequences and report tables.
    The report holds document and character counts per source after each stage. With resume, a stage is skipped if
    its output was built from the current version of the previous stage's output; the input is assumed unchanged.
    """
    docs, upstream_version = read_corpus_table(spark, tables, "documents"), 0
    metrics_dfs = [_stage_size_metrics(docs, 0, "input")]
    stages = [
        *STAGES[:-1],
        ("sequences", lambda spark, docs, tables: pack_documents(docs)),
    ]
    for step, (name, stage) in enumerate(stages, 1):
        stage_table = Table(spark, f"{output}/{name}")
        if not (resume and stage_table.is_made_from(upstream_version)):
            stage_table.replace(stage(spark, docs, tables), made_from=upstream_version)
        docs, upstream_version = stage_table.read(), stage_table.version()
        if step < len(stages):
            metrics_dfs.append(_stage_size_metrics(docs, step, name))
    save_table(reduce(DataFrame.union, metrics_dfs), f"{output}/report")


def _stage_size_metrics(docs: DataFrame, step: int, stage: str) -> DataFrame:
    totals = count("*").alias("documents"), F.sum(zeroifnull(length("text"))).alias(
        "characters"
    )
    return (
        docs.groupBy("source")
        .agg(*totals)
        .select(lit(step).alias("step"), lit(stage).alias("stage"), "*")
    )


if __name__ == "__main__":
    run_command(prepare)
