"""Tests for output tables, CSV files and the shared scratch folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException

from sluicebox.scratch import materialize, create_scratch_folder, get_shared_folder
from sluicebox.sources import filesystem
from sluicebox.sources.csv_files import (
    load_csv,
    read_text_csv,
    save_csv,
    with_line_numbers,
)
from sluicebox.sources.tables import Table, stream_table, load_table, save_table
from sluicebox.streaming.runner import StreamConfig, await_all, start_append_query
from tests.helpers import assert_same_rows, frame


@pytest.fixture
def pairs(spark):
    return lambda *rows: frame(spark, "key string, value int", rows)


def test_append_is_idempotent_per_commit_id(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path))
    table.append(pairs(("a", 1)), "load-1")
    table.append(pairs(("a", 2)), "load-1")
    table.append(pairs(("a", 1)), "1")
    assert table.read().collect() == [("a", 1), ("a", 1)]


def test_upserts_replace_by_key_and_survive_compaction(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path / "odd name [1]"), ["key"])
    table.append(pairs(("a", 1), ("b", 1), (None, 1)), "first")
    table.append(pairs(("b", 2), (None, 2)))
    Table.open(spark, table.path).compact()
    table.append(pairs(("c", 3)))
    table.append(pairs(("b", 1)), "first")
    assert set(load_table(spark, table.path).collect()) == {
        ("a", 1),
        ("b", 2),
        (None, 2),
        ("c", 3),
    }
    assert len(table.live_folders()) == 2


def start_copy_stream(
    source: Table, sink: Table, config: StreamConfig = StreamConfig()
):
    checkpoint_dir = f"{sink.path}-progress"
    stream_df = stream_table(
        source.spark, source.path, "key string, value int", checkpoint_dir
    )
    return start_append_query(stream_df, sink, checkpoint_dir, config)


def test_uncommitted_write_is_invisible_to_batch_and_stream_and_can_be_retried(
    spark, tmp_path, pairs, monkeypatch
):
    source, sink = (Table(spark, str(tmp_path / name)) for name in ("table", "copy"))
    source.append(pairs(("a", 1)))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(filesystem, "rename", None)
        source.append(pairs(("half", 0)), "load")
    pairs(("stray", 0)).write.parquet(f"{source.path}/stray")
    await_all(start_copy_stream(source, sink))
    assert source.read().collect() == sink.read().collect() == [("a", 1)]
    source.append(pairs(("b", 2)), "other")
    source.append(pairs(("c", 3)), "load")
    await_all(start_copy_stream(source, sink))
    assert (
        sorted(source.read().collect())
        == sorted(sink.read().collect())
        == [("a", 1), ("b", 2), ("c", 3)]
    )


def test_stream_skips_replaced_rows_and_fails_if_source_is_replaced(
    spark, tmp_path, pairs
):
    source, sink = (Table(spark, str(tmp_path / name)) for name in ("table", "copy"))
    source.replace(pairs(("old", 1)))
    source.replace(pairs(("new", 2)))
    query = start_copy_stream(source, sink, StreamConfig("100 milliseconds"))
    try:
        query.processAllAvailable()
        source.replace(pairs(("newer", 3)))
        with pytest.raises(StreamingQueryException, match="was replaced"):
            query.awaitTermination(60)
    finally:
        query.stop()
    with pytest.raises(RuntimeError, match="was replaced"):
        start_copy_stream(source, sink)
    assert sink.read().collect() == [("new", 2)]


def test_direct_parquet_read_fails_instead_of_duplicating_rows_after_rerun(
    spark, tmp_path, pairs
):
    save_table(pairs(("a", 1)), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 1
    save_table(pairs(("a", 1)), str(tmp_path))
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="CONFLICTING_DIRECTORY_STRUCTURES"
    ):
        spark.read.parquet(str(tmp_path))


def test_append_does_not_scan_all_commits(spark, tmp_path, pairs, monkeypatch):
    table = Table(spark, str(tmp_path))
    table.append(pairs(("a", 1)))
    version_dir = Path(table.live_folders()[0]).parent
    for commit_number in range(2, 20_001):
        (version_dir / f"commit={commit_number}").mkdir()
    accessed_paths = []
    hadoop_path = filesystem.hadoop_path
    monkeypatch.setattr(
        filesystem,
        "hadoop_path",
        lambda *args: accessed_paths.append(args[1]) or hadoop_path(*args),
    )
    table.append(pairs(("b", 2)), "load")
    assert len(accessed_paths) < 50 and not any(
        "commit" in path and "*" in path for path in accessed_paths
    )
    assert table.commits() == range(1, 20_002) and table.has_commit("load")


def test_upsert_table_compacts_automatically(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path), ["key"], compact_every=4)
    for value in range(10):
        table.append(pairs(("a", value), (f"k{value % 2}", value)), f"batch{value}")
    assert len(table.commits()) < 4 and table.has_commit("batch0")
    assert sorted(table.read().collect()) == [("a", 9), ("k0", 8), ("k1", 9)]
    with pytest.raises(ValueError, match="cannot be read as a stream"):
        start_copy_stream(table, table)


def test_replace_preserves_existing_files(spark, tmp_path, pairs):
    (tmp_path / "notes.txt").write_text("keep me")
    previous_df = save_table(pairs(("a", 1)), str(tmp_path))
    assert save_table(pairs(("b", 2)), str(tmp_path)).collect() == [("b", 2)]
    assert previous_df.collect() == [("a", 1)]
    assert (tmp_path / "notes.txt").exists()


def test_missing_table_reads_empty_with_schema_and_raises_without(spark, tmp_path):
    assert (
        Table(spark, str(tmp_path / "none"), schema="key string").read().collect() == []
    )
    with pytest.raises(FileNotFoundError):
        load_table(spark, str(tmp_path / "none"))


def test_csv_round_trip_preserves_special_characters_and_arrays(spark, tmp_path):
    texts = ['"', '""', 'a"b', '"quoted"', "a,b", "back\\slash\\", '\\"']
    texts += [
        " padded ",
        "line\nbreak",
        "cr\rlf\r\n",
        "\r",
        "\n",
        "\t",
        "\u00a0🙂\u2028",
        "\ufeffmark",
        "nul\x00",
    ]
    texts += ["#hash", "NULL", "null", "text", "x" * 100_000, None]
    rows = [(text, i, [text] * (i % 3)) for i, text in enumerate(texts)]
    df = frame(spark, "text string, id int, tokens array<string>", rows)
    save_csv(df.repartition(3), str(tmp_path))
    assert_same_rows(load_csv(spark, str(tmp_path), df.schema), df)


def test_line_numbers_are_ordered_by_file_name_then_position(spark, tmp_path):
    (tmp_path / "b.csv").write_text("FirstName,other\nz,\ny\n")
    (tmp_path / "a.csv").write_text("FirstName,other\nx,1\n")
    numbered = with_line_numbers(
        read_text_csv(spark, str(tmp_path), ["first_name"]), "line"
    )
    assert numbered.columns == ["first_name", "other", "line"]
    assert numbered.orderBy("line").collect() == [
        ("x", "1", 1),
        ("z", "", 2),
        ("y", "", 3),
    ]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert create_scratch_folder(spark).startswith(f"file:{checkpoint_dir}/")
    existing_checkpoints = set(Path(checkpoint_dir).rglob("rdd-*"))
    materialized_df = materialize(spark.range(5))
    assert set(Path(checkpoint_dir).rglob("rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 5


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_table_tracks_source_version(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    assert not table.is_made_from(0)
    table.replace(spark.range(1), made_from=0)
    assert table.is_made_from(0) and not table.is_made_from(1)
    table.replace(spark.range(2), made_from=1)
    assert table.is_made_from(1) and not table.is_made_from(0)
    table.replace(spark.range(3))
    assert not table.is_made_from(1)
