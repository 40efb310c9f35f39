"""Tests for detecting and repairing store inconsistencies and importing external Avro files. All faults are synthetic."""

import pickle
import uuid
from collections import Counter
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, regexp_extract, substring_index

from sluicebox.plans.water import destinations, readings, repair
from sluicebox.plans.water.flow import run_pipeline
from sluicebox.plans.water.importing import import_avro
from sluicebox.plans.water.readings import PAYLOAD_KEYS, READING_COLUMNS
from sluicebox.plans.water.repair import repair_stores
from sluicebox.sources.stores import RecordRejectedError, RemoteStore
from sluicebox.sources.tables import AVRO, load_table
from sluicebox.sources.topics import FolderTopic, open_topic
from tests.helpers import (
    assert_same_rows,
    deliver,
    frame,
    make_table,
    with_row_counter,
    collect_rows,
)
from tests.test_water import record


def make_file_backed_store(store_dir: Path, refuses=lambda item: False) -> RemoteStore:
    """Create a fake remote key-value store that writes one file per item."""
    store_dir.mkdir(exist_ok=True)

    @contextmanager
    def connect():
        def send(items: list[dict]) -> None:
            if any(map(refuses, items)):
                raise RecordRejectedError("not this one")
            for item in items:
                (store_dir / item["water_data_id"]).write_bytes(pickle.dumps(item))

        yield send

    def scan(segment: int, total_segments: int):
        return [
            pickle.loads(item_file.read_bytes())
            for item_file in sorted(store_dir.iterdir())[segment::total_segments]
        ]

    schema = ", ".join(f"{name} string" for name in ("water_data_id", *PAYLOAD_KEYS))
    return RemoteStore(connect, "water_data_id", scan=scan, schema=schema)


class ScriptedStore:
    """Stub store that returns the next predefined list of (ID, pH) rows on each read, regardless of writes."""

    def __init__(self, *contents: list[tuple]):
        self.contents, self.written = list(contents), []

    def put(self, df, commit_id=None):
        self.written += [row.water_data_id for row in df.collect()]
        return frame(df.sparkSession, "key string, error string", [])

    def read(self, spark):
        items_df = frame(spark, "water_data_id string, ph string", self.contents.pop(0))
        return items_df.withColumns(dict.fromkeys(PAYLOAD_KEYS[1:], lit("1")))


@pytest.fixture
def topic(spark, tmp_path):
    records = [
        record(1),
        record(1),
        record(2),
        record(3, Solids=None),
        record(4, b"{}"),
        record(5, b"{"),
    ]
    deliver(make_table(spark, "water_topic", records), tmp_path / "topic")
    return FolderTopic(spark, "t", str(tmp_path / "topic"))


def test_repair_rewrites_only_missing_or_changed_records(spark, tmp_path, topic):
    existing = [record(1), record(3, ph="1.0"), record(9)]
    existing = readings.decode(make_table(spark, "water_topic", existing))
    item_store = make_file_backed_store(
        tmp_path / "items", refuses=lambda item: item["water_data_id"] == "t-0-4"
    )
    point_store = destinations.open_point_store(spark, str(tmp_path / "points"))
    item_store.put(destinations.as_items(existing))
    point_store.put(destinations.to_points(readings.cast_readings_to_double(existing)))

    assert sorted(
        repair_stores(spark, topic, item_store, point_store, str(tmp_path)).collect()
    ) == [
        ("kv_store", "t-0-1", "ok", [], "ok"),
        ("kv_store", "t-0-2", "missing", [], "ok"),
        ("kv_store", "t-0-3", "changed", ["ph", "solids"], "ok"),
        ("kv_store", "t-0-4", "missing", [], "missing"),
        ("kv_store", "t-0-9", "unexpected", [], "unexpected"),
        ("timeseries_store", "t-0-1", "ok", [], "ok"),
        ("timeseries_store", "t-0-2", "missing", [], "ok"),
        ("timeseries_store", "t-0-3", "changed", ["solids"], "ok"),
        ("timeseries_store", "t-0-9", "unexpected", [], "unexpected"),
    ]
    assert load_table(spark, f"{tmp_path}/failed_writes").collect() == [
        ("kv_store", "t-0-4", "not this one")
    ]
    assert spark.read.parquet(point_store.table.live_folders()[-1]).count() == 2

    commits = point_store.table.commits()
    rerun_df = repair_stores(
        spark,
        topic,
        make_file_backed_store(tmp_path / "items"),
        point_store,
        str(tmp_path),
    )
    assert {row.finding_after for row in rerun_df.collect()} == {
        "ok",
        "unexpected",
    } and point_store.table.commits() == commits


def test_store_outage_does_not_block_repair_of_other_store(spark, tmp_path, topic):
    def raise_connection_error(item: dict) -> bool:
        raise ConnectionError("the store is down")

    stores = make_file_backed_store(
        tmp_path / "items", raise_connection_error
    ), destinations.open_point_store(spark, str(tmp_path / "points"))
    repair_stores(spark, topic, *stores, str(tmp_path))
    counts = sorted(load_table(spark, f"{tmp_path}/counts").collect())
    assert counts == [
        ("kv_store", "missing", "missing", 4),
        ("timeseries_store", "missing", "ok", 3),
    ]
    errors = [
        row.error for row in load_table(spark, f"{tmp_path}/failed_writes").collect()
    ]
    assert errors == ["ConnectionError: the store is down"] * 4


def test_repair_scans_samples_once_per_comparison_and_does_not_materialize_matching_rows(
    spark, tmp_path, topic, monkeypatch
):
    samples_df = readings.decode(topic.read())
    expected_points_df = destinations.to_points(
        readings.cast_readings_to_double(samples_df).dropna(
            how="all", subset=READING_COLUMNS
        )
    )
    item_store = destinations.open_item_store(spark, str(tmp_path / "items"))
    point_store = destinations.open_point_store(spark, str(tmp_path / "points"))
    item_store.put(destinations.as_items(samples_df).filter("water_data_id != 't-0-2'"))
    point_store.put(expected_points_df.filter("water_data_id != 't-0-2'"))
    rows_read = spark.sparkContext.accumulator(0)
    materialized_counts = []
    original_keep = repair.keep

    def materialize_and_count(df):
        materialized_df = original_keep(df)
        materialized_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(repair, "keep", materialize_and_count)
    monkeypatch.setattr(
        repair,
        "as_items",
        lambda df: with_row_counter(destinations.as_items(df), rows_read),
    )
    repair_stores(spark, topic, item_store, point_store, str(tmp_path))
    assert (rows_read.value, materialized_counts) == (2 * 4, [4, 1, 1])
    assert_same_rows(point_store.read(), expected_points_df)


def test_repair_handles_null_and_duplicate_ids_and_concurrent_store_changes(
    spark, tmp_path
):
    deliver(
        make_table(spark, "water_topic", map(record, range(1, 6))), tmp_path / "topic"
    )
    common_rows = [("t-0-1", "1"), ("t-0-1", "1"), (None, "1")]
    item_store = ScriptedStore(
        [
            *common_rows,
            ("t-0-2", None),
            ("t-0-2", ""),
            ("t-0-3", "9"),
            ("t-0-4", "1"),
            ("t-0-5", "1"),
            ("gone", "1"),
        ],
        [
            *common_rows,
            ("t-0-2", "1"),
            ("t-0-3", "1"),
            ("t-0-3", "9"),
            ("t-0-4", "9"),
            ("new", "1"),
        ],
    )
    point_store = destinations.open_point_store(spark, str(tmp_path / "points"))
    findings_df = repair_stores(
        spark,
        FolderTopic(spark, "t", str(tmp_path / "topic")),
        item_store,
        point_store,
        str(tmp_path),
    )
    assert findings_df.filter("store = 'kv_store'").drop("store").orderBy(
        "water_data_id"
    ).collect() == [
        (None, "unexpected", [], "ok"),
        ("gone", "unexpected", [], "ok"),
        *[("t-0-1", "ok", [], "ok")] * 2,
        *[("t-0-2", "changed", ["ph"], "ok")] * 2,
        ("t-0-3", "changed", ["ph"], "changed"),
        ("t-0-4", "ok", [], "changed"),
        ("t-0-5", "ok", [], "missing"),
    ]
    assert sorted(item_store.written) == ["t-0-2", "t-0-3"]


@pytest.mark.parametrize("offsets", [[], [1, 2]], ids=["empty", "sound"])
def test_store_is_read_once_when_no_repair_is_needed(spark, tmp_path, offsets):
    deliver(make_table(spark, "water_topic", map(record, offsets)), tmp_path / "topic")
    expected = {f"t-0-{offset}": "ok" for offset in offsets} | {"stray": "unexpected"}
    item_store = ScriptedStore([(key, "1") for key in expected])
    point_store = destinations.open_point_store(spark, str(tmp_path / "points"))
    findings_df = repair_stores(
        spark,
        FolderTopic(spark, "t", str(tmp_path / "topic")),
        item_store,
        point_store,
        str(tmp_path),
    )
    kv_findings_df = findings_df.filter("store = 'kv_store'").select(
        "water_data_id", "finding", "finding_after"
    )
    assert Counter(kv_findings_df.collect()) == {
        (key, finding, finding): 1 for key, finding in expected.items()
    }
    assert not item_store.written


def test_pipeline_uses_injected_topics_and_stores(spark, tmp_path):
    (tmp_path / "samples.csv").write_text(
        "\n".join([",".join(PAYLOAD_KEYS), "6.5" + ",1" * 9, "8" + ",1" * 9])
    )
    topic_factory = partial(open_topic, spark, str(tmp_path / "broker"))
    item_store = make_file_backed_store(tmp_path / "service")
    totals_df = run_pipeline(
        spark,
        str(tmp_path / "samples.csv"),
        str(tmp_path / "flow"),
        topics=topic_factory,
        items=item_store,
    )
    assert {("water_raw", 2, 14.5), ("kv_store", 1, 6.5)} <= set(totals_df.collect())
    assert (
        len(list((tmp_path / "service").iterdir()))
        == topic_factory("water_clean").read().count()
        == 1
    )


def test_points_round_trip_through_time_series_format(spark):
    records_df = make_table(
        spark, "water_topic", [record(offset) for offset in (0, 7, 100_000, 1_000_007)]
    )
    points_df = destinations.to_points(
        readings.cast_readings_to_double(readings.decode(records_df))
    )
    series_df = destinations.as_lines(points_df).select(
        regexp_extract("line", r"source=(\S+)", 1).alias("source"),
        substring_index("line", " ", -1).cast("bigint").alias("nanoseconds"),
        *[
            regexp_extract("line", f"[ ,]{key}=([0-9.]+)", 1).cast("double").alias(key)
            for key in PAYLOAD_KEYS
        ],
    )
    assert_same_rows(destinations.from_series(series_df), points_df)


def test_avro_import_matches_fields_by_exact_name_and_rejects_only_invalid_files(
    spark, tmp_path
):
    def make_avro_bytes(*field_exprs: str) -> bytes:
        output_dir = tmp_path / uuid.uuid4().hex
        spark.range(0, 1, 1, 1).selectExpr(*field_exprs).write.save(
            str(output_dir), AVRO
        )
        return next(output_dir.glob("*.avro")).read_bytes()

    valid_avro = make_avro_bytes(
        *(f"' {key}' AS {key}" for key in reversed(PAYLOAD_KEYS)), "7L AS sample_id"
    )
    files = {
        "whole [1].avro": valid_avro,
        "sparse": make_avro_bytes(
            "array(1) AS probe",
            "'other' AS PH",
            "2.5D AS Solids",
            "string(NULL) AS Sulfate",
        ),
        "unrelated.avro": make_avro_bytes("1 AS probe"),
        "nested.avro": make_avro_bytes("array(1) AS ph"),
        "cut.avro": valid_avro[:-5],
        "head.avro": valid_avro[:40],
        "text.avro": b"ph\n6.5\n",
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)

    empty_row = dict.fromkeys(["sample_id", *READING_COLUMNS]) | {
        "absent_fields": list(READING_COLUMNS)
    }
    full_row = (
        {"sample_id": 7}
        | {name: f" {key}" for key, name in zip(PAYLOAD_KEYS, READING_COLUMNS)}
        | {"absent_fields": []}
    )
    sparse_values = {
        "solids": "2.5",
        "absent_fields": [
            name for name in READING_COLUMNS if name not in ("solids", "sulfate")
        ],
    }
    assert_same_rows(
        import_avro(spark, f"{tmp_path}/in", f"{tmp_path}/out"),
        [full_row, empty_row | sparse_values, empty_row],
    )
    rejected_files = load_table(spark, f"{tmp_path}/out/rejected_files").collect()
    rejection_reasons = {Path(name).stem: reason for name, reason in rejected_files}
    assert rejection_reasons == {
        "nested": "nested_field",
        "cut": "truncated",
        "head": "not_avro",
        "text": "not_avro",
    }
    assert collect_rows(
        import_avro(spark, f"{tmp_path}/in/whole [1].avro", f"{tmp_path}/out")
    ) == [full_row]
    assert (
        import_avro(spark, f"{tmp_path}/in/text.avro", f"{tmp_path}/out").collect()
        == []
    )
