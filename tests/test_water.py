"""Tests for the water sensor jobs: imputation, exactly-once delivery across crashes, stores and topics."""

import json
import re
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import concat, lit

from sluicebox.plans.water import (
    consumers,
    destinations,
    flow,
    publishing,
    queries,
    readings,
)
from sluicebox.plans.water.readings import PAYLOAD_KEYS, READING_COLUMNS
from sluicebox.sources.catalog import read_table
from sluicebox.sources.csv_files import save_csv
from sluicebox.sources.stores import RecordRejectedError, RemoteStore
from sluicebox.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    record_id,
    to_kafka,
)
from sluicebox.streaming.runner import StreamConfig, await_all
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    crash_after_write,
    deliver,
    make_table,
    collect_rows,
    run_reference_sql,
)

SENT_AT = datetime(2025, 3, 3, 12, 0, 0, 123456, UTC)


def record(
    offset: int,
    payload: bytes | None = None,
    days_late: int = 0,
    partition: int = 0,
    **values,
) -> dict:
    payload = payload or json.dumps(dict.fromkeys(PAYLOAD_KEYS, "1") | values).encode()
    position = {"topic": "t", "partition_no": partition, "record_offset": offset}
    return position | {
        "sent_at": SENT_AT - timedelta(days=days_late),
        "payload": payload,
    }


# The truncated payload is synthetic. The second batch contains redelivered records and a very late record.
FIRST_BATCH = [
    record(1, ph=" 6.5 "),
    record(1, ph=" 6.5 "),
    record(2, ph="7.0"),
    record(3, b'{"ph": "'),
]
SECOND_BATCH = [
    FIRST_BATCH[0],
    FIRST_BATCH[3],
    record(4, ph=" 6.5 "),
    record(5, ph="NaN", Solids=None),
    record(6, b"{}", days_late=400),
]


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, "t", str(tmp_path / "topic"))


@pytest.fixture
def run_with_crash(spark, topic):
    """Return a function that runs a job on both batches, crashing it once right after its first write to ``table``."""

    def run(job, table) -> None:
        deliver(make_table(spark, "water_topic", FIRST_BATCH), topic.path)
        crash_after_write(table, lambda: await_all(job.start(topic)))
        deliver(make_table(spark, "water_topic", SECOND_BATCH), topic.path)
        await_all(job.start(topic))

    return run


def get_dead_letter_reasons(job) -> dict[str, str]:
    return {
        key: row["reason"]
        for key, row in collect_by_key(job.dead_letters.read(), "water_data_id").items()
    }


def is_blank(text: str | None) -> bool:
    return not (text or "").strip()


def test_imputation_fills_only_blank_readings(spark, tables):
    samples_df = read_table(spark, tables, "water_samples")
    before = collect_by_key(samples_df, "sample_id")
    after = collect_by_key(queries.water_impute(spark, tables), "sample_id")
    assert before.keys() == after.keys()
    for key, row in after.items():
        assert row["imputed"] == [
            name for name in READING_COLUMNS if is_blank(before[key][name])
        ]
        for name in READING_COLUMNS:
            assert (
                re.fullmatch(r"\d+\.\d{14}", row[name])
                if name in row["imputed"]
                else row[name] == before[key][name]
            )
    assert_same_rows(
        readings.impute(samples_df.repartition(7), "sample_id"), list(after.values())
    )


def test_imputed_values_are_uniform_and_uncorrelated(spark):
    blank_df = make_table(
        spark, "water_samples", [{"sample_id": sample_id} for sample_id in range(4000)]
    )
    values = np.array(
        readings.impute(blank_df, "sample_id").select(*READING_COLUMNS).collect(), float
    )
    low = np.array([0, 100, 10_000, 2, 200, 200, 10, 30, 2, 0])
    high = np.array([14, 300, 30_000, 10, 400, 600, 20, 100, 5, 1])
    normalized = (values - low) / (high - low)
    assert 0 <= normalized.min() and normalized.max() <= 1
    assert np.abs(normalized.mean(axis=0) - 0.5).max() < 1.5 / 4000**0.5
    assert np.abs(np.corrcoef(normalized.T) - np.eye(10)).max() < 0.07
    binary_potability_df = readings.impute(blank_df, "sample_id", whole_potability=True)
    assert {
        row.potability
        for row in binary_potability_df.select("potability").distinct().collect()
    } == {"0", "1"}


def test_clean_stream_keeps_acidic_samples_and_about_half_with_missing_ph(
    spark, tables
):
    decoded = collect_by_key(
        run_reference_sql(queries.water_decode, tables), "water_data_id"
    )
    points = collect_by_key(
        run_reference_sql(queries.water_timeseries_load, tables), "water_data_id"
    )
    cleaned = collect_by_key(queries.water_clean_stream(spark, tables), "water_data_id")
    missing_ph_ids = {key for key, row in decoded.items() if is_blank(row["ph"])}
    acidic_ids = {
        key for key, row in points.items() if row["ph"] is not None and row["ph"] < 7
    }
    assert cleaned.keys() - missing_ph_ids == acidic_ids
    assert (
        abs(len(cleaned.keys() & missing_ph_ids) - len(missing_ph_ids) / 2)
        <= 2.5 * len(missing_ph_ids) ** 0.5
    )
    for key, row in cleaned.items():
        assert float(row["ph"]) < 7
        assert row["imputed"] == [
            name for name in READING_COLUMNS if row[name] != decoded[key][name]
        ]
        assert row["imputed"] == [
            name for name in READING_COLUMNS if is_blank(decoded[key][name])
        ]


def test_cleaning_output_is_identical_after_crash_recovery(
    spark, tmp_path, topic, run_with_crash
):
    crashed_job, baseline_job = (
        consumers.CleaningConsumer(
            spark,
            str(tmp_path / name),
            open_topic(spark, str(tmp_path / name), "clean"),
        )
        for name in ("crashed", "calm")
    )
    run_with_crash(crashed_job, crashed_job.dead_letters)
    await_all(baseline_job.start(topic))
    assert_same_rows(crashed_job.delivered(), baseline_job.delivered())
    assert set(collect_by_key(crashed_job.delivered(), "water_data_id")) - {
        "t-0-6"
    } == {"t-0-1", "t-0-4"}
    assert get_dead_letter_reasons(crashed_job) == {"t-0-3": "not_json_object"}


def test_quarantine_routes_each_record_to_exactly_one_table(
    spark, tmp_path, run_with_crash
):
    job = consumers.QuarantineConsumer(spark, str(tmp_path / "job"))
    run_with_crash(job, job.accepted)
    assert set(collect_by_key(job.accepted.read(), "water_data_id")) == {
        "t-0-1",
        "t-0-2",
        "t-0-4",
        "t-0-5",
        "t-0-6",
    }
    assert job.dead_letters.read().select("reason", "payload").collect() == [
        ("not_json_object", b'{"ph": "')
    ]


def test_archive_keeps_samples_with_identical_readings_and_uses_custom_avro_schema(
    spark, tmp_path, run_with_crash
):
    job = consumers.ArchiveConsumer(spark, str(tmp_path / "job"))
    run_with_crash(job, job.archive)
    assert sorted(row.ph for row in job.archived().collect()) == [
        " 6.5 ",
        " 6.5 ",
        "7.0",
    ]
    assert get_dead_letter_reasons(job) == {
        "t-0-3": "not_json_object",
        "t-0-5": "missing_reading",
        "t-0-6": "missing_reading",
    }
    avro_bytes = next(Path(job.archive.path).rglob("*.avro")).read_bytes()
    assert (
        b'"name":"water_sample","namespace":"data.avro"' in avro_bytes
        and b'{"name":"Solids","type":"string"}' in avro_bytes
    )


def test_hourly_metrics_count_late_records_once(spark, tmp_path, run_with_crash):
    job = consumers.HourlyMetricsStream(spark, str(tmp_path / "job"))
    run_with_crash(job, job.hours)
    metrics = job.hours.read().orderBy("hour_start").drop("hour_start").collect()
    assert metrics == [(1, 0, 1, 0, None), (5, 1, 0, 2, pytest.approx(20 / 3))]


def test_reloading_topic_into_item_store_is_idempotent(
    spark, tmp_path, topic, run_with_crash
):
    store = destinations.open_item_store(spark, str(tmp_path / "store"))
    run_with_crash(
        consumers.ItemLoader(spark, str(tmp_path / "first"), store), store.table
    )
    await_all(consumers.ItemLoader(spark, str(tmp_path / "again"), store).start(topic))
    assert_same_rows(
        destinations.read_stored_samples(store),
        readings.decode(topic.read()).drop("sent_at"),
    )


def test_points_in_same_millisecond_do_not_collide(spark, tmp_path, run_with_crash):
    store = destinations.open_point_store(spark, str(tmp_path / "store"))
    job = consumers.PointLoader(spark, str(tmp_path / "job"), store)
    run_with_crash(job, store.table)
    assert get_dead_letter_reasons(job) == {
        "t-0-3": "not_json_object",
        "t-0-6": "no_numeric_reading",
    }
    lines = {
        row.water_data_id: row.line.split(" ")
        for row in destinations.as_lines(store.read()).collect()
    }
    assert len({(series, timestamp) for series, _, timestamp in lines.values()}) == 4
    series, fields, timestamp = lines["t-0-5"]
    assert (series, timestamp) == ("water_samples,source=t-0-", "1741003200123000005")
    assert fields.startswith("Hardness=1.0,Chloramines=1.0,")


def test_line_protocol_round_trips_points(spark, tables):
    points = []
    for key, line in queries.water_line_protocol(spark, tables).collect():
        series, fields, timestamp = line.split(" ")
        measurement, source = series.split(",source=")
        milliseconds, sequence_number = divmod(int(timestamp), 1_000_000)
        assert key == f"{source}{sequence_number}"
        values = {
            name.lower(): float(value)
            for name, value in (field.split("=") for field in fields.split(","))
        }
        point_time = datetime.fromtimestamp(0, UTC) + timedelta(
            milliseconds=milliseconds
        )
        point = {
            "water_data_id": key,
            "measurement": measurement,
            "point_time": point_time,
        }
        points.append(point | dict.fromkeys(READING_COLUMNS) | values)
    assert_same_rows(
        points, run_reference_sql(queries.water_timeseries_load, tables), tolerance=0
    )


def test_line_protocol_escapes_tags_and_separates_large_offsets(spark):
    records = [record(offset) | {"topic": "a b,c=d"} for offset in (7, 1_000_007)]
    points_df = destinations.to_points(
        readings.cast_readings_to_double(
            readings.decode(make_table(spark, "water_topic", records))
        )
    )
    series = sorted(
        row.line.partition(" ph=")[0]
        for row in destinations.as_lines(points_df).collect()
    )
    assert series == [
        r"water_samples,source=a\ b\,c\=d-0-",
        r"water_samples,source=a\ b\,c\=d-0-1",
    ]


def test_remote_store_dead_letters_rejected_items_and_loses_no_data_in_outage(
    spark, tmp_path, topic
):
    items_dir = tmp_path / "items"
    status_file = tmp_path / "outage"
    items_dir.mkdir()
    status_file.write_text("down")

    @contextmanager
    def connect():
        def send(batch: list[dict]) -> None:
            if status_file.read_text() == "down":
                raise ConnectionError("the store is down")
            if any(item["ph"] == "7.0" for item in batch):
                raise RecordRejectedError("neutral")
            (items_dir / uuid.uuid4().hex).write_text(json.dumps(batch))

        yield send

    deliver(make_table(spark, "water_topic", FIRST_BATCH + SECOND_BATCH), topic.path)
    job = consumers.ItemLoader(
        spark,
        str(tmp_path / "job"),
        RemoteStore(connect, "water_data_id", rows_per_call=3),
    )
    with pytest.raises(StreamingQueryException, match="the store is down"):
        await_all(job.start(topic))
    status_file.write_text("up")
    await_all(job.start(topic))
    stored_ids = [
        item["water_data_id"]
        for batch_file in items_dir.iterdir()
        for item in json.loads(batch_file.read_text())
    ]
    assert sorted(stored_ids) == ["t-0-1", "t-0-4", "t-0-5", "t-0-6"]
    assert get_dead_letter_reasons(job) == {
        "t-0-2": "refused: neutral",
        "t-0-3": "not_json_object",
    }


def test_latest_offset_subscriber_resumes_from_checkpoint(spark, tmp_path, topic):
    fan_out = consumers.FanOut(
        spark, str(tmp_path / "subscribers"), {"all": "earliest", "new": "latest"}
    )
    for batch in (FIRST_BATCH, SECOND_BATCH, [record(0, partition=1)]):
        deliver(make_table(spark, "water_topic", batch), topic.path)
        fan_out.run(topic)
    received = (
        fan_out.summary()
        .select("subscriber", "partition_no", "records", "first_offset")
        .collect()
    )
    assert sorted(received) == [
        ("all", 0, 6, 1),
        ("all", 1, 1, 0),
        ("new", 0, 3, 4),
        ("new", 1, 1, 0),
    ]


def test_latest_offset_subscriber_receives_new_export_with_reused_sample_ids(
    spark, tmp_path, topic
):
    samples_df = make_table(
        spark, "water_samples", [{"sample_id": 1}, {"sample_id": 2}]
    )
    job = consumers.Subscriber(spark, str(tmp_path / "job"))
    for export in ("march", "april"):
        publishing.publish_samples(samples_df, [topic], export)
        await_all(job.start(topic, "latest"))
    assert sorted(job.received.read().select(record_id()).collect()) == [
        ("april-1",),
        ("april-2",),
    ]


def test_crashed_subscriber_does_not_block_others(spark, tmp_path, topic):
    fan_out = consumers.FanOut(
        spark, str(tmp_path / "subscribers"), {"frail": "earliest", "sound": "earliest"}
    )
    topic.bytes_per_batch = 1
    for offset in range(3):
        deliver(make_table(spark, "water_topic", [record(offset)]), topic.path)
    crash_after_write(fan_out.subscribers["frail"].received, lambda: fan_out.run(topic))
    assert dict(fan_out.summary().select("subscriber", "records").collect()) == {
        "frail": 1,
        "sound": 3,
    }
    fan_out.run(topic)
    assert dict(fan_out.summary().select("subscriber", "records").collect()) == {
        "frail": 3,
        "sound": 3,
    }


def test_running_job_with_bounded_state_drops_duplicates_but_keeps_late_records(
    spark, tmp_path, topic
):
    job = consumers.Subscriber(spark, str(tmp_path / "job"))
    query = job.start(
        topic, "latest", StreamConfig(every="200 milliseconds", remember="1 hour")
    )
    try:
        for batch, expected_count in ((FIRST_BATCH, 3), (SECOND_BATCH, 6)):
            deliver(make_table(spark, "water_topic", batch), topic.path)
            for _ in range(60):
                if (
                    query.awaitTermination(1)
                    or job.received.read().count() >= expected_count
                ):
                    break
    finally:
        query.stop()
    assert sorted(row.record_offset for row in job.received.read().collect()) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_record_keeps_id_and_timestamp_when_broker_assigns_new_offsets(spark, topic):
    publishing.publish_samples(
        make_table(spark, "water_samples", [{"sample_id": 5, "ph": "6"}]),
        [topic],
        "march",
    )
    sent_df = to_kafka(topic.read())
    assert sent_df.dtypes == [
        ("value", "binary"),
        ("headers", "array<struct<key:string,value:binary>>"),
    ]
    kafka_metadata = {
        "topic": lit("t"),
        "partition": lit(3),
        "offset": lit(77),
        "timestamp": lit(SENT_AT),
    }
    received_df = sent_df.withColumns(
        kafka_metadata | {"headers": concat("headers", "headers")}
    )
    no_headers_df = received_df.withColumn(
        "headers", lit(None).cast(sent_df.schema["headers"].dataType)
    )
    records = collect_rows(
        readings.assign_record_ids(from_kafka(received_df.union(no_headers_df)))
    )
    assert records[0] == collect_rows(readings.assign_record_ids(topic.read()))[0] | {
        "water_data_id": "march-5"
    }
    assert records[1] == records[0] | {"water_data_id": "t-3-77", "sent_at": SENT_AT}
    assert open_topic(spark, "kafka://broker.example:9092", "t") == KafkaTopic(
        spark, "t", "broker.example:9092"
    )
    ssl_topic = open_topic(
        spark, "kafka://a:1,b:2?kafka.security.protocol=SSL&maxOffsetsPerTrigger=9", "t"
    )
    options = {"kafka.security.protocol": "SSL", "maxOffsetsPerTrigger": "9"}
    assert ssl_topic == KafkaTopic(spark, "t", "a:1,b:2", options)


def test_published_readings_match_source_table(spark, tables, tmp_path):
    samples_df = read_table(spark, tables, "water_samples")
    topics = publishing.publish_csv(
        spark, save_csv(samples_df, f"{tmp_path}/csv"), f"{tmp_path}/topics", ["a", "b"]
    )
    published = collect_rows(publishing.read_published_samples(topics))
    for row in published:
        assert list(json.loads(row.pop("payload")).items()) == [
            (key, row[key.lower()]) for key in PAYLOAD_KEYS
        ]
    assert_same_rows(
        published,
        [
            {"topic": name} | row
            for name in "ab"
            for row in collect_rows(samples_df.fillna(""))
        ],
    )


@pytest.mark.parametrize("export", [None, "march"])
def test_publishes_only_new_files_with_stable_ids(spark, tmp_path, export):
    (tmp_path / "in").mkdir()

    def publish(progress_name: str) -> list[str]:
        topics_path = f"{tmp_path}/topics"
        progress_path = f"{tmp_path}/{progress_name}"
        (topic,) = publishing.publish_csv(
            spark, f"{tmp_path}/in", topics_path, ["t"], export, progress=progress_path
        )
        return [row[0] for row in topic.read().select(record_id()).collect()]

    for name, sample_count in (("late [1].csv", 2), ("early.csv", 1)):
        (tmp_path / "in" / name).write_text(
            "\n".join([",".join(PAYLOAD_KEYS), *["6.5"] * sample_count])
        )
        ids = publish("progress")
    assert len(ids) == len(set(ids)) == len(publish("progress")) == 3
    assert set(publish("lost progress")) == set(ids)


def test_cleaning_avoids_python_udfs_and_empty_dead_letter_commits(
    spark, tmp_path, topic, capsys
):
    deliver(make_table(spark, "water_topic", [record(1)]), topic.path)
    job = consumers.CleaningConsumer(
        spark, str(tmp_path / "job"), open_topic(spark, str(tmp_path), "clean")
    )
    await_all(query := job.start(topic))
    query.explain()
    plan = capsys.readouterr().out
    assert (
        "StreamingDeduplicate" in plan
        and not re.search("Python|Arrow", plan)
        and not job.dead_letters.exists()
    )


def test_pipeline_reconciles_end_to_end_and_is_idempotent(spark, tmp_path):
    lines = [
        ",".join(PAYLOAD_KEYS),
        "6.5" + ",1" * 9,
        "6.5" + ",1" * 9,
        "8" + "," * 9,
        '"6,8"' + ",1" * 9,
        "-1",
    ]
    (tmp_path / "samples.csv").write_text("\n".join(lines))
    expected = [
        (name, 5, 20.0) for name in ("water_raw", "water_archive", "avro_files")
    ]
    expected += [
        (name, 3, 12.0) for name in ("water_clean", "kv_store", "timeseries_store")
    ]
    for _ in range(2):
        totals_df = flow.run_pipeline(
            spark, str(tmp_path / "samples.csv"), str(tmp_path / "flow")
        )
        assert sorted(totals_df.collect()) == sorted(expected)
