"""Tests for reading, validating, merging and profiling raw messages. All message texts are synthetic."""

import codecs
import csv
import io
import random

import numpy as np
import pytest

from sluicebox.plans.messages import exploration, intake, queries
from sluicebox.sources.catalog import read_table, stream_table
from sluicebox.sources.raw_csv import parse_files
from sluicebox.sources.raw_csv_folders import parse_folder
from sluicebox.sources.tables import load_table
from sluicebox.streaming.runner import await_all
from tests.helpers import (
    assert_same_rows,
    crash_after_write,
    deliver,
    make_table,
    collect_rows,
    run_reference_sql,
)


def raw_rows(spark, *rows):
    return make_table(
        spark, "sms_messages", [dict(zip(("msg_id", "v1", "v2"), row)) for row in rows]
    )


def make_sms_files(spark, contents):
    rows = [
        {"file_id": i, "file_name": f"{i}.csv", "file_bytes": content}
        for i, content in enumerate(contents)
    ]
    return make_table(spark, "sms_files", rows)


def read_with_python(file: dict) -> list[dict]:
    content = file["file_bytes"]
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        encoding = "utf-16"
    else:
        encoding = (
            "utf-8"
            if content.decode(errors="ignore").encode() == content
            else "latin-1"
        )
    text = content.removeprefix(codecs.BOM_UTF8).decode(encoding)
    header, *records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]
    if not {"v1", "v2"} <= set(header):
        return []
    rows = [dict(zip(header, record)) for record in records]
    return [
        {"file_id": file["file_id"], "record_no": record_no, "file_encoding": encoding}
        | {"label_name": row.get("v1") or None, "message": row.get("v2") or None}
        for record_no, row in enumerate(rows, start=1)
    ]


def generate_csv_export(rng: random.Random) -> bytes:
    encoding = rng.choice(["utf-8", "utf-16-le", "utf-16-be"])
    bom = "" if encoding == "utf-8" and rng.random() < 0.5 else "\ufeff"
    fragments = ["a", " ", '"', ",", "\n", "\r\n", "\r", "\\", "£", "🙂", "NULL"]
    buffer = io.StringIO()
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=rng.randrange(2)
    )
    writer.writerow(rng.sample(["v1", "v2", "", "note"], 4))
    for _ in range(rng.randrange(12)):
        writer.writerow(
            "".join(rng.choices(fragments, k=rng.randrange(4)))
            for _ in range(rng.randrange(6))
        )
    return (bom + buffer.getvalue()).encode(encoding)


def test_ingestion_matches_python_csv_reader(spark, tables, tmp_path):
    rng = random.Random(0)
    files = read_table(spark, tables, "sms_files").union(
        make_sms_files(spark, [generate_csv_export(rng) for _ in range(300)])
    )
    expected = [
        record for file in collect_rows(files) for record in read_with_python(file)
    ]
    assert_same_rows(intake.ingest_files(files, str(tmp_path)), expected)


def test_invalid_files_are_rejected_without_affecting_valid_files(spark):
    # Deliberately malformed exports: a truncated code unit, a lone surrogate and an unterminated quote.
    malformed_contents = [
        "v1,v2\n".encode("utf-16") + b"x",
        "v1,v2\n".encode("utf-16") + b"\x00\xd8",
        b'v1,v2\nham,"open',
    ]
    long_text = 'say ""hi"", ' * 50_000
    valid_contents = [b"\n\nv2,v1\n\xa35,spam", f'v1,v2\nham,"{long_text}"'.encode()]
    parsed = parse_files(
        make_sms_files(
            spark,
            [*malformed_contents, b"", b"\r\n", b"label,text\nham,hi", *valid_contents],
        ),
        ["v1", "v2"],
    )
    rejected = {row.file_id: row.reason for row in parsed.rejected.collect()}
    assert rejected == {
        0: "bad_encoding",
        1: "bad_encoding",
        3: "empty",
        4: "empty",
        5: "bad_header",
    }
    records = sorted(parsed.records.filter("file_id > 2").collect())
    assert records == [
        (6, 1, "latin-1", "spam", "£5"),
        (7, 1, "utf-8", "ham", long_text.replace('""', '"')),
    ]


def test_folder_ingestion_preserves_file_and_record_order(spark, tmp_path):
    (tmp_path / "in" / "b").mkdir(parents=True)
    (tmp_path / "in" / "b" / "late.csv").write_text("v1,v2\nham,third\n", "utf-16")
    (tmp_path / "in" / "a.csv").write_text("v1,v2\nham,first\nspam,sécond\n", "latin-1")
    (tmp_path / "in" / "marked.csv").write_text(
        'v2,v1,,\r\n"two\nlines",ham\r\n\r\n,ham', "utf-8-sig"
    )
    (tmp_path / "in" / "z 100% + é.csv").write_text("v1,v2\nham,lást\n", "latin-1")
    (tmp_path / "in" / "other.csv").write_text("label,text\nham,hi\n")
    records = intake.ingest_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    texts = [row.v2 for row in intake.to_raw_rows(records).orderBy("msg_id").collect()]
    assert texts == ["first", "sécond", "third", "two\nlines", None, "lást"]

    parsed_in_blocks = parse_folder(spark, str(tmp_path / "in"), ["v1", "v2"], large=0)
    assert_same_rows(parsed_in_blocks.records.toDF(*records.columns), records)
    assert_same_rows(
        parsed_in_blocks.rejected, load_table(spark, f"{tmp_path}/out/rejected_files")
    )


@pytest.mark.parametrize("block_bytes", [0, 14, 61])
def test_block_parsing_matches_whole_file_parsing(spark, tmp_path, block_bytes):
    rng = random.Random(0)
    # Deliberate edge cases, malformed exports and random sequences of CSV special characters.
    contents = [
        codecs.BOM_UTF8 + b"v1,v2\nham,hi\nspam,\xa35\n",
        b"v1,v2,V1\nham,one,two\n",
        b"v1,v2\nham,one\r\n",
    ]
    contents += [
        "v1,v2\nham,\u0a0a\nham,hi\n".encode("utf-16") + suffix
        for suffix in (b"", b"x", b"\x00\xd8")
    ]
    contents += [
        b"\r\n" * 40,
        b"\n" * 70 + b'"x\ny",v2,v1\n1,2,3',
        "v1,v2\n\ufeffham,hi\n\ufeff".encode(),
    ]
    contents += [
        b"v1,v2\n" + bytes(rng.choices(b'a,,""\n\n\r', k=80)) for _ in range(40)
    ]
    contents += [generate_csv_export(rng) for _ in range(60)]
    for index, content in enumerate(contents):
        (tmp_path / f"{index:03d}.csv").write_bytes(content)
    parsed_whole = parse_files(
        make_sms_files(spark, [b"v1,v2", *contents]), ["v1", "v2"]
    )
    parsed_in_blocks = parse_folder(
        spark, str(tmp_path), ["v1", "v2"], large=block_bytes
    )
    assert_same_rows(parsed_in_blocks.records, parsed_whole.records)
    assert_same_rows(
        parsed_in_blocks.rejected.drop("file_name"),
        parsed_whole.rejected.drop("file_name"),
    )


def test_validation_accounts_for_every_row(spark, tmp_path):
    valid_rows = [
        (5, "ham", "hi"),
        (2, "ham", "hi"),
        (3, "spam", "hi"),
        (4, "ham", "Hi"),
        (6, "ham", ""),
    ]
    raw_df = raw_rows(
        spark, *valid_rows, (7, None, "x"), (8, "ham ", "x"), (9, "ham", None)
    )
    messages = intake.validate_and_save_messages(raw_df, str(tmp_path))
    assert sorted(messages.collect()) == [
        (2, 0, "hi"),
        (3, 1, "hi"),
        (4, 0, "Hi"),
        (6, 0, ""),
    ]
    invalid_df = load_table(spark, f"{tmp_path}/invalid_rows").orderBy("msg_id")
    assert [row.reason for row in invalid_df.collect()] == [
        "no_label",
        "unknown_label",
        "no_text",
    ]
    counts = load_table(spark, f"{tmp_path}/row_counts")
    assert collect_rows(counts) == [
        {"raw_rows": 8, "invalid_rows": 3, "repeats": 1, "messages": 4}
    ]


def test_merge_keeps_lowest_id_when_it_arrives_late(spark, tmp_path):
    job = intake.MessageMergeStream(spark, str(tmp_path / "job"))

    def run_stream() -> None:
        await_all(*job.start(stream_table(spark, str(tmp_path), "sms_messages")))

    deliver(
        raw_rows(spark, (5, "ham", "hi"), (6, "?", "hi")),
        tmp_path / "sms_messages.parquet",
    )
    crash_after_write(job.messages, run_stream)
    deliver(
        raw_rows(spark, (1, "ham", "hi"), (2, "spam", "hi")),
        tmp_path / "sms_messages.parquet",
    )
    run_stream()
    assert sorted(job.messages.read().collect()) == [(1, 0, "hi", 2), (2, 1, "hi", 1)]
    assert job.invalid_rows.read().count() == 1


@pytest.mark.parametrize("count", [0, 1])
def test_exploration_report_handles_zero_or_one_message(spark, tmp_path, count):
    summary = exploration.write_exploration_report(
        raw_rows(spark, *[(1, "spam", "WIN!")] * count), str(tmp_path)
    )
    assert [row.std_value for row in summary.collect()] == [None] * 6 * count
    assert [
        row.correlation
        for row in load_table(spark, f"{tmp_path}/correlation").collect()
    ] == [None] * 49
    assert [
        row.bin for row in load_table(spark, f"{tmp_path}/histograms").collect()
    ] == [0] * 6 * count
    profile = load_table(spark, f"{tmp_path}/column_profile").filter(
        "column_name = 'v5'"
    )
    assert profile.collect() == [("v5", 0, count, 0, None, None)]


def test_percentages_round_half_up(spark):
    balance = exploration.class_balance(
        spark.range(160).selectExpr("int(id < 23) AS label")
    )
    assert sorted(balance.collect()) == [
        (0, "ham", 137, 85.63, 1),
        (1, "spam", 23, 14.38, 2),
    ]


def test_approx_quantiles_have_small_rank_error(spark, tables):
    features = run_reference_sql(queries.sms_text_features, tables)
    estimates = queries.sms_feature_quantiles_approx(spark, tables).collect()
    assert len(estimates) == 2 * 6 * 4
    for label, feature, pct, message_count, estimate in estimates:
        values = np.array([row[feature] for row in features if row["label"] == label])
        assert message_count == len(values) and estimate in values
        assert (values <= estimate).sum() >= (pct / 100 - 0.005) * message_count - 1
        assert (values < estimate).sum() <= (pct / 100 + 0.005) * message_count + 1
