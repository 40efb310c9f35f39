"""Round-trip tests for WARC bundles, including compatibility with a standard Zstandard decoder."""

import hashlib
import io
from datetime import UTC, datetime
from random import Random

import pytest
import zstandard

from sluicebox.llm import queries
from sluicebox.llm.seekable import FrameReader
from sluicebox.llm.warc import (
    fetch_pages,
    fetch_records,
    read_warc,
    resolve_revisits,
    write_warc,
)
from tests.helpers import assert_same_rows, frail, frame, run_reference_sql
from tests.llm.corpora import sort_rows, generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
# The URL of page 2 and the HTML of page 3 are crafted to mimic WARC headers and record delimiters.
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "http://example.org/ä b\r\nContent-Length: 1\r\n\r\n", ""),
    (3, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00😀"),
    (4, "http://example.org/long", generate_text(Random(20), 200_000)),
    *[(page_id, "http://example.org/small", SMALL) for page_id in (5, 5, 6, None)],
    *[
        (page_id, f"http://example.org/{page_id}", LARGE)
        for page_id in (None, 7, 7, *range(10, 100))
    ],
]


def test_query_matches_reference_sql(spark, tables):
    assert_same_rows(
        queries.archived_pages(spark, tables),
        run_reference_sql(queries.archived_pages, tables),
    )


def test_edge_case_pages_round_trip_despite_task_failures(spark, tmp_path, either_join):
    archive_dir = str(tmp_path / "with space")
    write_warc(frame(spark, PAGES_SCHEMA, [(0, None, "replaced")]), archive_dir)
    write_warc(
        with_conflicting_columns(frail(frame(spark, PAGES_SCHEMA, EDGE_CASE_PAGES))),
        archive_dir,
        frame_bytes=2000,
        bundle_bytes=900,
    )
    expected = []
    for page_id, _, html in EDGE_CASE_PAGES:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 99, None)
            if html == LARGE and page_id != 99
            else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    assert sort_rows(
        read_warc(spark, archive_dir).drop("record_id", "url").collect()
    ) == sort_rows(expected)


def test_resolve_revisits_restores_payloads(spark, tmp_path, either_join):
    index_df = write_warc(
        frame(spark, PAGES_SCHEMA, EDGE_CASE_PAGES), str(tmp_path), revisit_bytes=999
    )
    restored = (
        resolve_revisits(read_warc(spark, str(tmp_path)))
        .select("page_id", "payload")
        .collect()
    )
    assert sort_rows(restored) == sort_rows(
        (page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES
    )
    (unresolved,) = resolve_revisits(
        fetch_records(index_df.filter("page_id = 50"), str(tmp_path))
    ).collect()
    assert (unresolved.refers_to, unresolved.payload) == (99, None)


def test_index_supports_random_access_to_records(spark, tmp_path):
    warc_date = datetime(2025, 3, 3, 12, tzinfo=UTC)
    index_df = write_warc(
        frame(spark, PAGES_SCHEMA, EDGE_CASE_PAGES).coalesce(1),
        str(tmp_path),
        warc_date,
        frame_bytes=4000,
    )
    predicate = "page_id IN (2, 4, 50, 51, 99)"
    assert_same_rows(
        fetch_records(index_df.filter(predicate), str(tmp_path)),
        read_warc(spark, str(tmp_path)).filter(predicate),
    )

    (bundle,) = (tmp_path / "bundles").rglob("*.warc.zst")
    reader = FrameReader(io.BytesIO(bundle.read_bytes()))
    entries = index_df.orderBy("frame", "offset").collect()
    records = [
        reader.read(entry.frame)[entry.offset :][: entry.length] for entry in entries
    ]
    assert 1 < reader.frames < len(records)
    assert (
        b"".join(records)
        == zstandard.ZstdDecompressor().stream_reader(bundle.read_bytes()).read()
    )
    for entry, record in zip(entries, records):
        header, _, block = record.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert (fields["WARC-Record-ID"], fields["WARC-Date"]) == (
            entry.record_id,
            "2025-03-03T12:00:00Z",
        )
        assert (
            fields.get("WARC-Refers-To", entries[-1].record_id) == entries[-1].record_id
        )


def test_rejects_file_without_seek_table():
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(io.BytesIO(zstandard.compress(b"one frame and no footer")))


def test_empty_input_round_trips(spark, tmp_path):
    assert write_warc(frame(spark, PAGES_SCHEMA, []), str(tmp_path)).collect() == []
    assert read_warc(spark, str(tmp_path)).collect() == []
    assert resolve_revisits(read_warc(spark, str(tmp_path))).collect() == []


def test_fetch_pages_resolves_revisit_payloads(spark, tmp_path):
    shared_html, other_html = "ka " * 500, "ri " * 500
    html_by_id = {
        1: shared_html,
        2: shared_html,
        3: shared_html,
        4: other_html,
        5: other_html,
        6: None,
        7: "to",
    }
    pages_df = frame(
        spark,
        "page_id bigint, url string, html string",
        [(page_id, None, html) for page_id, html in html_by_id.items()],
    )
    write_warc(pages_df, str(tmp_path), frame_bytes=100)
    for ids in ([1, 1, 4, 5, 6, 99, None], []):
        fetched = fetch_pages(
            frame(spark, "page_id bigint", zip(ids)), str(tmp_path)
        ).collect()
        expected = [
            (page_id, html or "")
            for page_id, html in html_by_id.items()
            if page_id in ids
        ]
        assert (
            sorted((row.page_id, row.payload.decode()) for row in fetched) == expected
        )
