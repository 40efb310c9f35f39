"""Store web pages as WARC 1.1 records in seekable Zstandard bundles.

Records are grouped into independently compressed frames. This compresses far better than one frame per record, while
any record can still be retrieved by reading a single frame. Bundles are stored in ``<folder>/bundles``. The table
``<folder>/index`` maps each ``record_id`` and ``page_id`` to a ``bundle``, a ``frame``, and an ``offset`` and
``length`` within that frame.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    md5,
    regexp_replace,
    replace,
    sha1,
    str_to_map,
    struct,
    substring_index,
    when,
)

from sluicebox.llm.batches import (
    from_binary_array,
    limit_batch_bytes,
    slice_texts_by_bytes,
)
from sluicebox.llm.files import generate_file_name, repartition_by_file
from sluicebox.llm.seekable import FrameReader, FrameWriter
from sluicebox.operators.lookups import Lookup
from sluicebox.scratch import materialize, store
from sluicebox.sources.filesystem import create_file, open_file, qualify_path
from sluicebox.sources.tables import load_table, save_table

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX_SCHEMA = "record_id string, page_id bigint, bundle string, frame bigint, offset int, length int"
_RECORD_SCHEMA = "warc_head string, http_head string, payload binary"
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\nContent-Length: (\d+)")


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    revisit_bytes: int = 1000,
    frame_bytes: int = 2**19,
    bundle_bytes: int = 2**27,
    level: int = 3,
) -> DataFrame:
    """Overwrite the archive in ``folder`` with one record per page and return the index.

    ``pages`` has the columns ``page_id``, ``url`` and ``html``. The payload is the UTF-8 encoded HTML, or empty if
    it is null. A null URL is written as about:blank.

    Payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id (nulls rank lowest) becomes
    the response record and the others become revisit records. Fully duplicate rows are all written, with the same
    record id and type. ``frame_bytes`` is the target uncompressed frame size; a record never spans frames.
    """
    limit_batch_bytes(pages.sparkSession)
    # Small payloads get a null join key, so they are never shuffled, however frequent they are.
    captures = _prepare_captures(pages).withColumn(
        "key", when(F.length("payload") >= revisit_bytes, col("digest"))
    )
    large_by_key = captures.filter(F.length("payload") >= revisit_bytes).groupBy("key")
    originals = large_by_key.agg(
        F.max(struct("page_id", "record_id", "uri")).alias("original"),
        count("*").alias("uses"),
    )
    captures = Lookup(
        materialize(originals.filter("uses > 1")), ["key"], uses="uses"
    ).attach(captures)
    warc_date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = captures.select(
        "record_id", "page_id", _serialize_record(warc_date).alias("record")
    )
    uri = qualify_path(pages.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = (
            batch[frame_slice]
            for batch in batches
            for frame_slice in slice_texts_by_bytes(batch["record"], frame_bytes)
        )
        for first_frame in frames:
            yield from _write_bundle(
                uri, chain([first_frame], frames), bundle_bytes, level
            )

    return save_table(
        records.mapInArrow(write_partition, _INDEX_SCHEMA), f"{folder}/index"
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from an archive's bundles. The index is only used to list the files.

    ``payload`` is the stored payload, so it is null for a revisit, whose ``refers_to`` is the page id of the original
    response. ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1) always describe the full payload.
    """
    uri = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle in (
            name for batch in batches for name in batch["bundle"].to_pylist()
        ):
            with open_file(f"{uri}/bundles/{bundle}") as file:
                reader = FrameReader(file)
                yield from (
                    _split_records(reader.read(frame)) for frame in range(reader.frames)
                )

    bundles = (
        load_table(spark, f"{folder}/index")
        .filter("frame = 0 AND offset = 0")
        .select("bundle")
    )
    return _parse_records(
        repartition_by_file(bundles).mapInArrow(read_partition, _RECORD_SCHEMA)
    )


def fetch_records(index_entries: DataFrame, folder: str) -> DataFrame:
    """Fetch the records for ``index_entries``, reading only their frames. The schema matches ``read_warc``."""
    locations = index_entries.select("bundle", "frame", "offset", "length").repartition(
        "bundle"
    )
    fetch_partition = partial(
        _fetch_record_batches, uri=qualify_path(index_entries.sparkSession, folder)
    )
    return _parse_records(
        locations.sortWithinPartitions("bundle", "frame").mapInArrow(
            fetch_partition, _RECORD_SCHEMA
        )
    )


def fetch_pages(page_ids: DataFrame, folder: str) -> DataFrame:
    """Fetch the records for each ``page_id`` in ``page_ids``, resolving revisits to their full payloads.

    Only the frames containing those records or the responses they refer to are read. Null and unknown ids are
    ignored, and repeated ids are deduplicated.
    """
    index = load_table(page_ids.sparkSession, f"{folder}/index")
    ids = materialize(page_ids.select("page_id").distinct())
    records = store(fetch_records(index.join(ids, "page_id", "left_semi"), folder))
    missing_ids = (
        records.select(col("refers_to").alias("page_id"))
        .distinct()
        .join(ids, "page_id", "left_anti")
    )
    responses = fetch_records(index.join(missing_ids, "page_id", "left_semi"), folder)
    return resolve_revisits(records.union(responses)).join(ids, "page_id", "left_semi")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from its response, given the output of ``read_warc`` or ``fetch_records``.

    A revisit whose response is not in ``records`` keeps a null payload. Only revisited payloads are shuffled or
    broadcast, and revisits of a very frequent payload (a hot key) are not shuffled.
    """
    records = store(records)
    is_revisit = col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    revisits = records.filter(is_revisit).drop("payload")
    digest_lookup = Lookup(
        materialize(revisits.groupBy("payload_digest").agg(count("*").alias("uses"))),
        ["payload_digest"],
    )
    originals = digest_lookup.attach(
        responses.select("payload_digest", "payload"), "inner"
    ).distinct()
    payload_lookup = Lookup(materialize(originals), ["payload_digest"], uses="uses")
    return responses.unionByName(payload_lookup.attach(revisits).drop("uses"))


def _prepare_captures(pages: DataFrame) -> DataFrame:
    uri = coalesce("url", lit("about:blank"))
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        col("page_id").cast("bigint"), uri.alias("uri"), payload.alias("payload")
    )
    # Use a name-based UUID so that record ids are deterministic across task retries.
    name_hash = md5(concat_ws(" ", "digest", "uri", "page_id"))
    record_id = regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return captures.withColumn("digest", sha1("payload")).withColumn(
        "record_id", record_id
    )


def _format_headers(start_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Build a header block, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat(
        concat_ws("\r\n", lit(start_line), *lines).cast("binary"), lit(_BLANK_LINE)
    )


def _serialize_record(warc_date: str) -> Column:
    is_revisit = col("original.record_id") != col("record_id")
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.length("payload"),
        },
    )
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.uri"),
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-ID": col("original.page_id"),
    }
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "Page-ID": col("page_id"),
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": F.length(http_headers) + F.length(stored_payload),
    }
    return concat(
        _format_headers("WARC/1.1", fields),
        http_headers,
        stored_payload,
        lit(_BLANK_LINE),
    )


def _write_bundle(
    uri: str, frames: Iterable[pa.RecordBatch], target_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    """Write frames until the bundle reaches ``target_bytes``, yielding the index rows for each frame."""
    bundle = f"{generate_file_name()}.warc.zst"
    with create_file(f"{uri}/bundles/{bundle}") as file:
        writer = FrameWriter(file, level)
        for records in frames:
            content, offsets = from_binary_array(records["record"].cast(pa.binary()))
            frame = writer.write(content.tobytes())
            id_columns = {name: records[name] for name in ("record_id", "page_id")}
            location_columns = {
                "bundle": [bundle] * len(records),
                "frame": [frame] * len(records),
            }
            yield pa.record_batch(
                id_columns
                | location_columns
                | {"offset": offsets[:-1], "length": np.diff(offsets)}
            )
            if file.tell() >= target_bytes:
                break
        writer.write_seek_table()


def _fetch_record_batches(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    locations = (location for batch in batches for location in batch.to_pylist())
    for bundle, bundle_locations in groupby(locations, itemgetter("bundle")):
        with open_file(f"{uri}/bundles/{bundle}") as file:
            reader = FrameReader(file)
            for frame, frame_locations in groupby(
                bundle_locations, itemgetter("frame")
            ):
                content, spans = reader.read(frame), map(
                    itemgetter("offset", "length"), frame_locations
                )
                yield _split_records(
                    b"".join(
                        content[offset : offset + length] for offset, length in spans
                    )
                )


def _split_records(content: bytes) -> pa.RecordBatch:
    """Records end where their Content-Length says, whatever their payloads look like."""
    records, start = [], 0
    while start < len(content):
        header_end = content.index(_BLANK_LINE, start)
        block_start = header_end + len(_BLANK_LINE)
        block_end = block_start + int(
            _CONTENT_LENGTH_PATTERN.search(content, start, header_end)[1]
        )
        http_headers, _, payload = content[block_start:block_end].partition(_BLANK_LINE)
        records.append(
            (
                content[start:header_end].decode(errors="replace"),
                http_headers.decode(),
                payload,
            )
        )
        start = block_end + len(_BLANK_LINE)
    return pa.record_batch(
        list(map(pa.array, zip(*records))), ["warc_head", "http_head", "payload"]
    )


def _parse_records(records: DataFrame) -> DataFrame:
    header_maps = {
        name: str_to_map(name, lit("\r\n"), lit(": "))
        for name in ("warc_head", "http_head")
    }
    warc_headers, http_headers = map(col, header_maps)
    payload = when(warc_headers["WARC-Type"] == "response", col("payload"))
    return records.withColumns(header_maps).select(
        warc_headers["Page-ID"].cast("bigint").alias("page_id"),
        coalesce(
            F.length(payload), http_headers["Content-Length"].cast("bigint")
        ).alias("payload_bytes"),
        coalesce(
            sha1(payload), substring_index(warc_headers["WARC-Payload-Digest"], ":", -1)
        ).alias("payload_digest"),
        warc_headers["WARC-Type"].alias("record_type"),
        warc_headers["Refers-To-Page-ID"].cast("bigint").alias("refers_to"),
        warc_headers["WARC-Record-ID"].alias("record_id"),
        warc_headers["WARC-Target-URI"].alias("url"),
        payload.alias("payload"),
    )
