"""Parse a folder of CSV files of unknown encoding and arbitrary size.

All files use the same decoding and parsing rules. Large files are first split into line-aligned blocks so that they
can be read in parallel. Once it is known which blocks start inside quotes, they are realigned to record boundaries.
"""

import codecs
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    last,
    length,
    lit,
    min_by,
    nullifzero,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from sluicebox.functions.evaluation import evaluate_once
from sluicebox.operators.lookups import Lookup, broadcast_if_small
from sluicebox.operators.ordering import with_row_number
from sluicebox.scratch import materialize
from sluicebox.sources import raw_csv
from sluicebox.sources.filesystem import open_file
from sluicebox.sources.raw_csv import ParsedFiles

LARGE_FILE_BYTES = 16 * 2**20
_BLOCK_SCHEMA = "file_id bigint, start bigint, bytes binary"
_CODE_UNIT_DTYPES = {codecs.BOM_UTF16_LE: "<u2", codecs.BOM_UTF16_BE: ">u2"}
_LOOKAHEAD_BYTES = 2**16


def parse_folder(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    pattern: str = "*.csv",
    large: int = LARGE_FILE_BYTES,
) -> ParsedFiles:
    """Apply ``parse_files`` to the matching files under ``folder``, assigning file IDs in path order.

    Files over ``large`` bytes are read in blocks of roughly that size, which does not affect the result.
    """
    files_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    files_df = files_df.withColumnsRenamed(
        {"path": "file_name", "content": "file_bytes"}
    )
    file_ids_df = with_row_number(
        files_df.select("file_name", "length"), ["file_name"], "file_id"
    )
    is_large = col("length") > large
    parsed_small_files = raw_csv.parse_files(
        files_df.filter(~is_large).join(
            broadcast_if_small(file_ids_df), ["file_name", "length"]
        ),
        columns,
    )
    block_bytes = max(large + large % 2, 2)
    block_offsets = sequence(lit(0), col("length") - 1, lit(block_bytes))
    splits_df = file_ids_df.filter(is_large).select(
        "file_id", "file_name", explode(block_offsets).alias("start")
    )
    if not (num_blocks := splits_df.count()):
        return parsed_small_files
    tasks = max(
        num_blocks * block_bytes // LARGE_FILE_BYTES,
        spark.sparkContext.defaultParallelism,
    )
    blocks_df = splits_df.repartition(tasks).mapInArrow(
        partial(_read_blocks, size=block_bytes), _BLOCK_SCHEMA
    )
    return ParsedFiles(
        *map(
            DataFrame.unionByName,
            parsed_small_files,
            _parse_blocks(blocks_df, file_ids_df, columns, tasks),
        )
    )


def _parse_blocks(
    blocks_df: DataFrame, file_ids_df: DataFrame, columns: Sequence[str], tasks: int
) -> ParsedFiles:
    content, text = col("bytes"), col("text")
    encoding_hints_df = blocks_df.selectExpr(
        "file_id",
        "substr(bytes, 1, 2) AS mark",
        "is_valid_utf8(string(bytes)) AS is_utf8",
    )
    encoding = raw_csv.file_encoding(F.min("mark"), bool_and("is_utf8"))
    encodings_df = materialize(
        encoding_hints_df.groupBy("file_id").agg(encoding.alias("file_encoding"))
    )
    text_df = Lookup(encodings_df, ["file_id"]).attach(blocks_df)
    text_df = text_df.select(
        "file_id",
        "start",
        evaluate_once(raw_csv.decode(content, col("file_encoding"))).alias("text"),
    )
    chunks_df = materialize(_align_blocks_to_records(text_df, tasks))

    # There is only one narrow row per block, so the window partition stays small even for a very large file.
    stat_columns = F.size(raw_csv.split_records(text)).alias(
        "records"
    ), raw_csv.extract_first_record(text).alias("first")
    records_before = F.sum("records").over(
        Window.partitionBy("file_id").orderBy("start")
    ) - col("records")
    chunk_stats_df = materialize(
        chunks_df.select("file_id", "start", *stat_columns).withColumn(
            "records_before", records_before
        )
    )
    header = min_by("first", when(col("records") > 0, col("start"))).alias("header")
    files_df = chunk_stats_df.groupBy("file_id").agg(
        header, bool_or(isnull("first")).alias("is_broken")
    )
    files_df = raw_csv.validate_files(
        files_df, col("is_broken"), coalesce("header", lit("")), columns
    )
    files_df = (
        files_df.drop("header")
        .join(encodings_df, "file_id")
        .join(file_ids_df, "file_id")
    )
    chunk_metadata_df = materialize(
        chunk_stats_df.select("file_id", "start", "records_before").join(
            files_df, "file_id"
        )
    )
    records_df = raw_csv.parse_records(
        chunks_df.join(broadcast_if_small(chunk_metadata_df), ["file_id", "start"]),
        columns,
    )
    return ParsedFiles(records_df, raw_csv.get_rejected_files(files_df))


def _align_blocks_to_records(text_df: DataFrame, tasks: int) -> DataFrame:
    """Reassemble each record that spans blocks in the block where it starts. Undecodable text stays null."""
    with_boundaries_df = text_df.join(
        broadcast_if_small(materialize(_find_record_boundaries(text_df))),
        ["file_id", "start"],
    )
    head_sql = "opener, left(text, nvl(cut, length(text)))"
    tail_sql = "nvl2(cut, start, NULL), substr(text, cut + 1)"
    parts_df = with_boundaries_df.selectExpr(
        "file_id",
        "start AS origin",
        f"stack(2, {head_sql}, {tail_sql}) AS (piece, part)",
    )
    merged_text = array_join(
        sort_array(collect_list(struct("origin", "part")))["part"], ""
    )
    chunks = parts_df.dropna(subset="piece").repartition(tasks, "file_id", "piece")
    chunks = chunks.groupBy("file_id", col("piece").alias("start"))
    return chunks.agg(when(bool_and(isnotnull("part")), merged_text).alias("text"))


def _find_record_boundaries(text_df: DataFrame) -> DataFrame:
    """Find each block's first record start, if any (``cut``), and the last earlier block that has one (``opener``).

    Each block either resets the quote state to a known value, preserves the incoming state, or inverts it.
    """
    quote_prefixed_text = concat(lit('"'), "text")
    quote_states_df = text_df.select(
        "file_id",
        "start",
        raw_csv.ends_inside_quotes(col("text")).alias("if_outside"),
        raw_csv.ends_inside_quotes(quote_prefixed_text).alias("if_inside"),
        (
            nullifzero(
                length(raw_csv.extract_first_complete_record(quote_prefixed_text))
            )
            - 1
        ).alias("closing"),
    )
    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_known_state = last(
        expr("if(if_outside = if_inside, int(if_outside) + inversions, NULL)"),
        ignorenulls=True,
    )
    return (
        quote_states_df.withColumn(
            "inversions",
            count_if(expr("if_outside AND NOT if_inside")).over(preceding_window),
        )
        .withColumn(
            "is_inside",
            (zeroifnull(last_known_state.over(preceding_window)) + col("inversions"))
            % 2
            == 1,
        )
        .withColumn("cut", expr("if(is_inside, closing, 0)"))
        .select(
            "file_id",
            "start",
            "cut",
            F.max(expr("nvl2(cut, start, NULL)"))
            .over(preceding_window)
            .alias("opener"),
        )
    )


def _read_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Read line-aligned blocks, prepending a BOM to all but the first so that each decodes as a standalone file."""
    for block in (row for batch in batches for row in batch.to_pylist()):
        with open_file(block.pop("file_name")) as file:
            bom = file.read_at(2, 0)
            dtype = np.dtype(_CODE_UNIT_DTYPES.get(bom, "u1"))
            start = block["start"] and _find_line_end(file, block["start"], dtype)
            content = file.read_at(
                _find_line_end(file, block["start"] + size, dtype) - start, start
            )
        prefix = (
            b"" if start == 0 else bom if bom in _CODE_UNIT_DTYPES else codecs.BOM_UTF8
        )
        yield pa.RecordBatch.from_pylist([block | {"bytes": prefix + content}])


def _find_line_end(file: pa.NativeFile, start_offset: int, dtype: np.dtype) -> int:
    """Return the byte offset just past the first line feed at or after ``start_offset``, or the file size if none."""
    for offset in range(start_offset, file.size(), _LOOKAHEAD_BYTES):
        buffer = file.read_at(_LOOKAHEAD_BYTES, offset)
        newline_indices = np.flatnonzero(
            np.frombuffer(buffer, dtype, len(buffer) // dtype.itemsize) == ord("\n")
        )
        if newline_indices.size:
            return offset + (int(newline_indices[0]) + 1) * dtype.itemsize
    return file.size()
