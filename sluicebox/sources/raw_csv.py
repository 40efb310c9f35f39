"""Parse CSV files of unknown encoding, stored as rows of ``file_id``, ``file_name`` and ``file_bytes``.

Spark's CSV source applies a single encoding and column layout to all paths. Both vary between producers,
so this module decodes each file and maps its columns by its own header, in a single pass in the JVM.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_remove,
    col,
    concat,
    expr,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    try_element_at,
    when,
)

from sluicebox.functions.evaluation import evaluate_once

_QUOTED = r'"(?:[^"]++|"")*+"'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_FIELD = rf"(?:{_QUOTED})?+{_UNQUOTED}"
_CLOSED_FIELD = rf'(?:{_QUOTED}|(?!")){_UNQUOTED}'
_RECORD = rf"({_RECORD_FIELD}(?:,{_RECORD_FIELD})*+)(?:\r?\n|\z)"
_FIELD_AFTER_COMMA = rf",((?:{_QUOTED})?+[^,]*+)"

# Matches bytewise: either byte-order mark (BOM), then complete UTF-16 code units with paired surrogates.
_VALID_UTF16 = (
    r"(?s)\A(?:\xFE\xFF(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+"
    r"|\xFF\xFE(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+)\z"
)


class ParsedFiles(NamedTuple):
    records: DataFrame
    rejected: DataFrame


def parse_files(files_df: DataFrame, columns: Sequence[str]) -> ParsedFiles:
    """Parse ``columns`` from each file whose header contains all of them.

    ``records`` contains ``file_id``, ``record_no``, ``file_encoding`` and the fields, which are null if empty or
    missing. ``rejected`` lists the remaining files with a ``reason``: 'bad_encoding', 'empty' or 'bad_header'.
    """
    content = col("file_bytes")
    encoded_df = files_df.withColumn(
        "file_encoding", file_encoding(content, is_valid_utf8(content.cast("string")))
    )
    decoded_df = encoded_df.withColumn(
        "text", evaluate_once(decode(content, col("file_encoding")))
    )
    validated_df = validate_files(
        decoded_df, isnull("text"), extract_first_record(col("text")), columns
    )
    return ParsedFiles(
        parse_records(validated_df.withColumn("records_before", lit(0)), columns),
        get_rejected_files(validated_df),
    )


def validate_files(
    files_df: DataFrame,
    has_bad_encoding: Column,
    header: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``places`` (the positions of ``columns`` in ``header``) and a rejection ``reason`` (null if valid)."""
    positions = array(*[array_position("names", name).cast("int") for name in columns])
    reason = (
        when(has_bad_encoding, "bad_encoding")
        .when(col("names") == array(lit("")), "empty")
        .when(array_contains(positions, 0), "bad_header")
    )
    with_names_df = files_df.withColumn(
        "names", evaluate_once(transform(_split_fields(header), _unquote))
    )
    return with_names_df.withColumns({"reason": reason, "places": positions}).drop(
        "names"
    )


def parse_records(chunks_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse record-aligned chunks of ``text``. ``records_before`` is each chunk's record offset within its file."""
    records_df = (
        chunks_df.filter(isnull("reason"))
        .select(
            "file_id",
            "file_encoding",
            "places",
            "records_before",
            posexplode(split_records(col("text"))),
        )
        .withColumns(
            {
                "record_no": expr("int(records_before + pos)"),
                "fields": _split_fields(col("col")),
            }
        )
        .filter("record_no > 0")
    )
    values = [
        nullif(_unquote(try_element_at("fields", col("places")[index])), lit("")).alias(
            name
        )
        for index, name in enumerate(columns)
    ]
    return records_df.select("file_id", "record_no", "file_encoding", *values)


def get_rejected_files(files_df: DataFrame) -> DataFrame:
    return files_df.filter(isnotnull("reason")).select(
        "file_id", "file_name", "file_encoding", "reason"
    )


def split_records(text: Column) -> Column:
    """Split ``text`` into records, dropping line terminators and empty lines."""
    return array_remove(regexp_extract_all(text, lit(_RECORD), 1), "")


def extract_first_record(text: Column) -> Column:
    return regexp_extract(text, rf"\A(?:\r?\n)*+{_RECORD}", 1)


def ends_inside_quotes(lines: Column) -> Column:
    """Return whether ``lines`` ends inside a quoted field. Expects complete lines starting at a record boundary."""
    return lines.rlike(rf'\A(?:{_CLOSED_FIELD}(?:,|\r?\n))*+"')


def extract_first_complete_record(lines: Column) -> Column:
    """Return the first record with its line terminator, or '' if it has an unclosed quote."""
    return regexp_extract(lines, rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\r?\n", 0)


def file_encoding(leading_bytes: Column, is_utf8: Column) -> Column:
    """Detect the encoding: 'utf-16' if the file has a UTF-16 BOM, else 'utf-8' if valid UTF-8, else 'latin-1'."""
    has_utf16_bom = F.hex(substring(leading_bytes, 1, 2)).isin("FFFE", "FEFF")
    return when(has_utf16_bom, "utf-16").when(is_utf8, "utf-8").otherwise("latin-1")


def decode(content: Column, encoding: Column) -> Column:
    """Decode ``content`` and strip the BOM. Return null for invalid UTF-16, where ``F.decode`` would fail the job."""
    latin1_text = F.decode(content, "ISO-8859-1")
    return (
        when(
            encoding == "utf-8",
            regexp_replace(content.cast("string"), r"\A\x{FEFF}", ""),
        )
        .when(encoding == "latin-1", regexp_replace(latin1_text, r"\A\xEF\xBB\xBF", ""))
        .when(latin1_text.rlike(_VALID_UTF16), F.decode(content, "UTF-16"))
    )


def _split_fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(_FIELD_AFTER_COMMA), 1)


def _unquote(field: Column) -> Column:
    stripped = regexp_replace(field, r'\A"|"\z', "")
    return when(
        field.startswith('"'), replace(stripped, lit('""'), lit('"'))
    ).otherwise(field)
