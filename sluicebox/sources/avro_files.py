"""Read externally produced Avro files, resolving fields by name against each file's embedded writer schema."""

import json
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, isnotnull, isnull, lit

from sluicebox.scratch import materialize
from sluicebox.sources.filesystem import escape_glob, open_file
from sluicebox.sources.raw_csv import ParsedFiles
from sluicebox.sources.tables import AVRO

# Defined by the Avro specification: container magic bytes, sync marker length, codecs and primitive types.
_MAGIC = b"Obj\x01"
_SYNC_MARKER_BYTES = 16
_CODECS = (b"null", b"deflate", b"snappy", b"bzip2", b"xz", b"zstandard")
_PRIMITIVE_TYPES = (
    "null",
    "boolean",
    "int",
    "long",
    "float",
    "double",
    "bytes",
    "string",
)


def read_avro_files(
    spark: SparkSession, path: str, fields: Sequence[str]
) -> ParsedFiles:
    """Read ``fields``, matched by exact name, as strings from a file or recursively from a folder.

    In ``records``, fields missing from a file are null and listed in ``absent_fields``. ``rejected`` lists the
    unreadable files with a ``reason``: 'not_avro', 'truncated', 'unknown_codec', or 'nested_field' if a requested
    field is not a (possibly nullable) primitive or enum.
    """

    def inspect_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            dict.fromkeys(("file_name", "reader_schema", "reason"), pa.string())
        )
        for batch in batches:
            results = [
                {"file_name": name} | _resolve_reader_schema(name, fields)
                for name in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, schema)

    paths_df = spark.read.load(
        escape_glob(path), "binaryFile", recursiveFileLookup=True
    ).select("path")
    files_df = materialize(
        paths_df.mapInArrow(
            inspect_files, "file_name string, reader_schema string, reason string"
        )
    )
    # Collect the paths because Spark's reader needs a list. Files with the same reader schema share one scan.
    schema_groups = (
        files_df.filter(isnull("reason"))
        .groupBy("reader_schema")
        .agg(collect_list("file_name"))
        .collect()
    )
    scan_dfs = [
        spark.read.load(list(map(escape_glob, paths)), AVRO, avroSchema=schema)
        for schema, paths in schema_groups
    ]
    records_df = reduce(
        DataFrame.union,
        [
            _cast_fields_to_string(df, fields)
            for df in scan_dfs or [spark.range(0).drop("id")]
        ],
    )
    return ParsedFiles(
        records_df, files_df.filter(isnotnull("reason")).select("file_name", "reason")
    )


def _cast_fields_to_string(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    columns = [
        (df[name] if name in df.columns else lit(None)).cast("string").alias(name)
        for name in fields
    ]
    absent_fields = lit([name for name in fields if name not in df.columns]).cast(
        "array<string>"
    )
    return df.select(*columns, absent_fields.alias("absent_fields"))


def _resolve_reader_schema(location: str, fields: Sequence[str]) -> dict[str, str]:
    """Return the ``reader_schema`` that projects ``fields`` from a file, or the ``reason`` the file is rejected."""
    with open_file(location) as file:
        try:
            metadata, sync_marker = _read_header(file)
            writer_schema = json.loads(metadata[b"avro.schema"])
            field_types = {
                field["name"]: field["type"] for field in writer_schema["fields"]
            }
        except (ValueError, KeyError, TypeError):
            return {"reason": "not_avro"}
        if (
            file.read_at(_SYNC_MARKER_BYTES, file.size() - _SYNC_MARKER_BYTES)
            != sync_marker
        ):
            return {"reason": "truncated"}
    if metadata.get(b"avro.codec", b"null") not in _CODECS:
        return {"reason": "unknown_codec"}
    reader_fields = [
        {"name": name, "type": field_types[name]}
        for name in fields
        if name in field_types
    ]
    if not all(_is_primitive_or_enum(field["type"]) for field in reader_fields):
        return {"reason": "nested_field"}
    return {
        "reader_schema": json.dumps(
            {"type": "record", "name": "wanted", "fields": reader_fields}
        )
    }


def _is_primitive_or_enum(avro_type: str | list | dict) -> bool:
    if isinstance(avro_type, list):
        return len([branch for branch in avro_type if branch != "null"]) <= 1 and all(
            map(_is_primitive_or_enum, avro_type)
        )
    return (avro_type["type"] if isinstance(avro_type, dict) else avro_type) in (
        *_PRIMITIVE_TYPES,
        "enum",
    )


def _read_header(file: pa.NativeFile) -> tuple[dict[bytes, bytes], bytes]:
    """Read an Avro container's metadata and the sync marker that terminates the header and every block."""

    def read_exact(size: int) -> bytes:
        if not 0 <= size <= file.size() - file.tell():
            raise ValueError("The header is cut off")
        return file.read(size)

    def read_long() -> int:
        zigzag = 0
        for shift in count(0, 7):
            (byte,) = read_exact(1)
            zigzag |= (byte & 0x7F) << shift
            if byte < 0x80:
                return zigzag >> 1 ^ -(zigzag & 1)

    if read_exact(len(_MAGIC)) != _MAGIC:
        raise ValueError("The file does not begin like an Avro container")
    metadata = {}
    while entry_count := read_long():
        if entry_count < 0:
            read_long()
        metadata.update(
            (read_exact(read_long()), read_exact(read_long()))
            for _ in range(abs(entry_count))
        )
    return metadata, read_exact(_SYNC_MARKER_BYTES)
