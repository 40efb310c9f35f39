"""Read and write CSV files with a header row, preserving quotes, line breaks and whitespace."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    from_json,
    input_file_block_start,
    input_file_name,
    monotonically_increasing_id,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from sluicebox.operators.ordering import with_row_number
from sluicebox.sources.tables import Table

# Use RFC 4180 quoting. By default, Spark escapes with a backslash and trims whitespace on write.
DIALECT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "enforceSchema": False,
}


def read_text_csv(
    spark: SparkSession,
    path: str | list[str],
    canonical_names: Sequence[str] = (),
    **options
) -> DataFrame:
    """Read every column as a string. Empty and missing values become the empty string.

    Headers that match one of ``canonical_names``, ignoring case and underscores, are renamed to it. ``options`` are
    passed to Spark's reader. If there are no quoted line breaks, ``multiLine=False`` lets Spark split large files.
    """
    # Read the header separately: the multi-line reader would treat file names as glob patterns when inferring it.
    schema = (
        spark.read.options(**DIALECT | options | {"multiLine": False}).csv(path).schema
    )
    df = spark.read.options(**DIALECT | options).csv(path, schema)
    return df.toDF(*_normalize_headers(df.columns, canonical_names)).fillna("")


def read_inferred_csv(
    spark: SparkSession,
    path: str,
    canonical_names: Sequence[str] = (),
    text_columns: Sequence[str] = (),
    **options
) -> DataFrame:
    """Read with schema inference, keeping ``text_columns`` as strings even if they look numeric.

    See ``read_text_csv`` for ``canonical_names`` and ``options``.
    """
    reader = spark.read.options(**DIALECT | options)
    inferred_schema = reader.csv(path, inferSchema=True).schema
    columns = _normalize_headers(inferred_schema.names, canonical_names)
    fields = [
        StructField(field.name, StringType()) if name in text_columns else field
        for name, field in zip(columns, inferred_schema)
    ]
    return reader.csv(path, schema=StructType(fields)).toDF(*columns)


def with_line_numbers(df: DataFrame, output_column: str) -> DataFrame:
    """Number the rows of a file scan from 1, ordered by file name and then by position in the file."""
    sort_key = struct(
        input_file_name(), input_file_block_start(), monotonically_increasing_id()
    )
    return with_row_number(
        df.withColumn("_place", sort_key), ["_place"], output_column
    ).drop("_place")


def save_csv(df: DataFrame, path: str) -> str:
    """Overwrite the CSV table at ``path``, serializing arrays as JSON. Return the folder containing the data files."""
    table = Table(df.sparkSession, path, file_format="csv", options=DIALECT)
    table.replace(
        df.withColumns(
            {field.name: to_json(field.name) for field in _get_array_fields(df.schema)}
        )
    )
    return table.live_folders()[-1]


def load_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by ``save_csv``, parsing array columns from JSON. Empty strings are read as null."""
    array_fields = _get_array_fields(schema)
    csv_fields = [
        StructField(field.name, StringType()) if field in array_fields else field
        for field in schema
    ]
    df = Table(
        spark, path, schema=StructType(csv_fields), file_format="csv", options=DIALECT
    ).read()
    return df.withColumns(
        {field.name: from_json(field.name, field.dataType) for field in array_fields}
    )


def _get_array_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if isinstance(field.dataType, ArrayType)]


def _normalize_headers(
    headers: Sequence[str], canonical_names: Sequence[str]
) -> list[str]:
    normalized_to_canonical = {
        name.replace("_", "").lower(): name for name in canonical_names
    }
    return [
        normalized_to_canonical.get(header.replace("_", "").lower(), header)
        for header in headers
    ]
