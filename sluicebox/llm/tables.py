"""Corpus table schemas and reader. Each table is a file or directory at ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sluicebox.sources.catalog import require_columns, table_path

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "toxic": "int"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table and cast it to its expected schema, dropping any extra columns."""
    df = spark.read.parquet(table_path(folder, name))
    require_columns(df.columns, TABLE_SCHEMAS[name], table_path(folder, name))
    return df.select(
        *(col(column).cast(dtype) for column, dtype in TABLE_SCHEMAS[name].items())
    )
