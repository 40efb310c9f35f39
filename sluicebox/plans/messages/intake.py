"""Ingest, validate and deduplicate labelled messages from raw CSV exports.

Raw rows have the columns ``msg_id``, ``v1`` (label name) and ``v2`` (text). Parsed messages have ``msg_id``,
``label`` and ``message``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from sluicebox.operators.partitioning import spread
from sluicebox.sources.raw_csv import ParsedFiles, parse_files
from sluicebox.sources.raw_csv_folders import parse_folder
from sluicebox.sources.tables import Table, save_table, save_tables
from sluicebox.streaming.runner import AVAILABLE_NOW, StreamConfig, start_append_query

# Class names in alphabetical order; each label is encoded as its index in this tuple.
CLASS_NAMES = ("ham", "spam")
HAM, SPAM = range(len(CLASS_NAMES))

_EXPORT_COLUMNS = ("v1", "v2")


def ingest_files(files_df: DataFrame, output: str) -> DataFrame:
    """Parse CSV exports, write the ``records`` and ``rejected_files`` tables, and return the records."""
    return _save_parsed_files(parse_files(spread(files_df), _EXPORT_COLUMNS), output)


def ingest_folder(
    spark: SparkSession, folder: str, output: str, pattern: str = "*.csv"
) -> DataFrame:
    """Recursively ingest the files under ``folder`` that match ``pattern``, as in ``ingest_files``."""
    return _save_parsed_files(
        parse_folder(spark, folder, _EXPORT_COLUMNS, pattern), output
    )


def to_raw_rows(records_df: DataFrame) -> DataFrame:
    """Convert ingested records to the raw schema for downstream jobs, with IDs ordered by file and record."""
    return records_df.selectExpr(
        "shiftleft(file_id, 32) + record_no AS msg_id",
        "label_name AS v1",
        "message AS v2",
    )


def label_name(label: Column) -> Column:
    return get(lit(list(CLASS_NAMES)), label)


def encode_label(class_name: Column) -> Column:
    """Encode ``class_name`` as an integer label, or null if it does not exactly match a known class."""
    return when(class_name == CLASS_NAMES[HAM], HAM).when(
        class_name == CLASS_NAMES[SPAM], SPAM
    )


def parse_messages(raw_df: DataFrame) -> DataFrame:
    """Parse rows with non-null text into messages. The label is null unless ``v1`` exactly matches a class name."""
    label = encode_label(col("v1")).alias("label")
    return raw_df.filter(col("v2").isNotNull()).select(
        "msg_id", label, col("v2").alias("message")
    )


def parse_labelled_messages(raw_df: DataFrame) -> DataFrame:
    """Parse rows with a valid label and non-null text, keeping duplicates."""
    return parse_messages(raw_df.filter(col("v1").isin(*CLASS_NAMES)))


def invalid_rows(raw_df: DataFrame) -> DataFrame:
    """Return rows that fail validation, with a ``reason``: 'no_label', 'unknown_label' or 'no_text'."""
    reason = (
        when(isnull("v1"), "no_label")
        .when(~col("v1").isin(*CLASS_NAMES), "unknown_label")
        .when(isnull("v2"), "no_text")
    )
    return raw_df.withColumn("reason", reason).dropna(subset="reason")


def deduplicate_with_counts(raw_df: DataFrame) -> DataFrame:
    """Deduplicate messages by label and text, keeping the lowest ID and the row count in ``copies``.

    Partial aggregation means a heavily duplicated campaign text shuffles only one row per task.
    """
    grouped = parse_labelled_messages(raw_df).groupBy("label", "message")
    grouped = grouped.agg(F.min("msg_id").alias("msg_id"), count("*").alias("copies"))
    return grouped.select("msg_id", "label", "message", "copies")


def deduplicate_messages(raw_df: DataFrame) -> DataFrame:
    return deduplicate_with_counts(raw_df).drop("copies")


def validate_and_save_messages(raw_df: DataFrame, output: str) -> DataFrame:
    """Write ``invalid_rows``, ``messages`` and ``row_counts`` to ``output``, and return the messages."""
    tables = save_tables(
        {
            "messages": deduplicate_with_counts(raw_df),
            "invalid_rows": invalid_rows(raw_df),
        },
        output,
    )
    valid_counts_df = tables["messages"].selectExpr("copies AS valid", "0L AS invalid")
    row_counts_df = valid_counts_df.union(
        tables["invalid_rows"].selectExpr("0L", "1L")
    ).selectExpr(
        "coalesce(sum(valid + invalid), 0) AS raw_rows",
        "count_if(invalid > 0) AS invalid_rows",
        "coalesce(sum(valid), 0) - count_if(valid > 0) AS repeats",
        "count_if(valid > 0) AS messages",
    )
    save_table(row_counts_df, f"{output}/row_counts")
    return tables["messages"].drop("copies")


class MessageMergeStream:
    """Merges a stream of raw rows into the tables ``messages`` and ``invalid_rows`` in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.messages = Table(spark, f"{folder}/messages", ["label", "message"])
        self.invalid_rows = Table(spark, f"{folder}/invalid_rows")
        self.progress = f"{folder}/progress"

    def start(
        self, raw_df: DataFrame, pace: StreamConfig = AVAILABLE_NOW
    ) -> list[StreamingQuery]:
        return [
            start_append_query(
                deduplicate_with_counts(raw_df),
                self.messages,
                f"{self.progress}/messages",
                pace,
            ),
            start_append_query(
                invalid_rows(raw_df),
                self.invalid_rows,
                f"{self.progress}/invalid_rows",
                pace,
            ),
        ]


def _save_parsed_files(parsed: ParsedFiles, output: str) -> DataFrame:
    records_df = parsed.records.withColumnsRenamed(
        {"v1": "label_name", "v2": "message"}
    )
    return save_tables(
        {"records": records_df, "rejected_files": parsed.rejected}, output
    )["records"]
