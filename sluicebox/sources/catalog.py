"""Input tables and their schemas. Each table is stored at ``<folder>/<name>.parquet`` as one or more files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from sluicebox.sources.filesystem import escape_glob

SCHEMAS = {
    "sms_messages": "msg_id bigint, v1 string, v2 string, v3 string, v4 string, v5 string",
    "sms_files": "file_id bigint, file_name string, file_bytes binary",
    "lexicon": "word string, frequency bigint, is_stop boolean, is_noun boolean, irregular_base string",
    "word_vectors": "word string, embedding array<float>",
    "logon_events": """
        record_id bigint, event_time timestamp, ingested_at timestamp, event_code int, logon_type int,
        dst_domain string, dst_user string, computer string, computer_domain string, src_ip string,
        src_host_name string""",
    "logon_daily": """
        row_id bigint, dst_domain string, dst_user string, log_date date, failed_logons bigint,
        successful_logons bigint, computers_successful_access bigint, src_ip_successful_access bigint,
        computer_domains_successful_access bigint, src_host_name_successful_access bigint""",
    "playbooks": """
        kb_id bigint, incident string, response_description string, incident_response_steps string,
        embedded_response_description array<float>""",
    "questions": "question_id bigint, asked_at timestamp, prompt string, prompt_embedding array<float>",
    "water_samples": """
        sample_id bigint, ph string, hardness string, solids string, chloramines string, sulfate string,
        conductivity string, organic_carbon string, trihalomethanes string, turbidity string,
        potability string""",
    "water_topic": """
        topic string, partition_no int, record_offset bigint, sent_at timestamp, payload binary,
        headers map<string, string>""",
}

# Splits a large backlog into micro-batches of bounded size, each committed separately.
BYTES_PER_BATCH = 8 * 2**30


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the input tables."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read one of the input tables as a stream that picks up new files as they are added."""
    return stream_parquet(
        spark, table_path(folder, name), SCHEMAS[name], bytes_per_batch
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files at or under ``path``. For tables written by a job, see ``tables.stream_table``."""
    # The file source requires a glob to read a single file or a folder that does not exist yet.
    parent, separator, name = escape_glob(path.rstrip("/")).rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(f"{parent}{separator}{{{name}}}", recursiveFileLookup=True)


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``ValueError`` listing any required columns that are missing from ``source``."""
    columns = list(columns)
    missing = [name for name in required if name not in columns]
    if missing:
        raise ValueError(f"{source} lacks the columns {missing}; it has {columns}")
