"""Publish CSV exports of water samples to topics."""

import hashlib
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    create_map,
    current_timestamp,
    lit,
    xxhash64,
)

from sluicebox.operators.lookups import Lookup
from sluicebox.operators.ordering import top_n_rows
from sluicebox.plans.water.readings import READING_COLUMNS, parse, payload
from sluicebox.scratch import create_scratch_folder, store
from sluicebox.session import run_concurrently
from sluicebox.sources.catalog import require_columns
from sluicebox.sources.csv_files import read_text_csv, with_line_numbers
from sluicebox.sources.filesystem import escape_glob
from sluicebox.sources.tables import Table
from sluicebox.sources.topics import (
    KAFKA,
    RECORD_ID_HEADER,
    Topic,
    open_topic,
    record_id,
)

RAW_TOPIC = "water_raw"
ARCHIVE_TOPIC = "water_archive"
CLEAN_TOPIC = "water_clean"

_SAMPLE_ID_HEADER = "sample_id"


def read_samples_csv(
    spark: SparkSession,
    paths: str | list[str],
    export_name: str | None = None,
    **options,
) -> DataFrame:
    """Read CSV files with a header row, keeping readings as strings. Samples are keyed by ``export`` and ``sample_id``.

    The ``export`` column is ``export_name`` if given, otherwise the fingerprint of the source file.
    Without a ``sample_id`` column, rows are numbered from 1 per file, so the fingerprint is always used.
    """
    raw_df = read_text_csv(spark, paths, ["sample_id", *READING_COLUMNS], **options)
    require_columns(raw_df.columns, READING_COLUMNS, "The sample export")
    if "sample_id" in raw_df.columns:
        export_col = lit(export_name) if export_name else _file_fingerprint()
        return raw_df.select(
            export_col.alias("export"),
            col("sample_id").cast("bigint"),
            *READING_COLUMNS,
        )
    numbered_df = with_line_numbers(
        raw_df.select(_file_fingerprint().alias("export"), *READING_COLUMNS), "line"
    )
    file_stats_df = numbered_df.groupBy("export").agg(
        F.min("line").alias("first_line"), count("*").alias("lines")
    )
    joined_df = Lookup(file_stats_df, ["export"], uses="lines").attach(numbered_df)
    return joined_df.selectExpr(
        "export", "line - first_line + 1 AS sample_id", *READING_COLUMNS
    )


def publish_samples(
    samples_df: DataFrame, topics: Sequence[Topic], export_name: str
) -> None:
    """Publish every sample to each topic as a JSON message with no key and the sample ID in a header.

    ``export_name`` is the idempotency key for this set of samples. Publishing under the same name again is
    a retry that consumers deduplicate, so each new set needs a new name.
    """
    _send(samples_df.withColumn("export", lit(export_name)), topics, export_name)


def publish_files(
    spark: SparkSession,
    path: str,
    topics: Sequence[Topic],
    progress: str,
    export_name: str | None = None,
    first: int | None = None,
    **options,
) -> None:
    """Incrementally publish the CSV files at ``path``, tracking published files per topic in the ``progress`` folder.

    Files are identified by path, size and modification time, so a modified file counts as new. Sample IDs do not
    depend on other files, so consumers can deduplicate redeliveries. ``first`` limits a trial run to that many samples
    and marks no file as published. ``export_name`` and ``options`` are passed to ``read_samples_csv``.
    """
    files_df = spark.read.load(path, "binaryFile").select(
        "path", _file_fingerprint().alias("file")
    )
    progress_tables = {
        topic.name: Table(spark, f"{progress}/{topic.name}", schema="file string")
        for topic in topics
    }
    topics_by_files = defaultdict(list)
    for topic in topics:
        # Collecting is safe because Spark already holds the input file listing on the driver.
        if (
            new_files := files_df.join(
                progress_tables[topic.name].read(), "file", "left_anti"
            )
            .select("path", "file")
            .collect()
        ):
            topics_by_files[tuple(zip(*sorted(new_files)))].append(topic)
    for (paths, fingerprints), pending_topics in topics_by_files.items():
        samples_df = read_samples_csv(
            spark, list(map(escape_glob, paths)), export_name, **options
        )
        if first is not None:
            samples_df = top_n_rows(
                samples_df, ["sample_id", "export"], first, "line_no"
            )
        _send(
            samples_df,
            pending_topics,
            hashlib.sha1(repr((fingerprints, first)).encode()).hexdigest(),
        )
        if first is None:
            published_df = spark.createDataFrame(
                pa.table({"file": fingerprints})
            ).coalesce(1)
            run_concurrently(
                spark,
                *[
                    partial(progress_tables[topic.name].append, published_df)
                    for topic in pending_topics
                ],
            )


def publish_csv(
    spark: SparkSession,
    path: str,
    location: str,
    topic_names: Sequence[str],
    export_name: str | None = None,
    first: int | None = None,
    progress: str | None = None,
    **options,
) -> list[Topic]:
    """Open the named topics at ``location``, publish to them with ``publish_files`` and return them.

    By default, progress for folder topics is stored alongside them. For Kafka, every run publishes all files
    unless ``progress`` is given.
    """
    topics = [open_topic(spark, location, name) for name in topic_names]
    progress = progress or (
        create_scratch_folder(spark)
        if location.startswith(KAFKA)
        else f"{location}/_published"
    )
    publish_files(spark, path, topics, progress, export_name, first, **options)
    return topics


def read_published_samples(topics: Sequence[Topic]) -> DataFrame:
    """Read each topic's deduplicated messages with their ``sample_id``, payload string and parsed readings."""
    records_df = reduce(DataFrame.union, [topic.read() for topic in topics])
    records_df = records_df.withColumn("record", record_id()).dropDuplicates(
        ["topic", "record"]
    )
    sample_id = col("headers")[_SAMPLE_ID_HEADER].cast("bigint").alias("sample_id")
    return parse(records_df).select(
        "topic", sample_id, col("payload").cast("string"), *READING_COLUMNS
    )


def _send(samples_df: DataFrame, topics: Sequence[Topic], commit_id: str) -> None:
    headers = create_map(
        lit(RECORD_ID_HEADER),
        concat_ws("-", "export", "sample_id"),
        lit(_SAMPLE_ID_HEADER),
        col("sample_id").cast("string"),
    )
    columns = {"sent_at": current_timestamp(), "payload": payload(), "headers": headers}
    records_df = samples_df.withColumns(columns).select(*columns)
    encoded_df = store(records_df) if len(topics) > 1 else records_df
    run_concurrently(
        samples_df.sparkSession,
        *[partial(topic.publish, encoded_df, commit_id) for topic in topics],
    )


def _file_fingerprint() -> Column:
    return F.hex(
        xxhash64(
            *(
                f"_metadata.file_{field}"
                for field in ("path", "size", "modification_time")
            )
        )
    )
