"""CLI commands for the sensor jobs.

``topics`` is 'kafka://host:port[?connector options]' or a directory of file-backed topics. A key-value store is
'dynamodb://<table>[?options]' or a directory. A time-series store is 'influxdb://<bucket>[?options]' or a directory.
"""

from functools import partial

from pyspark.sql import SparkSession

from sluicebox.plans.water import consumers, destinations
from sluicebox.plans.water.flow import run_pipeline
from sluicebox.plans.water.importing import import_avro
from sluicebox.plans.water.publishing import (
    ARCHIVE_TOPIC,
    CLEAN_TOPIC,
    RAW_TOPIC,
    publish_csv,
)
from sluicebox.plans.water.repair import repair_stores
from sluicebox.sources.topics import StartingOffsets, open_topic
from sluicebox.streaming.runner import CONTINUOUS, StreamConfig, await_all


def publish(
    spark: SparkSession,
    csv: str,
    topics: str,
    names: str = f"{RAW_TOPIC},{ARCHIVE_TOPIC}",
    export: str | None = None,
    first: int | None = None,
    progress: str | None = None,
    multiline: bool = True,
) -> None:
    """Publish samples from new CSV files to each of the named topics, optionally limited by --first.

    If no field contains a line break, --no-multiline lets Spark split a large file across tasks.
    """
    publish_csv(
        spark,
        csv,
        topics,
        names.split(","),
        export,
        first,
        progress,
        multiLine=multiline,
    )


def clean(
    spark: SparkSession,
    topics: str,
    folder: str,
    source: str = RAW_TOPIC,
    target: str = CLEAN_TOPIC,
    every: str = CONTINUOUS.every,
    drain: bool = False,
    remember: str | None = None,
) -> None:
    """Impute and filter the raw samples continuously, or with --drain until the backlog is processed."""
    job = consumers.CleaningConsumer(spark, folder, open_topic(spark, topics, target))
    await_all(
        job.start(
            open_topic(spark, topics, source),
            pace=StreamConfig(None if drain else every, remember),
        )
    )


def archive(
    spark: SparkSession,
    topics: str,
    folder: str,
    source: str = ARCHIVE_TOPIC,
    every: str | None = None,
    remember: str | None = None,
) -> None:
    """Append the raw samples to Avro files."""
    await_all(
        consumers.ArchiveConsumer(spark, folder).start(
            open_topic(spark, topics, source), pace=StreamConfig(every, remember)
        )
    )


def load_items(
    spark: SparkSession,
    topics: str,
    store: str,
    folder: str,
    source: str = CLEAN_TOPIC,
    start: StartingOffsets = "earliest",
    every: str | None = None,
) -> None:
    """Load a topic into a key-value store: 'dynamodb://<table>' or a directory."""
    job = consumers.ItemLoader(
        spark, folder, destinations.open_item_store(spark, store)
    )
    await_all(job.start(open_topic(spark, topics, source), start, StreamConfig(every)))


def load_points(
    spark: SparkSession,
    topics: str,
    store: str,
    folder: str,
    source: str = CLEAN_TOPIC,
    start: StartingOffsets = "earliest",
    every: str | None = None,
) -> None:
    """Load a topic into a time-series store: 'influxdb://<bucket>' or a directory."""
    job = consumers.PointLoader(
        spark, folder, destinations.open_point_store(spark, store)
    )
    await_all(job.start(open_topic(spark, topics, source), start, StreamConfig(every)))


def hourly(
    spark: SparkSession,
    topics: str,
    folder: str,
    source: str = RAW_TOPIC,
    every: str | None = None,
    remember: str | None = None,
) -> None:
    """Maintain hourly metrics for a topic."""
    job = consumers.HourlyMetricsStream(spark, folder)
    await_all(
        job.start(open_topic(spark, topics, source), pace=StreamConfig(every, remember))
    )


def load_avro(spark: SparkSession, avro: str, output: str) -> None:
    """Load samples from externally produced Avro files, matching fields by name."""
    import_avro(spark, avro, output)


def repair(
    spark: SparkSession,
    topics: str,
    items: str,
    points: str,
    output: str,
    source: str = CLEAN_TOPIC,
) -> None:
    """Reconcile both stores against a topic and rewrite missing or changed entries."""
    stores = destinations.open_item_store(spark, items), destinations.open_point_store(
        spark, points
    )
    repair_stores(spark, open_topic(spark, topics, source), *stores, output)


def flow(
    spark: SparkSession,
    csv: str,
    folder: str,
    export: str | None = None,
    topics: str | None = None,
    items: str | None = None,
    points: str | None = None,
    multiline: bool = True,
) -> None:
    """Run the pipeline on CSV files and show totals per topic and store. Unspecified ones use the job directory."""
    external_sinks = (
        topics and partial(open_topic, spark, topics),
        items and destinations.open_item_store(spark, items),
        points and destinations.open_point_store(spark, points),
    )
    run_pipeline(
        spark, csv, folder, export, *external_sinks, multiLine=multiline
    ).show()
