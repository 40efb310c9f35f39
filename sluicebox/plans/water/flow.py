"""End-to-end sensor pipeline: publish, archive, clean, load both stores and reconcile."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from sluicebox.plans.water import readings
from sluicebox.plans.water.consumers import (
    ArchiveConsumer,
    CleaningConsumer,
    ItemLoader,
    PointLoader,
)
from sluicebox.plans.water.destinations import open_item_store, open_point_store
from sluicebox.plans.water.publishing import (
    ARCHIVE_TOPIC,
    CLEAN_TOPIC,
    RAW_TOPIC,
    publish_files,
)
from sluicebox.sources.stores import Store
from sluicebox.sources.topics import Topic, open_topic
from sluicebox.streaming.runner import await_all


def run_pipeline(
    spark: SparkSession,
    csv_path: str,
    job_dir: str,
    export: str | None = None,
    topics: Callable[[str], Topic] | None = None,
    items: Store | None = None,
    points: Store | None = None,
    **csv_options,
) -> DataFrame:
    """Run all five stages on the samples at ``csv_path``, writing checkpoints and dead letters under ``job_dir``.

    ``topics`` opens a topic by name. Topics and stores default to file-backed ones under ``job_dir``.
    Returns the totals from ``reconcile``. On a rerun, each stage resumes from its checkpoint.
    """
    topics = topics or partial(open_topic, spark, f"{job_dir}/topics")
    raw_topic, archive_topic, clean_topic = map(
        topics, (RAW_TOPIC, ARCHIVE_TOPIC, CLEAN_TOPIC)
    )
    items = items or open_item_store(spark, f"{job_dir}/kv_store")
    points = points or open_point_store(spark, f"{job_dir}/timeseries_store")
    archiver = ArchiveConsumer(spark, f"{job_dir}/archiver")

    publish_files(
        spark,
        csv_path,
        [raw_topic, archive_topic],
        f"{job_dir}/publisher",
        export,
        **csv_options,
    )
    await_all(
        archiver.start(archive_topic),
        CleaningConsumer(spark, f"{job_dir}/cleaner", clean_topic).start(raw_topic),
        independent=True,
    )
    await_all(
        ItemLoader(spark, f"{job_dir}/item_loader", items).start(clean_topic),
        PointLoader(spark, f"{job_dir}/point_loader", points).start(clean_topic),
        independent=True,
    )
    topic_dfs = {
        topic.name: readings.parse_distinct(topic.read())
        for topic in (raw_topic, archive_topic, clean_topic)
    }
    store_dfs = {
        "avro_files": archiver.archived(),
        "kv_store": items.read(spark),
        "timeseries_store": points.read(spark),
    }
    return reconcile(topic_dfs | store_dfs)


def reconcile(destinations: Mapping[str, DataFrame]) -> DataFrame:
    """Return the record count and the sum of numeric pH values for each destination."""
    aggregations = [
        count("*").alias("records"),
        coalesce(F.sum(readings.ph_value()), lit(0.0)).alias("ph_sum"),
    ]
    totals = [
        df.selectExpr("string(ph) AS ph").agg(
            lit(name).alias("destination"), *aggregations
        )
        for name, df in destinations.items()
    ]
    return reduce(DataFrame.union, totals)
