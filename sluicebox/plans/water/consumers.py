"""Streaming consumers for the sensor topics.

Each consumer keeps its checkpoint and tables in its own directory, so it can stop and resume independently.
Invalid records are written to its ``dead_letters`` table with the raw payload and a rejection reason.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    exists,
    from_json,
    isnull,
    length,
    lit,
    to_json,
)
from pyspark.sql.streaming import StreamingQuery

from sluicebox.functions.text import is_blank
from sluicebox.functions.times import utc_hour
from sluicebox.plans.water import readings
from sluicebox.plans.water.destinations import as_items, to_points
from sluicebox.plans.water.readings import NEUTRAL_PH, PAYLOAD_KEYS, READING_COLUMNS
from sluicebox.sources.stores import Store
from sluicebox.sources.tables import AVRO, Table
from sluicebox.sources.topics import (
    RECORD_ID_HEADER,
    RECORD_SCHEMA,
    StartingOffsets,
    Topic,
    record_id,
)
from sluicebox.streaming.runner import (
    AVAILABLE_NOW,
    StreamConfig,
    await_all,
    deduplicate_stream,
    start_append_query,
    start_foreach_batch_query,
)

ARCHIVE_SCHEMA = {
    "type": "record",
    "name": "data.avro.water_sample",
    "fields": [{"name": key, "type": "string"} for key in PAYLOAD_KEYS],
}
_DEAD_LETTER_SCHEMA = (
    "water_data_id string, sent_at timestamp, reason string, payload binary"
)


class SampleConsumer(ABC):
    """Base consumer that deduplicates and parses a topic's records, then passes them to ``deliver``."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self.progress = f"{job_dir}/progress"
        self.dead_letters = Table(
            spark, f"{job_dir}/dead_letters", ["water_data_id"], _DEAD_LETTER_SCHEMA
        )

    def start(
        self,
        source: Topic,
        starting_offsets: StartingOffsets = "earliest",
        pace: StreamConfig = AVAILABLE_NOW,
    ) -> StreamingQuery:
        records = readings.assign_record_ids(
            source.subscribe(starting_offsets, self.progress)
        )
        deduplicated = deduplicate_stream(records, ["water_data_id"], pace)
        return start_foreach_batch_query(
            deduplicated, readings.parse, self.deliver, self.progress, pace
        )

    @abstractmethod
    def deliver(self, parsed: DataFrame, commit_id: str) -> None:
        """Write one micro-batch. Must be idempotent, as it may be retried with the same batch and commit ID."""

    def set_aside(self, parsed: DataFrame, commit_id: str) -> None:
        """Append records with a rejection reason to ``dead_letters``. Most batches have none and skip the commit."""
        rejected = readings.dead_letters(parsed)
        if not rejected.isEmpty():
            self.dead_letters.append(rejected, commit_id)


class QuarantineConsumer(SampleConsumer):
    """Routes valid records to the ``accepted`` table and invalid records to ``dead_letters``."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.accepted = Table(spark, f"{job_dir}/accepted")

    def deliver(self, parsed: DataFrame, commit_id: str) -> None:
        self.set_aside(parsed, commit_id)
        self.accepted.append(readings.filter_valid_samples(parsed), commit_id)


class CleaningConsumer(SampleConsumer):
    """Imputes blank readings and publishes the acidic samples to the ``output`` topic.

    Malformed records are dead-lettered first; imputation would turn them into entirely synthetic samples.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        output: Topic,
        ph_limit: float = NEUTRAL_PH,
    ):
        super().__init__(spark, job_dir)
        self.output = output
        self.ph_limit = ph_limit

    def deliver(self, parsed: DataFrame, commit_id: str) -> None:
        self.set_aside(parsed, commit_id)
        imputed = readings.impute(
            parsed.filter(col("reason").isNull()), "water_data_id"
        )
        headers = create_map(
            lit(RECORD_ID_HEADER), "water_data_id", lit("imputed"), to_json("imputed")
        )
        acidic_samples = readings.acidic(imputed, self.ph_limit)
        self.output.publish(
            acidic_samples.withColumns(
                {"payload": readings.payload(), "headers": headers}
            ),
            commit_id,
        )

    def delivered(self) -> DataFrame:
        """Read the output topic's samples, each with the names of its ``imputed`` readings."""
        imputed = from_json(col("headers")["imputed"], "array<string>").alias("imputed")
        return readings.parse(self.output.read()).select(
            record_id().alias("water_data_id"), *READING_COLUMNS, imputed
        )


class ArchiveConsumer(SampleConsumer):
    """Appends the raw samples that have all ten readings to the Avro table ``archive``."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        options = {"avroSchema": json.dumps(ARCHIVE_SCHEMA)}
        self.archive = Table(
            spark, f"{job_dir}/archive", file_format=AVRO, options=options
        )

    def deliver(self, parsed: DataFrame, commit_id: str) -> None:
        validated = readings.mark_rejected(
            parsed, exists(array(*READING_COLUMNS), isnull), "missing_reading"
        )
        self.set_aside(validated, commit_id)
        # Valid samples have no nulls; coalesce only marks the columns non-nullable to match the Avro schema.
        fields = [
            f"coalesce({name}, '') AS {key}"
            for key, name in readings.KEY_TO_COLUMN.items()
        ]
        self.archive.append(
            readings.filter_valid_samples(validated).selectExpr(*fields), commit_id
        )

    def archived(self) -> DataFrame:
        """Read the archive using the writer schema embedded in its files."""
        table = Table(self.archive.spark, self.archive.path, file_format=AVRO)
        if not table.exists():
            table.schema = ", ".join(f"{key} string" for key in PAYLOAD_KEYS)
        return table.read().withColumnsRenamed(readings.KEY_TO_COLUMN)


class StoreLoader(SampleConsumer):
    """Upserts samples into ``store``. Keyed writes are idempotent, so the job is stateless."""

    def __init__(self, spark: SparkSession, job_dir: str, store: Store):
        super().__init__(spark, job_dir)
        self.store = store

    def start(
        self,
        source: Topic,
        starting_offsets: StartingOffsets = "earliest",
        pace: StreamConfig = AVAILABLE_NOW,
    ) -> StreamingQuery:
        records = source.subscribe(starting_offsets, self.progress)
        return start_foreach_batch_query(
            records, readings.parse_distinct, self.deliver, self.progress, pace
        )

    def load(self, parsed: DataFrame, rows: DataFrame, commit_id: str) -> None:
        """Upsert ``rows`` and dead-letter the records that were invalid or rejected by the store."""
        write_errors = self.store.put(rows, commit_id)
        reasons = write_errors.selectExpr(
            "key AS water_data_id", "concat('refused: ', error) AS reason"
        )
        rejected = parsed.drop("reason").join(reasons, "water_data_id")
        self.set_aside(parsed.unionByName(rejected), commit_id)


class ItemLoader(StoreLoader):
    """Loads a key-value store with one item per record, holding its ten readings as strings."""

    def deliver(self, parsed: DataFrame, commit_id: str) -> None:
        self.load(parsed, as_items(readings.filter_valid_samples(parsed)), commit_id)


class PointLoader(StoreLoader):
    """Loads a time-series store with one point per record that has a numeric reading."""

    def deliver(self, parsed: DataFrame, commit_id: str) -> None:
        numeric = readings.cast_readings_to_double(parsed)
        validated = readings.mark_rejected(
            numeric, coalesce(*READING_COLUMNS).isNull(), "no_numeric_reading"
        )
        self.load(
            validated, to_points(readings.filter_valid_samples(validated)), commit_id
        )


class HourlyMetricsStream:
    """Maintains the ``hours`` table: record counts, malformed counts and pH metrics per UTC hour."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self.progress = f"{job_dir}/progress"
        self.hours = Table(spark, f"{job_dir}/hours", ["hour_start"])

    def start(
        self,
        source: Topic,
        starting_offsets: StartingOffsets = "earliest",
        pace: StreamConfig = AVAILABLE_NOW,
    ) -> StreamingQuery:
        is_malformed = col("reason").isNotNull()
        # Parse before deduplicating to keep the payloads out of the shuffle.
        parsed = readings.parse(
            readings.assign_record_ids(
                source.subscribe(starting_offsets, self.progress)
            )
        ).select(
            "water_data_id",
            utc_hour("sent_at").alias("hour_start"),
            is_malformed.alias("is_malformed"),
            (~is_malformed & is_blank(col("ph"))).alias("lacks_ph"),
            readings.ph_value().alias("ph"),
        )
        by_hour = deduplicate_stream(parsed, ["water_data_id"], pace).groupBy(
            "hour_start"
        )
        metrics = by_hour.agg(
            count("*").alias("records"),
            count_if("is_malformed").alias("malformed"),
            count_if("lacks_ph").alias("blank_ph"),
            count_if(col("ph") < NEUTRAL_PH).alias("acidic"),
            avg("ph").alias("mean_ph"),
        )
        return start_append_query(metrics, self.hours, self.progress, pace)


class Subscriber:
    """Appends a topic's deduplicated records to the ``received`` table without parsing their payloads."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self.progress = f"{job_dir}/progress"
        self.received = Table(spark, f"{job_dir}/received", schema=RECORD_SCHEMA)

    def start(
        self,
        source: Topic,
        starting_offsets: StartingOffsets = "earliest",
        pace: StreamConfig = AVAILABLE_NOW,
    ) -> StreamingQuery:
        records = source.subscribe(starting_offsets, self.progress).withColumn(
            "_id", record_id()
        )
        deduplicated = deduplicate_stream(records, ["_id"], pace).drop("_id")
        return start_append_query(deduplicated, self.received, self.progress, pace)


class FanOut:
    """Runs independent subscribers on one topic. ``starts`` maps each subscriber name to its starting offsets."""

    def __init__(
        self, spark: SparkSession, job_dir: str, starts: Mapping[str, StartingOffsets]
    ):
        self.starts = starts
        self.subscribers = {
            name: Subscriber(spark, f"{job_dir}/{name}") for name in starts
        }

    def run(self, source: Topic, pace: StreamConfig = AVAILABLE_NOW) -> None:
        """Run all subscribers concurrently. A failure in one does not block the others."""
        queries = [
            job.start(source, self.starts[name], pace)
            for name, job in self.subscribers.items()
        ]
        await_all(*queries, independent=True)

    def summary(self) -> DataFrame:
        """Return the record count, offset range and payload bytes per subscriber and partition."""
        tables = [
            job.received.read().withColumn("subscriber", lit(name))
            for name, job in self.subscribers.items()
        ]
        return (
            reduce(DataFrame.union, tables)
            .groupBy("subscriber", "topic", "partition_no")
            .agg(
                count("*").alias("records"),
                F.min("record_offset").alias("first_offset"),
                F.max("record_offset").alias("last_offset"),
                F.sum(coalesce(length("payload"), lit(0))).alias("payload_bytes"),
            )
        )
