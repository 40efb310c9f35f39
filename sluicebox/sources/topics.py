"""Topics backed by Kafka, or by a folder of Parquet files that emulates it.

Both return records with the columns ``topic``, ``partition_no``, ``record_offset``, ``sent_at``, ``payload``
and ``headers``. Delivery is at-least-once, so consumers deduplicate on ``record_id``.
"""

from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    element_at,
    lit,
    map_entries,
    map_from_arrays,
    monotonically_increasing_id,
    spark_partition_id,
    transform,
    unix_micros,
)

from sluicebox.sources.catalog import BYTES_PER_BATCH, SCHEMAS
from sluicebox.sources.locations import split_options
from sluicebox.sources.tables import Table, stream_table, load_table

KAFKA = "kafka://"
RECORD_SCHEMA = SCHEMAS["water_topic"]
RECORD_ID_HEADER = "record_id"

_SENT_AT_HEADER = "sent_at_micros"
_ROWS_PER_TASK = 2**33

StartingOffsets = Literal["earliest", "latest"]


def record_id() -> Column:
    """Return a stable record ID: the producer-assigned ID, falling back to '<topic>-<partition>-<offset>'.

    A producer retry may resend a record at a new offset; the header still identifies it.
    """
    fallback_id = concat_ws("-", "topic", "partition_no", "record_offset")
    return coalesce(col("headers")[RECORD_ID_HEADER], fallback_id)


class Topic(Protocol):
    name: str

    def publish(self, records_df: DataFrame, commit_id: str | None = None) -> None:
        """Publish unkeyed rows of ``sent_at``, ``payload`` and ``headers``. The topic assigns partition and offset."""

    def subscribe(
        self, starting_offsets: StartingOffsets, checkpoint_dir: str
    ) -> DataFrame:
        """Return the records as a stream. ``starting_offsets`` applies only on the first use of ``checkpoint_dir``."""

    def read(self) -> DataFrame:
        """Read all published records as a batch."""


@dataclass
class FolderTopic:
    """A file-backed topic. ``path`` may also contain plain Parquet files, such as a dump of a real topic."""

    spark: SparkSession
    name: str
    path: str
    bytes_per_batch: int = BYTES_PER_BATCH

    def publish(self, records_df: DataFrame, commit_id: str | None = None) -> None:
        log_table = Table(self.spark, self.path)
        # Each task writes one partition, and each commit's offsets are higher than those of the previous commit.
        offset = (
            monotonically_increasing_id() % _ROWS_PER_TASK
            + log_table.commits().stop * _ROWS_PER_TASK
        )
        position_columns = {
            "topic": lit(self.name),
            "partition_no": spark_partition_id(),
            "record_offset": offset,
        }
        log_table.append(
            records_df.withColumns(position_columns).select(
                *position_columns, "sent_at", "payload", "headers"
            ),
            commit_id,
        )

    def subscribe(
        self, starting_offsets: StartingOffsets, checkpoint_dir: str
    ) -> DataFrame:
        records_df = stream_table(
            self.spark, self.path, RECORD_SCHEMA, checkpoint_dir, self.bytes_per_batch
        )
        if _validate_starting_offsets(starting_offsets) == "earliest":
            return records_df
        partition_keys = ["topic", "partition_no"]
        end_offsets = Table(self.spark, f"{checkpoint_dir}/start")
        if not end_offsets.exists():
            end_offsets.replace(
                self.read()
                .groupBy(*partition_keys)
                .agg(F.max("record_offset").alias("_end"))
            )
        is_new = col("_end").isNull() | (col("record_offset") > col("_end"))
        return (
            records_df.join(end_offsets.read(), partition_keys, "left")
            .filter(is_new)
            .drop("_end")
        )

    def read(self) -> DataFrame:
        return load_table(self.spark, self.path, RECORD_SCHEMA)


@dataclass
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's ``spark-sql-kafka-0-10`` package.

    ``options`` are passed to the connector, for example ``maxOffsetsPerTrigger`` or security settings.
    """

    spark: SparkSession
    name: str
    servers: str
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def publish(self, records_df: DataFrame, commit_id: str | None = None) -> None:
        to_kafka(records_df).write.format("kafka").options(
            topic=self.name, **self._settings()
        ).save()

    def subscribe(
        self, starting_offsets: StartingOffsets, checkpoint_dir: str
    ) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self._settings())
        return from_kafka(
            reader.load(
                subscribe=self.name,
                includeHeaders=True,
                startingOffsets=_validate_starting_offsets(starting_offsets),
            )
        )

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(**self._settings())
        return from_kafka(reader.load(subscribe=self.name, includeHeaders=True))

    def _settings(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def open_topic(spark: SparkSession, location: str, name: str) -> Topic:
    """Open the topic ``name`` at ``location``, which is either ``kafka://host:port[,host:port]`` or a folder.

    Connector options are given as a query string, as in ``kafka://host:9093?kafka.security.protocol=SSL``.
    """
    if location.startswith(KAFKA):
        return KafkaTopic(spark, name, *split_options(location))
    return FolderTopic(spark, name, f"{location}/{name}")


def from_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to topic records, keeping the last value for duplicate header keys."""
    header_keys = array_distinct(col("headers.key"))

    def get_last_header_value(key: Column) -> Column:
        return element_at(F.filter("headers", lambda header: header["key"] == key), -1)[
            "value"
        ].cast("string")

    headers = map_from_arrays(
        header_keys, transform(header_keys, get_last_header_value)
    )
    return messages_df.withColumn("headers", headers).selectExpr(
        "topic",
        "partition AS partition_no",
        "offset AS record_offset",
        f"coalesce(timestamp_micros(try_cast(headers['{_SENT_AT_HEADER}'] AS bigint)), timestamp) AS sent_at",
        "value AS payload",
        "headers",
    )


def to_kafka(records_df: DataFrame) -> DataFrame:
    """Convert records to unkeyed Kafka rows. The connector cannot set timestamps, so ``sent_at`` goes in a header."""
    sent_at_header = create_map(
        lit(_SENT_AT_HEADER), unix_micros("sent_at").cast("string")
    )
    headers = concat(
        coalesce(map_entries("headers"), array()), map_entries(sent_at_header)
    )
    binary_headers = headers.cast("array<struct<key: string, value: binary>>")
    return records_df.select(
        col("payload").alias("value"), binary_headers.alias("headers")
    )


def _validate_starting_offsets(starting_offsets: str) -> str:
    if starting_offsets not in ("earliest", "latest"):
        raise ValueError(
            f"A subscription starts at 'earliest' or 'latest', not at {starting_offsets!r}"
        )
    return starting_offsets
