"""Stores for keyed rows: a file-backed store, and remote stores written in batches from the executors.

Writes must be idempotent, since tasks can be retried and micro-batches replayed.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from itertools import islice
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluicebox.scratch import materialize
from sluicebox.sources.tables import Table

Send = Callable[[list[dict]], None]
# Takes a segment index and the total number of segments, and yields the rows in that segment of the store.
Scan = Callable[[int, int], Iterable[dict]]


class RecordRejectedError(Exception):
    """Non-retryable rejection by the store. The row is skipped and reported as rejected.

    Any other error, such as an outage, fails the batch, which is then retried without data loss.
    """


class Store(Protocol):
    def put(self, df: DataFrame, commit_id: str | None = None) -> DataFrame:
        """Upsert rows with unique keys, and return the ``key`` and ``error`` of each rejected row."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all rows in the format in which they were passed to ``put``."""


@dataclass
class FileStore:
    """A store backed by a table with a single key column."""

    table: Table

    def put(self, df: DataFrame, commit_id: str | None = None) -> DataFrame:
        self.table.append(df, commit_id)
        return df.select(lit("").alias("key"), lit("").alias("error")).limit(0)

    def read(self, spark: SparkSession | None = None) -> DataFrame:
        return self.table.read()


@dataclass
class RemoteStore:
    """A store accessed through a client. Each task opens one connection with ``connect()`` for all of its rows.

    ``prepare`` converts rows to the client's format and must preserve the string column named by ``key``. Reading
    requires a ``scan`` that yields rows matching ``schema``; ``restore`` then reverses ``prepare``.
    """

    connect: Callable[[], AbstractContextManager[Send]]
    key: str
    prepare: Callable[[DataFrame], DataFrame] | None = None
    rows_per_call: int = 1000
    scan: Scan | None = None
    schema: str | None = None
    restore: Callable[[DataFrame], DataFrame] | None = None

    def put(self, df: DataFrame, commit_id: str | None = None) -> DataFrame:
        connect = self.connect
        key = self.key
        batch_size = self.rows_per_call
        schema = pa.schema({"key": pa.string(), "error": pa.string()})

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with connect() as send:
                for batch in batches:
                    chunks = (
                        batch.slice(start, batch_size).to_pylist()
                        for start in range(0, len(batch), batch_size)
                    )
                    rejected = [
                        entry
                        for items in chunks
                        for entry in _send_or_bisect(send, items, key)
                    ]
                    yield pa.RecordBatch.from_pylist(rejected, schema)

        prepared_df = self.prepare(df) if self.prepare else df
        return materialize(
            prepared_df.mapInArrow(write_partition, "key string, error string")
        )

    def read(self, spark: SparkSession) -> DataFrame:
        if self.scan is None or self.schema is None:
            raise ValueError("This store has no scan and schema to be read back with")
        scan = self.scan
        batch_size = self.rows_per_call
        segments = spark.sparkContext.defaultParallelism
        schema = to_arrow_schema(StructType.fromDDL(self.schema))

        def read_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for segment in batch["id"].to_pylist()
                for row in scan(segment, segments)
            )
            while chunk := list(islice(rows, batch_size)):
                yield pa.RecordBatch.from_pylist(chunk, schema)

        scanned_df = materialize(
            spark.range(0, segments, 1, segments).mapInArrow(read_segments, self.schema)
        )
        return self.restore(scanned_df) if self.restore else scanned_df


@contextmanager
def dynamodb_client(table: str, **session_options) -> Iterator[Send]:
    """Yield a function that writes items to a DynamoDB table. Requires ``boto3``, which resolves the credentials."""
    import boto3
    from botocore.exceptions import ClientError

    target_table = boto3.resource("dynamodb", **session_options).Table(table)

    def send(items: list[dict]) -> None:
        try:
            with target_table.batch_writer() as writer:
                for item in items:
                    writer.put_item(Item=item)
        except ClientError as error:
            if error.response["Error"]["Code"] == "ValidationException":
                raise RecordRejectedError(str(error)) from error
            raise

    yield send


def scan_dynamodb(
    table: str, segment: int, segments: int, **session_options
) -> Iterator[dict]:
    """Yield the items in one segment of a DynamoDB parallel scan."""
    import boto3

    source_table = boto3.resource("dynamodb", **session_options).Table(table)
    request = {"Segment": segment, "TotalSegments": segments, "ConsistentRead": True}
    while True:
        page = source_table.scan(**request)
        yield from page["Items"]
        if "LastEvaluatedKey" not in page:
            return
        request["ExclusiveStartKey"] = page["LastEvaluatedKey"]


@contextmanager
def influxdb_client(bucket: str, **options) -> Iterator[Send]:
    """Yield a function that writes each row's ``line`` to an InfluxDB bucket. Requires ``influxdb-client``."""
    from influxdb_client.client.write_api import SYNCHRONOUS
    from influxdb_client.rest import ApiException

    with _create_influxdb_client(**options) as client, client.write_api(
        SYNCHRONOUS
    ) as writer:

        def send(rows: list[dict]) -> None:
            try:
                writer.write(bucket, record=[row["line"] for row in rows])
            except ApiException as error:
                if error.status in (400, 413, 422):
                    raise RecordRejectedError(str(error)) from error
                raise

        yield send


def scan_influxdb(
    bucket: str, measurement: str, segment: int, segments: int, **options
) -> Iterator[dict]:
    """Yield the points (tags, fields and ``nanoseconds``) in one equal-width segment of a measurement's time range."""

    def build_query(start: int, stop: int, operation: str) -> str:
        return (
            f"from(bucket: {json.dumps(bucket)}) |> range(start: time(v: {start}), stop: time(v: {stop}))"
            f" |> filter(fn: (r) => r._measurement == {json.dumps(measurement)}) |> {operation}"
            " |> map(fn: (r) => ({r with nanoseconds: int(v: r._time)}))"
        )

    with _create_influxdb_client(**options) as client:
        run_query = client.query_api().query_stream
        time_bounds = [
            point["nanoseconds"]
            for selector in ("first()", "last()")
            for point in run_query(build_query(0, 2**63 - 2, selector))
        ]
        min_time = min(time_bounds, default=0)
        duration = max(time_bounds, default=-1) - min(time_bounds, default=0) + 1
        start, stop = (
            min_time + duration * index // segments for index in (segment, segment + 1)
        )
        if start < stop:
            pivot_fields = (
                'pivot(rowKey: ["_time"], columnKey: ["_field"], valueColumn: "_value")'
            )
            yield from (
                point.values
                for point in run_query(build_query(start, stop, pivot_fields))
            )


def _create_influxdb_client(config_file: str | None = None):
    """Create a client from the executor's config file, or else its environment, to keep tokens out of query plans."""
    from influxdb_client import InfluxDBClient

    return (
        InfluxDBClient.from_config_file(config_file)
        if config_file
        else InfluxDBClient.from_env_properties()
    )


def _send_or_bisect(send: Send, items: list[dict], key: str) -> Iterator[dict]:
    """Send ``items``, recursively bisecting rejected batches, and yield the key and error of each invalid item."""
    try:
        send(items)
    except RecordRejectedError as error:
        if len(items) == 1:
            yield {"key": items[0][key], "error": str(error)}
        else:
            yield from _send_or_bisect(send, items[: len(items) // 2], key)
            yield from _send_or_bisect(send, items[len(items) // 2 :], key)
