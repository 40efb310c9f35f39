"""Start, await and resume micro-batch queries.

A query checkpoints its offsets and state in the ``progress`` folder. A batch replayed after a restart keeps its
commit ID, so tables that have already committed it skip the write.
"""

import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from sluicebox.sources import filesystem
from sluicebox.sources.tables import Table

# State grows with the stream, so store it on disk rather than on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_MIN_CLUSTER_STATE_PARTITIONS = 200
_POLL_SECONDS = 0.05
_THINNING_BYTES = 4 * 2**20

BatchTransform = Callable[[DataFrame], DataFrame]
BatchWriter = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class StreamConfig:
    """Trigger and state retention settings for a streaming job.

    ``every`` is the trigger interval, such as '5 seconds'; if unset, the job processes all available data and
    exits. ``remember`` is how long deduplication state is retained after a record arrives, such as '7 days'.
    It bounds the state size; if unset, state is retained indefinitely.
    """

    every: str | None = None
    remember: str | None = None


AVAILABLE_NOW = StreamConfig()
CONTINUOUS = StreamConfig(every="5 seconds")


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], pace: StreamConfig = AVAILABLE_NOW
) -> DataFrame:
    """Deduplicate a stream on ``keys``. The watermark uses arrival time, so no record is dropped as late data.

    All rows with the same key are shuffled to one task, which is fine for record IDs. If keys may be skewed,
    apply ``deduplicate_locally`` first.
    """
    if pace.remember is None:
        return stream_df.dropDuplicates(list(keys))
    watermarked_df = stream_df.withColumn(
        "_arrival", current_timestamp()
    ).withWatermark("_arrival", pace.remember)
    return watermarked_df.dropDuplicatesWithinWatermark(list(keys)).drop("_arrival")


def deduplicate_locally(
    stream_df: DataFrame, leading_sort_columns: Sequence[str] = ()
) -> DataFrame:
    """Drop nearby duplicate rows before the shuffle. Streaming ``dropDuplicates`` has no such map-side step.

    Each task sorts its rows in chunks of bounded size, which makes duplicates adjacent and improves shuffle
    compression. List low-cardinality columns in ``leading_sort_columns`` to sort by them first.
    """
    sort_keys = [
        (name, "ascending")
        for name in dict.fromkeys([*leading_sort_columns, *stream_df.columns])
    ]

    def read_chunk(
        first_batch: pa.RecordBatch, remaining_batches: Iterator[pa.RecordBatch]
    ) -> pa.Table:
        batches = [first_batch]
        total_bytes = first_batch.nbytes
        while (
            total_bytes < _THINNING_BYTES
            and (batch := next(remaining_batches, None)) is not None
        ):
            batches.append(batch)
            total_bytes += batch.nbytes
        return pa.Table.from_batches(batches).combine_chunks()

    def is_distinct_from(
        left: pa.ChunkedArray, right: pa.ChunkedArray
    ) -> pa.ChunkedArray:
        return pc.coalesce(
            pc.not_equal(left, right), pc.xor(left.is_null(), right.is_null())
        )

    def drop_adjacent_duplicates(sorted_table: pa.Table) -> pa.Table:
        is_first_occurrence = reduce(
            pc.or_,
            [
                is_distinct_from(column[1:], column[:-1])
                for column in sorted_table.columns
            ],
        )
        return pa.concat_tables(
            [sorted_table[:1], sorted_table[1:].filter(is_first_occurrence)]
        )

    def deduplicate_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            yield from drop_adjacent_duplicates(
                read_chunk(first_batch, batches).sort_by(sort_keys)
            ).to_batches()

    return stream_df.mapInArrow(deduplicate_chunks, stream_df.schema)


def start_append_query(
    stream_df: DataFrame,
    table: Table,
    progress: str,
    pace: StreamConfig = AVAILABLE_NOW,
    transform: BatchTransform | None = None,
) -> StreamingQuery:
    """Start a query that appends each micro-batch to ``table`` exactly once, after the optional ``transform``.

    Keyed tables use update mode, so a streaming aggregation upserts only the groups changed by each batch.
    """
    if transform is None:
        table.schema = table.schema or stream_df.schema

    def append_batch(batch_df: DataFrame, commit_id: str) -> None:
        if table.has_commit(commit_id):
            _consume_batch(batch_df)
        else:
            table.append(transform(batch_df) if transform else batch_df, commit_id)

    return _start_query(
        stream_df, append_batch, progress, pace, "update" if table.keys else "append"
    )


def start_foreach_batch_query(
    stream_df: DataFrame,
    transform: BatchTransform,
    write_batch: BatchWriter,
    progress: str,
    pace: StreamConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a multi-sink query that caches each transformed batch and passes it to ``write_batch`` with a commit ID."""

    def process_batch(batch_df: DataFrame, commit_id: str) -> None:
        transformed_df = transform(batch_df).persist()
        try:
            _consume_batch(transformed_df.select())
            write_batch(transformed_df, commit_id)
        finally:
            transformed_df.unpersist()

    return _start_query(stream_df, process_batch, progress, pace, "append")


def await_all(*queries: StreamingQuery, independent: bool = False) -> None:
    """Wait for all queries to terminate, and raise the exception of any that failed.

    A failure stops the other queries, unless they are ``independent``.
    """
    try:
        while any(query.isActive for query in queries):
            if not independent and any(query.exception() for query in queries):
                break
            time.sleep(_POLL_SECONDS)
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        query.awaitTermination()


def _start_query(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    progress: str,
    pace: StreamConfig,
    output_mode: str,
) -> StreamingQuery:
    # Batch IDs restart with a new checkpoint, so prefix commit IDs with a stream ID stored alongside the checkpoint.
    stream_id = filesystem.get_or_record_value(
        stream_df.sparkSession, progress, "stream", uuid.uuid4().hex
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: write_batch(batch_df, f"{stream_id}.{batch_id}")
    )
    writer = (
        writer.trigger(processingTime=pace.every)
        if pace.every
        else writer.trigger(availableNow=True)
    )
    with _apply_state_defaults(stream_df.sparkSession):
        return writer.start(
            outputMode=output_mode, checkpointLocation=f"{progress}/checkpoint"
        )


def _consume_batch(batch_df: DataFrame) -> None:
    """Evaluate the whole batch. Spark commits state only once a batch is fully read, even if no table needs it."""
    batch_df.write.format("noop").mode("append").save()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, so that a starting query can copy them."""
    # The number of state partitions is fixed when a query first starts, and AQE never coalesces them.
    num_partitions = spark.sparkContext.defaultParallelism
    if not spark.sparkContext.master.startswith("local"):
        num_partitions = max(num_partitions, _MIN_CLUSTER_STATE_PARTITIONS)
    defaults = _STATE_DEFAULTS | {"spark.sql.shuffle.partitions": str(num_partitions)}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
