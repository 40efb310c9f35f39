"""Aggregation of raw security events into one row of counts per account and UTC day.

A single service account can produce a large share of all events. To avoid skew, no step groups raw events by
account alone: a skewed account is deduplicated on keys salted with the record id or the counted value, and
only partial counts are combined under the account key.
"""

from collections import Counter
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    lit,
    pmod,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from sluicebox.functions.times import SECONDS_PER_DAY, utc_date
from sluicebox.operators.lookups import Lookup
from sluicebox.operators.partitioning import (
    count_by_each_key,
    repartition_by_key,
    key_bucket,
    range_partition_id,
    compute_num_partitions,
)
from sluicebox.plans.logons.columns import (
    ACCOUNT_KEYS,
    ACCOUNT_DAY_KEYS,
    COUNT_COLUMNS,
    DISTINCT_COUNTS,
)
from sluicebox.scratch import materialize
from sluicebox.sources.tables import Table
from sluicebox.streaming.runner import (
    AVAILABLE_NOW,
    StreamConfig,
    deduplicate_stream,
    start_append_query,
    deduplicate_locally,
)

# Windows security event codes.
LOGON_SUCCEEDED = 4624
LOGON_FAILED = 4625

HISTORY_DAYS = 21
# A theta sketch of 2^14 entries is exact up to that many values and has a standard error of 0.8% beyond.
_SKETCH_BITS = 14
_FACTS_PER_LOGON = 1 + len(DISTINCT_COUNTS)
# A batch's account-days are hashed into slots, so the lookup sent to every task stays small for any batch size.
_ACCOUNT_DAY_SLOTS = 2**18


def logons(events: DataFrame) -> DataFrame:
    """Filter events to successful and failed logons, and add ``log_date``."""
    attempts = events.filter(col("event_code").isin(LOGON_SUCCEEDED, LOGON_FAILED))
    return attempts.withColumn("log_date", utc_date("event_time"))


def filter_recent_days(events: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Drop events before the window of ``days`` UTC days that ends on the date of the latest logon."""
    if days < 1:
        raise ValueError(f"The number of days must be positive, not {days}")
    latest_epoch_seconds = (
        logons(events).agg(unix_seconds(F.max("event_time"))).first()[0]
    )
    if latest_epoch_seconds is None:
        return events
    # Unlike a subquery, a literal bound can be pushed down to skip old files and row groups.
    start = datetime.fromtimestamp(
        (latest_epoch_seconds // SECONDS_PER_DAY - days + 1) * SECONDS_PER_DAY, UTC
    )
    return events.filter(col("event_time") >= start)


def daily_rollup(events: DataFrame) -> DataFrame:
    """Compute exact counts per account-day. Duplicate records count once; null account keys form groups too."""
    return _aggregate_daily_counts(logons(events))


def approx_daily_rollup(events: DataFrame) -> DataFrame:
    """Like ``daily_rollup``, but estimate the four distinct counts with bounded-size theta sketches."""
    succeeded = col("event_code") == LOGON_SUCCEEDED
    # Hashes are cheaper to shuffle than names, and the sketch would ignore empty strings.
    hashes = [
        when(succeeded & col(field).isNotNull(), xxhash64(field)).alias(name)
        for name, field in DISTINCT_COUNTS.items()
    ]
    records = (
        logons(events)
        .select("record_id", *ACCOUNT_DAY_KEYS, "event_code", *hashes)
        .distinct()
    )
    return records.groupBy(*ACCOUNT_DAY_KEYS).agg(
        count_if(~succeeded).alias("failed_logons"),
        count_if(succeeded).alias("successful_logons"),
        *[
            theta_sketch_estimate(theta_sketch_agg(name, _SKETCH_BITS)).alias(name)
            for name in DISTINCT_COUNTS
        ],
    )


class RollupStream:
    """Maintains the ``daily`` table in ``folder`` from an event stream, including arbitrarily late events."""

    def __init__(self, spark: SparkSession, folder: str):
        self.daily = Table(spark, f"{folder}/daily", ACCOUNT_DAY_KEYS)
        self.progress = f"{folder}/progress"

    def start(
        self, events: DataFrame, pace: StreamConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the query. Its state holds one integer per logon, plus the distinct values of each account-day."""
        attempts = logons(events)
        measure = (col("event_code") == LOGON_SUCCEEDED).cast("int").alias("measure")
        records = deduplicate_stream(
            attempts.select("record_id", *ACCOUNT_DAY_KEYS, measure),
            ["record_id"],
            pace,
        )
        values = _facts(attempts).filter(
            col("measure") >= len(COUNT_COLUMNS) - len(DISTINCT_COUNTS)
        )
        new_values = deduplicate_stream(
            deduplicate_locally(values, ["measure", "log_date"]), values.columns, pace
        )
        facts = records.drop("record_id").union(new_values.drop("value"))
        return start_append_query(
            facts.groupBy(*ACCOUNT_DAY_KEYS).agg(*_fact_count_exprs()),
            self.daily,
            self.progress,
            pace,
        )


class RollupStore:
    """Incrementally merges batches of events into the ``daily`` table in ``folder``.

    Distinct counts are not additive, so the logons are also stored in a ledger table partitioned by day. A merge
    appends new records to the ledger and recomputes the account-days in the batch. Both steps are idempotent, so
    a batch can be replayed whether or not the first attempt finished. Both use bounded partition sizes regardless
    of batch and ledger size. All batch row counts needed to size the partitions are computed in a single pass.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.ledger = Table(spark, f"{folder}/ledger", partition_by=["log_date"])
        self.daily = Table(spark, f"{folder}/daily", ACCOUNT_DAY_KEYS)

    def merge(self, events: DataFrame) -> None:
        batch = logons(events).select(
            "record_id",
            "ingested_at",
            "event_code",
            *DISTINCT_COUNTS.values(),
            *ACCOUNT_DAY_KEYS,
        )
        self.ledger.schema = batch.schema
        # Joining on a hash is null-safe. Account-days matched only by a slot collision are aggregated but not written.
        slot = pmod(xxhash64(*ACCOUNT_DAY_KEYS), _ACCOUNT_DAY_SLOTS).alias("slot")
        by_day, by_slot, by_account = count_by_each_key(
            batch, "log_date", slot, key_bucket(ACCOUNT_KEYS)
        )

        rows_per_day = Counter(dict(by_day.collect()))
        is_affected_day = col("log_date").isin(
            [day for day in rows_per_day if day is not None]
        )
        existing = self.ledger.read().filter(is_affected_day)
        rows_per_day.update(dict(existing.groupBy("log_date").count().collect()))
        self.ledger.append(_find_new_logons(batch, existing, rows_per_day))

        affected_slots = Lookup(by_slot.select("slot"), ["slot"])
        stored = affected_slots.attach(existing.select("*", slot), "inner")
        attempts = _union_with_stored(batch.filter(is_affected_day), stored)
        bucket_counts = by_account.union(
            stored.groupBy(key_bucket(ACCOUNT_KEYS)).count()
        )
        counts = _aggregate_daily_counts(
            attempts, "ingested_at", "in_load", counted=bucket_counts
        )
        self.daily.append(
            counts.filter("in_load")
            .drop("in_load")
            .withColumnRenamed("ingested_at", "last_ingested_at")
        )


def _find_new_logons(
    batch: DataFrame, stored: DataFrame, rows_per_day: Counter
) -> DataFrame:
    """Return the logons in ``batch`` that are not yet stored. Each partition spans few days, to limit output files.

    An anti join is avoided because Spark estimates the size of the stored ids from their compressed files and may
    broadcast millions of them.
    """
    record_keys = ("log_date", "record_id")
    num_partitions = compute_num_partitions(batch.sparkSession, rows_per_day.total())
    partition_id = range_partition_id(
        "log_date", rows_per_day, "record_id", num_partitions
    )
    combined = _union_with_stored(batch, stored.select(*record_keys)).repartitionById(
        num_partitions, partition_id
    )
    # Including the partition id in the window keys avoids an extra shuffle.
    is_new = F.min("in_load").over(Window.partitionBy(*record_keys, partition_id))
    return combined.withColumn("is_new", is_new).filter("is_new").select(*batch.columns)


def _union_with_stored(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Union the batch with the stored rows, flagging batch rows with ``in_load``."""
    incoming = batch.withColumn("in_load", lit(True))
    return incoming.unionByName(
        stored.withColumn("in_load", lit(False)), allowMissingColumns=True
    )


def _aggregate_daily_counts(
    attempts: DataFrame, *carried: str, counted: DataFrame | None = None
) -> DataFrame:
    """Compute the counts and the maximum of each ``carried`` column per account-day.

    Every step uses bounded partition sizes. A non-skewed account is shuffled once and aggregated in one partition.
    This co-locates its days in the output, so each downstream baseline task holds few accounts rather than most.
    Only skewed accounts, whose values may appear in several partitions, are repartitioned again by value, and
    their partial counts are summed.
    """
    projected = attempts.select(
        "record_id",
        "event_code",
        *DISTINCT_COUNTS.values(),
        *ACCOUNT_DAY_KEYS,
        *carried,
    )
    partitioned, num_skewed_rows = repartition_by_key(
        projected, ACCOUNT_KEYS, "record_id", "share", counted
    )
    facts = _facts(partitioned, "share", *carried)
    max_exprs = [F.max(name).alias(name) for name in carried]
    non_skewed_counts = _aggregate_partial_counts(
        facts.filter("share IS NULL"), max_exprs
    )
    if not num_skewed_rows:
        return non_skewed_counts

    spark = attempts.sparkSession
    num_partitions = compute_num_partitions(spark, num_skewed_rows * _FACTS_PER_LOGON)
    # Deduplicate within each salt bucket first, so even a value shared by all logons cannot skew a partition.
    skewed_facts = _deduplicate_facts(facts.filter("share IS NOT NULL"), max_exprs)
    by_value = skewed_facts.withColumn(
        "share", pmod(xxhash64("value"), num_partitions)
    ).repartition(num_partitions, *ACCOUNT_DAY_KEYS, "share")
    partial_counts = _aggregate_partial_counts(by_value, max_exprs).repartition(
        compute_num_partitions(spark, num_skewed_rows), *ACCOUNT_DAY_KEYS
    )
    sum_exprs = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in COUNT_COLUMNS]
    return non_skewed_counts.unionByName(
        partial_counts.groupBy(*ACCOUNT_DAY_KEYS).agg(*sum_exprs, *max_exprs)
    )


def _aggregate_partial_counts(facts: DataFrame, max_exprs: list[Column]) -> DataFrame:
    """Count distinct facts per account-day and salt (``share``). Needs no shuffle if already partitioned that way."""
    return (
        _deduplicate_facts(facts, max_exprs)
        .groupBy(*ACCOUNT_DAY_KEYS, "share")
        .agg(*_fact_count_exprs(), *max_exprs)
        .drop("share")
    )


def _deduplicate_facts(facts: DataFrame, max_exprs: list[Column]) -> DataFrame:
    return (
        facts.groupBy(*ACCOUNT_DAY_KEYS, "share", "measure", "value").agg(*max_exprs)
        if max_exprs
        else facts.distinct()
    )


def _facts(attempts: DataFrame, *carried: str) -> DataFrame:
    """Explode each logon into fact rows: ``measure`` indexes ``COUNT_COLUMNS``, and ``value`` is the value to count."""
    succeeded = col("event_code") == LOGON_SUCCEEDED
    record_id = col("record_id").cast("string")
    values = when(
        succeeded, array(lit(None), record_id, *DISTINCT_COUNTS.values())
    ).otherwise(array(record_id))
    facts = attempts.select(
        *ACCOUNT_DAY_KEYS, *carried, posexplode(values).alias("measure", "value")
    )
    return facts.filter(col("value").isNotNull())


def _fact_count_exprs() -> list[Column]:
    return [
        expr(f"count_if(measure = {index}) AS {name}")
        for index, name in enumerate(COUNT_COLUMNS)
    ]
