"""Partitioning helpers that give expensive per-row work enough parallelism."""

import math
import re
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    grouping,
    lit,
    pmod,
    when,
    xxhash64,
)

from sluicebox.scratch import materialize

ROWS_PER_TASK_CONF = "spark.sluicebox.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

_MIN_BYTES_PER_TASK = 512 * 2**10
# Keys are counted by hash bucket, so the counts table stays small regardless of key cardinality.
_NUM_KEY_BUCKETS = 2**16
# Salted groups are hash-partitioned, which is balanced only if each task gets several.
_SHARES_PER_TASK = 8


def spread(df: DataFrame) -> DataFrame:
    """Repartition a table with few row groups across the available cores.

    Skips the shuffle if the table is large enough to use every core, or already has a file per task.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    num_tasks = min(num_cores, math.ceil(size_bytes / _MIN_BYTES_PER_TASK))
    # Check the size first to avoid listing the many files of a large table.
    if (
        num_tasks <= 1
        or size_bytes >= num_cores * _bytes_per_scan_task(spark)
        or len(df.inputFiles()) >= num_tasks
    ):
        return df
    return df.repartition(num_tasks)


def compute_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return the partition count for ``num_rows`` at the configured rows per task, with at least one per core."""
    return max(
        math.ceil(num_rows / _get_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )


def count_by_each_key(df: DataFrame, *keys: Column | str) -> list[DataFrame]:
    """Compute ``df.groupBy(key).count()`` for each of ``keys`` in a single pass."""
    keys_df = df.select(*keys)
    key_cols = keys_df.columns
    grouping_flags = [(grouping(name) == 0).alias(f"_by_{name}") for name in key_cols]
    groups = keys_df.groupingSets([[name] for name in key_cols], *key_cols)
    counts_df = materialize(groups.agg(count("*").alias("count"), *grouping_flags))
    return [
        counts_df.filter(col(f"_by_{name}")).select(name, "count") for name in key_cols
    ]


def range_partition_id(
    key: str, key_counts: Mapping[object, int], split_on: str, tasks: int
) -> Column:
    """Return each row's partition id for ``repartitionById``, giving evenly sized range partitions of ``key``.

    ``key_counts`` has the row count per value of the low-cardinality key, which ``repartitionByRange`` would need an
    extra scan to estimate. A value may span several partitions; its rows with the same ``split_on`` stay together.
    """
    values = sorted(key_counts.keys() - {None})
    # Null sorts first, at index 0.
    counts = [key_counts.get(None, 1), *(key_counts[value] for value in values)]
    *offsets, total = accumulate(counts, initial=0)
    key_index = coalesce(array_position(lit(values), col(key)), lit(0)).cast("int")
    row_position = lit(offsets)[key_index] + pmod(
        xxhash64(split_on), lit(counts)[key_index]
    )
    return (row_position * tasks / total).cast("int")


def key_bucket(keys: Sequence[str]) -> Column:
    """Return the hash bucket that ``repartition_by_key`` uses to count rows."""
    return pmod(xxhash64(*keys), _NUM_KEY_BUCKETS).alias("_bucket")


def repartition_by_key(
    df: DataFrame,
    keys: Sequence[str],
    split_on: str,
    salt_col: str,
    counts_df: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Repartition by ``keys`` into as many bounded-size partitions as needed, salting skewed keys.

    ``df`` is read twice unless ``counts_df`` provides its ``count`` per ``key_bucket``, fully or partially aggregated.

    Skewed keys get a salt in the new column ``salt_col``; a key's rows with the same ``split_on`` stay together.
    The salt is null for all other keys. Grouping by ``keys`` and ``salt_col`` needs no further shuffle.
    Returns the repartitioned DataFrame and the number of salted rows.
    """
    spark = df.sparkSession
    bucketed_df = df.withColumn("_bucket", key_bucket(keys))
    if counts_df is None:
        sizes_df = materialize(bucketed_df.groupBy("_bucket").count())
    else:
        sizes_df = materialize(
            counts_df.groupBy("_bucket").agg(F.sum("count").alias("count"))
        )
    splits_df = sizes_df.withColumn(
        "_shares", ceil(col("count") * _SHARES_PER_TASK / _get_rows_per_task(spark))
    )
    is_skewed = col("_shares") > 1
    total_rows, salted_rows = splits_df.agg(
        F.sum("count"), F.sum(when(is_skewed, col("count")))
    ).first()
    joined_df = bucketed_df.join(
        broadcast(splits_df.filter(is_skewed).drop("count")), "_bucket", "left"
    )
    salted_df = joined_df.select(
        *df.columns, pmod(xxhash64(split_on), "_shares").alias(salt_col)
    )
    return (
        salted_df.repartition(
            compute_num_partitions(spark, total_rows or 0), *keys, salt_col
        ),
        salted_rows or 0,
    )


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))


def _bytes_per_scan_task(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes").strip().lower()
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
