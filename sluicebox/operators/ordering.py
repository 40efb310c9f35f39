"""Global row numbers and running totals, computed without moving the table into a single partition.

Rows are range-partitioned and sorted. Only per-partition totals are collected to the driver, where they become
the offsets of later partitions. ``order_by`` must have no ties, or tied rows could be reordered between runs.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from sluicebox.functions.draws import DEFAULT_SEED, random_key
from sluicebox.scratch import materialize


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add the column ``name`` with a 1-based global row number, ordered by ``order_by``."""
    sorted_df = _sort_into_range_partitions(df, order_by)
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(count("*"), F.min("_serial")).collect()
    )
    starts = accumulate((row_count for _, row_count, _ in partition_stats), initial=1)
    offsets = {
        partition_id: start - min_id
        for (partition_id, _, min_id), start in zip(partition_stats, starts)
    }
    return sorted_df.withColumn(
        name, col("_serial") + _lookup_by_partition(offsets)
    ).drop("_range", "_serial")


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, name: str
) -> DataFrame:
    """Add the column ``name`` with the cumulative sum of the integer ``value_col``, including the current row."""
    sorted_df = _sort_into_range_partitions(df, order_by)
    partition_totals = sorted(
        sorted_df.groupBy("_range").agg(F.sum(value_col)).collect()
    )
    starts = accumulate((total for _, total in partition_totals), initial=0)
    offsets = {
        partition_id: start
        for (partition_id, _), start in zip(partition_totals, starts)
    }
    local_total = F.sum(value_col).over(Window.partitionBy("_range").orderBy("_serial"))
    return sorted_df.withColumn(name, local_total + _lookup_by_partition(offsets)).drop(
        "_range", "_serial"
    )


def shuffle_rows(
    df: DataFrame, keys: Sequence[str], name: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Number the rows from 1 in a random order that depends only on ``keys`` and the seed."""
    return with_row_number(df, [random_key("shuffle", seed, *keys), *keys], name)


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, name: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, numbered from 1. Each task keeps only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(name, row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    name: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark applies the limit in each task before the shuffle, so no partition receives all of a large group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, rank).filter(col(name) <= n)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the smallest ``order_by`` value."""
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(min_by(struct(*value_cols), order_by).alias("_row"))
        .select(*keys, "_row.*")
    )


def _sort_into_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    # Checkpoint to fix the range boundaries, which Spark would otherwise resample for each job.
    position_cols = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(position_cols))


def _lookup_by_partition(values: dict[int, int]) -> Column:
    values_sql = ", ".join(
        f"{values.get(partition_id, 0)}L"
        for partition_id in range(max(values, default=0) + 1)
    )
    return expr(f"array({values_sql})[_range]")
