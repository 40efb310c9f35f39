"""Tests that tables are repartitioned only when cores would be idle, and that range partitions are balanced."""

import pytest
from pyspark.sql.functions import col, count, count_distinct, sha2, spark_partition_id

from sluicebox.operators.partitioning import (
    count_by_each_key,
    spread,
    range_partition_id,
)
from tests.helpers import get_physical_plan


@pytest.mark.parametrize(("files", "is_shuffled"), [(1, True), (8, False)])
def test_spread_uses_all_cores_and_shuffles_only_when_needed(
    spark, tmp_path, files, is_shuffled
):
    texts = spark.range(0, 40_000, 1, files).select(
        sha2(col("id").cast("string"), 512).alias("text")
    )
    texts.write.parquet(str(tmp_path / "texts"))
    df = spread(spark.read.parquet(str(tmp_path / "texts")))
    assert ("Exchange" in get_physical_plan(df)) == is_shuffled
    partition_sizes = dict(df.groupBy(spark_partition_id()).count().collect())
    assert (
        len(partition_sizes) >= spark.sparkContext.defaultParallelism
        and sum(partition_sizes.values()) == 40_000
    )


def test_count_by_each_key_counts_nulls_separately_per_key(spark):
    df = spark.range(6).selectExpr(
        "nullif(id % 2, 0) AS odd", "nullif(id % 3, 0) AS third"
    )
    counts = [
        dict(counts_df.collect()) for counts_df in count_by_each_key(df, "odd", "third")
    ]
    assert counts == [{None: 3, 1: 3}, {None: 2, 1: 2, 2: 2}]


@pytest.mark.parametrize("crowded", ["NULL", "7"])
def test_range_partitions_are_balanced_with_skewed_key(spark, crowded):
    df = spark.range(20_000).selectExpr(
        "id", f"if(id < 10000, {crowded}, id % 20) AS day"
    )
    partition_id = range_partition_id(
        "day", dict(df.groupBy("day").count().collect()), "id", 10
    )
    stats = df.groupBy(partition_id.alias("task")).agg(
        count("*").alias("size"), count_distinct("day").alias("days")
    )
    partition_ids, sizes, day_counts = zip(*sorted(stats.collect()))
    assert (
        partition_ids == tuple(range(10))
        and max(sizes) < 2200
        and sum(day_counts) <= 30
    )
