"""Tests that lookups match a plain join and spread hot keys across partitions when too large to broadcast."""

import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from sluicebox.operators.lookups import BROADCAST_BYTES_CONF, Lookup, fits_broadcast
from sluicebox.operators.translation import ArrayLookup
from tests.helpers import assert_same_rows, collect_by_key, frame


@pytest.fixture
def skewed_rows(spark):
    """Return rows with a matching hot key (7), an unmatched hot key (-1) and many null keys."""
    key_expr = "CASE id % 6 WHEN 0 THEN 7 WHEN 1 THEN 7 WHEN 2 THEN -1 WHEN 3 THEN NULL ELSE id % 1500 END AS key"
    return spark.range(0, 12_000, 1, 12).selectExpr("id", key_expr)


@pytest.fixture
def table(spark):
    return spark.range(1000).selectExpr(
        "id AS key", "if(id = 5, NULL, 'value ' || id) AS value"
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("budget", [0, 2000, 2**20])
def test_attach_matches_plain_join(configure, skewed_rows, table, budget, how):
    configure(BROADCAST_BYTES_CONF, budget)
    lookup = Lookup(table, ["key"])
    assert lookup.is_small == (budget == 2**20)
    assert_same_rows(
        lookup.attach(skewed_rows, how), skewed_rows.join(table, "key", how)
    )


def test_hot_keys_are_spread_across_partitions(configure, skewed_rows, table):
    configure(BROADCAST_BYTES_CONF, 2000)
    joined = (
        Lookup(table, ["key"])
        .attach(skewed_rows)
        .withColumn("task", spark_partition_id())
    )
    partition_counts = collect_by_key(
        joined.groupBy("key").agg(count_distinct("task").alias("tasks")), "key"
    )
    assert [partition_counts[key]["tasks"] for key in (7, -1, None, 4)] == [
        12,
        12,
        12,
        1,
    ]


def test_attach_with_precomputed_key_counts_matches_plain_join(configure, skewed_rows):
    configure(BROADCAST_BYTES_CONF, 2000)
    key_counts = skewed_rows.dropna().groupBy("key").count()
    joined = Lookup(key_counts, ["key"], uses="count").attach(skewed_rows)
    assert_same_rows(joined, skewed_rows.join(key_counts, "key", "left"))


@pytest.mark.usefixtures("either_join")
def test_array_lookup_preserves_order_duplicates_and_empty_arrays(spark, table):
    arrays_df = frame(
        spark,
        "id int, items array<bigint>",
        [(1, [9, -3, 2, 9, 5]), (2, []), (3, [-1]), (4, None)],
    )
    result = collect_by_key(ArrayLookup(table).apply(arrays_df, "items"), "id")
    assert [result[key]["items"] for key in (1, 2, 3, 4)] == [
        ["value 9", "value 2", "value 9"],
        [],
        [],
        [],
    ]


def test_array_lookup_with_large_values_preserves_row_alignment_across_slices(spark):
    lookup_df = spark.range(8).selectExpr(
        "id", "repeat(string(id), if(id = 7, 16000, 1))"
    )
    arrays_df = spark.range(0, 1000, 1, 1).selectExpr(
        "id", "array(id % 7, -1, id % 3) AS items"
    )
    expected = [{"id": i, "items": [str(i % 7), str(i % 3)]} for i in range(1000)]
    assert_same_rows(ArrayLookup(lookup_df).apply(arrays_df, "items"), expected)


def test_broadcast_size_check_includes_nested_values(spark, configure):
    configure(BROADCAST_BYTES_CONF, 10_000)
    nested_expr = "array(named_struct('words', array(repeat('x', {}))))"
    assert fits_broadcast(
        spark.range(2).selectExpr(nested_expr.format(100) + " AS entry")
    )
    assert not fits_broadcast(
        spark.range(2).selectExpr(nested_expr.format(6000) + " AS entry")
    )
