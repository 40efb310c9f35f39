"""Tests for global ordering and exact quantiles against single-machine reference results."""

import numpy as np
import pytest
from pyspark.sql.functions import desc

from sluicebox.operators.ordering import (
    first_per_key,
    with_row_number,
    with_running_total,
    shuffle_rows,
    top_n_per_group,
)
from sluicebox.operators.quantiles import exact_quantile
from tests.helpers import assert_same_rows, frame, get_physical_plan, collect_rows


@pytest.fixture(autouse=True)
def several_ranges(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_row_numbers_are_global_across_range_partitions(spark):
    df = spark.range(0, 5000, 1, 7).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 11) AS score"
    )
    numbered = with_row_number(df, [desc("score"), "id"], "place")
    expected = sorted(collect_rows(df), key=lambda row: (-row["score"], row["id"]))
    assert_same_rows(
        numbered,
        [row | {"place": position} for position, row in enumerate(expected, start=1)],
    )
    assert numbered.rdd.getNumPartitions() > 1


def test_running_total(spark):
    df = spark.range(0, 1000, 1, 3).selectExpr("id", "id % 5 AS weight")
    totals = [
        row.total
        for row in with_running_total(df, ["id"], "weight", "total")
        .orderBy("id")
        .collect()
    ]
    assert totals == np.cumsum(np.arange(1000) % 5).tolist()


def test_row_number_and_quantile_handle_empty_input(spark):
    empty_df = spark.range(0).selectExpr("double(id) AS value")
    assert with_row_number(empty_df, ["value"], "place").dtypes == [
        ("value", "double"),
        ("place", "bigint"),
    ]
    assert exact_quantile(empty_df, "value", 0.99) is None


def test_shuffle_rows_depends_only_on_keys_and_seed(spark):
    def get_positions(num_partitions: int, seed: int) -> list[int]:
        shuffled = shuffle_rows(
            spark.range(0, 2000, 1, num_partitions), ["id"], "place", seed
        )
        return [row.place for row in shuffled.orderBy("id").collect()]

    positions = get_positions(1, seed=1)
    assert sorted(positions) == list(range(1, 2001))
    assert positions == get_positions(7, seed=1) != get_positions(7, seed=2)
    assert abs(np.corrcoef(positions, range(2000))[0, 1]) < 5 / 2000**0.5


def test_first_per_key_returns_entire_first_row(spark):
    df = frame(
        spark,
        "key string, id int, value int",
        [("a", 2, 5), ("a", 1, None), (None, 4, 1), (None, 3, 2)],
    )
    assert set(first_per_key(df, ["key"], "id").collect()) == {
        ("a", 1, None),
        (None, 3, 2),
    }


def test_top_n_per_group_limits_before_shuffle(spark):
    top = top_n_per_group(
        spark.range(100).selectExpr("id", "id % 2 AS key"), ["key"], ["id"], 3, "place"
    )
    assert "Partial" in get_physical_plan(top)
    assert sorted(row.id for row in top.collect()) == list(range(6))


SAMPLES = {
    "one value": [3.0],
    "two values": [1.0, 2.0],
    "constant": [0.25] * 500,
    "spread": np.random.default_rng(1).normal(size=3001).tolist(),
    "a third tied": [0.5] * 1000 + np.random.default_rng(2).random(2000).tolist(),
    "few levels": np.random.default_rng(3).integers(0, 4, 3000).astype(float).tolist(),
}


@pytest.mark.parametrize("name", SAMPLES)
def test_quantile_is_exact_with_low_accuracy_sketch(spark, name):
    df = frame(spark, "value double", [(value,) for value in [*SAMPLES[name], None]])
    for probability in (0, 0.5, 0.99, 1):
        actual = exact_quantile(df, "value", probability, accuracy=50, sortable=40)
        assert actual == pytest.approx(
            np.quantile(SAMPLES[name], probability), abs=1e-12
        )
