"""Test array expressions against their Python equivalents at lengths spanning power-of-two boundaries."""

import operator
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql.functions import col, lit, sequence, transform

from sluicebox.functions.arrays import count_below, prefix_scan
from tests.helpers import frame


def test_binary_search_and_prefix_sums_match_stdlib(spark):
    arrays_df = frame(
        spark,
        "values array<int>",
        [([i // 2 for i in range(length)],) for length in range(35)],
    )
    values_col = col("values")
    counts_below = transform(
        sequence(lit(-1), lit(18)), lambda value: count_below(values_col, value)
    )
    for values, insertion_points, prefix_sums in arrays_df.select(
        values_col, counts_below, prefix_scan(values_col, operator.add)
    ).collect():
        assert insertion_points == [
            bisect_left(values, value) for value in range(-1, 19)
        ]
        assert prefix_sums == list(accumulate(values))
