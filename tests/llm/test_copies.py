"""Tests for row replication."""

from sluicebox.llm.copies import repeat_rows
from tests.helpers import frame


def test_repeat_rows_supports_arbitrary_counts(spark):
    counts = [0, 1, 1024, 1025, 5000]
    repeated_df = repeat_rows(
        frame(spark, "times bigint", zip(counts)), "times", "copy"
    )
    assert sorted(map(tuple, repeated_df.collect())) == [
        (count, index) for count in counts for index in range(count)
    ]
