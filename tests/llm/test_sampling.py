"""Tests that per-label sample sizes are unaffected by duplicate or null texts."""

import pytest
from pyspark.sql.functions import col, concat, least, lit, when

from sluicebox.llm.sampling import sample_per_label
from tests.llm.corpora import sort_rows


def labelled(spark):
    """Build a DataFrame with varying numbers of distinct texts, duplicates of one text and null texts per label."""
    counts_by_label = {
        "plain": (3000, 0, 0),
        "copied": (1000, 60_000, 0),
        "few": (5, 20_000, 0),
        "blank": (0, 0, 9000),
    }
    df = spark.createDataFrame([(None, "no label")], "lang string, text string")
    for lang, (num_distinct, num_dupes, num_nulls) in counts_by_label.items():
        text = when(
            col("id") < num_distinct + num_dupes,
            concat(lit(lang), least("id", lit(num_distinct - 1))),
        )
        df = df.union(
            spark.range(num_distinct + num_dupes + num_nulls).select(lit(lang), text)
        )
    return df


def test_duplicates_do_not_skew_sample(spark):
    sample_df = sample_per_label(labelled(spark), "lang", 200, seed=1)
    sizes = dict(sample_df.groupBy("lang").count().collect())
    assert sizes.keys() == {"plain", "copied", "few"}
    assert (
        100 <= sizes["plain"] <= 400
        and 100 <= sizes["copied"] <= 400
        and sizes["few"] == 5
    )
    estimates = dict(sample_df.groupBy("lang").sum("weight").collect())
    assert estimates == pytest.approx(
        {"plain": 3000, "copied": 1000, "few": 5}, rel=0.25
    )


def test_sample_is_independent_of_partitioning(spark):
    first, second = (
        sample_per_label(
            labelled(spark).repartition(num_partitions), "lang", 200, seed=1
        )
        for num_partitions in (2, 5)
    )
    assert sort_rows(first.collect()) == sort_rows(second.collect())
