"""Bounded stratified sampling of labelled texts for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, lit, when, zeroifnull

from sluicebox.functions.draws import uniform
from sluicebox.operators.lookups import Lookup
from sluicebox.scratch import materialize


def sample_per_label(
    labelled_docs: DataFrame, label_col: str, size: int, seed: int
) -> DataFrame:
    """Sample about ``size`` distinct texts per label, or all of them if a label has fewer.

    Returns (``label_col``, text, population, weight), where ``population`` is the label's total row count and
    ``weight`` is the inverse sampling rate. Rows with a null label or text are dropped. Sampling is based on a hash of
    the text, so it is independent of ids and partitioning, and only the sample is shuffled.

    The first pass assumes there are no duplicates. If duplicates leave a label with fewer than half of ``size`` texts,
    its distinct count is estimated from the sample and it is resampled at the adjusted rate.
    """
    texts = labelled_docs.select(label_col, "text").filter(isnotnull(label_col))
    label_stats = texts.groupBy(label_col).agg(
        count("*").alias("population"), (count("*") / size).alias("weight")
    )
    weight = col("weight")
    sample_count = zeroifnull("count")
    is_undersampled = (weight > 1) & (2 * sample_count < size)
    while True:
        label_stats = materialize(
            label_stats.select(
                label_col, "population", greatest(weight, lit(1.0)).alias("weight")
            )
        )
        sample = materialize(_draw(texts, label_stats, label_col, seed))
        label_stats = label_stats.join(
            sample.groupBy(label_col).count(), label_col, "left"
        )
        if label_stats.filter(is_undersampled).isEmpty():
            return sample
        label_stats = label_stats.withColumn(
            "weight",
            when(is_undersampled, weight * (sample_count + 1) / (size + 1)).otherwise(
                weight
            ),
        )


def _draw(
    texts: DataFrame, label_stats: DataFrame, label_col: str, seed: int
) -> DataFrame:
    """Sample the distinct texts of each label with probability ``1 / weight``."""
    random_value = uniform("sample", seed, "text")
    min_weight = label_stats.agg(F.min("weight")).first()[0]
    # This filter does not depend on the label, so Spark applies it before the join with the label statistics.
    candidates = texts.filter(isnotnull("text") & (random_value * min_weight < 1))
    weighted = Lookup(label_stats, [label_col], uses="population").attach(
        candidates, "inner"
    )
    return weighted.filter(random_value * col("weight") < 1).distinct()
