"""Deterministic train, validation and test splits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from sluicebox.functions.draws import DEFAULT_SEED, uniform


def with_split(
    df: DataFrame,
    key: str,
    test_fraction: float = 0.2,
    val_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split_name``. ``val_fraction`` applies to the non-test rows, so the default split is 64/16/20.

    A row's split depends only on its key, so assignments are stable as the table grows.
    """
    draw = uniform("split", seed, key)
    split = when(draw < test_fraction, "test").when(
        draw < test_fraction + (1 - test_fraction) * val_fraction, "validation"
    )
    return df.withColumn("split_name", split.otherwise("train"))


def filter_by_split(df: DataFrame, *split_names: str) -> DataFrame:
    return df.filter(col("split_name").isin(*split_names))
