"""Column profiling and summary statistics. Binned summaries scan the table twice, the others once."""

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    floor,
    isnull,
    lit,
    posexplode,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from sluicebox.functions.evaluation import evaluate_once
from sluicebox.functions.numbers import finite_number
from sluicebox.functions.text import is_blank

# Prevents floating-point rounding from putting a value on a bin edge into the bin below.
_EDGE_TOLERANCE = 1e-9


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute non-null, null and distinct counts and the mode (ties go to the smallest value) per column."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    value_counts_df = unpivoted_df.groupBy("column_name", "value").agg(
        count("*").alias("cells")
    )
    non_null_count = when(col("value").isNotNull(), col("cells"))
    profile_df = value_counts_df.groupBy("column_name").agg(
        F.sum(non_null_count).alias("filled"),
        F.sum(when(col("value").isNull(), col("cells"))).alias("missing"),
        count("value").alias("distinct_values"),
        F.min(when(non_null_count.isNotNull(), struct(-non_null_count, "value")))[
            "value"
        ].alias("top_value"),
        F.max(non_null_count).alias("top_count"),
    )
    return _ensure_row_per_column(columns, "column_name", profile_df).fillna(
        0, ["filled", "missing", "distinct_values"]
    )


def profile_numeric_strings(
    df: DataFrame, columns: Sequence[str], name_col: str = "column_name"
) -> DataFrame:
    """Profile string columns that should be numeric: blank, numeric and other counts, plus min, max and mean."""
    text = col("text")
    values_df = df.unpivot([], list(columns), name_col, "text")
    values_df = values_df.select(
        name_col, is_blank(text).alias("blank"), finite_number(text).alias("value")
    )
    profile_df = values_df.groupBy(name_col).agg(
        count_if("blank").alias("blank_count"),
        count("value").alias("numeric_count"),
        count_if(~col("blank") & isnull("value")).alias("other_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean_value"),
    )
    return _ensure_row_per_column(columns, name_col, profile_df).fillna(
        0, ["blank_count", "numeric_count", "other_count"]
    )


def summarize_features(
    df: DataFrame, features: Sequence[str], class_col: str, count_col: str
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each feature per class."""
    doubles_df = df.withColumns({name: col(name).cast("double") for name in features})
    return (
        doubles_df.unpivot(class_col, list(features), "feature", "value")
        .groupBy(class_col, "feature")
        .agg(
            count("value").alias(count_col),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def histograms(
    df: DataFrame, features: Sequence[str], class_col: str, bins: int, count_col: str
) -> DataFrame:
    """Count rows per feature, class and bin, using equal-width bins shared across classes."""
    bin_specs = _compute_bin_specs(df, features, bins)
    binned_df = df.withColumns(
        {name: spec.bin_with_edges(name) for name, spec in bin_specs.items()}
    )
    counts_df = (
        binned_df.unpivot(class_col, list(features), "feature", "cell")
        .groupBy("feature", class_col, "cell")
        .count()
    )
    return counts_df.select(
        "feature", class_col, "cell.*", col("count").alias(count_col)
    ).dropna(subset="bin")


def pair_density(
    df: DataFrame, features: Sequence[str], class_col: str, bins: int, count_col: str
) -> DataFrame:
    """Compute a ``bins`` by ``bins`` 2D histogram per class for each pair of features."""
    binned_df = df.withColumns(
        {
            name: spec.bin(name)
            for name, spec in _compute_bin_specs(df, features, bins).items()
        }
    )
    pairs = [f"'{x}', '{y}', `{x}`, `{y}`" for x, y in combinations(features, 2)]
    return (
        binned_df.selectExpr(
            class_col,
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (feature_x, feature_y, bin_x, bin_y)",
        )
        .dropna(subset=["bin_x", "bin_y"])
        .groupBy("feature_x", "feature_y", class_col, "bin_x", "bin_y")
        .agg(count("*").alias(count_col))
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations over rows where both columns are non-null; null if either is constant."""
    values_df = df.select(
        evaluate_once(array(*columns).cast("array<double>")).alias("values")
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    # Spark's corr() would fail the job on a constant column.
    pearson = try_divide(covar_pop("x", "y"), sqrt(var_pop("x") * var_pop("y")))
    correlation = when(
        both_vary, when(col("i") == col("j"), 1.0).otherwise(pearson)
    ).alias("correlation")
    upper_triangle_df = (
        _explode_value_pairs(values_df)
        .filter("i <= j")
        .dropna()
        .groupBy("i", "j")
        .agg(correlation)
    )
    pairs_df = _explode_value_pairs(
        df.sparkSession.range(0, 1, 1, 1).select(lit(list(columns)).alias("values"))
    )
    matrix_df = pairs_df.selectExpr(
        "x AS variable_x", "y AS variable_y", "least(i, j) AS i", "greatest(i, j) AS j"
    )
    return matrix_df.join(upper_triangle_df, ["i", "j"], "left").drop("i", "j")


class _BinSpec(NamedTuple):
    """Equal-width bins from a feature's minimum to its maximum. The last bin includes the maximum."""

    low: float
    width: float
    bins: int

    def bin(self, name: str) -> Column:
        bin_index = floor(
            (col(name) - self.low) * self.bins / (self.width or 1.0) + _EDGE_TOLERANCE
        )
        return (
            when(bin_index >= self.bins, self.bins - 1).otherwise(bin_index).cast("int")
        )

    def bin_with_edges(self, name: str) -> Column:
        bin_index = self.bin(name)
        lower, upper = (
            edge * self.width / self.bins + self.low
            for edge in (bin_index, bin_index + 1)
        )
        return struct(
            bin_index.alias("bin"), lower.alias("bin_low"), upper.alias("bin_high")
        )


def _compute_bin_specs(
    df: DataFrame, features: Sequence[str], bins: int
) -> dict[str, _BinSpec]:
    bounds = df.agg(
        *[array(F.min(name), F.max(name)).cast("array<double>") for name in features]
    ).first()
    return {
        name: _BinSpec(low or 0.0, (high or 0.0) - (low or 0.0), bins)
        for name, (low, high) in zip(features, bounds)
    }


def _explode_value_pairs(df: DataFrame) -> DataFrame:
    """Explode each ``values`` array into all element pairs ``x`` and ``y``, with their indices ``i`` and ``j``."""
    exploded_df = df.select("values", posexplode("values").alias("i", "x"))
    return exploded_df.select("i", "x", posexplode("values").alias("j", "y"))


def _ensure_row_per_column(
    columns: Sequence[str], name_col: str, profile_df: DataFrame
) -> DataFrame:
    """Ensure that ``profile_df`` has a row for every column, even if the input table is empty."""
    names_df = profile_df.sparkSession.tvf.explode(lit(list(columns))).toDF(name_col)
    return names_df.join(profile_df, name_col, "left")
