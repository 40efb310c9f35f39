"""Exact and approximate quantiles for arbitrarily large columns."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, percentile_approx

SKETCH_ACCURACY = 10_000
MAX_VALUES_TO_SORT = 100_000


def exact_quantile(
    df: DataFrame,
    column: str,
    probability: float,
    accuracy: int = SKETCH_ACCURACY,
    sortable: int = MAX_VALUES_TO_SORT,
    size: int | None = None,
) -> float | None:
    """Return the linearly interpolated quantile of a double column, or None if it has no values.

    Spark's ``percentile`` collects all distinct values in one task. Instead, this uses a quantile sketch to
    bracket the target rank and a count to find the exact ranks of the bounds. Each iteration keeps only
    ``4 / accuracy`` of the values, until at most ``sortable`` remain. ``df`` is scanned several times but
    never shuffled. Pass ``size``, the number of non-missing values, to save one scan.
    """
    values_df = df.select(col(column).alias("value")).dropna()
    size = values_df.count() if size is None else size
    if size == 0:
        return None
    position = Fraction(str(probability)) * (size - 1)
    lower_rank = math.floor(position)
    upper_rank = math.ceil(position)
    bounds = _get_values_at_ranks(
        values_df, size, sorted({lower_rank, upper_rank}), accuracy, sortable
    )
    return bounds[0] + float(position - lower_rank) * (bounds[-1] - bounds[0])


def _get_values_at_ranks(
    df: DataFrame, size: int, ranks: list[int], accuracy: int, sortable: int
) -> list[float]:
    """Return the values at one or two adjacent zero-based ranks."""
    value = col("value")
    if size <= sortable:
        return [
            row.value for row in df.orderBy(value).offset(ranks[0]).take(len(ranks))
        ]
    margin = 2 / accuracy
    probabilities = [
        max(0.0, ranks[0] / size - margin),
        min(1.0, (ranks[-1] + 1) / size + margin),
    ]
    low, high = df.agg(percentile_approx(value, probabilities, accuracy)).first()[0]
    conditions = [value < low, value <= low, value < high, value <= high]
    num_lt_low, num_le_low, num_lt_high, num_le_high = df.agg(
        *map(count_if, conditions)
    ).first()
    rank_ranges = [
        (0, num_lt_low, value < low),
        (num_le_low, num_lt_high, (value > low) & (value < high)),
        (num_le_high, size, value > high),
    ]
    values_by_rank = {rank: low for rank in ranks if num_lt_low <= rank < num_le_low}
    values_by_rank |= {
        rank: high for rank in ranks if num_lt_high <= rank < num_le_high
    }
    for start, end, in_range in rank_ranges:
        relative_ranks = [rank - start for rank in ranks if start <= rank < end]
        if relative_ranks:
            results = _get_values_at_ranks(
                df.filter(in_range), end - start, relative_ranks, accuracy, sortable
            )
            values_by_rank |= {
                start + rank: result for rank, result in zip(relative_ranks, results)
            }
    return [values_by_rank[rank] for rank in ranks]


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Estimate quantiles in a single pass, with a relative rank error of ``1 / accuracy``.

    Returns the ``by`` columns, ``measure`` (the input column name), ``row_count``, ``share`` and ``estimate``.
    """
    probabilities_sql = ", ".join(
        f"{float(probability)}D" for probability in probabilities
    )
    sketches = [
        expr(
            f"percentile_approx(double(`{name}`), array({probabilities_sql}), {accuracy}) AS `{name}`"
        )
        for name in columns
    ]
    wide_df = df.groupBy(*by).agg(count("*").alias("row_count"), *sketches)
    long_df = wide_df.unpivot([*by, "row_count"], list(columns), "measure", "estimates")
    return long_df.selectExpr(
        "*", f"posexplode(array({probabilities_sql})) AS (place, share)"
    ).selectExpr(*by, "measure", "row_count", "share", "estimates[place] AS estimate")
