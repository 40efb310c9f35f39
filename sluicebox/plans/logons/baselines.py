"""Per-account baseline statistics and daily z-scores relative to them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import StreamingQuery

from sluicebox.functions.numbers import damped_zscore
from sluicebox.operators.lookups import Lookup
from sluicebox.plans.logons.columns import (
    ACCOUNT_KEYS,
    BASELINE_COUNTS,
    RAW_FEATURES,
    ZSCORE_COLUMNS,
)
from sluicebox.scratch import materialize
from sluicebox.sources.tables import Table
from sluicebox.streaming.runner import AVAILABLE_NOW, StreamConfig, start_append_query


def compute_account_baselines(
    daily_df: DataFrame, counts: dict[str, str] = BASELINE_COUNTS
) -> DataFrame:
    """Compute each count's mean and sample stddev per account, dropping null keys and treating null counts as 0."""
    agg_exprs = []
    for prefix, name in counts.items():
        # Merging partial aggregates can give a constant series a tiny nonzero variance; sign() zeroes it.
        stddev_sql = f"stddev_samp({name}) * sign(double(max({name})) - min({name}))"
        agg_exprs += [
            expr(f"avg({name}) AS {prefix}_mean"),
            expr(f"{stddev_sql} AS {prefix}_std"),
        ]
    cleaned_df = daily_df.dropna(subset=ACCOUNT_KEYS).fillna(
        0, subset=list(counts.values())
    )
    return cleaned_df.groupBy(*ACCOUNT_KEYS).agg(
        count("*").alias("row_count"), *agg_exprs
    )


def with_zscores(
    daily_df: DataFrame,
    baselines_df: DataFrame | None = None,
    counts: dict[str, str] = BASELINE_COUNTS,
) -> DataFrame:
    """Add the account's baseline and a damped z-score per count. By default, baselines come from ``daily_df``.

    Uses an aggregation and a lookup join instead of a window function, which would shuffle all of an account's
    rows to one task.
    """
    if baselines_df is None:
        lookup = Lookup(
            materialize(compute_account_baselines(daily_df, counts)),
            ACCOUNT_KEYS,
            uses="row_count",
        )
    else:
        lookup = Lookup(baselines_df, ACCOUNT_KEYS)
    zscores = {
        f"{prefix}_z": damped_zscore(
            col(name), col(f"{prefix}_mean"), col(f"{prefix}_std")
        )
        for prefix, name in counts.items()
    }
    return lookup.attach(daily_df).withColumns(zscores)


def with_features(
    daily_df: DataFrame, baselines_df: DataFrame | None = None
) -> DataFrame:
    """Add the six non-null model features: four z-scores and two raw counts."""
    raw_exprs = [
        f"double(coalesce({name}, 0)) AS {feature}"
        for feature, name in RAW_FEATURES.items()
    ]
    return with_zscores(daily_df, baselines_df).selectExpr(
        *(f"`{name}`" for name in daily_df.columns), *ZSCORE_COLUMNS, *raw_exprs
    )


def total_zscore() -> Column:
    return expr(" + ".join(ZSCORE_COLUMNS))


class BaselineStream:
    """Incrementally updates the ``baselines`` table in ``output_dir`` from a stream of daily counts.

    The streaming state holds a few running moments per account, so historical data is never rescanned.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.baselines = Table(spark, f"{output_dir}/baselines", ACCOUNT_KEYS)
        self.progress = f"{output_dir}/progress"

    def start(
        self, daily_df: DataFrame, pace: StreamConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        return start_append_query(
            compute_account_baselines(daily_df), self.baselines, self.progress, pace
        )
