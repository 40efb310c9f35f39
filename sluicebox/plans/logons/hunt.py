"""Anomaly detection on account-days using an isolation forest."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    lit,
    sort_array,
    struct,
    when,
)

from sluicebox.operators.components import FeatureSpace
from sluicebox.operators.isolation_forest import (
    fit_forest,
    flag_anomalies,
    with_isolation_scores,
)
from sluicebox.operators.ordering import top_n_rows, with_row_number
from sluicebox.operators.quantiles import exact_quantile
from sluicebox.plans.logons.baselines import with_features
from sluicebox.plans.logons.columns import (
    ACCOUNT_KEYS,
    ACCOUNT_DAY_KEYS,
    COUNT_COLUMNS,
    FEATURES,
)
from sluicebox.plans.logons.rollup import HISTORY_DAYS, daily_rollup, filter_recent_days
from sluicebox.scratch import store
from sluicebox.session import run_concurrently
from sluicebox.sources.tables import save_table

logger = logging.getLogger(__name__)

THRESHOLD_QUANTILE = 0.99
PLOT_DIMENSIONS = 3
MAX_REPORTED_OUTLIERS = 5


def filter_active_days(daily: DataFrame) -> DataFrame:
    """Return the rows with at least one successful logon."""
    return daily.filter(col("successful_logons") > 0)


def account_label() -> Column:
    """Build a '<domain> <user>' label, using 'nan' for null names."""
    return concat_ws(" ", *[coalesce(name, lit("nan")) for name in ACCOUNT_KEYS])


def score_days(
    daily: DataFrame, keys: Sequence[str], quantile: float = THRESHOLD_QUANTILE
) -> DataFrame:
    """Fit an isolation forest on all rows and add the features, ``isolation_score``, ``score`` and ``anomaly``.

    ``keys`` uniquely identify a row. Only rows scoring above the given ``quantile`` can be flagged with -1.
    The wide rows are written to Parquet once, so downstream steps benefit from column pruning.
    """
    features = with_features(daily)
    row_count = daily.count()
    scored = store(
        with_isolation_scores(
            features, fit_forest(features, FEATURES, keys, size=row_count), FEATURES
        )
    )
    return flag_anomalies(
        scored, exact_quantile(scored, "isolation_score", quantile, size=row_count)
    )


def top_outliers(
    scored: DataFrame, keys: Sequence[str], limit: int = MAX_REPORTED_OUTLIERS
) -> DataFrame:
    """Return the highest-scoring flagged active days, with their ``outlier_rank``."""
    return top_n_rows(
        filter_active_days(scored).filter("anomaly = -1"),
        [desc("score"), *keys],
        limit,
        "outlier_rank",
    )


def detect_anomalies(
    daily: DataFrame, output: str, quantile: float = THRESHOLD_QUANTILE
) -> DataFrame:
    """Score a daily export, and add ranks, labels and PCA coordinates to its active days for plotting.

    Days without a successful logon are used for training but are not reported. Overwrites the ``outliers``,
    ``report`` and ``coordinates`` tables in ``output``, and returns ``coordinates``.
    """
    active = filter_active_days(score_days(daily, ["row_id"], quantile))
    jobs = partial(_report_outliers, active, ["row_id"], output), partial(
        FeatureSpace.measure, active, FEATURES
    )
    ranked, feature_space = run_concurrently(daily.sparkSession, *jobs)
    outliers = ranked.withColumn("label", account_label())
    inliers = active.filter(col("anomaly") == 1).withColumn(
        "label", lit("non-anomalous")
    )
    pca_columns = feature_space.coordinates(PLOT_DIMENSIONS)
    projected = outliers.unionByName(inliers, allowMissingColumns=True).withColumns(
        pca_columns
    )
    columns = [
        "row_id",
        *ACCOUNT_DAY_KEYS,
        "score",
        "anomaly",
        "outlier_rank",
        "label",
        *pca_columns,
    ]
    return save_table(projected.select(*columns), f"{output}/coordinates")


def detect_anomalies_from_events(
    events: DataFrame,
    output: str,
    days: int = HISTORY_DAYS,
    quantile: float = THRESHOLD_QUANTILE,
) -> DataFrame:
    """Roll up the last ``days`` days of raw events, score them and return the active account-days.

    Overwrites the ``daily``, ``outliers`` and ``report`` tables in ``output``.
    """
    daily = save_table(
        daily_rollup(filter_recent_days(events, days)), f"{output}/daily"
    )
    active = filter_active_days(score_days(daily, ACCOUNT_DAY_KEYS, quantile))
    _report_outliers(active, ACCOUNT_DAY_KEYS, output)
    return active.select(
        *ACCOUNT_DAY_KEYS,
        "failed_logons",
        "successful_logons",
        *FEATURES,
        "score",
        "anomaly",
    )


def _report_outliers(active: DataFrame, keys: Sequence[str], output: str) -> DataFrame:
    """Rank and save the flagged rows, and write a one-row report with the outlier count and the top five."""
    outliers = with_row_number(
        active.filter(col("anomaly") == -1), [desc("score"), *keys], "outlier_rank"
    )
    output_columns = [
        "outlier_rank",
        *dict.fromkeys([*keys, *ACCOUNT_DAY_KEYS]),
        *COUNT_COLUMNS,
        "score",
    ]
    save_table(outliers.select(*output_columns), f"{output}/outliers")
    top_rows = collect_list(
        when(col("outlier_rank") <= MAX_REPORTED_OUTLIERS, struct(*output_columns))
    )
    summary = outliers.agg(
        count("*").alias("outliers"), sort_array(top_rows).alias("top_outliers")
    )
    report = save_table(summary, f"{output}/report").first()
    logger.info(
        "%d outliers; the highest scores: %s", report.outliers, report.top_outliers
    )
    return outliers
