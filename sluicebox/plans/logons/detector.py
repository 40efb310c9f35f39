"""Persisted baselines, isolation forest and score threshold for scoring new days without retraining."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sluicebox.operators.isolation_forest import (
    fit_forest,
    flag_anomalies,
    with_isolation_scores,
)
from sluicebox.operators.quantiles import exact_quantile
from sluicebox.plans.logons.baselines import compute_account_baselines, with_features
from sluicebox.plans.logons.columns import FEATURES
from sluicebox.plans.logons.hunt import THRESHOLD_QUANTILE
from sluicebox.scratch import materialize
from sluicebox.sources.tables import load_table, save_table
from sluicebox.sources.versions import get_current_version_path, new_version


def train_detector(
    history_df: DataFrame,
    key_columns: Sequence[str],
    model_dir: str,
    threshold_quantile: float = THRESHOLD_QUANTILE,
) -> None:
    """Train on daily counts uniquely keyed by ``key_columns`` and save as the current version in ``model_dir``."""
    spark = history_df.sparkSession
    with new_version(spark, model_dir) as version_path:
        baselines_df = save_table(
            compute_account_baselines(history_df), f"{version_path}/baselines"
        )
        features_df = materialize(
            with_features(history_df, baselines_df).select(*key_columns, *FEATURES)
        )
        forest_df = save_table(
            fit_forest(features_df, FEATURES, key_columns), f"{version_path}/forest"
        )
        scores_df = materialize(
            with_isolation_scores(features_df, forest_df, FEATURES).select(
                "isolation_score"
            )
        )
        cutoff = exact_quantile(scores_df, "isolation_score", threshold_quantile)
        save_table(
            spark.sql("SELECT double(:cutoff) AS cutoff", {"cutoff": cutoff}),
            f"{version_path}/cutoff",
        )


class AnomalyDetector:
    """Loads and applies the current model version saved by ``train_detector`` in ``model_dir``."""

    def __init__(self, spark: SparkSession, model_dir: str):
        version_path = get_current_version_path(spark, model_dir)
        self.baselines = load_table(spark, f"{version_path}/baselines")
        self.forest = load_table(spark, f"{version_path}/forest")
        self.cutoff = load_table(spark, f"{version_path}/cutoff").first().cutoff

    def score(self, daily_df: DataFrame) -> DataFrame:
        """Add the features, ``isolation_score``, ``score`` and ``anomaly``. Rows are scored independently."""
        features_df = with_features(daily_df, self.baselines)
        return flag_anomalies(
            with_isolation_scores(features_df, self.forest, FEATURES), self.cutoff
        )


def score_latest_day(daily_df: DataFrame, model_dir: str) -> DataFrame:
    """Train and save a detector on all days before the latest, then score the latest day."""
    latest_date = lit(daily_df.agg(F.max("log_date")).first()[0])
    train_detector(
        daily_df.filter(col("log_date") < latest_date), ["row_id"], model_dir
    )
    return AnomalyDetector(daily_df.sparkSession, model_dir).score(
        daily_df.filter(col("log_date") == latest_date)
    )
