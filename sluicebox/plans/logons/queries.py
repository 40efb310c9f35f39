"""Logon jobs exposed as queries over a folder of input tables. Any output is written to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from sluicebox.operators.components import FeatureSpace
from sluicebox.operators.isolation_forest import fit_forest
from sluicebox.plans.logons import (
    baselines,
    detector,
    evidence,
    exports,
    hunt,
    rollup,
    yardsticks,
)
from sluicebox.plans.logons.columns import ACCOUNT_DAY_KEYS, BASELINE_COUNTS, FEATURES
from sluicebox.scratch import create_scratch_folder
from sluicebox.sources.catalog import read_table, stream_table
from sluicebox.sources.tables import save_table
from sluicebox.streaming.runner import await_all


def logon_daily_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count successes, failures and distinct machines and sources per account-day over the last 21 days."""
    recent_events = rollup.filter_recent_days(read_table(spark, sf_dir, "logon_events"))
    return save_table(rollup.daily_rollup(recent_events), create_scratch_folder(spark))


def logon_rollup_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up the last 21 days per account-day, using approximate distinct counts."""
    return rollup.approx_daily_rollup(
        rollup.filter_recent_days(read_table(spark, sf_dir, "logon_events"))
    )


def logon_rollup_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process all events as a stream and return the resulting daily table."""
    job = rollup.RollupStream(spark, create_scratch_folder(spark))
    await_all(job.start(stream_table(spark, sf_dir, "logon_events")))
    return job.daily.read()


def logon_first_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each account's first exported row, with null counts filled with 0."""
    return exports.get_first_row_per_account(read_table(spark, sf_dir, "logon_daily"))


def logon_baselines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of four daily counts per account."""
    return baselines.compute_account_baselines(read_table(spark, sf_dir, "logon_daily"))


def logon_baselines_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process all daily counts as a stream and return the resulting baselines."""
    job = baselines.BaselineStream(spark, create_scratch_folder(spark))
    await_all(job.start(stream_table(spark, sf_dir, "logon_daily")))
    return job.baselines.read()


def logon_rows_with_baselines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the account's means and standard deviations to each exported row, to explain its z-scores."""
    daily = read_table(spark, sf_dir, "logon_daily")
    baseline_columns = [
        f"{prefix}_{stat}" for prefix in BASELINE_COUNTS for stat in ("mean", "std")
    ]
    return baselines.with_zscores(daily).select(*daily.columns, *baseline_columns)


def logon_zscores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the six model features for each exported row."""
    return baselines.with_features(read_table(spark, sf_dir, "logon_daily")).select(
        "row_id", *FEATURES
    )


def logon_failure_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank days with above-average failures and at least one success, highest z-score first."""
    return yardsticks.rank_failure_spikes(read_table(spark, sf_dir, "logon_events"))


def logon_zscore_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank and label the active days in the top 1% by summed z-score."""
    return yardsticks.rank_zscore_outliers(read_table(spark, sf_dir, "logon_daily"))


def logon_cutoff_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the 99th percentile of each feature and of the summed z-score."""
    return yardsticks.estimate_thresholds(read_table(spark, sf_dir, "logon_daily"))


def logon_forest_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an isolation forest on the logon features and return one row per node."""
    return fit_forest(logon_zscores(spark, sf_dir), FEATURES, ["row_id"])


def logon_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each exported row's isolation score and flag the top 1% as anomalies."""
    scored = hunt.score_days(read_table(spark, sf_dir, "logon_daily"), ["row_id"])
    return scored.select("row_id", "isolation_score", "score", "anomaly")


def logon_top_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five most anomalous active days, with their raw counts."""
    daily = read_table(spark, sf_dir, "logon_daily")
    return hunt.top_outliers(hunt.score_days(daily, ["row_id"]), ["row_id"]).select(
        "outlier_rank", *daily.columns, "score"
    )


def logon_anomaly_hunt(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return active days with their score, outlier rank, label and three PCA coordinates for plotting."""
    return hunt.detect_anomalies(
        read_table(spark, sf_dir, "logon_daily"), create_scratch_folder(spark)
    )


def logon_hunt_from_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the active account-days of the last 21 days directly from raw events."""
    return hunt.detect_anomalies_from_events(
        read_table(spark, sf_dir, "logon_events"), create_scratch_folder(spark)
    )


def logon_outlier_evidence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report new machines, new source IPs and failures preceding a success for each flagged account-day."""
    flagged = logon_hunt_from_events(spark, sf_dir).filter("anomaly = -1")
    flagged = flagged.select(
        *ACCOUNT_DAY_KEYS, "score", "failed_logons", "successful_logons"
    )
    return evidence.gather_evidence(
        read_table(spark, sf_dir, "logon_events"), flagged, create_scratch_folder(spark)
    )


def logon_score_latest_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the latest day with a saved detector trained on the preceding days."""
    scored = detector.score_latest_day(
        read_table(spark, sf_dir, "logon_daily"), create_scratch_folder(spark)
    )
    return scored.select("row_id", *FEATURES, "score", "anomaly")


def logon_standardize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardize the features of the active days to zero mean and unit variance."""
    features = _load_active_features(spark, sf_dir)
    return features.withColumns(FeatureSpace.measure(features, FEATURES).standardized())


def logon_pca_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the top three principal components of the active days."""
    return FeatureSpace.measure(
        _load_active_features(spark, sf_dir), FEATURES
    ).components(spark, hunt.PLOT_DIMENSIONS)


def logon_pca_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each active day onto the top three principal components."""
    features = _load_active_features(spark, sf_dir)
    pca_columns = FeatureSpace.measure(features, FEATURES).coordinates(
        hunt.PLOT_DIMENSIONS
    )
    return features.withColumns(pca_columns).select("row_id", *pca_columns)


def _load_active_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    features = baselines.with_features(read_table(spark, sf_dir, "logon_daily"))
    return hunt.filter_active_days(features).select("row_id", *FEATURES)
