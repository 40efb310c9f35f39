"""Model-free statistical rankings for comparison with the isolation forest results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from sluicebox.operators.ordering import with_row_number
from sluicebox.operators.quantiles import estimate_quantiles, exact_quantile
from sluicebox.plans.logons.baselines import total_zscore, with_features, with_zscores
from sluicebox.plans.logons.columns import ACCOUNT_KEYS, ACCOUNT_DAY_KEYS, FEATURES
from sluicebox.plans.logons.hunt import (
    THRESHOLD_QUANTILE,
    account_label,
    filter_active_days,
)
from sluicebox.plans.logons.rollup import LOGON_FAILED, logons
from sluicebox.scratch import materialize

# Round scores before ranking so that floating-point error cannot break ties.
_RANKING_DECIMALS = 6


def rank_failure_spikes(events: DataFrame) -> DataFrame:
    """Rank account-days with more failures than the account's average and at least one successful logon."""
    failed = col("event_code") == LOGON_FAILED
    records = (
        logons(events)
        .dropna(subset=ACCOUNT_KEYS)
        .select("record_id", *ACCOUNT_DAY_KEYS, "event_code")
        .distinct()
    )
    daily = records.groupBy(*ACCOUNT_DAY_KEYS).agg(
        count_if(failed).alias("failed_logons"),
        count_if(~failed).alias("successful_logons"),
    )
    scored = with_zscores(materialize(daily), counts={"failed": "failed_logons"})
    scored = scored.select(
        *daily.columns, F.round("failed_z", _RANKING_DECIMALS).alias("failed_z")
    )
    spikes = filter_active_days(scored).filter(col("failed_z") > 0)
    return with_row_number(spikes, [desc("failed_z"), *ACCOUNT_DAY_KEYS], "spike_rank")


def rank_zscore_outliers(
    daily: DataFrame, quantile: float = THRESHOLD_QUANTILE
) -> DataFrame:
    """Rank the active days whose summed z-score exceeds the given ``quantile`` of all days."""
    total = F.round(total_zscore(), _RANKING_DECIMALS).alias("total")
    label = account_label().alias("label")
    totals = materialize(
        with_zscores(daily).select(
            "row_id", label, "log_date", "successful_logons", total
        )
    )
    threshold = exact_quantile(totals, "total", quantile) or 0.0
    flagged = filter_active_days(totals).filter(col("total") > threshold)
    ranked = with_row_number(flagged, [desc("total"), "row_id"], "outlier_rank")
    score = (col("total") - threshold).alias("score")
    outlier_count = ranked.agg(count("*")).scalar().alias("outlier_count")
    return ranked.select(
        "row_id", "label", "log_date", score, "outlier_rank", outlier_count
    )


def estimate_thresholds(
    daily: DataFrame, quantile: float = THRESHOLD_QUANTILE
) -> DataFrame:
    """Estimate the given ``quantile`` of each feature and of the summed z-scores in one pass."""
    features = with_features(daily).withColumn("total", total_zscore())
    estimates = estimate_quantiles(features, [*FEATURES, "total"], [quantile])
    return estimates.select("measure", "row_count", col("estimate").alias("cutoff"))
