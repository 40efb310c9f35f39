"""CLI commands for the logon jobs. Inputs are Parquet files or tables written by another job."""

from pyspark.sql import SparkSession

from sluicebox.plans.logons.baselines import BaselineStream
from sluicebox.plans.logons.columns import ACCOUNT_DAY_KEYS
from sluicebox.plans.logons.detector import AnomalyDetector, train_detector
from sluicebox.plans.logons.evidence import gather_evidence
from sluicebox.plans.logons.exports import load_daily_csv
from sluicebox.plans.logons.hunt import (
    THRESHOLD_QUANTILE,
    detect_anomalies,
    detect_anomalies_from_events,
)
from sluicebox.plans.logons.rollup import (
    HISTORY_DAYS,
    RollupStore,
    RollupStream,
    daily_rollup,
    filter_recent_days,
)
from sluicebox.sources.catalog import SCHEMAS
from sluicebox.sources.tables import stream_table, load_table, save_table
from sluicebox.streaming.runner import StreamConfig, await_all


def load_csv(
    spark: SparkSession, csv: str, output: str, multiline: bool = True
) -> None:
    """Load daily counts from CSV files with headers into a typed table.

    If no field contains a line break, --no-multiline lets Spark split a large file across tasks.
    """
    load_daily_csv(spark, csv, output, multiLine=multiline)


def rollup(
    spark: SparkSession, events: str, output: str, days: int = HISTORY_DAYS
) -> None:
    """Aggregate recent logon events into daily counts per account."""
    save_table(
        daily_rollup(filter_recent_days(load_table(spark, events), days)), output
    )


def merge(spark: SparkSession, events: str, output: str) -> None:
    """Merge a batch of events into the daily table, updating earlier days with late-arriving data."""
    RollupStore(spark, output).merge(load_table(spark, events))


def stream_rollup(
    spark: SparkSession,
    events: str,
    output: str,
    every: str | None = None,
    remember: str | None = None,
) -> None:
    """Incrementally update the daily table as event files arrive."""
    events_stream = stream_table(
        spark, events, SCHEMAS["logon_events"], f"{output}/progress"
    )
    await_all(
        RollupStream(spark, output).start(events_stream, StreamConfig(every, remember))
    )


def stream_baselines(
    spark: SparkSession, daily: str, output: str, every: str | None = None
) -> None:
    """Incrementally update the baselines as daily count files arrive."""
    daily_stream = stream_table(
        spark, daily, SCHEMAS["logon_daily"], f"{output}/progress"
    )
    await_all(BaselineStream(spark, output).start(daily_stream, StreamConfig(every)))


def hunt(
    spark: SparkSession,
    daily: str,
    output: str,
    normal_share: float = THRESHOLD_QUANTILE,
) -> None:
    """Detect, rank and plot the anomalous days in an export of daily counts."""
    detect_anomalies(load_table(spark, daily), output, normal_share)


def hunt_events(
    spark: SparkSession,
    events: str,
    output: str,
    days: int = HISTORY_DAYS,
    normal_share: float = THRESHOLD_QUANTILE,
) -> None:
    """Detect anomalous account-days directly from raw events."""
    detect_anomalies_from_events(load_table(spark, events), output, days, normal_share)


def evidence(
    spark: SparkSession,
    events: str,
    flagged: str,
    output: str,
    days: int = HISTORY_DAYS,
) -> None:
    """Trace flagged account-days, such as the outliers from hunt-events, back to their raw events."""
    gather_evidence(load_table(spark, events), load_table(spark, flagged), output, days)


def learn(
    spark: SparkSession,
    daily: str,
    model: str,
    normal_share: float = THRESHOLD_QUANTILE,
) -> None:
    """Fit and save baselines, an isolation forest and a score threshold from an export or a rollup."""
    history_df = load_table(spark, daily)
    key_columns = ["row_id"] if "row_id" in history_df.columns else ACCOUNT_DAY_KEYS
    train_detector(history_df, key_columns, model, normal_share)


def score(spark: SparkSession, daily: str, model: str, output: str) -> None:
    """Score daily counts with a saved model."""
    save_table(AnomalyDetector(spark, model).score(load_table(spark, daily)), output)
