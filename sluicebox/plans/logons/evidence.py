"""Supporting evidence from raw events, to help analysts triage flagged account-days.

A flagged account can be heavily skewed, so raw events are never windowed by account.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from sluicebox.operators.lookups import Lookup
from sluicebox.operators.ordering import with_running_total
from sluicebox.operators.partitioning import compute_num_partitions
from sluicebox.plans.logons.columns import ACCOUNT_KEYS, ACCOUNT_DAY_KEYS
from sluicebox.plans.logons.rollup import (
    HISTORY_DAYS,
    LOGON_SUCCEEDED,
    filter_recent_days,
    logons,
)
from sluicebox.scratch import materialize, store
from sluicebox.sources.tables import save_table

# Maps each output array column to the event field whose first-seen values it holds.
_NEW_VALUE_COLUMNS = {"new_computers": "computer", "new_src_ips": "src_ip"}
_ACCOUNT_DAY_KEYS = ["account", "log_date"]


def gather_evidence(
    events: DataFrame, flagged: DataFrame, output: str, days: int = HISTORY_DAYS
) -> DataFrame:
    """Enrich ``flagged`` (one row per account-day) with evidence from the last ``days`` days, then save and return it.

    ``history_days`` counts the account's earlier days with logons. ``new_computers`` and ``new_src_ips`` list the
    values first seen in a successful logon that day. ``top_failure_ip`` is the source IP with the most failures that
    day, with ties broken by sort order. ``failures_before_success`` is the length of the day's longest run of
    consecutive failures that ends in a success.
    """
    # Wrap the account columns in a struct to get a null-safe join key.
    account_key = struct(*ACCOUNT_KEYS).alias("account")
    output_columns = [
        *ACCOUNT_DAY_KEYS,
        *(name for name in flagged.columns if name not in ACCOUNT_DAY_KEYS),
    ]
    flagged = materialize(flagged.select(account_key, *output_columns))
    succeeded = (col("event_code") == LOGON_SUCCEEDED).cast("int").alias("succeeded")
    attempts = logons(filter_recent_days(events, days))
    attempts = attempts.select(
        account_key,
        "log_date",
        "event_time",
        "record_id",
        succeeded,
        *_NEW_VALUE_COLUMNS.values(),
    )
    history = store(
        Lookup(flagged.select("account").distinct(), ["account"]).attach(
            attempts, "inner"
        )
    )
    flagged_day_lookup = Lookup(flagged.select(*_ACCOUNT_DAY_KEYS), _ACCOUNT_DAY_KEYS)
    day_attempts = materialize(
        _deduplicate_records(
            flagged_day_lookup.attach(history.drop("computer"), "inner")
        )
    )

    evidence = flagged
    new_values = _find_first_seen_values(history, flagged_day_lookup)
    for detail_df in (
        _count_history_days(history),
        new_values,
        _top_failure_ip(day_attempts),
        _failure_runs(day_attempts),
    ):
        evidence = evidence.join(detail_df, _ACCOUNT_DAY_KEYS, "left")
    evidence = evidence.select(
        *output_columns,
        zeroifnull("history_days").alias("history_days"),
        *[coalesce(name, array()).alias(name) for name in _NEW_VALUE_COLUMNS],
        "top_failure_ip",
        zeroifnull("failures_before_success").alias("failures_before_success"),
    )
    return save_table(evidence, output)


def _deduplicate_records(attempts: DataFrame) -> DataFrame:
    """Repartition to bound task size, then deduplicate. Duplicates are rare, so a task holds nearly all its input."""
    return attempts.repartition(
        compute_num_partitions(attempts.sparkSession, attempts.count()), "record_id"
    ).distinct()


def _count_history_days(history: DataFrame) -> DataFrame:
    prior_day_count = (
        row_number().over(Window.partitionBy("account").orderBy("log_date")) - 1
    )
    return (
        history.select(*_ACCOUNT_DAY_KEYS)
        .distinct()
        .withColumn("history_days", prior_day_count)
    )


def _find_first_seen_values(
    history: DataFrame, flagged_day_lookup: Lookup
) -> DataFrame:
    values = (
        history.filter("succeeded = 1")
        .unpivot(_ACCOUNT_DAY_KEYS, list(_NEW_VALUE_COLUMNS.values()), "field", "value")
        .dropna()
    )
    first_seen = values.groupBy("account", "field", "value").agg(
        F.min("log_date").alias("log_date")
    )
    array_exprs = [
        sort_array(collect_list(when(col("field") == field, col("value")))).alias(name)
        for name, field in _NEW_VALUE_COLUMNS.items()
    ]
    return (
        flagged_day_lookup.attach(first_seen, "inner")
        .groupBy(*_ACCOUNT_DAY_KEYS)
        .agg(*array_exprs)
    )


def _top_failure_ip(attempts: DataFrame) -> DataFrame:
    counts = (
        attempts.filter("succeeded = 0 AND src_ip IS NOT NULL")
        .groupBy(*_ACCOUNT_DAY_KEYS, "src_ip")
        .count()
    )
    return counts.groupBy(*_ACCOUNT_DAY_KEYS).agg(
        F.min(struct(-col("count"), "src_ip"))["src_ip"].alias("top_failure_ip")
    )


def _failure_runs(attempts: DataFrame) -> DataFrame:
    """Return the length of each account-day's longest run of failures that ends in a success.

    Runs are grouped by the number of prior successes, which a success shares with the failures directly before it.
    """
    running_totals = with_running_total(
        attempts,
        [*_ACCOUNT_DAY_KEYS, "event_time", "record_id"],
        "succeeded",
        "successes",
    )
    runs = running_totals.groupBy(
        *_ACCOUNT_DAY_KEYS, col("successes") - col("succeeded")
    )
    runs = runs.agg(
        count("*").alias("attempts"), F.max("succeeded").alias("got_in")
    ).filter("got_in = 1")
    return runs.groupBy(*_ACCOUNT_DAY_KEYS).agg(
        (F.max("attempts") - 1).alias("failures_before_success")
    )
