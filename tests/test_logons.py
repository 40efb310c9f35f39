"""Tests for the logon jobs: incremental and batch equivalence, and anomaly detection."""

import math
import re
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import (
    col,
    explode,
    input_file_name,
    lit,
    sequence,
    spark_partition_id,
)

from sluicebox.operators.partitioning import ROWS_PER_TASK_CONF
from sluicebox.plans.logons import (
    baselines,
    detector,
    evidence,
    exports,
    hunt,
    queries,
    rollup,
)
from sluicebox.plans.logons.columns import (
    ACCOUNT_DAY_KEYS,
    COUNT_COLUMNS,
    FEATURES,
    ZSCORE_COLUMNS,
)
from sluicebox.sources.catalog import read_table, stream_table
from sluicebox.sources.tables import load_table
from sluicebox.streaming.runner import await_all
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    crash_after_write,
    deliver,
    make_table,
    with_row_counter,
    get_physical_plan,
    collect_rows,
    run_reference_sql,
)

START = datetime(2025, 3, 1, 23, 30, tzinfo=UTC)


def make_event(record_id, day_offset, user="ann", code=4624, computer="pc1") -> dict:
    timestamps = {
        "event_time": START + timedelta(days=day_offset),
        "ingested_at": START + timedelta(days=40, seconds=record_id),
    }
    account = {"dst_domain": "D", "dst_user": user}
    return (
        {"record_id": record_id, "event_code": code, "computer": computer}
        | account
        | timestamps
    )


# Later batches include a duplicate record, a repeated computer and late-arriving events.
EVENT_BATCHES = [
    [
        make_event(1, 0),
        make_event(1, 0),
        make_event(2, 0, code=4625),
        make_event(3, 0, user=None),
        make_event(4, 0, code=4634),
    ],
    [
        make_event(5, 30),
        make_event(6, 30, user="Ann", computer=""),
        make_event(7, 30, computer=None),
    ],
    [
        make_event(1, 0),
        make_event(8, 0),
        make_event(9, 0, computer="pc2"),
        make_event(10, 10, user=None),
    ],
]


@pytest.fixture
def loads(spark):
    return [make_table(spark, "logon_events", rows) for rows in EVENT_BATCHES]


@pytest.fixture
def all_events(spark):
    return make_table(spark, "logon_events", sum(EVENT_BATCHES, []))


@pytest.fixture(scope="module")
def daily(spark, tables):
    return read_table(spark, tables, "logon_daily")


def test_rollup_counts_distinct_records_and_computers(all_events):
    first_day = rollup.daily_rollup(all_events).where(
        "dst_user = 'ann' AND log_date = '2025-03-01'"
    )
    assert first_day.select(*COUNT_COLUMNS).collect() == [(1, 3, 2, 0, 0, 0)]


def test_lookback_window_ends_at_latest_logon(spark):
    events = make_table(
        spark,
        "logon_events",
        [
            make_event(1, 9),
            make_event(2, 10),
            make_event(3, 30),
            make_event(4, 35, code=4634),
        ],
    )
    days = rollup.daily_rollup(rollup.filter_recent_days(events)).select("log_date")
    assert sorted(row.log_date for row in days.collect()) == [
        date(2025, 3, 11),
        date(2025, 3, 31),
    ]
    assert rollup.daily_rollup(rollup.filter_recent_days(events, days=1)).count() == 1


def test_approx_rollup_is_accurate_for_high_cardinality_account(spark):
    template = make_table(spark, "logon_events", [make_event(0, 0)])
    events = template.withColumn("record_id", explode(sequence(lit(1), lit(150_000))))
    events = events.withColumn(
        "computer", (col("record_id") % 100_000).cast("string")
    ).repartition(4)
    (row,) = rollup.approx_daily_rollup(events).collect()
    assert (row.successful_logons, row.src_ip_successful_access) == (150_000, 0)
    assert row.computers_successful_access == pytest.approx(100_000, rel=0.03)
    assert rollup.approx_daily_rollup(events.union(events)).collect() == [row]


def test_rollup_stream_matches_batch_after_crash(spark, tmp_path, loads, all_events):
    job = rollup.RollupStream(spark, str(tmp_path / "job"))

    def run_stream() -> None:
        await_all(
            job.start(
                stream_table(spark, str(tmp_path), "logon_events", bytes_per_batch=1)
            )
        )

    deliver(loads[0], tmp_path / "logon_events.parquet")
    crash_after_write(job.daily, run_stream)
    for batch_df in loads[1:]:
        deliver(batch_df, tmp_path / "logon_events.parquet")
    run_stream()
    assert_same_rows(job.daily.read(), rollup.daily_rollup(all_events))


def test_rollup_stream_deduplicates_and_distinguishes_null_from_empty_string(
    spark, tmp_path, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    names = [None, "", "-", "a", "A"]
    rows = [
        make_event(i, i % 2, names[i % 5], computer=names[i // 10 % 5])
        | {"src_ip": "a"}
        for i in range(100)
    ]
    deliver(
        make_table(spark, "logon_events", rows + rows[::3]),
        tmp_path / "logon_events.parquet",
    )
    counts = queries.logon_rollup_stream(spark, str(tmp_path)).select(
        "dst_user", *COUNT_COLUMNS
    )
    assert Counter(counts.collect()) == {(user, 0, 10, 4, 1, 0, 0): 2 for user in names}


def test_merge_is_idempotent_and_rewrites_only_changed_rows(
    spark, tmp_path, monkeypatch, loads, all_events
):
    store = rollup.RollupStore(spark, str(tmp_path))
    store.merge(loads[0])
    store.merge(loads[1])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(store.daily, "append", None)
        store.merge(loads[2])
    store.merge(loads[2])
    assert spark.read.parquet(store.daily.live_folders()[-1]).count() == 2
    merged = collect_rows(store.daily.read())
    store.merge(loads[0])
    store.merge(all_events.limit(0))
    assert_same_rows(store.daily.read(), merged)
    assert_same_rows(
        store.daily.read().drop("last_ingested_at"), rollup.daily_rollup(all_events)
    )
    ingestion_offsets = sorted(
        (row["last_ingested_at"] - START - timedelta(days=40)).seconds for row in merged
    )
    assert ingestion_offsets == [3, 6, 7, 9, 10]


@pytest.mark.usefixtures("either_join")
def test_zscores_match_hand_computed_values(spark):
    series = {
        "spike": [0, 0, 0, 4],
        "constant": [9, 9, 9],
        "single": [99],
        "gap": [None, 2, 4],
        None: [9, 99],
    }
    cases = [(user, count) for user, counts in series.items() for count in counts]
    rows = [
        {"row_id": i, "dst_domain": "D", "dst_user": user, "failed_logons": n}
        for i, (user, n) in enumerate(cases)
    ]
    scored = baselines.with_features(make_table(spark, "logon_daily", rows)).orderBy(
        "row_id"
    )
    expected = [0, 0, 0, math.log10(2.5), 1, 1, 1, 2, 0, 0, math.log10(2), 1, 2]
    assert [row.failed_z for row in scored.collect()] == pytest.approx(expected)


def test_constant_counts_have_zero_stddev_across_partitions(spark):
    accounts = [
        {"dst_domain": "D", "dst_user": f"u{count}", "failed_logons": count}
        for count in range(1, 21)
    ]
    rows = [account | {"row_id": i} for i, account in enumerate(accounts * 147)]
    baselines_df = baselines.compute_account_baselines(
        make_table(spark, "logon_daily", rows).repartition(3, "row_id")
    )
    assert {row.failed_std for row in baselines_df.collect()} == {0.0}


def test_baseline_stream_matches_batch_after_crash(spark, tmp_path, daily):
    job = baselines.BaselineStream(spark, str(tmp_path / "job"))

    def run_stream() -> None:
        await_all(
            job.start(
                stream_table(spark, str(tmp_path), "logon_daily", bytes_per_batch=1)
            )
        )

    for batch_df in daily.randomSplit([1.0, 1.0, 1.0], seed=1):
        deliver(batch_df, tmp_path / "logon_daily.parquet")
    crash_after_write(job.baselines, run_stream)
    run_stream()
    assert_same_rows(job.baselines.read(), baselines.compute_account_baselines(daily))


def test_read_daily_csv_casts_types_and_assigns_row_ids(spark, tmp_path):
    header = ",".join(
        name.title().replace("_", "") for name in (*ACCOUNT_DAY_KEYS, *COUNT_COLUMNS)
    )
    (tmp_path / "day.csv").write_text(
        f"{header}\n1e3,007,2025-02-03 00:00:00,3.0,,1,1,1,1\n"
    )
    (row,) = exports.read_daily_csv(spark, str(tmp_path)).collect()
    assert row == (1, "1e3", "007", date(2025, 2, 3), 3, None, 1, 1, 1, 1)


def test_read_daily_csv_rejects_missing_count_columns(spark, tmp_path):
    (tmp_path / "day.csv").write_text(
        "dst_domain,dst_user,log_date\nD,ann,2025-02-03\n"
    )
    with pytest.raises(ValueError, match="lacks the columns.*failed_logons"):
        exports.read_daily_csv(spark, str(tmp_path))


def test_scores_are_centred_on_99th_percentile_and_determine_top_five(spark, tables):
    scored = queries.logon_anomaly_scores(spark, tables).toArrow().to_pandas()
    expected = scored.isolation_score - np.quantile(scored.isolation_score, 0.99)
    assert scored.score.to_numpy() == pytest.approx(expected.to_numpy(), abs=1e-12)
    assert ((scored.anomaly == -1) == (scored.score > 0)).all()
    assert 0 < (scored.anomaly == -1).sum() <= math.ceil(len(scored) / 100)

    active_ids = [
        row["row_id"] for row in run_reference_sql(queries.logon_standardize, tables)
    ]
    ranked = scored[scored.row_id.isin(active_ids)].sort_values(
        ["score", "row_id"], ascending=[False, True]
    )
    top_anomalies = queries.logon_top_anomalies(spark, tables).orderBy("outlier_rank")
    assert [row.row_id for row in top_anomalies.collect()] == ranked.row_id[:5].tolist()


def test_detection_finds_injected_outlier_and_reports_only_active_days(
    spark, tmp_path, daily
):
    outlier_template = dict.fromkeys(COUNT_COLUMNS, 90_000) | {"dst_user": "intruder"}
    injected_rows = [
        outlier_template | {"row_id": -1},
        outlier_template | {"row_id": -2, "successful_logons": 0},
    ]
    df = daily.union(make_table(spark, "logon_daily", injected_rows))
    result = collect_by_key(hunt.detect_anomalies(df, str(tmp_path)), "row_id")

    assert set(result) == set(collect_by_key(hunt.filter_active_days(df), "row_id"))
    assert (result[-1]["outlier_rank"], result[-1]["label"]) == (1, "nan intruder")
    outliers = [row for row in result.values() if row["score"] > 0]
    outliers.sort(key=lambda row: (-row["score"], row["row_id"]))
    assert [row["outlier_rank"] for row in outliers] == list(
        range(1, len(outliers) + 1)
    )
    inlier_values = {
        (row["anomaly"], row["outlier_rank"], row["label"])
        for row in result.values()
        if row["score"] <= 0
    }
    assert inlier_values == {(1, None, "non-anomalous")}

    assert_same_rows(
        hunt.detect_anomalies(df.repartition(5), str(tmp_path)), list(result.values())
    )
    report = load_table(spark, f"{tmp_path}/report").first()
    assert (
        report.outliers
        == len(outliers)
        == load_table(spark, f"{tmp_path}/outliers").count()
    )
    assert [row.row_id for row in report.top_outliers] == [
        row["row_id"] for row in outliers[:5]
    ]


def test_scored_days_support_column_pruning(daily):
    plan = get_physical_plan(hunt.score_days(daily, ["row_id"]).select("score"))
    assert "ReadSchema: struct<isolation_score:double>" in plan


@pytest.mark.usefixtures("either_join")
def test_evidence_matches_python_reference(spark, tables, tmp_path):
    events = read_table(spark, tables, "logon_events")
    logons_by_account = defaultdict(lambda: defaultdict(list))
    for row in collect_rows(
        rollup.logons(rollup.filter_recent_days(events))
        .distinct()
        .orderBy("event_time", "record_id")
    ):
        logons_by_account[row["dst_domain"], row["dst_user"]][row["log_date"]].append(
            row
        )
    expected = []
    for account, logons_by_day in logons_by_account.items():
        seen = {"computer": {None}, "src_ip": {None}}
        for history_days, (day, rows) in enumerate(logons_by_day.items()):
            expected_row = dict(zip(ACCOUNT_DAY_KEYS, (*account, day))) | {
                "history_days": history_days
            }
            for field, seen_values in seen.items():
                expected_row[f"new_{field}s"] = sorted(
                    {row[field] for row in rows if row["event_code"] == 4624}
                    - seen_values
                )
                seen_values.update(expected_row[f"new_{field}s"])
            failures_by_ip = Counter(
                row["src_ip"]
                for row in rows
                if row["event_code"] == 4625 and row["src_ip"] is not None
            )
            failure_runs = re.findall(
                "(5*)4", "".join(str(row["event_code"] % 10) for row in rows)
            )
            expected_row["top_failure_ip"] = max(
                sorted(failures_by_ip), key=failures_by_ip.get, default=None
            )
            expected.append(
                expected_row
                | {"failures_before_success": max(map(len, failure_runs), default=0)}
            )
    flagged = (
        rollup.daily_rollup(rollup.filter_recent_days(events))
        .where("day(log_date) % 2 = 0")
        .select(*ACCOUNT_DAY_KEYS)
    )
    result = evidence.gather_evidence(events.union(events), flagged, str(tmp_path))
    assert_same_rows(result, [row for row in expected if row["log_date"].day % 2 == 0])


def test_new_days_are_scored_only_against_last_fully_saved_history(spark, tmp_path):
    def make_daily_row(
        row_id: int, user: str, day_of_month: int | None, failed_logons: int
    ) -> dict:
        log_date = day_of_month and date(2025, 2, day_of_month)
        return {
            "row_id": row_id,
            "dst_domain": "D",
            "dst_user": user,
            "log_date": log_date,
            "failed_logons": failed_logons,
        }

    history = [
        make_daily_row(i, "ann", i, failed_logons)
        for i, failed_logons in enumerate([0, 0, 0, 4], start=1)
    ]
    latest_rows = [make_daily_row(10, "ann", 9, 19), make_daily_row(11, "new", 9, 99)]
    df = make_table(
        spark,
        "logon_daily",
        [*history, *latest_rows, make_daily_row(12, "ann", None, 1000)],
    )
    scored = collect_by_key(detector.score_latest_day(df, str(tmp_path)), "row_id")
    assert {key: row["failed_z"] for key, row in scored.items()} == pytest.approx(
        {10: 1, 11: 2}
    )

    with pytest.raises(AnalysisException):
        detector.train_detector(df, ["no_such_key"], str(tmp_path))
    rescored = detector.AnomalyDetector(spark, str(tmp_path)).score(
        df.where("row_id = 10")
    )
    assert_same_rows(rescored, [scored[10]])


def test_first_day_without_history_is_not_anomalous(spark, tmp_path):
    df = make_table(
        spark,
        "logon_daily",
        [{"row_id": 1, "log_date": date(2025, 2, 3), "failed_logons": 9}],
    )
    scored = detector.score_latest_day(df, str(tmp_path))
    assert scored.select("failed_z", "score", "anomaly").collect() == [(1, 0, 1)]


def test_approx_cutoffs_have_small_rank_error(spark, tables):
    features = run_reference_sql(queries.logon_zscores, tables)
    columns = {name: np.array([row[name] for row in features]) for name in FEATURES}
    columns["total"] = sum(columns[name] for name in ZSCORE_COLUMNS)
    cutoffs = collect_by_key(queries.logon_cutoff_approx(spark, tables), "measure")
    assert set(cutoffs) == set(columns)
    for name, values in columns.items():
        assert cutoffs[name]["row_count"] == len(values)
        assert (values <= cutoffs[name]["cutoff"] + 1e-9).sum() >= 0.989 * len(
            values
        ) - 1
        assert (values < cutoffs[name]["cutoff"] - 1e-9).sum() <= 0.991 * len(
            values
        ) + 1


def test_pca_projection_applies_loadings_to_standardised_rows(spark, tables):
    scaled = collect_by_key(
        run_reference_sql(queries.logon_standardize, tables), "row_id"
    )
    components = queries.logon_pca_components(spark, tables).collect()
    loadings = {(row.component, row.feature): row.loading for row in components}
    expected = [
        {"row_id": key}
        | {
            f"pc{k}": sum(row[name] * loadings[k, name] for name in FEATURES)
            for k in (1, 2, 3)
        }
        for key, row in scaled.items()
    ]
    assert_same_rows(queries.logon_pca_projection(spark, tables), expected)


@pytest.fixture
def busy_tables(spark, tmp_path):
    """Write 4,000 skewed logons, half in one account-day, plus a duplicate of every tenth record."""
    codes = [4625 if i % 5 == 0 else 4624 for i in range(4000)]
    hot_key_rows = [
        make_event(i, 0, None, codes[i], f"pc{i % 301}") for i in range(2000)
    ]
    other_rows = [
        make_event(i, i % 7, f"user{math.isqrt(i - 2000)}", codes[i], f"pc{i % 11}")
        for i in range(2000, 4000)
    ]
    rows = [*hot_key_rows, *other_rows]
    deliver(
        make_table(spark, "logon_events", rows + rows[::10]),
        tmp_path / "logon_events.parquet",
    )
    return str(tmp_path)


@pytest.fixture
def task_sizes(configure, monkeypatch):
    """Target 200 rows per task and record the number of logons each task has to deduplicate."""
    configure(ROWS_PER_TASK_CONF, 200)
    partition_sizes = []
    original_facts = rollup._facts

    def record_partition_sizes(attempts, *passthrough_columns):
        partition_sizes.extend(
            size for _, size in attempts.groupBy(spark_partition_id()).count().collect()
        )
        return original_facts(attempts, *passthrough_columns)

    monkeypatch.setattr(rollup, "_facts", record_partition_sizes)
    return partition_sizes


def test_evidence_is_independent_of_partition_size(
    spark, busy_tables, task_sizes, configure
):
    small_partition_result = collect_rows(
        queries.logon_outlier_evidence(spark, busy_tables)
    )
    assert small_partition_result and max(task_sizes) < 500
    configure(ROWS_PER_TASK_CONF, 100_000)
    assert_same_rows(
        queries.logon_outlier_evidence(spark, busy_tables), small_partition_result
    )


def get_shuffle_partition_counts(df) -> list[int]:
    return [
        int(count)
        for count in re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\), ", get_physical_plan(df)
        )
    ]


def test_rollup_shuffle_partitions_scale_with_logon_count(
    spark, busy_tables, configure
):
    configure(ROWS_PER_TASK_CONF, 200)
    counts = rollup.daily_rollup(read_table(spark, busy_tables, "logon_events"))
    assert min(get_shuffle_partition_counts(counts)) >= 2200 / 200


def test_rollup_without_skew_uses_one_shuffle(all_events):
    assert len(get_shuffle_partition_counts(rollup.daily_rollup(all_events))) == 1


def test_detection_writes_each_unskewed_account_to_one_file(
    spark, tmp_path, busy_tables, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    hunt.detect_anomalies_from_events(
        read_table(spark, busy_tables, "logon_events"), str(tmp_path / "hunt")
    )
    user_files = (
        load_table(spark, f"{tmp_path}/hunt/daily")
        .select("dst_user", input_file_name())
        .distinct()
    )
    users, files = zip(*user_files.collect())
    assert len(set(files)) > 1 and len(users) == len(set(users))


def test_evidence_deduplicates_skewed_day_in_small_partitions(
    spark, tmp_path, configure, monkeypatch
):
    configure(ROWS_PER_TASK_CONF, 200)
    partition_sizes = []
    original_failure_runs = evidence._failure_runs

    def record_partition_sizes(attempts):
        partition_sizes.extend(
            size for _, size in attempts.groupBy(spark_partition_id()).count().collect()
        )
        return original_failure_runs(attempts)

    monkeypatch.setattr(evidence, "_failure_runs", record_partition_sizes)
    rows = [make_event(i, 0, code=4624 if i == 1500 else 4625) for i in range(2000)]
    events = make_table(spark, "logon_events", rows + rows[::10])
    flagged = rollup.logons(events).select(*ACCOUNT_DAY_KEYS).distinct()
    (evidence_row,) = evidence.gather_evidence(events, flagged, str(tmp_path)).collect()
    assert evidence_row.failures_before_success == 1500
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 300


def test_merge_finds_new_records_in_small_partitions(
    spark, tmp_path, busy_tables, configure, monkeypatch
):
    events = read_table(spark, busy_tables, "logon_events")
    store = rollup.RollupStore(spark, str(tmp_path / "store"))
    appended_dfs = []
    store.merge(events.where("record_id % 4 = 0"))
    configure(ROWS_PER_TASK_CONF, 200)
    monkeypatch.setattr(store.ledger, "append", appended_dfs.append)
    store.merge(events)
    (new_records,) = appended_dfs
    assert_same_rows(
        new_records.select("record_id"),
        events.where("record_id % 4 > 0").select("record_id"),
    )
    assert (
        max(
            size
            for _, size in new_records.groupBy(spark_partition_id()).count().collect()
        )
        < 300
    )
    assert "Broadcast" not in get_physical_plan(new_records)


def test_merge_does_not_rewrite_unaffected_account_days_in_same_bucket(
    spark, tmp_path, monkeypatch, loads
):
    monkeypatch.setattr(rollup, "_ACCOUNT_DAY_SLOTS", 1)
    store = rollup.RollupStore(spark, str(tmp_path))
    store.merge(loads[0])
    store.merge(
        make_table(
            spark,
            "logon_events",
            [make_event(3, 0, user=None), make_event(11, 0, user=None)],
        )
    )
    written_df = spark.read.parquet(store.daily.live_folders()[-1])
    assert written_df.select("dst_user", *COUNT_COLUMNS).collect() == [
        (None, 0, 2, 1, 0, 0, 0)
    ]
    assert dict(
        store.daily.read().select("dst_user", "successful_logons").collect()
    ) == {"ann": 1, None: 2}


@pytest.mark.parametrize(
    ("task_rows", "passes"), [(100_000, 3), (200, 4)], ids=["ordinary", "busy"]
)
def test_merge_sizes_partitions_for_all_steps_from_one_scan(
    spark, tmp_path, busy_tables, configure, task_rows, passes
):
    configure(ROWS_PER_TASK_CONF, task_rows)
    events = read_table(spark, busy_tables, "logon_events")
    rows_read = spark.sparkContext.accumulator(0)
    rollup.RollupStore(spark, str(tmp_path / "store")).merge(
        with_row_counter(events, rows_read)
    )
    assert rows_read.value == passes * 4400


def test_merge_finds_new_records_with_one_shuffle(spark, tmp_path, monkeypatch, loads):
    store = rollup.RollupStore(spark, str(tmp_path))
    appended_dfs = []
    store.merge(loads[0])
    monkeypatch.setattr(store.ledger, "append", appended_dfs.append)
    store.merge(loads[2])
    assert get_physical_plan(appended_dfs[0]).count("Exchange ") == 1


@pytest.mark.usefixtures("either_join")
def test_merge_handles_empty_batches_null_keys_conflicting_duplicates_and_null_timestamps(
    spark, tmp_path
):
    null_account_event = make_event(1, 0, user=None) | {"dst_domain": None}
    null_time_event = make_event(2, 0) | {"event_time": None}
    other_events = [make_event(i, 0, f"user{i}") for i in range(10, 20)]
    store = rollup.RollupStore(spark, str(tmp_path))
    for rows in (
        [],
        [null_time_event],
        [null_account_event, null_account_event],
        [null_time_event, null_account_event | {"computer": ""}, *other_events],
    ):
        store.merge(make_table(spark, "logon_events", rows))
    expected = [
        (None, 0, 1, 2, 0, 0, 0),
        *((row["dst_user"], 0, 1, 1, 0, 0, 0) for row in other_events),
    ]
    assert Counter(
        store.daily.read().select("dst_user", *COUNT_COLUMNS).collect()
    ) == Counter(expected)
