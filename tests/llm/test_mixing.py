"""Tests that source mix targets match a reference and that cube method sampling is balanced and unbiased."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from sluicebox.llm import queries
from sluicebox.llm.mixing import apply_mix, run_flight_phase, mix_report, plan_mix
from tests.helpers import run_sql
from tests.llm.corpora import (
    sort_rows,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


def compute_reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | allocations
        for source in sources_over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def assert_balanced(report: list, docs: list[tuple]) -> None:
    doc_sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, _, source in docs
    ]
    assert sort_rows((row.doc_id, row.source, row.size) for row in report) == sort_rows(
        doc_sizes
    )
    rows_by_source = defaultdict(list)
    for row in report:
        assert row.copies in (0, 1, 2) and row.taken == row.copies * row.size
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_reference_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and math.isclose(row.target, target)
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-3
        )
        assert (
            abs(
                sum(row.copies for row in rows)
                - len(rows) * target / max(sizes[source], 1)
            )
            <= 1.001
        )


def make_skewed_rows() -> list[tuple]:
    rng = Random(21)
    sources = rng.choices(
        ["hot", "Zeta", "äpfel", "😀", "\uffee", None], [40, 1, 10, 5, 5, 5], k=3000
    )
    return [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), None, source)
        for doc_id, source in enumerate(sources)
    ]


def test_source_mix_is_balanced(spark, tables):
    docs = [
        tuple(row.values())
        for row in run_sql(tables, "SELECT doc_id, text, lang, source FROM documents")
    ]
    assert_balanced(queries.source_mix(spark, tables).collect(), docs)


def test_multilevel_mix_of_skewed_sources_is_balanced_and_deterministic(spark):
    docs_df = documents(spark, make_skewed_rows())
    first, second = (
        mix_report(plan_mix(df, group_size=32)).collect()
        for df in (docs_df, docs_df.repartition(7))
    )
    assert_balanced(first, make_skewed_rows())
    assert sort_rows(first) == sort_rows(second)


def test_mix_follows_plan_for_edge_case_and_duplicate_rows(spark, either_join):
    rows = [
        *make_edge_case_rows(),
        (8, None, None, "blank"),
        *[(9, "ka ri to", None, "copied")] * 30_000,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    plan = plan_mix(docs_df)
    report = mix_report(plan).collect()
    mixed_df = apply_mix(docs_df, plan)
    assert_balanced(report, rows)
    assert mixed_df.dtypes == docs_df.dtypes
    expected_counts = Counter(
        (row.doc_id, row.source) for row in report for _ in range(row.copies)
    )
    assert (
        Counter(map(tuple, mixed_df.select("doc_id", "source").collect()))
        == expected_counts
    )


def test_explicit_weights_and_unreachable_budget(spark):
    docs_df = documents(
        spark,
        [
            (doc_id, "w " * 10, None, ["a", "b", None][doc_id % 3])
            for doc_id in range(60)
        ],
    )
    for share, expected in (
        (0.4, {"a": 180, "b": 0, None: 60}),
        (5.0, {"a": 600, "b": 0, None: 600}),
    ):
        report_df = mix_report(
            plan_mix(docs_df, {"a": 3, None: 1}, share, max_repeats=3)
        )
        assert dict(report_df.groupBy("source").sum("taken").collect()) == expected


def test_flight_phase_preserves_balancing_totals_and_inclusion_probabilities():
    sizes = [0, 5, 5, 5, 9, 40, 300, 2000]
    probs = [0.1, 0.3, 0.5, 0.5, 0.9, 0.2, 0.7, 0.4]
    outcomes = [list(probs) for _ in range(4000)]
    for seed, outcome in enumerate(outcomes):
        run_flight_phase(outcome, sizes, 2, Random(seed))
    outcomes = np.array(outcomes)
    constraints = np.array([sizes, [1] * len(sizes)]).T
    assert ((outcomes % 1 > 0).sum(axis=1) <= 2).all() and np.allclose(
        outcomes @ constraints, probs @ constraints
    )
    assert outcomes.mean(axis=0) == pytest.approx(probs, abs=0.03)


def test_empty_input(spark):
    assert mix_report(plan_mix(documents(spark, []))).collect() == []
