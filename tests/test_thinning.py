"""Tests that local deduplication drops duplicates before a shuffle in bounded memory, keeping every distinct row."""

from collections import Counter
from itertools import product

import pytest

from sluicebox.streaming import runner
from tests.helpers import frame

SCHEMA = "name string, kind int, value string"
TEXTS = [None, "", "a", "A", "\u00e4"]
ROWS = list(product(TEXTS, [None, 0, 1], TEXTS))


@pytest.fixture(autouse=True)
def small_batches(configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10)


@pytest.mark.parametrize(
    "rows", [ROWS * 3, ROWS[:1], []], ids=["repeated", "single", "empty"]
)
def test_removes_duplicates_across_batches(spark, rows):
    assert Counter(
        runner.deduplicate_locally(frame(spark, SCHEMA, rows).coalesce(1)).collect()
    ) == dict.fromkeys(rows, 1)


def test_output_is_sorted_by_leading_columns(spark):
    df = frame(spark, SCHEMA, [("b", 1, "x"), ("a", 1, "y"), ("c", 0, "z")]).coalesce(1)
    assert [row.name for row in runner.deduplicate_locally(df, ["kind"]).collect()] == [
        "c",
        "a",
        "b",
    ]


def test_task_buffers_one_chunk_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(runner, "_THINNING_BYTES", 300)
    assert Counter(
        runner.deduplicate_locally(frame(spark, SCHEMA, ROWS * 3).coalesce(1)).collect()
    ) == dict.fromkeys(ROWS, 3)
