"""Tests that jobs that randomize, number or sample rows are deterministic when tasks fail midway and are retried."""

import pytest

from sluicebox.operators.ordering import shuffle_rows
from sluicebox.plans.logons.hunt import score_days
from sluicebox.plans.water.readings import impute
from sluicebox.sources.catalog import read_table
from sluicebox.sources.tables import save_table
from tests.helpers import assert_same_rows, frail

JOBS = {
    "water_samples": lambda samples: impute(samples, "sample_id"),
    "sms_messages": lambda messages: shuffle_rows(messages, ["msg_id"], "row_position"),
    "logon_daily": lambda daily: score_days(daily, ["row_id"]),
}


@pytest.mark.parametrize("table", JOBS)
def test_task_retry_does_not_change_result(spark, tables, tmp_path, table):
    df = read_table(spark, tables, table)
    assert_same_rows(save_table(JOBS[table](frail(df)), str(tmp_path)), JOBS[table](df))
