"""Tests for the physical plan properties that determine job performance on large tables."""

import re

import pytest

from sluicebox.cli import get_all_queries
from sluicebox.plans.logons import rollup
from sluicebox.sources.catalog import read_table
from tests.helpers import get_physical_plan


@pytest.fixture
def plan_of(spark, tables, configure):
    configure("spark.sql.maxMetadataStringLength", 2000)
    return lambda name: get_physical_plan(get_all_queries()[name](spark, tables))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("water_impute", 0),
        ("water_first_rows", 0),
        ("water_decode", 1),
        ("sms_text_features", 1),
        ("sms_clean_tokens", 1),
        ("logon_baselines", 1),
        ("playbook_top_matches", 0),
        ("question_prompts", 0),
    ],
)
def test_number_of_shuffles(plan_of, name, shuffles):
    assert len(re.findall(r"\bExchange ", plan_of(name))) == shuffles


@pytest.mark.parametrize(
    "name", ["water_impute", "water_decode", "sms_text_features", "sms_noun_lemmas"]
)
def test_text_processing_uses_no_python_udfs(plan_of, name):
    assert not re.search("Python|InArrow|InPandas", plan_of(name))


def test_json_payload_is_parsed_once(plan_of):
    assert plan_of("water_decode").count("from_json") == 1


def test_search_udf_is_evaluated_once(plan_of):
    assert plan_of("playbook_top_matches").count("ArrowEvalPython") == 1


def test_zscores_use_no_window_functions(plan_of):
    assert "Window" not in plan_of("logon_zscores")


def test_vector_scan_prunes_text_columns(plan_of):
    assert "struct<kb_id:bigint,embedded_response_description:array<float>>" in plan_of(
        "playbook_vector_scan"
    )


def test_rollup_pushes_down_filters(spark, tables, plan_of):
    plan = get_physical_plan(
        rollup.daily_rollup(
            rollup.filter_recent_days(read_table(spark, tables, "logon_events"))
        )
    )
    assert (
        "GreaterThanOrEqual(event_time" in plan
        and "In(event_code, [4624,4625])" in plan
    )
    assert "ingested_at" not in plan
