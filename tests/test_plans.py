"""Tests for physical plan properties that affect performance at scale but not query results."""

import re

import pytest

from portcullis.catalog import discover_queries


@pytest.fixture
def plan(spark, sample_dir):
    def explain_query(name):
        execution = discover_queries()[name](spark, sample_dir)._jdf.queryExecution()
        return spark._jvm.PythonSQLUtils.explainString(execution, "formatted")

    return explain_query


def test_parsing_avoids_shuffle_and_evaluates_each_regex_once(plan):
    parse_plan = plan("parse_firewall_log")
    assert "Exchange" not in parse_plan
    assert parse_plan.count("regexp_extract") == 6


@pytest.mark.parametrize(
    "name", ["batch_top_ports", "batch_top_hostnames", "batch_policy_usage"]
)
def test_batch_report_extracts_only_timestamp_source_and_reported_field(plan, name):
    assert plan(name).count("regexp_extract") == 3


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("history_top_ports", {"dpt"}),
        ("history_top_hostnames", {"hostname"}),
        ("periodic_sources", {"source", "event_ts"}),
        ("country_action_mix", {"source", "policy", "country"}),
    ],
)
def test_unused_columns_are_pruned(plan, name, columns):
    read_schemas = " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan(name)))
    assert set(re.findall(r"(\w+):", read_schemas)) == columns


def test_filters_are_pushed_down_to_scan(plan):
    assert "Not(EqualTo(policy,WAN_LOCAL-default-D))" in plan("history_policy_usage")
    assert "PushedFilters: [In(dpt, [21,22,23,3389,5900])]" in plan(
        "login_guessing_bursts"
    )


def test_top_k_limit_is_applied_before_shuffle(plan):
    assert "TakeOrderedAndProject" in plan("history_top_hostnames")
    assert "row_number(), 15, Partial" in plan("batch_top_hostnames")
