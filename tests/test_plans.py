"""Physical plans: pushed filters, pruned scans, no row-at-a-time Python."""

from __future__ import annotations

import re

import pytest

from linkpulse.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_client_filter_reaches_the_scan(spark, sf001):
    plan = _plan(queries.device_stats(spark, sf001, client="Ilvost_Bank_00001"))
    assert "PushedFilters: [IsNotNull(client_id), EqualTo(client_id,Ilvost_Bank_00001)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(queries.eligible_series(spark, sf001))
    assert "ReadSchema: struct<device_id:string>" in plan


def test_payload_is_parsed_once(spark, sf001):
    plan = _plan(queries.topic_client_summary(spark, sf001))
    # A closer look follows only under a condition.
    always = re.sub(r"CASE WHEN (?:(?!CASE WHEN).)*?THEN struct\(r, from_json.*?END AS _other", "", plan)
    assert always != plan and always.count("from_json") == 1
    assert "ReadSchema: struct<value:binary>" in plan


@pytest.mark.parametrize(
    "name", ["outlier_scores", "metric_forecast_long", "topic_client_summary", "forecast_linear", "silver_profile"]
)
def test_no_row_at_a_time_python(spark, sf001, name):
    plan = _plan(getattr(queries, name)(spark, sf001))
    assert "BatchEvalPython" not in plan


def test_rollup_aggregates_before_the_shuffle(spark, sf001):
    from linkpulse.operators.rollup import rollup

    text = _plan(rollup(queries.decode_readings(spark, sf001), "1 minute"))
    # The plan prints top-down: the partial aggregate sits below the exchange,
    # so a busy device sends one partial row per window and task.
    assert text.index("Exchange hashpartitioning") < text.index("partial_avg")
