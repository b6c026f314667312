"""Physical plan shape: JVM-only analytic path, one series exchange, pruned scans, per-ticker top-k."""

from __future__ import annotations

import re

from tickerflow import jobs
from tickerflow.operators import cleaning
from tickerflow.sources import envelopes


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_enrichment_runs_without_python(spark, small_root):
    plan = _plan(jobs.transform_history(spark, small_root))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_no_unpartitioned_window_over_bars(spark, small_root):
    """Windows over bars always partition by a series key; only dimension numbering may use a global order."""
    for name in ("transform_history", "transform_batches", "period_summary_all", "load_report", "request_coverage",
                 "moving_averages", "drawdown_series"):
        for line in _plan(getattr(jobs, name)(spark, small_root)).splitlines():
            if line.strip().lstrip("+-: ").startswith("Window "):
                assert not re.search(r"\], \[\], \[", line), (name, line)


def test_scans_read_only_needed_columns(spark, small_root):
    plan = _plan(jobs.extract_errors(spark, small_root))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("received_at" not in x for x in schemas), schemas


def test_latest_facts_is_a_per_ticker_top_k(spark, small_root):
    plan = _plan(jobs.latest_facts(spark, small_root))
    assert "WindowGroupLimit" in plan


def test_period_filter_reaches_the_window_input(spark, small_root):
    text = _optimized(jobs.filter_period(spark, small_root))
    assert "scalar-subquery" in text or "ScalarSubquery" in text or "subquery" in text.lower()


def _before_the_first_shuffle(df) -> str:
    """The steps that a task runs on its share of the files."""
    return df._jdf.queryExecution().executedPlan().toString().rsplit(" Exchange ", 1)[1]


def test_fetches_are_not_sorted_before_they_are_dealt_out(spark, small_root):
    """A task that sorts its share of the files needs memory in proportion to it."""
    for name in ("bar_revisions", "daily_history", "scheduler_coverage"):
        steps = _before_the_first_shuffle(getattr(jobs, name)(spark, small_root))
        assert "Sort" not in steps and "Aggregate" not in steps, (name, steps)


def test_envelopes_are_not_sorted_before_they_are_dealt_out(spark, small_root):
    steps = _before_the_first_shuffle(jobs.extract_errors(spark, small_root))
    assert "Sort" not in steps, steps


def test_posted_records_are_parsed_once(spark):
    """The body, its list and each record: three texts to parse, whatever the number of fields and checks."""
    bodies = spark.createDataFrame([("a", '{"raw_data": []}')], "batch_id string, body string")
    plan = _optimized(cleaning.clean_posted_bars(envelopes.read_raw_data(bodies)))
    assert plan.count("from_json(") == 3, plan
