"""Request replays by hand on made-up bars and requests."""

from __future__ import annotations

import datetime as dt

import helpers
from tickerflow.operators import requests

REQUESTS = "request_id long, requested_at timestamp, service string, tickers string, period string"


def test_far_dates_cost_no_rows_between(spark):
    bars = helpers.bars(spark, "AAA", [1.0] * 3, [1.0, 2.0, 3.0]).unionByName(helpers.bars(spark, "AAA", [4.0], [4.0], start=dt.date(9999, 12, 31)))
    points = spark.createDataFrame([("AAA", dt.date(2024, 1, 2)), ("AAA", dt.date(2024, 1, 2)), ("AAA", dt.date(5000, 1, 1)), ("BBB", dt.date(2024, 1, 1))], "ticker string, day date")
    got = requests.bars_through(points, bars)
    assert sorted((r.ticker, r.day.year, r.through) for r in got.collect()) == [("AAA", 2024, 2), ("AAA", 5000, 3), ("BBB", 2024, 0)]


def test_coverage_report_and_summaries(spark):
    # Bars on the first 40 days of 2024.
    bars = helpers.bars(spark, "AAA", [10.0] * 40, [10.0 + k for k in range(40)])
    at = lambda month, day: dt.datetime(2024, month, day, 12)
    asked = [(1, at(2, 5), "load", "aaa, AAA,,zzz", None), (2, at(2, 9), "load", "AAA", "1mo"), (3, at(3, 20), "load", "AAA", "5d"), (4, at(3, 20), "load", "AAA", "max"),
             (5, at(2, 1), "dashboard", " aaa", "1W"), (6, at(2, 1), "dashboard", "AAA", "2w"), (7, dt.datetime(2023, 5, 1), "dashboard", "AAA", "1Y")]
    table = spark.createDataFrame(asked, REQUESTS)
    coverage = {(r.request_id, r.ticker): (r.period, r.bars, r.status) for r in requests.request_coverage(table, bars).collect()}
    # One month back from 5 February keeps 6 January to 5 February.
    assert coverage == {(1, "AAA"): ("1mo", 31, "success"), (1, "ZZZ"): ("1mo", 0, "failed"), (2, "AAA"): ("1mo", 31, "success"),
                        (3, "AAA"): ("5d", 5, "success"), (4, "AAA"): ("max", 0, "failed")}
    report = {(r.request_id, r.ticker): r.rows_inserted for r in requests.load_report(table, bars).collect()}
    assert report == {(1, "AAA"): 31, (1, "ZZZ"): 0, (2, "AAA"): 4, (3, "AAA"): 5, (4, "AAA"): 0}
    answers = {r.request_id: (r.period, r.bars, r.last_close, r.period_return, r.direction) for r in requests.dashboard_request_summaries(table, bars).collect()}
    assert answers == {5: ("5d", 5, 41.0, 310.0, "up"), 6: (None, 0, None, None, None), 7: ("1y", 0, None, None, None)}
