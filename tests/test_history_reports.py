"""Hand-derived values: gaps, resampled bars, peers' beta, and the enrichment of requests and posted bodies."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tickerflow import jobs
from tickerflow.operators import history
from tickerflow.sources import envelopes

from helpers import HISTORY_SCHEMA, bars

# All bars, requests and bodies here are made up for the tests.
FETCHED = dt.datetime(2024, 6, 1)


def _on(spark, days):
    rows = [(t, dt.date(2024, 1, d), 10.0 + d, 20.0 + d, 5.0, 11.0 + d, 2**62, 0.25, FETCHED) for t, own in days.items() for d in own]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def test_gaps_skip_holidays_and_span_weekends(spark):
    # 1 January 2024 is a Monday; no ticker trades on the 3rd. HOLE has a bar on Saturday the 6th inside its gap.
    found = history.history_gaps(_on(spark, {"FULL": [1, 2, 4, 5, 8, 9, 10], "HOLE": [2, 4, 6, 9, 10], "LATE": [8, 10], "ONE": [4]}))
    day = lambda d: dt.date(2024, 1, d)
    assert {tuple(r) for r in found.select("ticker", "gap_start", "gap_end", "missing_days", "previous_date", "next_date").collect()} == {
        ("HOLE", day(5), day(8), 2, day(4), day(9)), ("LATE", day(9), day(9), 1, day(8), day(10))}


def test_weeks_start_on_monday_and_volumes_do_not_overflow(spark):
    got = {(r.interval, r.start_date): r for r in history.resample_bars(_on(spark, {"AAA": [5, 3, 9, 4]})).collect()}
    assert set(got) == {("week", dt.date(2024, 1, 1)), ("week", dt.date(2024, 1, 8)), ("month", dt.date(2024, 1, 1))}
    week, month = got["week", dt.date(2024, 1, 1)], got["month", dt.date(2024, 1, 1)]
    assert (week.open, week.close, week.high, week.low, week.bars, week.dividend) == (13.0, 16.0, 25.0, 5.0, 3, 0.75)
    assert month.volume == Decimal(4 * 2**62) and month.close == 20.0


def test_posted_bodies(spark):
    record = '{"Ticker": "%s", "Date": "2024-01-0%d", "Open": "4", "High": 8, "Low": 2, "Close": %d, "Volume": 10, "sector": "s", "marketCap": NaN, "previousClose": 3}'
    good = '{"raw_data": [%s, 7, %s, %s]}' % (record % (" aaa", 2, 5), record % ("AAA", 2, 4), record % ("AAA", 1, 9))
    bodies = spark.createDataFrame([("g", good), ("e", '{"raw_data": []}'), ("n", '{"data": []}'), ("t", '{"raw_data": [{'), ("o", '{"raw_data": {}}'), ("z", None)], "batch_id string, body string")
    assert {r.batch_id for r in envelopes.unreadable_bodies(bodies).collect()} == {"n", "t", "o", "z"}
    rows = jobs.transform_raw_data(bodies).collect()
    assert sorted((r.batch_id, r.ticker, r.close, r.daily_return) for r in rows) == [("g", "AAA", 4.0, 0.0), ("g", "AAA", 5.0, 25.0)]
    assert {(r.market_cap, r.previous_close, r.sector, r.industry, r.sector_avg_return) for r in rows} == {(None, 3.0, "s", "", 12.5)}
