"""Hand-derived values on small made-up series: row metrics, warm-up edges, risk and gates."""

from __future__ import annotations

import pytest
from tickerflow.operators import warehouse
from pyspark.sql import functions as F

from helpers import bars


def test_market_cap_classes(spark):
    from tickerflow.operators.metrics import market_cap_category
    caps = [None, 0, 1_999_999_999, 2_000_000_000, 10_000_000_000]
    df = spark.createDataFrame([(c,) for c in caps], "market_cap bigint")
    got = [r[0] for r in df.select(market_cap_category()).collect()]
    assert got == [None, None, "Small", "Mid", "Large"]


def test_trading_sessions(spark):
    times = [(9, 29), (9, 30), (16, 59), (17, 0)]
    df = spark.createDataFrame(times, "hour int, minute int")
    got = [r[0] for r in df.select(warehouse.trading_session(F.col("hour"), F.col("minute"))).collect()]
    assert got == ["pre_market", "regular", "regular", "after_hours"]


def test_value_at_risk_at_fine_quantiles(spark):
    from tickerflow.config import TransformConfig
    from tickerflow.operators import series
    rows = spark.createDataFrame([("A", k, float(k)) for k in range(41)], "ticker string, trade_date int, daily_return double")
    got = series.add_risk(rows, cfg=TransformConfig(var_quantile=0.025)).first()
    assert got["value_at_risk_5"] == 0.01


def test_load_requests_insert_only_what_no_earlier_one_covered(spark):
    import datetime as dt
    from tickerflow.operators import requests
    hist = bars(spark, "AAA", [1.0] * 10, [1.0] * 10)
    at = lambda day, hour: dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)
    asked = [(5, at(6, 9), "load", "AAA", "5d"), (3, at(8, 9), "load", "aaa, AAA", "5d"), (4, at(8, 10), "scheduler", "AAA", "5d"),
             (9, at(10, 1), "load", "AAA,ZZZ", "1mo"), (1, at(10, 2), "load", "AAA", "5d")]
    table = spark.createDataFrame(asked, "request_id long, requested_at timestamp, service string, tickers string, period string")
    got = {(r.request_id, r.ticker): (r.status, r.rows_inserted) for r in requests.load_report(table, hist).collect()}
    assert got == {(5, "AAA"): ("success", 5), (3, "AAA"): ("success", 2), (4, "AAA"): ("success", 0), (9, "AAA"): ("success", 10),
                   (9, "ZZZ"): ("failed", 0), (1, "AAA"): ("success", 2)}
