"""Valid but extreme bars give results for their ticker and leave the others alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import helpers
from tickerflow.operators import analytics, periods, series
from tickerflow.operators.metrics import daily_return

HUGE, MANY = 1e15, 2**62


@pytest.fixture(scope="module")
def history(spark):
    """Ticker BIG trades 2^62 shares at 10^15 on its last ten of 40 days, CALM 100 shares at 10 and 11 in turn."""
    big = [100.0] * 30 + [HUGE] * 10
    calm = [10.0, 11.0] * 20
    return (helpers.bars(spark, "BIG", big, big, [MANY] * 40).unionByName(helpers.bars(spark, "CALM", calm, calm, [100] * 40))
            .withColumn("daily_return", daily_return()))


def last(df, ticker):
    return df.filter(F.col("ticker") == ticker).orderBy(F.col("trade_date").desc()).first()


def test_indicators(history):
    got = series.add_indicators(history)
    big, calm = last(got, "BIG"), last(got, "CALM")
    assert (big.ma_7, big.volume_ma_7, big.rsi_14, big.volatility_7) == (HUGE, float(MANY), 100.0, 0.0)
    assert big.ma_30 == pytest.approx((20 * 100 + 10 * HUGE) / 30)
    assert (calm.ma_7, calm.volume_ma_7, calm.rsi_14) == (10.5714, 100.0, 50.0)


def test_wild_returns_have_a_deviation(spark):
    wild = helpers.bars(spark, "WILD", [1.0] * 7, [1.0] * 6 + [HUGE]).withColumn("daily_return", daily_return())
    got = last(series.add_risk(series.add_indicators(wild)), "WILD")
    assert got.price_change_pct == pytest.approx(1e17) and got.volatility_7 == pytest.approx(1e7 / 7**0.5)


def test_summaries_and_trend(history):
    for summary in (periods.period_summary(history), periods.running_summary(history)):
        assert {r.ticker: r.avg_volume for r in summary.collect()} == {"BIG": float(MANY), "CALM": 100.0}
    assert {(r.ticker, r.avg_volume) for r in periods.period_summary_all(history).collect()} == {("BIG", float(MANY)), ("CALM", 100.0)}
    trend = analytics.price_trend(history)
    # Least squares over days 0 to 39: the last ten lie 15 days above the mean day 19.5, squared distances sum to 5330.
    assert last(trend, "BIG").slope == pytest.approx((HUGE - 100) * 10 * 15 / 5330)
    assert last(trend, "CALM").slope == pytest.approx(10 / 5330, abs=1e-4)
