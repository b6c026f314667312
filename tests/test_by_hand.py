"""Facts, versions, summaries and trends of small made-up fetches, with values worked out by hand."""

from __future__ import annotations

import datetime as dt

from tickerflow.functions.periods import PERIOD_TOKENS
from tickerflow.operators import analytics, cleaning, history, metrics, periods, warehouse

from helpers import PROFILE_SCHEMA, RAW_SCHEMA, bars, empty_profiles

NOON = dt.datetime(2024, 3, 1, 12)


def fetches(spark, *batches):
    """Bars of ACME that open at 10, one batch a day; each batch gives its closes by day of February."""
    rows = [(f"b{n}", NOON + dt.timedelta(days=n), "1mo", "acme", f"2024-02-{day:02}", 10.0, 99.0, 1.0, float(close), 100 * day, None)
            for n, closes in enumerate(batches) for day, close in closes.items()]
    return cleaning.clean_bars(spark.createDataFrame(rows, RAW_SCHEMA))


def facts_of(clean, spark):
    first = history.first_write_bars(clean)
    tickers, times = warehouse.dim_ticker(first, empty_profiles(spark)), warehouse.dim_time(first)
    return warehouse.fact_rows(warehouse.first_written_rows(clean), tickers, times), tickers, warehouse.dim_date(first), times


def test_facts_keep_the_first_write_and_its_own_series(spark):
    clean = fetches(spark, {1: 10, 2: 12, 5: 11, 6: 13, 7: 14}, {6: 20, 7: 20, 8: 22, 9: 20, 12: 18, 13: 20, 14: 20})
    facts, tickers, dates, times = facts_of(clean, spark)
    got = {r.date_key: (float(r.close_price), r.ma_7 and float(r.ma_7), float(r.daily_return)) for r in facts.collect()}
    # The second batch brings days 6 and 7 again: they stay as first written, but count in its averages. The first is too short for any.
    assert got == {20240201: (10, None, 0), 20240202: (12, None, 20), 20240205: (11, None, 10), 20240206: (13, None, 30), 20240207: (14, None, 40),
                   20240208: (22, 20.6667, 120), 20240209: (20, 20.5, 100), 20240212: (18, 20, 80), 20240213: (20, 20, 100), 20240214: (20, 20, 100)}

    newest = warehouse.latest_facts(facts, tickers, dates, times, tickers=[" acme"], limit=3).orderBy("rank").collect()
    assert [(r["rank"], r.trade_date.day, r.close, r.volume, r.period) for r in newest] == [(1, 14, 20.0, 1400, "1mo"), (2, 13, 20.0, 1300, "1mo"), (3, 12, 18.0, 1200, "1mo")]
    first = history.first_write_bars(clean)
    assert [{r.batch_id for r in warehouse.series_of_latest_facts(first, times, n).collect()} for n in (5, 6)] == [{"b1"}, {"b0", "b1"}]


def test_revisions(spark):
    clean = fetches(spark, {1: 10, 2: 12}, {1: 10, 2: 13}, {2: 12}, {2: 14})
    assert [(r.trade_date.day, r.versions, r.fetches, r.first_close, r.latest_close) for r in history.bar_revisions(clean).collect()] == [(2, 3, 4, 12.0, 14.0)]


def test_summaries_of_all_periods(spark):
    closes = [11, 9, 12, 10, 8, 15, 11]
    rows = bars(spark, "AAA", [10] * 7, closes, volumes=[1, 2, 3, 4, 5, 6, 7], start=dt.date(2024, 1, 26))
    old = bars(spark, "OLD", [10, 20], [20, 10], start=dt.date(2023, 12, 30))
    got = {(r.ticker, r.period): r for r in periods.period_summary_all(rows.unionByName(old).withColumn("daily_return", metrics.daily_return())).collect()}

    day, week, month = (got["AAA", p] for p in ("1d", "5d", "1mo"))
    assert (day.bars, day.last_close, day.period_return, day.direction, day.avg_volume, day.return_volatility) == (1, 11, 10, "up", 7, None)
    # Returns 20, 0, -20, 50 and 10 %: their mean is 12, their squared distances sum to 2680.
    assert (week.bars, week.max_high, week.min_low, week.avg_volume, week.return_volatility) == (5, 15, 8, 5, 25.8844)
    assert (month.bars, month.avg_volume, month.min_low) == (7, 4, 8)
    # OLD's last bars are over a month old: the periods that count bars still have them, the shortest in months has not.
    assert (got["OLD", "5d"].bars, got["OLD", "5d"].period_return, got["OLD", "1d"].direction, got["OLD", "3mo"].bars) == (2, 0, "down", 2)
    assert ("OLD", "1mo") not in got and {p for t, p in got if t == "AAA"} == set(PERIOD_TOKENS)


def test_trend_over_calendar_days(spark):
    # Days 0, 1 and 2 with closes 10, 13 and 13: slope 1.5 through the mean, 12.
    rows = analytics.price_trend(bars(spark, "AAA", [10] * 3, [10, 13, 13]).unionByName(bars(spark, "TWO", [10] * 2, [10, 13]))).orderBy("days").collect()
    assert [(r.ticker, r.days, r.slope, r.trend_value) for r in rows] == [("AAA", 0, 1.5, 10.5), ("AAA", 1, 1.5, 12.0), ("AAA", 2, 1.5, 13.5)]


def test_company_versions_and_late_members(spark):
    known = [("ACME", NOON + dt.timedelta(days=d), name, sector, "Anvils", *[None] * 9) for d, name, sector in ((0, "Acme", "Tools"), (1, "Acme ", "Tools"), (2, "Acme", "Toys"), (5, "Acme", "Tools"))]
    profiles = spark.createDataFrame(known, PROFILE_SCHEMA).selectExpr("*", "ticker as raw_ticker")
    got = warehouse.dim_ticker_scd2(profiles).orderBy("version").collect()
    assert [(r.ticker_key, r.sector, r.effective_date.day, r.end_date and r.end_date.day, r.is_current) for r in got] == [(1, "Tools", 1, 3, False), (2, "Toys", 3, 6, False), (3, "Tools", 6, None, True)]

    stored = warehouse.dim_ticker(fetches(spark, {1: 10}), empty_profiles(spark))
    seen = spark.createDataFrame([("ACME", dt.date(2025, 1, 1)), ("ZED", dt.date(2025, 1, 1)), ("ABE", dt.date(2025, 1, 2))], "ticker string, effective_date date")
    both = warehouse.upsert_dim_ticker(stored, warehouse.ticker_members(seen, empty_profiles(spark))).orderBy("ticker_key").collect()
    assert [(r.ticker_key, r.ticker_symbol, r.company_name, r.effective_date) for r in both] == [
        (1, "ACME", "ACME Corporation", dt.date(2024, 3, 1)), (2, "ABE", "ABE Corporation", dt.date(2025, 1, 2)), (3, "ZED", "ZED Corporation", dt.date(2025, 1, 1))]
