"""Warehouse loads, the history merge and streams, each checked against the batch result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import pytest

from tickerflow import testing
from tickerflow.operators import cleaning, company, history, periods
from tickerflow.plans import history_store
from tickerflow.sources import envelopes, provider, tables
from tickerflow.streaming import streams

from helpers import RAW_SCHEMA


def _rows(df):
    return testing.normalized([tuple(r) for r in df.collect()])


def _made_up_fetches(spark, period="1mo", batch="b1"):
    # Made-up fetches: ten days of two tickers in one batch.
    base = dt.datetime(2024, 3, 1, 16, 0, 0)
    rows = []
    for t, p in (("AAA", 10.0), ("BBB", 20.0)):
        for i in range(10):
            day = dt.date(2024, 2, 1) + dt.timedelta(days=i)
            rows.append((batch, base, period, t, day.isoformat(), p + i, p + i + 1, p + i - 1, p + i + 0.5, 1000 + i,
                         None))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_history_merge_in_any_order_equals_daily_history(spark, small_root, scratch):
    raw = tables.bar_fetches(spark, small_root)
    store, quarantine = f"{scratch}/store", f"{scratch}/quarantine"
    month = F.month("fetched_at")
    for m in (12, 3, 7, 1, 3, 5, 2, 4, 6, 8, 9, 10, 11):
        history_store.merge_increment(spark, raw.filter(month == m), store, quarantine, f"m{m}")
    got = history_store.read_history(spark, store)
    want = history.daily_history(cleaning.clean_bars(raw))
    assert _rows(got) == _rows(want)
    assert spark.read.parquet(quarantine).count() == cleaning.rejected_bars(raw).count()


def _land(spark, df, folder, parts):
    """Write ``df`` as ``parts`` separate landing files, split on a hash of batch_id."""
    paths = []
    for i in range(parts):
        path = f"{folder}/part{i}"
        df.filter(F.abs(F.hash("batch_id")) % parts == i).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_stream_clean_bars_across_a_restart(spark, small_root, scratch):
    raw = tables.bar_fetches(spark, small_root)
    landing = f"{scratch}/landing"
    staged = _land(spark, raw, f"{scratch}/staged", 3)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    for i, path in enumerate(staged):
        spark.read.parquet(path).write.mode("append").parquet(landing)
        streams.stream_clean_bars(spark, landing, out, ck, max_files=1)
        if i == 0:
            streams.stream_clean_bars(spark, landing, out, ck, max_files=1)
    assert _rows(spark.read.parquet(f"{out}/clean")) == _rows(cleaning.clean_bars(raw))
    assert spark.read.parquet(f"{out}/rejected").count() == cleaning.rejected_bars(raw).count()


def test_stream_envelopes_ignore_late_redelivery(spark, small_root, scratch):
    env = tables.extract_batches(spark, small_root)
    landing = f"{scratch}/landing"
    env.write.parquet(landing)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    streams.stream_extract_batches(spark, landing, out, ck)
    env.limit(3).write.mode("append").parquet(landing)
    streams.stream_extract_batches(spark, landing, out, ck)
    schema = envelopes.flatten_envelopes(env).schema
    assert _rows(streams.read_epochs(spark, f"{out}/records", schema)) == _rows(envelopes.flatten_envelopes(env))
    err_schema = envelopes.extract_errors(env).schema
    assert _rows(streams.read_epochs(spark, f"{out}/errors", err_schema)) == _rows(envelopes.extract_errors(env))


def test_stream_summary_revises_with_late_bars(spark, small_root, scratch):
    raw = tables.bar_fetches(spark, small_root)
    landing = f"{scratch}/landing"
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    late = F.month("fetched_at") <= 3
    raw.filter(~late).write.parquet(landing)
    streams.stream_refresh_summary(spark, landing, out, ck)
    raw.filter(late).write.mode("append").parquet(landing)
    streams.stream_refresh_summary(spark, landing, out, ck)
    want = periods.running_summary(history.daily_history(cleaning.clean_bars(raw)))
    assert _rows(streams.read_summary(spark, out).select(*want.columns)) == _rows(want)


def test_provider_retries_then_reports_errors(spark, scratch):
    calls = []

    def flaky(ticker, period, options):
        calls.append(ticker)
        if len(calls) < 3:
            raise ConnectionError("provider unavailable")
        return [("row",)]

    rows, error = provider.fetch_with_retries(flaky, "AAA", "1mo", {}, attempts=3, sleep=lambda s: None)
    assert rows == [("row",)] and error is None and len(calls) == 3
    rows, error = provider.fetch_with_retries(lambda *a: 1 / 0, "AAA", "1mo", {}, attempts=2, sleep=lambda s: None)
    assert rows == [] and error.startswith("ZeroDivisionError")


def test_recorded_answers_give_bars_after_retries(spark):
    # Answers made up for the test: one failure before success, failures only, and no bars.
    bar, info = ("2024-01-02", 5.0), ("Mills",)
    rows = [("AAA", 1, "timeout", None, None), ("AAA", 2, None, [bar], info), ("AAA", 2, None, [bar], info), ("AAA", 3, None, [], info),
            ("BBB", 1, "a", None, None), ("BBB", 2, "b", None, None), ("BBB", 3, "c", None, None), ("BBB", 4, None, [bar], info), ("CCC", 1, None, [], info)]
    table = spark.createDataFrame(rows, "ticker string, attempt long, error string, bars array<struct<date:string,open:double>>, info struct<industry:string>")
    got = {r.ticker: (r.calls, r.open, r.industry, r.error) for r in provider.answered_bars(table).collect()}
    assert got == {"AAA": (2, 5.0, "Mills", None), "BBB": (3, None, None, "c"), "CCC": (1, None, "Mills", "No data found")}


def test_jdbc_round_trip(spark, small_root):
    from tickerflow import jobs

    counts = dict(jobs.jdbc_export(spark, small_root).collect())
    inp = jobs.Inputs(spark, small_root)
    assert counts["fact_stock_prices"] == jobs._facts(inp).count()
    assert counts["dim_ticker"] == inp.clean.select("ticker").distinct().count()


def _first_writes(spark, raw):
    return history.first_write_bars(cleaning.clean_bars(raw)).count()
