"""The bucketed history store: which buckets an increment reads, and what compaction leaves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickerflow import testing
from tickerflow.operators import cleaning, history, periods
from tickerflow.plans import history_store
from tickerflow.streaming import streams

from helpers import RAW_SCHEMA


def fetches(spark, *bars, day=1):
    """One fetch in March of (ticker, trade date, close) bars."""
    rows = [("b", dt.datetime(2024, 3, day), "1mo", t, date, 1.0, 99.0, 1.0, close, 10, None) for t, date, close in bars]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def rows(df):
    return testing.normalized([tuple(r) for r in df.collect()])


def test_only_touched_buckets_are_read(spark, scratch):
    store = f"{scratch}/store"
    tickers = [a + b for a in "ABCDEFGH" for b in "ABCDEFGH"]
    history_store.merge_increment(spark, fetches(spark, *((t, "2024-02-01", 5.0) for t in tickers)), store, f"{scratch}/q", "1")
    buckets = history_store.touched_buckets(fetches(spark, ("AA", "2024-02-02", 5.0)))
    assert len(buckets) == 1
    one = history_store.read_history(spark, store, buckets)
    assert "PartitionFilters: [isnotnull(bucket" in one._jdf.queryExecution().executedPlan().toString()
    assert {f"bucket={b}" for b in buckets} == {r[0].split("/")[-2] for r in history_store.stored_versions(spark, store, buckets).select(F.input_file_name()).collect()}
    assert {r.ticker for r in one.collect()} < set(tickers)


def test_compaction_leaves_the_result_unchanged(spark, scratch):
    store, merge = f"{scratch}/store", history_store.merge_increment
    parts = [fetches(spark, ("AA", "2024-02-01", 5.0 + k), ("AB", f"2024-02-0{k}", 7.0), day=k) for k in range(1, 6)]
    for k, part in enumerate(parts[:4]):
        merge(spark, part, store, f"{scratch}/q", str(k))
    before, files = rows(history_store.read_history(spark, store)), len(history_store.stored_versions(spark, store).inputFiles())
    history_store.compact(spark, store)
    assert rows(history_store.read_history(spark, store)) == before
    assert len(history_store.stored_versions(spark, store).inputFiles()) < files and history_store.stored_versions(spark, store).count() == 5
    merge(spark, parts[4], store, f"{scratch}/q", "4")
    merge(spark, parts[2], store, f"{scratch}/q", "2")
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    assert rows(history_store.read_history(spark, store)) == rows(history.daily_history(cleaning.clean_bars(whole)))


def test_a_late_bar_recomputes_one_part_of_the_summary(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    assert streams.read_summary(spark, out).columns == list(periods.RUNNING_SUMMARY_COLUMNS)
    first = fetches(spark, ("AA", "2022-05-02", 4.0), ("AA", "2023-05-02", 5.0), ("AA", "2024-02-01", 6.0), ("BB", "2024-02-01", 8.0))
    late = fetches(spark, ("AA", "2023-01-03", 50.0), day=2)
    for part in (first, late):
        part.write.mode("append").parquet(landing)
        streams.stream_refresh_summary(spark, landing, out, ck, compact_every=1)
    assert [(r.ticker, r.year, r.bars) for r in spark.read.parquet(f"{out}/summary/epoch=1").collect()] == [("AA", 2023, 2)]
    want = periods.running_summary(history.daily_history(cleaning.clean_bars(first.unionByName(late))))
    assert rows(streams.read_summary(spark, out)) == rows(want)
    got = {r.ticker: r for r in want.collect()}
    assert (got["AA"].bars, got["AA"].first_date.year, got["AA"].last_close, got["AA"].period_return, got["AA"].avg_volume) == (4, 2022, 6.0, 500.0, 10.0)
    assert got["BB"].bars == 1
