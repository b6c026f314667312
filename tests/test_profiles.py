"""Profiles attached as of each bar's fetch: values by hand, and how a ticker with most of the bars spreads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import profile
from tickerflow.operators import company

NOON = dt.datetime(2024, 3, 1, 12)


def test_each_bar_gets_the_profile_of_its_time(spark):
    known = profile(spark, "aaa", "Old", fetched_at=NOON).unionByName(profile(spark, "AAA", "New", fetched_at=NOON + dt.timedelta(days=40)))
    at = [("AAA", NOON + dt.timedelta(days=d, seconds=s)) for d, s in ((0, -1), (0, 0), (39, 0), (40, 0), (900, 5))] + [("BBB", NOON)]
    got = company.attach_profile_as_of(spark.createDataFrame(at, "ticker string, fetched_at timestamp"), known).collect()
    assert sorted(((r.ticker, r.fetched_at, r.sector) for r in got), key=str) == sorted(((t, ts, s) for (t, ts), s in zip(at, [None, "Old", "Old", "New", "New", None])), key=str)


def test_a_hot_ticker_spreads_over_tasks(spark):
    bars = spark.range(20_000).select(F.expr("if(id % 10 < 9, 'HOT', concat('T', char(65 + id % 26)))").alias("ticker"), F.timestamp_seconds(F.lit(1.7e9) + F.col("id") * 60).alias("fetched_at"))
    known = profile(spark, "HOT", "Hot", fetched_at=dt.datetime(2023, 1, 1))
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    try:
        # As if there were too many profiles to send to every task.
        for key, value in zip(before, ("-1", "false", "32")):
            spark.conf.set(key, value)
        joined = company.attach_profile_as_of(bars, known).withColumn("task", F.spark_partition_id())
        sizes = [r["count"] for r in joined.groupBy("task").count().collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(sizes) == 20_000 and max(sizes) < 20_000 / 4
