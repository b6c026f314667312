"""Builders of small in-test tables in the engine's canonical shapes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

HISTORY_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()), T.StructField("dividend", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType())])

PROFILE_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("long_name", T.StringType()), T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()), T.StructField("currency", T.StringType()),
    T.StructField("full_time_employees", T.LongType()), T.StructField("market_cap", T.LongType()),
    T.StructField("average_volume", T.LongType()), T.StructField("previous_close", T.DoubleType()),
    T.StructField("dividend_rate", T.DoubleType()), T.StructField("dividend_yield", T.DoubleType()),
    T.StructField("trailing_pe", T.DoubleType()), T.StructField("forward_pe", T.DoubleType())])

RAW_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("period", T.StringType()), T.StructField("ticker", T.StringType()),
    T.StructField("trade_date", T.StringType()), T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()), T.StructField("volume", T.LongType()),
    T.StructField("dividend", T.DoubleType())])

FETCHED = dt.datetime(2024, 6, 1, 12, 0, 0)
START = dt.date(2024, 1, 1)


def bars(spark, ticker, opens, closes, volumes=None, start=START, highs=None, lows=None):
    """A ticker's consecutive daily bars; high and low default to the max and min of open and close."""
    volumes = volumes or [1_000_000] * len(closes)
    rows = []
    for i, (o, c, v) in enumerate(zip(opens, closes, volumes)):
        h = highs[i] if highs else max(o, c)
        lo = lows[i] if lows else min(o, c)
        rows.append((ticker, start + dt.timedelta(days=i), float(o), float(h), float(lo), float(c), int(v), 0.0,
                     FETCHED))
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def profile(spark, ticker, sector="Technology", industry="Technology", market_cap=None, average_volume=None,
            trailing_pe=None, forward_pe=None, dividend_yield=None, fetched_at=FETCHED, long_name=None):
    row = (ticker, fetched_at, long_name, sector, industry, "USD", None, market_cap, average_volume, None, None,
           dividend_yield, trailing_pe, forward_pe)
    return spark.createDataFrame([row], PROFILE_SCHEMA)


def empty_profiles(spark):
    return spark.createDataFrame([], PROFILE_SCHEMA)


def by_date(df):
    return [r.asDict() for r in df.orderBy("trade_date").collect()]
