"""The quote provider read as a Spark source, with a made-up provider injected."""

from __future__ import annotations

import os

import pytest

from tickerflow.session import ship_package
from tickerflow.sources.provider import QuoteProviderSource

# Every call leaves a file, so that the test sees what was asked for.
PROVIDER = '''
import datetime, os, uuid

def called(ticker, options):
    open(os.path.join(options["log"], f"{ticker}-{uuid.uuid4().hex}"), "w").close()
    return sum(name.startswith(ticker + "-") for name in os.listdir(options["log"]))

def bars(ticker, period, options):
    if called(ticker, options) == 1 and ticker == "SLOW":
        raise TimeoutError("no answer")
    if ticker == "DOWN":
        raise ConnectionError("provider unavailable")
    return [] if ticker == "NONE" else [(datetime.date(2024, 1, day), 1.0, 2.0, 0.5, 1.5, 10 * day, 0.0) for day in (2, 3)]

def profiles(ticker, period, options):
    called(ticker, options)
    return [("Energy", "Mills", "USD", 5, None, None, None, None, None, 9.5, None)]
'''


@pytest.fixture()
def provider(spark, scratch):
    module = f"{scratch}/made_up_provider.py"
    with open(module, "w") as file:
        file.write(PROVIDER)
    os.mkdir(f"{scratch}/log")
    ship_package(spark)
    spark.sparkContext.addPyFile(module)
    spark.dataSource.register(QuoteProviderSource)
    return spark.read.format("quote_provider").options(log=f"{scratch}/log", min_wait="0", tickers_per_partition="2")


def asked(scratch):
    return sorted(name.split("-")[0] for name in os.listdir(f"{scratch}/log"))


def test_bars_of_named_tickers(provider, scratch):
    got = provider.option("fetch", "made_up_provider:bars").option("tickers", "aaa, SLOW,DOWN,NONE,AAA").load().collect()
    assert sorted((r.ticker, r.volume) for r in got if r.error is None) == [("AAA", 20), ("AAA", 30), ("SLOW", 20), ("SLOW", 30)]
    assert {r.ticker: r.error for r in got if r.error} == {"DOWN": "ConnectionError: provider unavailable", "NONE": "No data found for ticker 'NONE'"}
    assert asked(scratch) == ["AAA", "DOWN", "DOWN", "DOWN", "NONE", "SLOW", "SLOW"]


def test_a_filter_narrows_what_is_fetched(provider, scratch):
    bars = provider.option("fetch", "made_up_provider:bars")
    assert {r.ticker for r in bars.load().filter("ticker in ('AAA', 'BBB') and volume > 20").collect()} == {"AAA", "BBB"}
    assert asked(scratch) == ["AAA", "BBB"]
    assert bars.option("tickers", "CCC,DDD").load().filter("ticker = 'DDD'").count() == 2
    assert bars.option("tickers", "CCC,DDD").load().filter("ticker = 'EEE'").count() == 0
    assert asked(scratch) == ["AAA", "BBB", "DDD"]


def test_profiles(provider, scratch):
    got = provider.option("fetch", "made_up_provider:profiles").option("records", "profiles").load().filter("ticker = 'AAA'").first()
    assert (got.ticker, got.sector, got.full_time_employees, got.trailing_pe, got.error) == ("AAA", "Energy", 5, 9.5, None)


def test_tickers_must_be_named(provider):
    with pytest.raises(Exception, match="name the tickers"):
        provider.option("fetch", "made_up_provider:bars").load().collect()
