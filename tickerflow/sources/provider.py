"""A parallel quote-provider source built on the Python Data Source API.

The requested tickers are split into chunks, one input partition per chunk, so
fetches run on the executors in parallel. They are named by the option ``tickers``, by a
filter on the ``ticker`` column, or both: a filter for equality or membership reaches the
source, which then never asks the provider for other tickers. A fetch is retried with
exponential back-off; a ticker that still fails, or that has no data, becomes an error row
while the other tickers continue.

``records`` says what to read: ``bars`` (daily bars, the default) or ``profiles``
(company profiles). The fetch itself is injected as ``module:function`` taking
``(ticker, period, options)`` and returning an iterable of tuples, the columns of
``RECORDS`` without ``ticker`` and ``error``.
"""

from __future__ import annotations

import importlib
import time

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition

RECORDS = {
    "bars": "ticker string, trade_date date, open double, high double, low double, close double, volume bigint, dividend double, error string",
    "profiles": "ticker string, sector string, industry string, currency string, full_time_employees bigint, market_cap bigint, average_volume bigint, "
                "previous_close double, dividend_rate double, dividend_yield double, trailing_pe double, forward_pe double, error string",
}


class TickerChunk(InputPartition):
    def __init__(self, tickers):
        self.tickers = tickers


def _load_fetch(spec: str):
    module, name = spec.split(":", 1)
    return getattr(importlib.import_module(module), name)


def fetch_with_retries(fetch, ticker, period, options, attempts=3, min_wait=2.0, max_wait=10.0, sleep=time.sleep):
    """Call ``fetch``; on failure wait min_wait, 2*min_wait, ... (capped at max_wait) and retry."""
    wait = min_wait
    for attempt in range(1, attempts + 1):
        try:
            return list(fetch(ticker, period, options)), None
        except Exception as exc:  # the error text becomes the ticker's error row
            if attempt == attempts:
                return [], f"{type(exc).__name__}: {exc}"
            sleep(min(wait, max_wait))
            wait *= 2
    return [], "no attempt made"


def _symbols(names) -> list[str]:
    return list(dict.fromkeys(n.strip().upper() for n in names if n and n.strip()))


class QuoteProviderReader(DataSourceReader):
    def __init__(self, options):
        self.options = dict(options)
        named = self.options.get("tickers")
        self.tickers = None if named is None else _symbols(named.split(","))
        self.chunk = int(self.options.get("tickers_per_partition", "8"))
        self.width = RECORDS[self.options.get("records", "bars")].count(",") + 1

    def pushFilters(self, filters):
        """Narrow the tickers to those that a filter names. Spark still applies every filter to what is read."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and f.attribute == ("ticker",):
                wanted = _symbols(f.value if isinstance(f, In) else [f.value])
                self.tickers = wanted if self.tickers is None else [t for t in self.tickers if t in wanted]
            yield f

    def partitions(self):
        if self.tickers is None:
            raise ValueError("name the tickers to fetch by the option 'tickers' or by a filter on the column 'ticker'")
        # Spark reads a source without partitions as one that has a single unnamed one.
        return [TickerChunk(self.tickers[i:i + self.chunk]) for i in range(0, len(self.tickers), self.chunk)] or [TickerChunk([])]

    def read(self, partition):
        fetch = _load_fetch(self.options["fetch"])
        period = self.options.get("period", "1mo")
        attempts = int(self.options.get("attempts", "3"))
        min_wait = float(self.options.get("min_wait", "2"))
        max_wait = float(self.options.get("max_wait", "10"))
        for ticker in partition.tickers:
            rows, error = fetch_with_retries(fetch, ticker, period, self.options, attempts, min_wait, max_wait)
            if error is None and not rows:
                error = f"No data found for ticker '{ticker}'"
            if error is not None:
                yield (ticker, *[None] * (self.width - 2), error)
                continue
            for row in rows:
                yield (ticker, *row, None)


class QuoteProviderSource(DataSource):
    """``spark.read.format("quote_provider").option("fetch", "mod:fn").load().filter("ticker in ('AAA', 'BBB')")``.

    Filters reach it if ``spark.sql.python.filterPushdown.enabled`` is set, as in this library's sessions.
    """

    @classmethod
    def name(cls):
        return "quote_provider"

    def schema(self):
        return RECORDS[self.options.get("records", "bars")]

    def reader(self, schema):
        return QuoteProviderReader(self.options)


def answered_bars(responses: DataFrame, attempts: int = 3) -> DataFrame:
    """What fetching every ticker yields, from the provider's recorded answers to its calls.

    A ticker is called until a call raises no exception, ``attempts`` times at most. Its
    bars come with the company profile of the same answer; a ticker without bars, or
    with failed calls only, has one row with the ``error``.
    """
    made = responses.filter(F.col("attempt") <= attempts).dropDuplicates(["ticker", "attempt"])
    good = F.col("error").isNull()
    answer = F.min_by(F.struct("bars", "info", F.col("attempt").alias("calls")), F.when(good, F.col("attempt")))
    fetched = made.groupBy("ticker").agg(answer.alias("answer"), F.max_by("error", "attempt").alias("last_error"), F.count("*").alias("made"))
    rows = fetched.select("ticker", "last_error", "made", "answer", F.explode_outer("answer.bars").alias("bar"))
    error = F.when(F.col("answer").isNull(), F.col("last_error")).when(F.col("bar").isNull(), F.lit("No data found"))
    return rows.select("ticker", F.coalesce("answer.calls", "made").alias("calls"), "bar.*", "answer.info.*", error.alias("error"))
