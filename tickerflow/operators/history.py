"""Canonical bar history and fetch-level views of it.

The raw fetch table repeats bars many times (re-deliveries, backfills, a scheduler
re-fetching the same month). Every view here is a ``groupBy`` on the bar key with
``max``/``min`` of an ordering struct. Spark sorts the rows for that, so they are
dealt out by the bar key first: a task then sorts one shuffle partition, once, and not
also its whole share of the file. A hot ticker is spread over its trading days instead
of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tickerflow.functions import sqltext as _sql
from tickerflow.functions.periods import DEFAULT_PERIOD

# Fetch order of two versions of the same bar: later fetch wins; the rest break ties.
VERSION_ORDER = ("fetched_at", "batch_id", "close", "volume", "open", "high", "low")
HISTORY_COLUMNS = ("ticker", "trade_date", "open", "high", "low", "close", "volume", "dividend", "fetched_at")
FIRST_WRITE_COLUMNS = ("ticker", "trade_date", "period", "open", "high", "low", "close", "volume",
                       "dividend", "batch_id", "fetched_at")


def _version_struct(*more: str):
    return F.struct(*VERSION_ORDER, "dividend", "period", *more)


def daily_history(clean: DataFrame) -> DataFrame:
    """One bar per (ticker, trade_date): the most recently fetched valid version."""
    return (clean.repartition("ticker", "trade_date").groupBy("ticker", "trade_date")
            .agg(F.max(_version_struct()).alias("v"))
            .select("ticker", "trade_date", "v.open", "v.high", "v.low", "v.close", "v.volume",
                    "v.dividend", "v.fetched_at"))


def first_write_bars(clean: DataFrame, carried: str | None = None) -> DataFrame:
    """The warehouse grain: per (ticker, trade_date, period) the first-fetched valid bar.

    ``carried`` names one more column to keep of that bar.
    """
    more = [carried] if carried else []
    keyed = clean.withColumn("period", F.coalesce(F.col("period"), F.lit(DEFAULT_PERIOD)))
    return (keyed.repartition("ticker", "trade_date", "period").groupBy("ticker", "trade_date", "period")
            .agg(F.min(_version_struct(*more)).alias("v"))
            .select("ticker", "trade_date", "period", "v.open", "v.high", "v.low", "v.close",
                    "v.volume", "v.dividend", "v.batch_id", "v.fetched_at", *[f"v.{c}" for c in more]))


def bar_revisions(clean: DataFrame) -> DataFrame:
    """Bars whose values changed between fetches: first-stored values against the latest.

    Two aggregation levels avoid a distinct-count expansion: first per distinct value
    tuple, then per bar. Both find the rows dealt out by the bar.
    """
    values = ("open", "high", "low", "close", "volume")
    per_version = (clean.repartition("ticker", "trade_date").groupBy("ticker", "trade_date", *values)
                   .agg(F.count("*").alias("n"),
                        F.min(_version_struct()).alias("first"),
                        F.max(_version_struct()).alias("last")))
    per_bar = (per_version.groupBy("ticker", "trade_date")
               .agg(F.count("*").alias("versions"), F.sum("n").alias("fetches"),
                    F.min("first").alias("first"), F.max("last").alias("last")))
    return (per_bar.filter(F.col("versions") > 1)
            .select("ticker", "trade_date", "versions", "fetches",
                    F.col("first.close").alias("first_close"), F.col("last.close").alias("latest_close"),
                    F.col("first.volume").alias("first_volume"), F.col("last.volume").alias("latest_volume")))


def scheduler_coverage(clean: DataFrame, tickers, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Per scheduled ticker and day: fetch count, distinct batches, first/last fetch, revised flag.

    Repeats collapse first per (bar, batch, values); the distinct counts then run on
    that reduced set, so no group is ever collected into a list.
    """
    values = ("open", "high", "low", "close", "volume")
    scoped = clean.filter(F.col("ticker").isin(*tickers) & (F.col("period") == period))
    reduced = (scoped.repartition("ticker", "trade_date").groupBy("ticker", "trade_date", "batch_id", *values)
               .agg(F.count("*").alias("n"),
                    F.min("fetched_at").alias("first_fetched_at"),
                    F.max("fetched_at").alias("last_fetched_at")))
    return (reduced.groupBy("ticker", "trade_date")
            .agg(F.sum("n").alias("fetches"),
                 F.count_distinct("batch_id").alias("batches"),
                 F.min("first_fetched_at").alias("first_fetched_at"),
                 F.max("last_fetched_at").alias("last_fetched_at"),
                 (F.count_distinct(*[F.col(v) for v in values]) > 1).alias("revised")))


def history_gaps(history: DataFrame) -> DataFrame:
    """Runs of trading days, between a ticker's first and last bar, on which it has no bar.

    Trading days are the weekdays on which any ticker has a bar, so holidays are no gaps.
    Only the calendar, one row per date, is ordered as a whole. Each bar then meets its
    own date in it and the bar before it in its series.
    """
    dates = history.select("trade_date").distinct().withColumn("_open", F.when(F.weekday("trade_date") < 5, F.col("trade_date")))
    by_date = Window.orderBy("trade_date")
    before = by_date.rowsBetween(Window.unboundedPreceding, -1)
    after = by_date.rowsBetween(1, Window.unboundedFollowing)
    # ``_through`` counts the trading days up to a date, ``_until`` those before it.
    calendar = dates.select("trade_date", F.max("_open").over(before).alias("_last_open"), F.min("_open").over(after).alias("_next_open"),
                            F.count("_open").over(before).alias("_until"),
                            F.count("_open").over(by_date.rowsBetween(Window.unboundedPreceding, 0)).alias("_through"))
    series = Window.partitionBy("ticker").orderBy("trade_date")
    steps = (history.select("ticker", "trade_date").join(calendar, "trade_date")
             .select("ticker", F.lag("trade_date").over(series).alias("previous_date"), F.col("trade_date").alias("next_date"),
                     F.lag("_next_open").over(series).alias("gap_start"), F.col("_last_open").alias("gap_end"),
                     (F.lag("_through").over(series) + 1).alias("_first"), F.col("_until").alias("_last"))
             .filter(F.col("_first") <= F.col("_last")))
    # A bar on a weekend does not split a gap: steps whose trading days follow on one another are one.
    by_start = Window.partitionBy("ticker").orderBy("_first")
    starts = F.coalesce(F.lag("_last").over(by_start) + 1 != F.col("_first"), F.lit(True))
    runs = steps.withColumn("_starts", starts.cast("int")).withColumn("_run", F.sum("_starts").over(by_start))
    return (runs.groupBy("ticker", "_run")
            .agg(F.min("gap_start").alias("gap_start"), F.max("gap_end").alias("gap_end"),
                 F.sum(F.col("_last") - F.col("_first") + 1).alias("missing_days"),
                 F.min("previous_date").alias("previous_date"), F.max("next_date").alias("next_date")).drop("_run"))


def resample_bars(history: DataFrame) -> DataFrame:
    """Weekly (from Monday) and monthly bars of each ticker, partial first and last ones included.

    Volumes are summed as decimals, so no total overflows.
    """
    starts = F.explode(F.create_map(F.lit("week"), F.trunc("trade_date", "week"), F.lit("month"), F.trunc("trade_date", "month")))
    return (history.select("*", starts.alias("interval", "start_date"))
            .groupBy("ticker", "interval", "start_date")
            .agg(F.min_by("open", "trade_date").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max_by("close", "trade_date").alias("close"),
                 F.sum(F.col("volume").cast("decimal(28,0)")).cast("decimal(38,0)").alias("volume"),
                 F.sum("dividend").alias("dividend"), F.count(F.lit(1)).alias("bars")))


# ---- reference statements (DuckDB) over the raw tables --------------------------------------------

_CLEAN_ONLY = (_sql.FLAGGED, _sql.CLEAN)
DAILY_HISTORY_SQL = _sql.with_ctes(base=(_sql.FLAGGED, _sql.CLEAN, _sql.HISTORY)) + "SELECT * FROM history"
FIRST_WRITE_BARS_SQL = _sql.with_ctes(base=_CLEAN_ONLY) + """SELECT ticker, trade_date, period, open, high, low,
  close, volume, dividend, batch_id, fetched_at FROM (
  SELECT * REPLACE (coalesce(period, '1mo') AS period), row_number() OVER (
    PARTITION BY ticker, trade_date, coalesce(period, '1mo') ORDER BY fetched_at, batch_id, close, volume, open,
    high, low, dividend, period) AS rn FROM clean) WHERE rn = 1"""
BAR_REVISIONS_SQL = _sql.with_ctes("""g AS (
  SELECT ticker, trade_date, count(DISTINCT (open, high, low, close, volume)) AS versions, count(*) AS fetches,
    arg_min(close, (fetched_at, batch_id, close, volume, open, high, low, dividend, period)) AS first_close,
    arg_min(volume, (fetched_at, batch_id, close, volume, open, high, low, dividend, period)) AS first_volume
  FROM clean GROUP BY ticker, trade_date HAVING count(DISTINCT (open, high, low, close, volume)) > 1)""",
    base=(_sql.FLAGGED, _sql.CLEAN, _sql.HISTORY)) + """SELECT g.ticker, g.trade_date, versions, fetches, first_close, h.close AS latest_close, first_volume,
  h.volume AS latest_volume FROM g JOIN history h USING (ticker, trade_date)"""
SCHEDULER_COVERAGE_SQL = _sql.with_ctes(base=_CLEAN_ONLY) + """SELECT ticker, trade_date, count(*) AS fetches,
  count(DISTINCT batch_id) AS batches, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
  count(DISTINCT (open, high, low, close, volume)) > 1 AS revised
FROM clean WHERE ticker IN ('VRDX', 'KOLT', 'PMAQ') AND period = '1mo' GROUP BY ticker, trade_date"""

_HISTORY_BASE = (_sql.FLAGGED, _sql.CLEAN, _sql.HISTORY)
HISTORY_GAPS_SQL = _sql.with_ctes("""days AS (SELECT DISTINCT trade_date AS d FROM history WHERE isodow(trade_date) < 6),
span AS (SELECT ticker, min(trade_date) AS a, max(trade_date) AS b FROM history GROUP BY ticker),
grid AS (SELECT s.ticker, d, row_number() OVER (PARTITION BY s.ticker ORDER BY d) AS n FROM span s JOIN days ON d > a AND d < b),
gone AS (SELECT ticker, d, n - row_number() OVER (PARTITION BY ticker ORDER BY d) AS run FROM grid g
  WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.ticker = g.ticker AND h.trade_date = g.d)),
runs AS (SELECT ticker, min(d) AS gap_start, max(d) AS gap_end, count(*) AS missing_days FROM gone GROUP BY ticker, run)""",
    base=_HISTORY_BASE) + """SELECT r.ticker, gap_start, gap_end, missing_days,
  max(h.trade_date) FILTER (WHERE h.trade_date < gap_start) AS previous_date,
  min(h.trade_date) FILTER (WHERE h.trade_date > gap_end) AS next_date
FROM runs r JOIN history h USING (ticker) GROUP BY ALL"""
RESAMPLE_BARS_SQL = _sql.with_ctes(base=_HISTORY_BASE) + " UNION ALL ".join(
    f"""SELECT ticker, '{interval}' AS interval, CAST(date_trunc('{interval}', trade_date) AS DATE) AS start_date,
  arg_min(open, trade_date) AS open, max(high) AS high, min(low) AS low, arg_max(close, trade_date) AS close,
  CAST(sum(volume) AS DECIMAL(38,0)) AS volume, sum(dividend) AS dividend, count(*) AS bars FROM history GROUP BY ALL"""
    for interval in ("week", "month"))
