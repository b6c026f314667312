"""Replays of logged service requests against the canonical history.

A request asks for a look-back period of some tickers as of its own date. Each
ticker's series is numbered 1..n by trade_date. The dates at which requests start and end
are sorted in between its bars, where a running count tells how many bars lie on or before
each. A request's rows are then a position range ``lo..hi`` found with two equi-joins on
(ticker, day), never by pairing the request with all of the ticker's bars. What is sorted
is one row per bar and per distinct date asked for, however far apart the dates lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tickerflow.functions import sqltext as _sql
from tickerflow.functions.numeric import r4
from tickerflow.functions.periods import DEFAULT_PERIOD, period_bars, period_months, period_token
from tickerflow.functions.text import split_list, strip_space, utc_date


def request_tickers(requests: DataFrame, services, default_period: str | None = DEFAULT_PERIOD) -> DataFrame:
    """One row per (request, requested ticker): symbols trimmed, upper-cased, blanks and repeats dropped.

    ``period`` is the request's text (null as ``default_period``); ``token`` is the
    provider token it maps to (null when unsupported); ``as_of`` the UTC request date.
    """
    period = F.col("period") if default_period is None else F.coalesce("period", F.lit(default_period))
    return (requests.filter(F.col("service").isin(*services))
            .select("request_id", "requested_at", F.explode(split_list("tickers", upper=True)).alias("ticker"),
                    period.alias("period"))
            .withColumn("token", period_token(F.col("period")))
            .withColumn("as_of", utc_date("requested_at")))


def positions(history: DataFrame) -> DataFrame:
    """History rows numbered 1..n per ticker in trade_date order."""
    w = Window.partitionBy("ticker").orderBy("trade_date")
    return history.withColumn("pos", F.row_number().over(w))


def bars_through(points: DataFrame, history: DataFrame) -> DataFrame:
    """``(ticker, day, through)``: how many of the ticker's bars lie on or before each distinct point ``(ticker, day)``."""
    asked = points.select("ticker", "day").distinct().withColumn("_bar", F.lit(0))
    dated = history.select("ticker", F.col("trade_date").alias("day"), F.lit(1).alias("_bar")).unionByName(asked)
    # The frame ends with the last row of the same day, so a bar of that day counts.
    w = Window.partitionBy("ticker").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return dated.withColumn("through", F.sum("_bar").over(w)).filter("_bar = 0").drop("_bar")


def request_ranges(req: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``lo`` and ``hi``, the 1-based positions of the first and last bar a request keeps, and ``bars``."""
    months, nbars = period_months(F.col("token")), period_bars(F.col("token"))
    dated = req.withColumn("_start", F.when(months.isNotNull(), F.add_months("as_of", -months)))
    counts = bars_through(dated.select("ticker", F.explode(F.array_compact(F.array("as_of", "_start"))).alias("day")), history)
    count_at = lambda day, name: counts.select("ticker", F.col("day").alias(day), F.col("through").alias(name))
    both = dated.join(count_at("as_of", "hi"), ["ticker", "as_of"], "left").join(count_at("_start", "_before"), ["ticker", "_start"], "left")
    kept = (F.when(months.isNotNull(), F.col("hi") - F.col("_before"))
            .when(nbars.isNotNull(), F.least(nbars.cast("long"), F.col("hi")))
            .otherwise(F.lit(0)))
    return (both.withColumn("bars", F.coalesce(kept, F.lit(0)))
            .withColumn("lo", F.col("hi") - F.col("bars") + 1)
            .drop("_start", "_before"))


def request_coverage(requests: DataFrame, history: DataFrame, services=("load", "transform")) -> DataFrame:
    """Per (request, ticker): bars its period keeps as of the request date, and success or failure."""
    ranges = request_ranges(request_tickers(requests, services), history)
    return ranges.select("request_id", "ticker", "period", "bars",
                         F.when(F.col("bars") > 0, "success").otherwise("failed").alias("status"))


def covered_rows(ranges: DataFrame, history: DataFrame) -> DataFrame:
    """Every bar that each range keeps, joined by position."""
    exploded = (ranges.filter(F.col("bars") > 0)
                .withColumn("pos", F.explode(F.sequence(F.col("lo"), F.col("hi")))))
    return exploded.join(positions(history), ["ticker", "pos"])


def load_report(requests: DataFrame, history: DataFrame, services=("load", "scheduler")) -> DataFrame:
    """Replay load requests in (requested_at, request_id) order: per (request, ticker) status and new keys.

    A key (ticker, trade_date, period) is inserted by the first request covering it;
    later requests covering it insert nothing, so a replay of the same requests adds 0.
    """
    ranges = request_ranges(request_tickers(requests, services), history)
    # Requests of one date cover the same bars, so only the first of them can insert any.
    firsts = (ranges.filter(F.col("bars") > 0).groupBy("ticker", "token", "as_of")
              .agg(F.min(F.struct("requested_at", "request_id", "lo", "hi")).alias("first"))
              .select("ticker", "token", "as_of", "first.request_id", "first.lo", "first.hi"))
    # A later request starts and ends no earlier: what is new lies past the highest bar covered so far.
    earlier = Window.partitionBy("ticker", "token").orderBy("as_of").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.col("lo") - 1, F.coalesce(F.max("hi").over(earlier), F.lit(0)))
    inserted = firsts.select("request_id", "ticker", F.greatest(F.col("hi") - covered, F.lit(0)).alias("rows_inserted"))
    return (ranges.join(inserted, ["request_id", "ticker"], "left")
            .select("request_id", "ticker", "period",
                    F.when(F.col("bars") > 0, "success").otherwise("failed").alias("status"),
                    F.coalesce("rows_inserted", F.lit(0)).cast("long").alias("rows_inserted")))


def dashboard_request_summaries(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Answer each dashboard request with its ticker's period summary as of the request date.

    Unknown tickers, unsupported labels and empty periods give bars 0 and null values.
    """
    dash = (requests.filter(F.col("service") == "dashboard")
            .select("request_id", "requested_at", F.upper(strip_space("tickers")).alias("ticker"), "period")
            .withColumn("token", period_token(F.col("period")))
            .withColumn("as_of", utc_date("requested_at")))
    ranges = request_ranges(dash, history)
    # Requests for the same ticker, period and date share one answer.
    same = ["ticker", "token", "as_of"]
    rows = covered_rows(ranges.select(*same, "lo", "hi", "bars").distinct(), history)
    last_close = F.max_by("close", "pos")
    first_open = F.min_by("open", "pos")
    ret = r4(F.try_divide(last_close - first_open, first_open) * 100.0)
    summary = rows.groupBy(*same).agg(r4(last_close).alias("last_close"), ret.alias("period_return"),
                                             r4(F.max("high")).alias("max_high"), r4(F.min("low")).alias("min_low"))
    return (ranges.join(summary, same, "left")
            .select("request_id", "ticker", F.col("token").alias("period"), "bars", "last_close", "period_return",
                    F.when(F.col("period_return").isNull(), F.lit(None).cast("string"))
                    .when(F.col("period_return") >= 0, "up").otherwise("down").alias("direction"),
                    "max_high", "min_low"))


# ---- reference statements (DuckDB): a brute-force range join ---------------------------------------

_TOKEN_SQL = ("CASE WHEN p IN ('1d', '5d', '1mo', '3mo', '6mo', '1y', '5y') THEN p WHEN p = '1D' THEN '1d' "
              "WHEN p = '1W' THEN '5d' WHEN p = '1M' THEN '1mo' WHEN p = '3M' THEN '3mo' WHEN p = '6M' THEN '6mo' "
              "WHEN p = '1Y' THEN '1y' WHEN p = '5Y' THEN '5y' END")
_MONTHS_SQL = ("CASE token WHEN '1mo' THEN 1 WHEN '3mo' THEN 3 WHEN '6mo' THEN 6 WHEN '1y' THEN 12 "
               "WHEN '5y' THEN 60 END")
_BARS_SQL = "CASE token WHEN '1d' THEN 1 WHEN '5d' THEN 5 END"


def _req_sql(services: str, split: bool, default_period: bool) -> str:
    period = "coalesce(period, '1mo')" if default_period else "period"
    src = ("job_requests, unnest(string_split(tickers, ',')) u(t)" if split else "job_requests")
    item = "t" if split else "tickers"
    trimmed = f"upper(regexp_replace({item}, '^\\s+|\\s+$', '', 'g'))"
    return f"""req AS (SELECT DISTINCT request_id, requested_at, {trimmed} AS ticker, {period} AS period,
  {_TOKEN_SQL.replace('p IN', f'{period} IN').replace('p =', f'{period} =').replace('THEN p', f'THEN {period}')}
  AS token, CAST(timezone('UTC', requested_at) AS DATE) AS as_of
  FROM {src} WHERE service IN ({services}) AND {trimmed} <> ''),
kept AS (SELECT * FROM (SELECT r.request_id, r.requested_at, r.ticker, r.period, r.token, h.trade_date, h.open,
    h.high, h.low, h.close, row_number() OVER (PARTITION BY r.request_id, r.ticker ORDER BY h.trade_date DESC) AS rk,
    {_MONTHS_SQL} AS months, {_BARS_SQL} AS nb, r.as_of
  FROM req r JOIN history h ON h.ticker = r.ticker AND h.trade_date <= r.as_of)
  WHERE (months IS NOT NULL AND trade_date > CAST(as_of - to_months(months) AS DATE)) OR (nb IS NOT NULL AND rk <= nb))"""


REQUEST_COVERAGE_SQL = _sql.with_ctes(_req_sql("'load', 'transform'", True, True)) + """SELECT r.request_id, r.ticker,
  r.period, count(k.trade_date) AS bars, CASE WHEN count(k.trade_date) > 0 THEN 'success' ELSE 'failed' END AS status
FROM req r LEFT JOIN kept k USING (request_id, ticker) GROUP BY r.request_id, r.ticker, r.period"""

LOAD_REPORT_SQL = _sql.with_ctes(_req_sql("'load', 'scheduler'", True, True), """firsts AS (SELECT ticker, trade_date,
  token, arg_min(request_id, (requested_at, request_id)) AS first_request FROM kept GROUP BY ticker, trade_date, token)""") + (
    """SELECT r.request_id, r.ticker, r.period,
  CASE WHEN (SELECT count(*) FROM kept k WHERE k.request_id = r.request_id AND k.ticker = r.ticker) > 0
    THEN 'success' ELSE 'failed' END AS status,
  (SELECT count(*) FROM firsts f WHERE f.first_request = r.request_id AND f.ticker = r.ticker) AS rows_inserted
FROM req r""")

DASHBOARD_REQUEST_SUMMARIES_SQL = _sql.with_ctes(_req_sql("'dashboard'", False, False)) + f"""SELECT r.request_id,
  r.ticker, r.token AS period, count(k.trade_date) AS bars, {_sql.r4('arg_max(k.close, k.trade_date)')} AS last_close,
  {_sql.r4('(arg_max(k.close, k.trade_date) - arg_min(k.open, k.trade_date)) / nullif(arg_min(k.open, k.trade_date), 0) * 100.0')}
    AS period_return,
  CASE WHEN count(k.trade_date) = 0 THEN NULL
    WHEN {_sql.r4('(arg_max(k.close, k.trade_date) - arg_min(k.open, k.trade_date)) / nullif(arg_min(k.open, k.trade_date), 0) * 100.0')} >= 0
    THEN 'up' ELSE 'down' END AS direction,
  {_sql.r4('max(k.high)')} AS max_high, {_sql.r4('min(k.low)')} AS min_low
FROM req r LEFT JOIN kept k USING (request_id, ticker) GROUP BY r.request_id, r.ticker, r.token"""
