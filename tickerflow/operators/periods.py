"""Look-back periods over the canonical history and per-ticker period summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tickerflow.functions import sqltext as _sql
from tickerflow.functions.numeric import exact_variance_numerator, exact_volume, r4, units
from tickerflow.functions.periods import DASHBOARD_LABELS, PERIOD_BARS, PERIOD_MONTHS, PERIOD_TOKENS

SUMMARY_COLUMNS = ("last_close", "period_return", "direction", "max_high", "min_low", "avg_volume",
                   "return_volatility", "bars")


def resolve_period(period: str | None) -> str | None:
    """A provider token for a token or dashboard label, else None."""
    if period in PERIOD_TOKENS:
        return period
    return DASHBOARD_LABELS.get(period)


def latest_trade_date(history: DataFrame) -> Column:
    """The greatest trade_date of a history, as a scalar subquery column."""
    return history.select(F.max("trade_date")).scalar()


def select_tickers(rows: DataFrame, tickers=None) -> DataFrame:
    """Rows of the given tickers, however they are spelled; unknown and blank ones match nothing, None selects all."""
    if tickers is None:
        return rows
    return rows.filter(F.col("ticker").isin(*{t.strip().upper() for t in tickers if t}))


def _end(history: DataFrame, as_of: dt.date | str | Column | None) -> Column:
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("date") if as_of is not None else latest_trade_date(history)


def filter_period(history: DataFrame, period: str | None = "1mo", as_of: dt.date | str | Column | None = None) -> DataFrame:
    """Rows of each ticker inside a look-back period ending at ``as_of`` (default: latest date).

    Month tokens keep dates after ``as_of`` minus that many calendar months (end of
    month clamped); ``1d`` and ``5d`` keep each ticker's last 1 or 5 rows, planned as a
    per-ticker top-k. Any other period keeps nothing. For a history made from fetches, pass
    ``latest_trade_date(fetches)``: the same date, without grouping the fetches for it.
    """
    token = resolve_period(period)
    if token is None:
        return history.filter(F.lit(False))
    end = _end(history, as_of)
    rows = history.filter(F.col("trade_date") <= end)
    if token in PERIOD_MONTHS:
        return rows.filter(F.col("trade_date") > F.add_months(end, -PERIOD_MONTHS[token]))
    newest_first = Window.partitionBy("ticker").orderBy(F.col("trade_date").desc())
    return (rows.withColumn("_rank", F.row_number().over(newest_first))
            .filter(F.col("_rank") <= PERIOD_BARS[token]).drop("_rank"))


def _exact_std(n: Column, total: Column, squares: Column, scale: float) -> Column:
    """Sample standard deviation of ``n`` numbers from their sum and sum of squares, over ``scale``; null for one."""
    return F.when(n > 1, F.sqrt(exact_variance_numerator(n, total, squares) / (n * (n - 1))) / scale)


def exact_std_agg(x_units: Column, scale: float) -> Column:
    """Sample standard deviation of ``x_units / scale`` as an aggregate; null for one row."""
    xd = x_units.cast("decimal(38,0)")
    return _exact_std(F.count(x_units), F.sum(xd), F.sum(xd * xd), scale)


def mean_volume() -> Column:
    return F.sum(exact_volume()).cast("double") / F.count("volume")


def summary_aggregates() -> list[Column]:
    """Aggregates of one period summary; rows need trade_date, prices, volume and daily_return."""
    last_close = F.max_by("close", "trade_date")
    first_open = F.min_by("open", "trade_date")
    ret = F.try_divide(last_close - first_open, first_open) * 100.0
    return [
        r4(last_close).alias("last_close"),
        r4(ret).alias("period_return"),
        F.when(r4(ret) >= 0, "up").otherwise("down").alias("direction"),
        r4(F.max("high")).alias("max_high"),
        r4(F.min("low")).alias("min_low"),
        r4(mean_volume()).alias("avg_volume"),
        r4(exact_std_agg(units("daily_return"), 1e4)).alias("return_volatility"),
        F.count(F.lit(1)).alias("bars"),
    ]


def period_summary(rows: DataFrame, keys=("ticker",)) -> DataFrame:
    """Per ticker (and any extra keys): last close, period return and direction, extremes, volume, deviation."""
    return rows.groupBy(*keys).agg(*summary_aggregates())


RUNNING_SUMMARY_COLUMNS = ("ticker", "bars", "first_date", "last_date", "last_close", "first_open", "period_return",
                           "max_high", "min_low", "avg_volume")


def summary_parts(history: DataFrame) -> DataFrame:
    """Per ticker and year what its running summary needs of that year; parts of all years merge into the summary."""
    first, last = F.min_by("open", "trade_date"), F.max_by("close", "trade_date")
    return (history.groupBy("ticker", F.year("trade_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("bars"), F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
                 last.alias("last_close"), first.alias("first_open"), F.max("high").alias("max_high"), F.min("low").alias("min_low"),
                 F.sum(exact_volume()).alias("volume"), F.count("volume").alias("volumes")))


def merge_summary_parts(parts: DataFrame) -> DataFrame:
    """Running summaries from one part per ticker and year: bar count, first and last date, last close, first open,
    return between them, extremes and mean volume."""
    last_close, first_open = F.max_by("last_close", "last_date"), F.min_by("first_open", "first_date")
    return (parts.groupBy("ticker")
            .agg(F.sum("bars").alias("bars"), F.min("first_date").alias("first_date"),
                 F.max("last_date").alias("last_date"), last_close.alias("last_close"),
                 first_open.alias("first_open"),
                 r4(F.try_divide(last_close - first_open, first_open) * 100.0).alias("period_return"),
                 F.max("max_high").alias("max_high"), F.min("min_low").alias("min_low"),
                 r4(F.try_divide(F.sum("volume").cast("double"), F.sum("volumes"))).alias("avg_volume")))


def running_summary(history: DataFrame) -> DataFrame:
    """Per ticker the summary of its whole history."""
    return merge_summary_parts(summary_parts(history))


def period_memberships(history: DataFrame, as_of=None) -> DataFrame:
    """Each row with ``periods``, the tokens of all periods that keep it; rows that none keeps are left out."""
    end = _end(history, as_of)
    newest_first = Window.partitionBy("ticker").orderBy(F.col("trade_date").desc())
    rows = history.filter(F.col("trade_date") <= end).withColumn("_rank", F.row_number().over(newest_first))
    tags = []
    for token in PERIOD_TOKENS:
        if token in PERIOD_MONTHS:
            keep = F.col("trade_date") > F.add_months(end, -PERIOD_MONTHS[token])
        else:
            keep = F.col("_rank") <= PERIOD_BARS[token]
        tags.append(F.when(keep, F.lit(token)))
    return rows.withColumn("periods", F.array_compact(F.array(*tags))).drop("_rank").filter(F.size("periods") > 0)


def period_summary_all(history_with_returns: DataFrame, as_of=None) -> DataFrame:
    """Period summaries for every period token at once, per (ticker, period).

    Bars that belong to the same periods are summed first. A ticker has at most a handful
    of such groups, and only these are copied to each of their periods and merged.
    """
    x = units("daily_return").cast("decimal(38,0)")
    first, last = F.min("first"), F.max("last")
    groups = (period_memberships(history_with_returns, as_of).groupBy("ticker", "periods")
              .agg(F.min(F.struct("trade_date", "open")).alias("first"), F.max(F.struct("trade_date", "close")).alias("last"),
                   F.max("high").alias("high"), F.min("low").alias("low"), F.sum(exact_volume()).alias("volume"), F.count("volume").alias("volumes"),
                   F.sum(x).alias("r1"), F.sum(x * x).alias("r2"), F.count("daily_return").alias("n"), F.count(F.lit(1)).alias("bars")))
    merged = (groups.withColumn("period", F.explode("periods")).groupBy("ticker", "period")
              .agg(last["close"].alias("close"), first["open"].alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                   *[F.sum(c).alias(c) for c in ("volume", "volumes", "r1", "r2", "n", "bars")]))
    ret = r4(F.try_divide(F.col("close") - F.col("open"), F.col("open")) * 100.0)
    return merged.select("ticker", "period", r4("close").alias("last_close"), ret.alias("period_return"),
                         F.when(ret >= 0, "up").otherwise("down").alias("direction"), r4("high").alias("max_high"), r4("low").alias("min_low"),
                         r4(F.try_divide(F.col("volume").cast("double"), F.col("volumes"))).alias("avg_volume"),
                         r4(_exact_std(F.col("n"), F.col("r1"), F.col("r2"), 1e4)).alias("return_volatility"), "bars")


# ---- reference statements (DuckDB) over the raw tables --------------------------------------------

def _summary_sql(src: str, keys: str) -> str:
    first_open = "arg_min(open, trade_date)"
    last_close = "arg_max(close, trade_date)"
    ret = f"({last_close} - {first_open}) / nullif({first_open}, 0) * 100.0"
    du = _sql.units("daily_return")
    std = (f"(CASE WHEN count(*) > 1 THEN sqrt(CAST(count(*) * sum(CAST({du} AS HUGEINT) * {du}) - "
           f"sum(CAST({du} AS HUGEINT)) * sum(CAST({du} AS HUGEINT)) AS DOUBLE) / (count(*) * (count(*) - 1)))"
           f" / 10000.0 END)")
    return f"""SELECT {keys}, {_sql.r4(last_close)} AS last_close, {_sql.r4(ret)} AS period_return,
  CASE WHEN {_sql.r4(ret)} >= 0 THEN 'up' ELSE 'down' END AS direction, {_sql.r4('max(high)')} AS max_high,
  {_sql.r4('min(low)')} AS min_low, {_sql.r4('sum(volume) / count(volume)')} AS avg_volume,
  {_sql.r4(std)} AS return_volatility, count(*) AS bars FROM {src} GROUP BY {keys}"""


_LAST = "lastday AS (SELECT max(trade_date) AS d FROM history)"
FILTER_PERIOD_SQL = _sql.with_ctes(_LAST) + """SELECT h.* FROM history h, lastday
WHERE h.trade_date <= lastday.d AND h.trade_date > lastday.d - INTERVAL 1 MONTH"""
PERIOD_SUMMARY_SQL = _sql.with_ctes(_LAST, """kept AS (SELECT m.* FROM mrows m, lastday
  WHERE m.trade_date <= lastday.d AND m.trade_date > lastday.d - INTERVAL 1 MONTH)""") + _summary_sql("kept", "ticker")
_MEMBERS = ",\n".join(
    [_LAST, "ranked AS (SELECT m.*, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rk "
            "FROM mrows m, lastday WHERE m.trade_date <= lastday.d)"]
    + ["tagged AS (" + " UNION ALL ".join(
        (f"SELECT r.*, '{tok}' AS period FROM ranked r, lastday WHERE r.trade_date > lastday.d - INTERVAL "
         f"{PERIOD_MONTHS[tok]} MONTH") if tok in PERIOD_MONTHS else
        f"SELECT r.*, '{tok}' AS period FROM ranked r WHERE rk <= {PERIOD_BARS[tok]}" for tok in PERIOD_TOKENS) + ")"])
PERIOD_SUMMARY_ALL_SQL = _sql.with_ctes(_MEMBERS) + _summary_sql("tagged", "ticker, period")

RUNNING_SUMMARY_SQL = _sql.with_ctes() + f"""SELECT ticker, count(*) AS bars, min(trade_date) AS first_date,
  max(trade_date) AS last_date, arg_max(close, trade_date) AS last_close, arg_min(open, trade_date) AS first_open,
  {_sql.r4('(arg_max(close, trade_date) - arg_min(open, trade_date)) / nullif(arg_min(open, trade_date), 0) * 100.0')}
    AS period_return, max(high) AS max_high, min(low) AS min_low, {_sql.r4('sum(volume) / count(volume)')} AS avg_volume
FROM history GROUP BY ticker"""
