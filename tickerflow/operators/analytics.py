"""Chart-ready analytics: first and last bars, trend lines, return histograms, sector heatmap
and the per-bar chart series.

Everything is computed for all tickers at once; per-ticker work runs on the ticker
partitioning, and cross-ticker results are aggregates with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tickerflow.functions import sqltext as _sql
from tickerflow.functions.numeric import price_units, r4, units

KEY = ("ticker", "trade_date")
DEFAULT_BIN_WIDTH = 0.5


def first_last_bar(history: DataFrame) -> DataFrame:
    """Each ticker's first and latest bar and its bar count."""
    first = F.min_by(F.struct("open", "close"), "trade_date")
    last = F.max_by(F.struct("open", "close", "volume"), "trade_date")
    return (history.groupBy("ticker")
            .agg(F.min("trade_date").alias("first_date"), first.alias("f"),
                 F.max("trade_date").alias("latest_date"), last.alias("l"), F.count(F.lit(1)).alias("bars"))
            .select("ticker", "first_date", F.col("f.open").alias("first_open"), F.col("f.close").alias("first_close"),
                    "latest_date", F.col("l.open").alias("latest_open"), F.col("l.close").alias("latest_close"),
                    F.col("l.volume").alias("latest_volume"), "bars"))


def price_trend(history: DataFrame) -> DataFrame:
    """Per ticker least-squares line of close on calendar days since its first bar (n > 2).

    The normal equations use exact integer sums (days, close in 1e-4 units), so the
    slope does not depend on summation order.
    """
    whole = Window.partitionBy("ticker")
    x = F.datediff("trade_date", F.min("trade_date").over(whole))
    rows = history.withColumn("days", x).withColumn("_y", price_units("close"))
    xd, yd = F.col("days").cast("decimal(38,0)"), F.col("_y")
    n = F.count(F.lit(1)).over(whole)
    sx, sy = F.sum(xd).over(whole), F.sum(yd).over(whole)
    sxx, sxy = F.sum(xd * xd).over(whole), F.sum(xd * yd).over(whole)
    num = (n.cast("decimal(38,0)") * sxy - sx * sy).cast("double")
    den = (n.cast("decimal(38,0)") * sxx - sx * sx).cast("double")
    fitted = (rows.withColumn("_n", n).withColumn("_slope", F.try_divide(num, den) / 10000.0)
              .withColumn("_icpt", (sy.cast("double") / 10000.0 - F.col("_slope") * sx.cast("double")) / n))
    return (fitted.filter(F.col("_n") > 2)
            .select(*KEY, F.col("days").cast("int").alias("days"), "close",
                    r4(F.col("_icpt") + F.col("_slope") * F.col("days")).alias("trend_value"),
                    r4("_slope").alias("slope")))


def return_histogram(rows: DataFrame, bin_width: float = DEFAULT_BIN_WIDTH) -> DataFrame:
    """Per ticker counts of daily returns in fixed-width bins: bin = floor(return / width).

    The bin is computed on exact 1e-4 units, so a return on a bin edge lands in the bin
    it starts.
    """
    width_units = float(bin_width * 10000)
    if not width_units > 0:
        raise ValueError(f"bin_width must be positive, not {bin_width}")
    # Whole widths stay exact; a product such as 0.07 * 10000 is a whole number but for its last bit.
    if abs(width_units - round(width_units)) < 1e-9 * width_units:
        width_units = float(round(width_units))
    bin_col = F.floor(units("daily_return") / F.lit(width_units))
    return (rows.groupBy("ticker", bin_col.alias("bin"))
            .agg(F.count(F.lit(1)).alias("bars"))
            .select("ticker", F.col("bin").cast("long").alias("bin"), (F.col("bin") * bin_width).alias("bin_start"),
                    "bars"))


def sector_heatmap(rows: DataFrame) -> DataFrame:
    """Mean latest daily return per sector from each ticker's newest bar ('Unknown' included)."""
    latest = (rows.groupBy("ticker")
              .agg(F.max_by(F.struct("sector", "daily_return", "trade_date"), "trade_date").alias("l"))
              .select("l.sector", "l.daily_return", "l.trade_date"))
    return (latest.groupBy("sector")
            .agg(r4(F.sum(units("daily_return")) / F.count(F.lit(1)) / 10000.0).alias("avg_latest_return"),
                 F.count(F.lit(1)).alias("tickers"), F.max("trade_date").alias("as_of")))


# ---- chart series -----------------------------------------------------------------------------

def candlestick_series(enriched: DataFrame) -> DataFrame:
    """Prices, candle colour (up when close >= open) and both moving averages."""
    return enriched.select(*KEY, "open", "high", "low", "close",
                           F.when(F.col("close") >= F.col("open"), "up").otherwise("down").alias("candle"),
                           "ma_7", "ma_30")


def rsi_zones(enriched: DataFrame, hi: float = 70.0, lo: float = 30.0) -> DataFrame:
    """RSI with overbought (> hi) and oversold (< lo) zones beside close and the short average."""
    rsi = F.col("rsi_14")
    zone = (F.when(rsi.isNull(), F.lit(None).cast("string")).when(rsi > hi, "overbought")
            .when(rsi < lo, "oversold").otherwise("neutral"))
    return enriched.select(*KEY, "close", "ma_7", "rsi_14", zone.alias("zone"))


def volatility_series(enriched: DataFrame) -> DataFrame:
    """Seven-bar volatility in percent."""
    return enriched.select(*KEY, (F.col("volatility_7") * 100).alias("volatility_pct"))


def return_direction(enriched: DataFrame) -> DataFrame:
    """Daily return and whether it is positive (0 and null count as positive)."""
    return enriched.select(*KEY, "daily_return",
                           F.coalesce(F.col("daily_return") >= 0, F.lit(True)).alias("positive"))


def volume_series(enriched: DataFrame) -> DataFrame:
    """Volume beside its seven-bar mean and the bar colour; needs ``direction``."""
    return enriched.select(*KEY, "volume", "volume_ma_7", "direction")


# ---- reference statements (DuckDB) over the raw tables --------------------------------------------

FIRST_LAST_BAR_SQL = _sql.with_ctes() + """SELECT ticker, min(trade_date) AS first_date,
  arg_min(open, trade_date) AS first_open, arg_min(close, trade_date) AS first_close,
  max(trade_date) AS latest_date, arg_max(open, trade_date) AS latest_open,
  arg_max(close, trade_date) AS latest_close, arg_max(volume, trade_date) AS latest_volume, count(*) AS bars
FROM history GROUP BY ticker"""

_TREND = f"""tr AS (SELECT *, count(*) OVER t AS n, sum(CAST(days AS HUGEINT)) OVER t AS sx,
  sum(CAST(y AS HUGEINT)) OVER t AS sy, sum(CAST(days AS HUGEINT) * days) OVER t AS sxx,
  sum(CAST(days AS HUGEINT) * y) OVER t AS sxy FROM (
    SELECT *, CAST(trade_date - min(trade_date) OVER (PARTITION BY ticker) AS BIGINT) AS days,
      {_sql.units('close')} AS y FROM history) WINDOW t AS (PARTITION BY ticker)),
tr2 AS (SELECT *, CAST(n * sxy - sx * sy AS DOUBLE) / nullif(CAST(n * sxx - sx * sx AS DOUBLE), 0) / 10000.0 AS slope
  FROM tr),
tr3 AS (SELECT *, (CAST(sy AS DOUBLE) / 10000.0 - slope * CAST(sx AS DOUBLE)) / n AS icpt FROM tr2)"""
PRICE_TREND_SQL = _sql.with_ctes(_TREND) + f"""SELECT ticker, trade_date, CAST(days AS INTEGER) AS days, close,
  {_sql.r4('icpt + slope * days')} AS trend_value, {_sql.r4('slope')} AS slope FROM tr3 WHERE n > 2"""

RETURN_HISTOGRAM_SQL = _sql.with_ctes() + f"""SELECT ticker, CAST(floor({_sql.units('daily_return')} / 5000) AS BIGINT)
  AS bin, floor({_sql.units('daily_return')} / 5000) * 0.5 AS bin_start, count(*) AS bars FROM mrows
GROUP BY ALL"""

_LATEST_MEAN = _sql.r4(f"sum({_sql.units('daily_return')}) / count(*) / 10000.0")
SECTOR_HEATMAP_SQL = _sql.with_ctes("""lt AS (SELECT ticker, arg_max(sector, trade_date) AS sector,
  arg_max(daily_return, trade_date) AS daily_return, max(trade_date) AS trade_date FROM mrows GROUP BY ticker)""") + (
    f"SELECT sector, {_LATEST_MEAN} AS avg_latest_return, count(*) AS tickers, max(trade_date) AS as_of "
    "FROM lt GROUP BY sector")
