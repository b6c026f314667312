"""Row-level metrics: one projection, no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions import sqltext as _sql
from tickerflow.functions.numeric import r4

ROW_METRIC_COLUMNS = ("daily_return", "price_range", "typical_price", "relative_volume",
                      "volume_weighted_price", "pe_growth", "market_cap_category")

# Market-cap size classes: below 2e9 Small, below 1e10 Mid, otherwise Large.
SMALL_CAP_LIMIT = 2_000_000_000
MID_CAP_LIMIT = 10_000_000_000


def daily_return() -> Column:
    """Intraday return in percent: (close - open) / open * 100, rounded; 0.0 when open is 0."""
    raw = F.coalesce(F.try_divide(F.col("close") - F.col("open"), F.col("open")) * 100.0, F.lit(0.0))
    return r4(raw)


def market_cap_category(c: Column | str = "market_cap") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return (F.when(c.isNull() | (c <= 0), F.lit(None).cast("string"))
            .when(c < SMALL_CAP_LIMIT, "Small")
            .when(c < MID_CAP_LIMIT, "Mid")
            .otherwise("Large"))


def row_metric_columns(include_return: bool = True) -> list[Column]:
    """The seven row metrics; needs prices, volume, average_volume, trailing_pe, forward_pe, market_cap.

    ``include_return=False`` leaves out daily_return for inputs that already have it.
    """
    typical = r4((F.col("high") + F.col("low") + F.col("close")) / 3.0)
    avg_vol = F.col("average_volume")
    tpe, fpe = F.col("trailing_pe"), F.col("forward_pe")
    cols = [
        daily_return().alias("daily_return"),
        r4(F.col("high") - F.col("low")).alias("price_range"),
        typical.alias("typical_price"),
        r4(F.when(avg_vol > 0, F.col("volume") / avg_vol).otherwise(F.lit(1.0))).alias("relative_volume"),
        r4(F.when(typical != 0, typical * F.col("volume"))).alias("volume_weighted_price"),
        r4(F.when(tpe.isNotNull() & (tpe != 0) & fpe.isNotNull() & (fpe != 0), tpe - fpe)).alias("pe_growth"),
        market_cap_category().alias("market_cap_category"),
    ]
    return cols if include_return else cols[1:]


def add_row_metrics(df: DataFrame) -> DataFrame:
    return df.select("*", *row_metric_columns())


# ---- reference statements (DuckDB) over the raw tables --------------------------------------------

_TYPICAL = _sql.r4("(high + low + close) / 3.0")
ROW_METRICS_SQL = _sql.with_ctes() + f"""SELECT ticker, trade_date, daily_return,
  {_sql.r4('high - low')} AS price_range,
  {_TYPICAL} AS typical_price,
  {_sql.r4('CASE WHEN average_volume > 0 THEN volume / average_volume ELSE 1.0 END')} AS relative_volume,
  {_sql.r4(f'CASE WHEN {_TYPICAL} <> 0 THEN {_TYPICAL} * volume END')} AS volume_weighted_price,
  {_sql.r4('CASE WHEN trailing_pe IS NOT NULL AND trailing_pe <> 0 AND forward_pe IS NOT NULL '
           'AND forward_pe <> 0 THEN trailing_pe - forward_pe END')} AS pe_growth,
  CASE WHEN market_cap IS NULL OR market_cap <= 0 THEN NULL WHEN market_cap < 2000000000 THEN 'Small'
       WHEN market_cap < 10000000000 THEN 'Mid' ELSE 'Large' END AS market_cap_category
FROM mrows"""
