"""All dashboard panels for every ticker over one period, from one enriched input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tickerflow.operators import analytics, periods

PANELS = ("candlestick", "volume", "rsi", "volatility", "returns", "histogram", "trend", "stats", "heatmap")


def dashboard_tables(enriched: DataFrame, bin_width: float = analytics.DEFAULT_BIN_WIDTH) -> dict[str, DataFrame]:
    """The nine panels' tables from one enriched frame (bars of one period, with indicators and sector).

    The enriched input is persisted once and shared by every panel; call
    ``release(tables)`` when done.
    """
    base = enriched.persist()
    w = Window.partitionBy("ticker").orderBy("trade_date")
    up = F.coalesce(F.col("close") >= F.lag("close").over(w), F.lit(True))
    with_dir = base.withColumn("direction", F.when(up, "up").otherwise("down"))
    tables = {
        "candlestick": analytics.candlestick_series(base),
        "volume": analytics.volume_series(with_dir),
        "rsi": analytics.rsi_zones(base),
        "volatility": analytics.volatility_series(base),
        "returns": analytics.return_direction(base),
        "histogram": analytics.return_histogram(base, bin_width),
        "trend": analytics.price_trend(base),
        "stats": periods.period_summary(base),
        "heatmap": analytics.sector_heatmap(base),
    }
    tables["_base"] = base
    return tables


def release(tables: dict[str, DataFrame]) -> None:
    base = tables.get("_base")
    if base is not None:
        base.unpersist()
