"""Checks that what was delivered reached the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.operators import cleaning, history
from tickerflow.sources import envelopes

KEY = ("ticker", "trade_date")
VALUES = ("open", "high", "low", "close", "volume")


def reconcile_deliveries(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """Per delivered bar: how often it came, how often with the stored prices and volume, and whether it is there at all.

    ``status`` is ``missing`` without a stored bar, ``equal`` if every delivery matches it,
    else ``different``. Equal deliveries are counted together before they meet the history.
    """
    counted = deliveries.groupBy(*KEY, F.struct(*VALUES).alias("delivered")).agg(F.count(F.lit(1)).alias("n"))
    known = stored.select(*KEY, F.struct(*VALUES).alias("stored"))
    matches = F.coalesce(F.col("delivered") == F.col("stored"), F.lit(False))
    found = (counted.join(known, list(KEY), "left").groupBy(*KEY)
             .agg(F.sum("n").alias("deliveries"), F.sum(F.when(matches, F.col("n")).otherwise(0)).alias("matching"), F.first("stored").alias("stored")))
    status = F.when(F.col("stored").isNull(), "missing").when(F.col("matching") == F.col("deliveries"), "equal").otherwise("different")
    return found.select(*KEY, "deliveries", "matching", status.alias("status"), F.col("stored.close").alias("stored_close"))


# ---- reference statement (DuckDB) over the raw tables ---------------------------------------------

RECONCILE_SQL = f"""WITH delivered AS ({cleaning.clean_envelope_bars_sql(envelopes.FLATTEN_ENVELOPES_SQL)}), stored AS ({history.DAILY_HISTORY_SQL})
SELECT d.ticker, d.trade_date, count(*) AS deliveries,
  count(*) FILTER (WHERE (d.open, d.high, d.low, d.close, d.volume) = (s.open, s.high, s.low, s.close, s.volume)) AS matching,
  CASE WHEN any_value(s.ticker) IS NULL THEN 'missing' WHEN deliveries = matching THEN 'equal' ELSE 'different' END AS status, any_value(s.close) AS stored_close
FROM delivered d LEFT JOIN stored s ON s.ticker = d.ticker AND s.trade_date = d.trade_date GROUP BY d.ticker, d.trade_date"""
