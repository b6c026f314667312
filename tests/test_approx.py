"""Approximate quantiles against their rank-error bounds, counted exactly over the same rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickerflow import jobs
from tickerflow.operators import metrics


def test_value_at_risk_within_rank_error(spark, small_root):
    approx = jobs.approx_value_at_risk(spark, small_root)
    rows = jobs.Inputs(spark, small_root).history.withColumn("r", metrics.daily_return() / 100.0)
    counts = (rows.join(approx, "ticker")
              .groupBy("ticker", "bars", "value_at_risk_5")
              .agg(F.count_if(F.col("r") < F.col("value_at_risk_5")).alias("below"),
                   F.count_if(F.col("r") <= F.col("value_at_risk_5")).alias("at_or_below"),
                   F.count_if(F.col("r") == F.col("value_at_risk_5")).alias("equal"))).collect()
    assert counts
    for c in counts:
        n = c["bars"]
        assert c["equal"] >= 1
        assert c["below"] <= 0.05 * n + 0.01 * n + 1
        assert c["at_or_below"] >= 0.05 * n - 0.01 * n


def test_sector_quantiles_within_rank_error(spark, small_root):
    approx = jobs.approx_sector_return_quantiles(spark, small_root)
    rows = jobs.Inputs(spark, small_root).metric_rows.filter(F.col("sector") != "Unknown")
    for p, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
        counts = (rows.join(approx.select("sector", "bars", col), "sector")
                  .groupBy("sector", "bars")
                  .agg(F.count_if(F.col("daily_return") < F.col(col)).alias("below"),
                       F.count_if(F.col("daily_return") <= F.col(col)).alias("at_or_below"),
                       F.count_if(F.col("daily_return") == F.col(col)).alias("equal"),
                       F.count(F.lit(1)).alias("n"))).collect()
        assert counts
        for c in counts:
            n = c["bars"]
            assert c["n"] == n and c["equal"] >= 1
            assert c["below"] <= p * n + 0.01 * n
            assert c["at_or_below"] >= p * n - 0.01 * n
