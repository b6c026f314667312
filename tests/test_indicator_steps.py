"""The rolling indicators: exact sums in halves, and steps short enough to be compiled."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

import helpers
from tickerflow.functions.numeric import HALF_BITS, SMALL_BITS, price_halves, price_units, square_halves, variance_numerator
from tickerflow.operators import series
from tickerflow.operators.metrics import daily_return

# The JVM interprets methods whose bytecode is longer.
COMPILED_BYTES = 8000


def test_every_generated_method_is_compiled(spark, capsys):
    prices = [10.0, 11.0] * 20
    bars = helpers.bars(spark, "CALM", prices, prices, [100] * 40).withColumn("daily_return", daily_return())
    # Only a plan that is fixed in advance shows its code.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        series.add_indicators(bars).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= COMPILED_BYTES


def test_halves_make_up_the_price(spark):
    prices = spark.createDataFrame([(x,) for x in (0.0001, 12.3456, 214748.3648, 1e15, 1e18, 1e300, None)], "p double")
    high, low = price_halves("p")
    whole = high.cast("decimal(38,0)") * F.lit(2**HALF_BITS) + low
    assert prices.filter(~whole.eqNullSafe(price_units("p"))).count() == 0


def test_halves_make_up_the_square(spark):
    returns = spark.createDataFrame([(x,) for x in (0, 1, -1, 52_345, -4_194_303, 4_194_304, -123_456_789_012, 10**13, None)], "u long")
    high, low = square_halves(F.col("u"))
    whole = high.cast("decimal(38,0)") * F.lit(2**(2 * SMALL_BITS)) + low
    exact = F.col("u").cast("decimal(19,0)") * F.col("u").cast("decimal(19,0)")
    assert returns.filter(~whole.eqNullSafe(exact)).count() == 0


def test_small_and_large_returns_have_the_same_variance_formula(spark):
    for returns in ([3, -5, 4_000_000], [3, -5, 10**13]):
        rows = spark.createDataFrame([(x,) for x in returns], "u long")
        high, low = square_halves(F.col("u"))
        sums = rows.agg(F.count("u").alias("n"), F.sum("u").alias("s"), F.sum(high).alias("high"), F.sum(low).alias("low"))
        got = sums.select(variance_numerator(F.col("n"), F.col("s"), F.col("high"), F.col("low"), most=3)).first()[0]
        assert got == float(3 * sum(x * x for x in returns) - sum(returns)**2)


def test_risk_is_computed_once_per_series(spark):
    """Only the running growth and its peak need windows; the figures are one aggregate per series."""
    prices = [10.0, 11.0] * 20
    bars = helpers.bars(spark, "CALM", prices, prices, [100] * 40).withColumn("daily_return", daily_return())
    plan = series.add_risk(bars)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 2, plan
