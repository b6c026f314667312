"""Numeric helpers shared by every operator.

Metrics are rounded to 4 decimals with halves rounded up (``r4``). Means and
variances are computed from exact integer units (a value times 10**k, summed as
integers) and divided last, so a result never depends on the order in which a
distributed aggregate happened to add its inputs; that keeps rounding ties
stable across partitionings and engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnitudes at or above this bound are passed through unrounded, because
# floor() returns a 64-bit integer in Spark.
ROUND_LIMIT = 1e14
INF = float("inf")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r4(c: Column | str) -> Column:
    """Round half up to 4 decimals: ``floor(x * 1e4 + 0.5) / 1e4``.

    Null stays null; NaN, infinities and huge magnitudes pass through unchanged.
    """
    c = _c(c)
    return F.when(F.abs(c) < ROUND_LIMIT, F.floor(c * 10000.0 + 0.5) / 10000.0).otherwise(c)


# Products of decimal returns often land exactly on a rounding half, where engines that
# multiply in a different order disagree in the last bit. Values built from products
# round with this bias (in units of 1e-4), so an exact half always rounds up; a
# non-half value moves by at most 1e-10.
BIASED_HALF = 0.500001


def r4_product(c: Column | str) -> Column:
    """``r4`` for values computed as running products: exact halves round up reliably."""
    c = _c(c)
    return F.when(F.abs(c) < ROUND_LIMIT, F.floor(c * 10000.0 + BIASED_HALF) / 10000.0).otherwise(c)


def non_finite(c: Column | str) -> Column:
    """True for NaN and +/- infinity, false for finite values, null for null."""
    c = _c(c)
    return F.isnan(c) | (F.abs(c) == F.lit(INF))


# The most that one value counts in an exact sum, in units. It leaves room for the squares of returns and for the
# products of prices with days, over series of 100,000 rows, in the 38 digits of a decimal.
RETURN_UNITS, PRICE_UNITS = 1e13, 1e22


def _bounded_units(c: Column | str, places: int, most: float) -> Column:
    # ``round`` takes a double apart as decimal text; no count lies half-way between two units, so ``rint`` gives the same.
    return F.rint(F.greatest(F.least(_c(c) * float(10 ** places), F.lit(most)), F.lit(-most)))


def units(c: Column | str, places: int = 4) -> Column:
    """A return with at most ``places`` decimals as an exact integer count of 10**-places; beyond 10^9 it counts as that."""
    return F.when(_c(c).isNotNull(), _bounded_units(c, places, RETURN_UNITS)).cast("long")


def price_units(c: Column | str, places: int = 4) -> Column:
    """As ``units`` for prices, as a decimal; a price beyond 10^18 counts as that."""
    return F.when(_c(c).isNotNull(), _bounded_units(c, places, PRICE_UNITS)).cast("decimal(38,0)")


# Whole numbers beyond 64 bits are summed in two halves; the low one has this many bits.
HALF_BITS = 31


def price_halves(c: Column | str, places: int = 4) -> tuple[Column, Column]:
    """``price_units`` as two longs, ``high * 2**HALF_BITS + low``, which are much faster to sum than a decimal."""
    u = F.when(_c(c).isNotNull(), _bounded_units(c, places, PRICE_UNITS))
    high = F.floor(u / 2.0**HALF_BITS)
    return high, (u - high * 2.0**HALF_BITS).cast("long")


# A return below 2**SMALL_BITS units squares to less than the unit of the high half below.
SMALL_BITS = 22
# Over so many small returns, ``n * sum(x^2)`` fits 64 bits.
SMALL_ROWS = 700


def square_halves(u: Column) -> tuple[Column, Column]:
    """The square of a return in ``units`` as two longs, ``high * 2**(2 * SMALL_BITS) + low``; ``high`` is 0 for a small one."""
    mask = F.lit(2**SMALL_BITS - 1)
    top, rest = F.shiftright(F.abs(u), SMALL_BITS), F.abs(u).bitwiseAND(mask)
    cross = top * rest * 2
    return top * top + F.shiftright(cross, SMALL_BITS), F.shiftleft(cross.bitwiseAND(mask), SMALL_BITS) + rest * rest


def variance_numerator(n: Column, s1: Column, high: Column, low: Column, most: int | None = None) -> Column:
    """``n * sum(x^2) - sum(x)^2`` exactly, from the summed ``square_halves``; in 64 bits where at most ``most`` returns are all small."""
    wide = [c.cast("decimal(38,0)") for c in (s1, high, low)]
    exact = exact_variance_numerator(n, wide[0], wide[1] * F.lit(2**(2 * SMALL_BITS)) + wide[2])
    if most is None or most > SMALL_ROWS:
        return exact
    return F.when(high == 0, (n * low - s1 * s1).cast("double")).otherwise(exact)


def exact_volume(volume: Column | str = "volume") -> Column:
    """A volume to be summed: totals can leave 64 bits."""
    return _c(volume).cast("decimal(38,0)")


def exact_variance_numerator(n: Column, s1: Column, s2: Column) -> Column:
    """``n * sum(x^2) - sum(x)^2`` over integer units, computed exactly in decimal(38,0)."""
    return (n.cast("decimal(38,0)") * s2 - s1 * s1).cast("double")


def exact_sample_std(x_units: Column, window, scale: float) -> tuple[Column, Column]:
    """Sample standard deviation of ``x_units / scale`` over a window frame.

    Returns ``(std, numerator)``; the numerator is exactly 0 for a constant frame,
    which callers use to detect constant series. ``std`` is null for fewer than two
    rows.
    """
    xd = x_units.cast("decimal(38,0)")
    n = F.count(x_units).over(window)
    s1 = F.sum(xd).over(window)
    s2 = F.sum(xd * xd).over(window)
    num = exact_variance_numerator(n, s1, s2)
    std = F.when(n > 1, F.sqrt(num / (n * (n - 1))) / scale)
    return std, num


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Round half up into ``decimal(precision, scale)``; null when the value does not fit.

    The value is first fixed at 4 decimals, so a 4-place metric such as 55.135 rounds
    to 55.14 the way its decimal text reads.
    """
    c = _c(c)
    fixed = F.when(~non_finite(c), c).try_cast("decimal(38,4)")
    return fixed.try_cast(f"decimal({precision},{scale})")
