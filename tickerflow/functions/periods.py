"""Look-back periods: provider tokens, dashboard labels and their lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Provider tokens in order of length. Calendar-month tokens and their month counts,
# and row-count tokens with the number of trailing bars they keep.
PERIOD_TOKENS = ("1d", "5d", "1mo", "3mo", "6mo", "1y", "5y")
PERIOD_MONTHS = {"1mo": 1, "3mo": 3, "6mo": 6, "1y": 12, "5y": 60}
PERIOD_BARS = {"1d": 1, "5d": 5}

# Dashboard button labels and the provider token each one requests.
DASHBOARD_LABELS = {"1D": "1d", "1W": "5d", "1M": "1mo", "3M": "3mo", "6M": "6mo", "1Y": "1y", "5Y": "5y"}

DEFAULT_PERIOD = "1mo"


def period_token(c: Column | str) -> Column:
    """Map a label or token to a provider token; null for anything unsupported."""
    c = F.col(c) if isinstance(c, str) else c
    expr = F.when(c.isin(*PERIOD_TOKENS), c)
    for label, token in DASHBOARD_LABELS.items():
        expr = expr.when(c == label, F.lit(token))
    return expr


def period_months(token: Column) -> Column:
    """Number of calendar months of a month token, else null."""
    expr = None
    for tok, months in PERIOD_MONTHS.items():
        expr = F.when(token == tok, F.lit(months)) if expr is None else expr.when(token == tok, F.lit(months))
    return expr


def period_bars(token: Column) -> Column:
    """Number of trailing bars of a bar-count token, else null."""
    expr = None
    for tok, bars in PERIOD_BARS.items():
        expr = F.when(token == tok, F.lit(bars)) if expr is None else expr.when(token == tok, F.lit(bars))
    return expr
