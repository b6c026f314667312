"""Column-level building blocks: rounding, validation patterns, period tokens."""

from tickerflow.functions.numeric import (
    exact_sample_std, non_finite, r4, units,
)
from tickerflow.functions.text import normalize_ticker, parse_trade_date, utc_date
