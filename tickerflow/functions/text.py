"""Validation patterns and text normalisation for symbols and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid symbol after trimming and upper-casing: 1 to 5 letters A-Z.
TICKER_PATTERN = r"^[A-Z]{1,5}\z"

# A bar date: a calendar date yyyy-MM-dd, alone or followed by 'T' or a space and a
# time of day with an optional zone (Z, +hh:mm, -hhmm or -hh).
TRADE_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?\z"

# Leading or trailing white space, tabs and line breaks included.
OUTER_SPACE = r"^\s+|\s+$"
WHITE_SPACE = " \t\n\x0b\f\r"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs included)."""
    return F.regexp_replace(_c(c), OUTER_SPACE, "")


def normalize_ticker(c: Column | str) -> Column:
    """Trim white space and upper-case a symbol as the caller spelled it.

    Every fetched bar passes here, so the characters are listed: a pattern takes longer.
    """
    return F.upper(F.trim(_c(c), F.lit(WHITE_SPACE)))


def is_valid_ticker(normalized: Column | str) -> Column:
    return _c(normalized).rlike(TICKER_PATTERN)


def parse_trade_date(c: Column | str) -> Column:
    """The written calendar date of a bar-date text, or null when it is not a real date.

    Any zone is ignored: ``2024-01-05 00:00:00-05:00`` is 2024-01-05.
    """
    c = _c(c)
    return F.when(c.rlike(TRADE_DATE_PATTERN), F.substring(c, 1, 10).try_cast("date"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / micros_per_day).cast("int"))


def split_list(c: Column | str, upper: bool = False) -> Column:
    """Split a comma-separated list, trim each item, drop blanks and repeats (first spelling kept)."""
    items = F.transform(F.split(_c(c), ","), lambda x: strip_space(x))
    if upper:
        items = F.transform(items, lambda x: F.upper(x))
    return F.array_distinct(F.filter(items, lambda x: x != ""))
