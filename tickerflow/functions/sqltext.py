"""DuckDB SQL text for the queries' reference statements.

The statements restate what a query returns in plain SQL over the raw tables,
registered as views under their table names. Shared pieces (rounding, exact
units, the validation chain, the canonical history) are written once here and
composed by the operator modules.
"""

from __future__ import annotations


def r4(x: str) -> str:
    """Round half up to 4 places; NaN, infinities and huge magnitudes pass through."""
    return f"(CASE WHEN abs({x}) < 1e14 THEN floor(({x}) * 10000.0 + 0.5) / 10000.0 ELSE ({x}) END)"


def r4_product(x: str) -> str:
    """``r4`` with the tie bias used for running products."""
    return f"(CASE WHEN abs({x}) < 1e14 THEN floor(({x}) * 10000.0 + 0.500001) / 10000.0 ELSE ({x}) END)"


def units(x: str, places: int = 4) -> str:
    return f"CAST(round(({x}) * {10 ** places}.0) AS BIGINT)"


def norm_ticker(x: str) -> str:
    return f"upper(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'))"


DATE_RE = r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?"


def parse_date(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '{DATE_RE}') "
            f"THEN CAST(try_strptime(substr({x}, 1, 10), '%Y-%m-%d') AS DATE) END)")


def non_finite(x: str) -> str:
    return f"(isnan({x}) OR isinf({x}))"


def reject_reason_sql() -> str:
    prices = ("open", "high", "low", "close")
    missing = " OR ".join(f"{c} IS NULL" for c in (*prices, "volume"))
    bad_number = " OR ".join(non_finite(c) for c in prices) + f" OR coalesce({non_finite('dividend')}, false)"
    return f"""CASE WHEN {missing} THEN 'missing_field'
  WHEN ticker IS NULL OR NOT regexp_full_match({norm_ticker('ticker')}, '[A-Z]{{1,5}}') THEN 'bad_ticker'
  WHEN {bad_number} THEN 'bad_number'
  WHEN least(open, high, low, close) <= 0 THEN 'non_positive_price'
  WHEN volume < 0 THEN 'negative_volume'
  WHEN open < low OR open > high OR close < low OR close > high THEN 'inconsistent_ohlc'
  WHEN {parse_date('trade_date')} IS NULL THEN 'bad_date' END"""


FLAGGED = f"flagged AS (SELECT *, {reject_reason_sql()} AS reject_reason FROM bar_fetches)"

CLEAN = f"""clean AS (SELECT batch_id, fetched_at, period, {norm_ticker('ticker')} AS ticker,
  {parse_date('trade_date')} AS trade_date, {r4('open')} AS open, {r4('high')} AS high, {r4('low')} AS low,
  {r4('close')} AS close, volume, coalesce(dividend, 0.0) AS dividend
  FROM flagged WHERE reject_reason IS NULL)"""

HISTORY = """history AS (SELECT ticker, trade_date, open, high, low, close, volume, dividend, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, batch_id DESC,
    close DESC, volume DESC, open DESC, high DESC, low DESC, dividend DESC, period DESC) AS rn FROM clean)
  WHERE rn = 1)"""

COMPANY = f"""company AS (SELECT * EXCLUDE (rn, raw_ticker) FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, raw_ticker DESC) AS rn FROM (
    SELECT * REPLACE ({norm_ticker('ticker')} AS ticker), ticker AS raw_ticker FROM company_profiles)
  WHERE regexp_full_match(ticker, '[A-Z]{{1,5}}')) WHERE rn = 1)"""

METRIC_ROWS = f"""mrows AS (SELECT h.*, coalesce(c.sector, '') AS sector, coalesce(c.industry, '') AS industry,
  c.market_cap, c.average_volume, c.trailing_pe, c.forward_pe, c.dividend_yield, c.dividend_rate,
  c.previous_close,
  {r4('coalesce((h.close - h.open) / nullif(h.open, 0) * 100.0, 0.0)')} AS daily_return
  FROM history h LEFT JOIN company c USING (ticker))"""

BASE = (FLAGGED, CLEAN, HISTORY, COMPANY, METRIC_ROWS)


def with_ctes(*extra: str, base=BASE) -> str:
    return "WITH " + ",\n".join((*base, *extra)) + "\n"
