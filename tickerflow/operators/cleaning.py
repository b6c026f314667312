"""Validation of raw bars: one reject reason per row, a clean view and a quarantine view.

All checks are one ``when`` chain evaluated in a single projection, so the clean
and rejected views are two filters over the same narrow scan; nothing shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tickerflow.functions import sqltext as _sql
from tickerflow.functions.numeric import non_finite, r4
from tickerflow.functions.text import TICKER_PATTERN, normalize_ticker, parse_trade_date

PRICE_COLUMNS = ("open", "high", "low", "close")

# Reject reasons in the order the checks apply; a row gets the first one it fails.
REJECT_REASONS = ("missing_field", "bad_ticker", "bad_number", "non_positive_price",
                  "negative_volume", "inconsistent_ohlc", "bad_date")

CLEAN_COLUMNS = ("batch_id", "fetched_at", "period", "ticker", "trade_date",
                 "open", "high", "low", "close", "volume", "dividend")


_NORM = "_ticker_norm"
_DATE = "_date_parsed"


def _prepared(raw: DataFrame) -> DataFrame:
    """Raw rows with the normalised symbol and the parsed date computed once each."""
    return raw.select("*", normalize_ticker("ticker").alias(_NORM), parse_trade_date("trade_date").alias(_DATE))


def reject_reason(ticker_pattern: str = TICKER_PATTERN, whole_volume: bool = False) -> Column:
    """The first failed check of a prepared raw bar, or null when it passes all of them.

    ``whole_volume`` also rejects a volume that is not finite or not a whole number,
    for inputs where volume arrives as a floating value.
    """
    o, h, lo, c, v, d = (F.col(x) for x in ("open", "high", "low", "close", "volume", "dividend"))
    missing = o.isNull() | h.isNull() | lo.isNull() | c.isNull() | v.isNull()
    bad_ticker = F.col("ticker").isNull() | ~F.col(_NORM).rlike(ticker_pattern)
    bad_number = non_finite(o) | non_finite(h) | non_finite(lo) | non_finite(c) | non_finite(d)
    if whole_volume:
        # Not finite, not whole, or beyond the 64-bit range that volume is stored in.
        bad_number = bad_number | non_finite(v) | (v != F.rint(v)) | (v >= 2.0**63) | (v < -(2.0**63))
    non_positive = F.least(o, h, lo, c) <= 0
    inconsistent = (o < lo) | (o > h) | (c < lo) | (c > h)
    return (F.when(missing, "missing_field")
            .when(bad_ticker, "bad_ticker")
            .when(bad_number, "bad_number")
            .when(non_positive, "non_positive_price")
            .when(v < 0, "negative_volume")
            .when(inconsistent, "inconsistent_ohlc")
            .when(F.col(_DATE).isNull(), "bad_date"))


def flag_bars(raw: DataFrame, ticker_pattern: str, whole_volume: bool = False) -> DataFrame:
    """Prepared rows with ``reject_reason``, from which both the canonical form and the quarantine follow."""
    return _prepared(raw).withColumn("reject_reason", reject_reason(ticker_pattern, whole_volume))


def with_reject_reason(raw: DataFrame, ticker_pattern: str = TICKER_PATTERN,
                       whole_volume: bool = False) -> DataFrame:
    """``raw`` with ``reject_reason``: the first failed check, null for a valid row."""
    return flag_bars(raw, ticker_pattern, whole_volume).drop(_NORM, _DATE)


def canonical_bar_columns(volume_type: str = "bigint") -> list[Column]:
    """Canonical form of a valid prepared bar: normalised symbol, calendar date, rounded prices."""
    return [
        F.col(_NORM).alias("ticker"),
        F.col(_DATE).alias("trade_date"),
        *[r4(p).alias(p) for p in PRICE_COLUMNS],
        F.col("volume").cast(volume_type).alias("volume"),
        F.coalesce(F.col("dividend"), F.lit(0.0)).alias("dividend"),
    ]


def clean_bars(raw: DataFrame, ticker_pattern: str = TICKER_PATTERN) -> DataFrame:
    """Rows of raw bar fetches that pass every check, in canonical form; repeats stay."""
    flagged = flag_bars(raw, ticker_pattern)
    return (flagged.filter(F.col("reject_reason").isNull())
            .select("batch_id", "fetched_at", "period", *canonical_bar_columns()))


def rejected_bars(raw: DataFrame, ticker_pattern: str = TICKER_PATTERN) -> DataFrame:
    """Quarantine: failing rows unchanged, with the first failed check."""
    flagged = flag_bars(raw, ticker_pattern)
    return flagged.filter(F.col("reject_reason").isNotNull()).select(*raw.columns, "reject_reason")


def transform_counts(raw: DataFrame, ticker_pattern: str = TICKER_PATTERN) -> DataFrame:
    """Per extract batch: rows kept (``records_processed``) and rows dropped (``records_cleaned``)."""
    flagged = flag_bars(raw, ticker_pattern)
    return (flagged.groupBy("batch_id")
            .agg(F.count_if(F.col("reject_reason").isNull()).alias("records_processed"),
                 F.count_if(F.col("reject_reason").isNotNull()).alias("records_cleaned")))


def reject_summary(raw: DataFrame, ticker_pattern: str = TICKER_PATTERN) -> DataFrame:
    """Quarantine report: per extract batch and reject reason, the rejected rows and their share of the batch.

    One aggregate with map-side combine; batches without rejects have no rows.
    """
    flagged = flag_bars(raw, ticker_pattern).select("batch_id", "reject_reason")
    per_reason = (flagged.groupBy("batch_id", "reject_reason").agg(F.count(F.lit(1)).alias("rows"))
                  .withColumn("batch_rows", F.sum("rows").over(Window.partitionBy("batch_id"))))
    return (per_reason.filter(F.col("reject_reason").isNotNull())
            .select("batch_id", "reject_reason", "rows", "batch_rows",
                    r4(F.col("rows") / F.col("batch_rows") * 100.0).alias("pct_of_batch")))


def sanitize_numeric(df: DataFrame, columns=("open", "high", "low", "close", "dividend")) -> DataFrame:
    """Null, NaN or infinite becomes null; every other value is rounded to 4 places. Nothing is dropped."""
    out = []
    for name in df.columns:
        if name in columns:
            c = F.col(name).cast("double")
            out.append(F.when(~non_finite(c), r4(c)).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def clean_posted_bars(records: DataFrame, ticker_pattern: str = TICKER_PATTERN) -> DataFrame:
    """Typed records that pass every bar check, in canonical form, with all their other columns.

    Volume arrives as a floating value, so one that is not a whole number is rejected.
    """
    changed = {"ticker", "trade_date", *PRICE_COLUMNS, "volume", "dividend"}
    flagged = flag_bars(records, ticker_pattern, whole_volume=True).filter(F.col("reject_reason").isNull())
    return flagged.select(*[c for c in records.columns if c not in changed], *canonical_bar_columns())


def rejected_posted_bars(records: DataFrame, ticker_pattern: str = TICKER_PATTERN) -> DataFrame:
    """Quarantine: typed records that fail a check, unchanged, with the first failed check."""
    return with_reject_reason(records, ticker_pattern, whole_volume=True).filter(F.col("reject_reason").isNotNull())


# ---- reference statements (DuckDB) over the raw tables --------------------------------------------

CLEAN_BARS_SQL = _sql.with_ctes(base=(_sql.FLAGGED, _sql.CLEAN)) + "SELECT * FROM clean"
REJECTED_BARS_SQL = _sql.with_ctes(base=(_sql.FLAGGED,)) + "SELECT * FROM flagged WHERE reject_reason IS NOT NULL"
TRANSFORM_COUNTS_SQL = _sql.with_ctes(base=(_sql.FLAGGED,)) + """SELECT batch_id,
  count(*) FILTER (WHERE reject_reason IS NULL) AS records_processed,
  count(*) FILTER (WHERE reject_reason IS NOT NULL) AS records_cleaned
FROM flagged GROUP BY batch_id"""
SANITIZE_NUMERIC_SQL = "SELECT batch_id, fetched_at, period, ticker, trade_date, " + ", ".join(
    f"CASE WHEN NOT {_sql.non_finite(c)} THEN {_sql.r4(c)} END AS {c}" if c != "volume" else "volume"
    for c in ("open", "high", "low", "close", "volume", "dividend")) + " FROM bar_fetches"


ENVELOPE_KEY = ("batch_id", "data_key", "record_no")


def flag_envelope_records(records: DataFrame, ticker_pattern: str) -> DataFrame:
    return flag_bars(records, ticker_pattern, whole_volume=True)


def clean_envelope_bars(records: DataFrame, ticker_pattern: str = TICKER_PATTERN) -> DataFrame:
    """Records flattened from extract envelopes that pass every bar check, in canonical form.

    Volume arrives as a floating value here, so a volume that is not a whole number is
    also a bad number.
    """
    flagged = flag_envelope_records(records, ticker_pattern)
    return flagged.filter(F.col("reject_reason").isNull()).select(*envelope_bar_columns())


def envelope_bar_columns() -> list[Column]:
    """Canonical form of a valid prepared envelope record."""
    return [*map(F.col, ENVELOPE_KEY), *canonical_bar_columns("bigint"),
            F.coalesce("sector", F.lit("")).alias("sector"), F.coalesce("industry", F.lit("")).alias("industry")]


def rejected_envelope_bars(records: DataFrame, ticker_pattern: str = TICKER_PATTERN) -> DataFrame:
    """Quarantine of flattened envelope records that fail a check, with the first failed check."""
    flagged = flag_envelope_records(records, ticker_pattern)
    return flagged.filter(F.col("reject_reason").isNotNull()).drop(_NORM, _DATE)


def _envelope_reason_sql() -> str:
    base = _sql.reject_reason_sql()
    return base.replace("THEN 'bad_number'", "OR isnan(volume) OR isinf(volume) OR volume <> round(volume) "
                                              "OR volume >= 9223372036854775808.0 OR volume < -9223372036854775808.0 THEN 'bad_number'")


def clean_envelope_bars_sql(flatten_sql: str) -> str:
    """Reference statement for clean_envelope_bars over the flattening statement."""
    body = flatten_sql.rsplit("SELECT batch_id, data_key, record_no,", 1)[0]
    return body + f""", f2 AS (SELECT *, {_envelope_reason_sql()} AS reject_reason FROM flat)
SELECT batch_id, data_key, record_no, {_sql.norm_ticker('ticker')} AS ticker,
  {_sql.parse_date('trade_date')} AS trade_date, {_sql.r4('open')} AS open, {_sql.r4('high')} AS high,
  {_sql.r4('low')} AS low, {_sql.r4('close')} AS close, CAST(volume AS BIGINT) AS volume,
  coalesce(dividend, 0.0) AS dividend, coalesce(sector, '') AS sector, coalesce(industry, '') AS industry
FROM f2 WHERE reject_reason IS NULL"""

REJECT_SUMMARY_SQL = _sql.with_ctes(base=(_sql.FLAGGED,)) + f"""SELECT batch_id, reject_reason, rows, batch_rows,
  {_sql.r4('rows / batch_rows * 100.0')} AS pct_of_batch FROM (
  SELECT batch_id, reject_reason, count(*) AS rows, sum(count(*)) OVER (PARTITION BY batch_id) AS batch_rows
  FROM flagged GROUP BY batch_id, reject_reason) WHERE reject_reason IS NOT NULL"""
