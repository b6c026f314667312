"""Readers for the raw input tables, one Parquet dataset per table under a root folder.

Columns are selected explicitly so that every downstream plan prunes to what it
uses and the scan's ReadSchema stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

BAR_FETCH_COLUMNS = ("batch_id", "fetched_at", "period", "ticker", "trade_date",
                     "open", "high", "low", "close", "volume", "dividend")
PROFILE_COLUMNS = {"ticker": "string", "fetched_at": "timestamp", "long_name": "string", "sector": "string", "industry": "string",
                   "currency": "string", "full_time_employees": "bigint", "market_cap": "bigint", "average_volume": "bigint",
                   "previous_close": "double", "dividend_rate": "double", "dividend_yield": "double", "trailing_pe": "double", "forward_pe": "double"}
ENVELOPE_COLUMNS = ("batch_id", "received_at", "requested", "period", "body")
REQUEST_COLUMNS = ("request_id", "requested_at", "service", "tickers", "period")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """A raw table with its columns selected explicitly, so every plan prunes its scan."""
    df = spark.read.parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    return df


def bar_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Raw bars as returned by each fetch: one row per bar per fetch."""
    return read_table(spark, root, "bar_fetches", BAR_FETCH_COLUMNS)


def company_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Company profile snapshots, one row per fetch of a ticker's profile; a column that the table lacks is null."""
    rows = read_table(spark, root, "company_profiles")
    return rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(kind).alias(c) for c, kind in PROFILE_COLUMNS.items()])


def extract_batches(spark: SparkSession, root: str) -> DataFrame:
    """Raw extract envelopes (JSON text bodies)."""
    return read_table(spark, root, "extract_batches", ENVELOPE_COLUMNS)


def job_requests(spark: SparkSession, root: str) -> DataFrame:
    """Logged service requests."""
    return read_table(spark, root, "job_requests", REQUEST_COLUMNS)
