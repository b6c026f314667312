"""Company profiles: the newest snapshot per ticker and the as-of profile of each bar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tickerflow.functions import sqltext as _sql
from tickerflow.functions.text import TICKER_PATTERN, normalize_ticker

PROFILE_FIELDS = ("long_name", "sector", "industry", "currency", "full_time_employees", "market_cap",
                  "average_volume", "previous_close", "dividend_rate", "dividend_yield",
                  "trailing_pe", "forward_pe")
# Tasks over which the bars of one ticker can spread when they meet its newest profile.
SALTS = 16


def normalized_profiles(profiles: DataFrame, ticker_pattern: str = TICKER_PATTERN) -> DataFrame:
    """Profiles with the symbol normalised; rows whose symbol is not valid are dropped.

    ``raw_ticker`` keeps the text as fetched; it breaks ties between snapshots taken at
    the same instant (greatest text wins).
    """
    return (profiles.withColumn("raw_ticker", F.col("ticker"))
            .withColumn("ticker", normalize_ticker("ticker"))
            .filter(F.col("ticker").rlike(ticker_pattern)))


def company_latest(profiles: DataFrame, ticker_pattern: str = TICKER_PATTERN) -> DataFrame:
    """The newest profile of each ticker, columns as stored.

    A partial ``max`` over (fetched_at, raw symbol, fields) per ticker: repeated
    snapshots combine map-side.
    """
    norm = normalized_profiles(profiles, ticker_pattern)
    latest = (norm.groupBy("ticker")
              .agg(F.max(F.struct("fetched_at", "raw_ticker", *PROFILE_FIELDS)).alias("p")))
    return latest.select("ticker", "p.fetched_at", *[F.col(f"p.{c}").alias(c) for c in PROFILE_FIELDS])


def profile_intervals(profiles: DataFrame, ticker_pattern: str = TICKER_PATTERN) -> DataFrame:
    """Each distinct snapshot instant of a ticker with the instant the next snapshot replaces it.

    ``valid_to`` is null for the newest snapshot.
    """
    norm = normalized_profiles(profiles, ticker_pattern)
    per_instant = (norm.groupBy("ticker", "fetched_at")
                   .agg(F.max(F.struct("raw_ticker", *PROFILE_FIELDS)).alias("p")))
    w = Window.partitionBy("ticker").orderBy("fetched_at")
    return per_instant.select("ticker", F.col("fetched_at").alias("valid_from"),
                              F.lead("fetched_at").over(w).alias("valid_to"),
                              *[F.col(f"p.{c}").alias(c) for c in PROFILE_FIELDS])


def attach_profile_as_of(bars: DataFrame, profiles: DataFrame, ts_col: str = "fetched_at",
                         ticker_pattern: str = TICKER_PATTERN) -> DataFrame:
    """Attach to each bar the ticker's profile with the greatest fetch time not after ``ts_col``.

    An as-of join that never pairs a bar with all of its ticker's snapshots. A
    snapshot replaced by a later one covers a closed interval, binned into the UTC
    days it spans; bars join it on (ticker, day) plus a range check, so a bar meets
    only the snapshots overlapping its own day. The newest snapshot of each ticker is
    open-ended and joins on the ticker alone, one row per ticker. The two matches
    exclude each other. Bars with no earlier snapshot keep null profile columns;
    ``profile_fetched_at`` names the snapshot used.
    """
    intervals = profile_intervals(profiles, ticker_pattern)
    fields = ("valid_from", *PROFILE_FIELDS)
    closed = (intervals.filter(F.col("valid_to").isNotNull())
              .withColumn("_c_day", F.explode(F.sequence(F.to_date("valid_from"), F.to_date("valid_to"))))
              .select(F.col("ticker").alias("_c_ticker"), "_c_day", F.col("valid_to").alias("_c_to"),
                      *[F.col(c).alias(f"_c_{c}") for c in fields]))
    newest = (intervals.filter(F.col("valid_to").isNull()).withColumn("_o_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
              .select("_o_salt", F.col("ticker").alias("_o_ticker"), *[F.col(c).alias(f"_o_{c}") for c in fields]))
    ts = F.col(ts_col)
    keyed = bars.withColumn("_day", F.to_date(ts_col)).withColumn("_salt", F.pmod(F.xxhash64(ts_col), F.lit(SALTS)).cast("int"))
    with_closed = keyed.join(closed, (F.col("ticker") == F.col("_c_ticker")) & (F.col("_day") == F.col("_c_day"))
                             & (F.col("_c_valid_from") <= ts) & (ts < F.col("_c_to")), "left")
    with_both = with_closed.join(newest, (F.col("ticker") == F.col("_o_ticker")) & (F.col("_salt") == F.col("_o_salt")) & (F.col("_o_valid_from") <= ts),
                                 "left")
    in_closed = F.col("_c_valid_from").isNotNull()
    picked = [F.when(in_closed, F.col(f"_c_{c}")).otherwise(F.col(f"_o_{c}")).alias(c) for c in fields]
    return (with_both.select(*[F.col(c) for c in bars.columns], *picked)
            .withColumnRenamed("valid_from", "profile_fetched_at"))


# ---- reference statements (DuckDB) over the raw tables --------------------------------------------

COMPANY_LATEST_SQL = _sql.with_ctes(base=(_sql.COMPANY,)) + "SELECT * FROM company"
SNAPSHOTS_CTE = f"""prof AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, fetched_at ORDER BY raw_ticker DESC) AS rn FROM (
    SELECT * REPLACE ({_sql.norm_ticker('ticker')} AS ticker), ticker AS raw_ticker FROM company_profiles)
  WHERE regexp_full_match(ticker, '[A-Z]{{1,5}}')) WHERE rn = 1)"""
ENRICH_BARS_SQL = _sql.with_ctes(SNAPSHOTS_CTE, """pick AS (SELECT c.*, p.sector, p.industry, p.market_cap, p.average_volume, p.trailing_pe, p.forward_pe,
  p.dividend_yield, p.previous_close, p.fetched_at AS profile_fetched_at
  FROM clean c ASOF LEFT JOIN prof p ON c.ticker = p.ticker AND c.fetched_at >= p.fetched_at)""",
    base=(_sql.FLAGGED, _sql.CLEAN)) + "SELECT * FROM pick"
