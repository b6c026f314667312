"""A whole load run: what the quote provider answered becomes validated, enriched facts and a report per ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.config import TransformConfig
from tickerflow.functions import sqltext as _sql
from tickerflow.functions.periods import DEFAULT_PERIOD
from tickerflow.operators import series, warehouse
from tickerflow.plans import load, quarantine
from tickerflow.session import checkpointed

PRICES = ("open_price", "high_price", "low_price", "close_price", "volume", "ma_7", "ma_30", "rsi", "daily_return", "volatility")
COMPANY = ("sector", "industry", "market_cap")
CHOICE = ("close", "volume", "open", "high", "low")


def _one_per_day(valid: DataFrame) -> DataFrame:
    """Of a ticker delivered under several spellings only the least one, and of its bars of one day the least by values."""
    chosen = valid.groupBy("ticker", "trade_date", "spelling").agg(F.min(F.struct(*CHOICE, "dividend", "batch_id", "fetched_at", "period", *COMPANY)).alias("bar"))
    first = F.min("spelling").over(Window.partitionBy("ticker"))
    return chosen.withColumn("_first", first).filter("spelling = _first").select("ticker", "trade_date", "spelling", "bar.*")


def load_fetched(spark: SparkSession, fetched: DataFrame, root: str, run: str, loaded_at: str, period: str = DEFAULT_PERIOD,
                 cfg: TransformConfig = TransformConfig()) -> DataFrame:
    """Load the provider's bars, one row each with its company profile, into the warehouse at ``root``; return the run's report.

    Invalid rows are stored with their reason under ``_quarantine/run=<run>``. The report
    has one row per requested spelling of a ticker: its number of valid bars that the
    warehouse holds now, or why there are none. It is kept under ``_reports/run=<run>``. A
    ticker that failed does not stop the others, and a second load of the same answers
    adds no facts.
    """
    raw = fetched.filter("error is null").select(
        F.lit(run).alias("batch_id"), F.lit(loaded_at).cast("timestamp").alias("fetched_at"), F.lit(period).alias("period"), "ticker",
        F.col("date").alias("trade_date"), "open", "high", "low", "close", "volume", F.col("dividends").alias("dividend"), *COMPANY, F.col("ticker").alias("spelling"))
    split = quarantine.split_bars(raw, f"{root}/_quarantine/run={run}", more=("spelling", *COMPANY))
    bars = checkpointed(_one_per_day(split.kept))
    company = bars.groupBy("ticker").agg(F.min(F.struct(*COMPANY)).alias("c")).select("ticker", F.lit(None).cast("string").alias("long_name"), "c.*")
    load.load_warehouse(spark, bars.drop("spelling", *COMPANY), company, root, cfg)
    loaded = bars.groupBy(F.col("spelling").alias("ticker")).agg(F.count(F.lit(1)).alias("facts"))
    reason = F.when(F.col("facts").isNull(), F.coalesce("error", F.lit("No valid bar under this spelling")))
    asked = fetched.groupBy("ticker").agg(F.max("error").alias("error"))
    report = asked.join(loaded, "ticker", "left").select("ticker", F.col("facts").isNotNull().alias("success"), F.coalesce("facts", F.lit(0)).alias("facts"), reason.alias("error"))
    path = f"{root}/_reports/run={run}"
    report.write.mode("overwrite").parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def company_facts(spark: SparkSession, root: str) -> DataFrame:
    """The stored facts with their ticker, date and company."""
    stored = load.read_warehouse(spark, root)
    tickers = stored["dim_ticker"].select("ticker_key", F.col("ticker_symbol").alias("ticker"), *COMPANY)
    dates = stored["dim_date"].select("date_key", F.col("full_date").alias("trade_date"))
    return stored["fact_stock_prices"].join(tickers, "ticker_key").join(dates, "date_key").select("ticker", "trade_date", *PRICES, *COMPANY)


# ---- reference statement (DuckDB) over the provider's recorded answers ----------------------------

_ANSWERED = """tries AS (SELECT DISTINCT ON (ticker, attempt) * FROM provider_responses WHERE attempt <= 3),
answers AS (SELECT DISTINCT ON (ticker) ticker, bars, info FROM tries WHERE error IS NULL ORDER BY ticker, attempt),
bar_fetches AS (SELECT ticker, b.date AS trade_date, b.open, b.high, b.low, b.close, b.volume, b.dividends AS dividend,
  info.sector AS sector, info.industry AS industry, info.market_cap AS market_cap FROM (SELECT ticker, info, unnest(bars) AS b FROM answers))"""
_CHOSEN = f"""valid AS (SELECT ticker AS spelling, {_sql.norm_ticker('ticker')} AS ticker, {_sql.parse_date('trade_date')} AS trade_date,
  {_sql.r4('open')} AS open, {_sql.r4('high')} AS high, {_sql.r4('low')} AS low, {_sql.r4('close')} AS close, volume, sector, industry, market_cap
  FROM flagged WHERE reject_reason IS NULL),
own AS (SELECT * FROM valid QUALIFY spelling = min(spelling) OVER (PARTITION BY ticker)),
days AS (SELECT *, {_sql.r4('coalesce((close - open) / nullif(open, 0) * 100.0, 0.0)')} AS daily_return FROM own
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY close, volume, open, high, low) = 1)"""


def _facts_sql() -> str:
    ind, dec = series.INDICATOR_SQL, warehouse.decimal_sql
    return _sql.with_ctes(_CHOSEN, series.indicator_cte("i", "days"), base=(_ANSWERED, _sql.FLAGGED)) + f"""SELECT ticker, trade_date,
  {dec('open', 12, 4)} AS open_price, {dec('high', 12, 4)} AS high_price, {dec('low', 12, 4)} AS low_price, {dec('close', 12, 4)} AS close_price, volume,
  {dec(ind['ma_7'], 12, 4)} AS ma_7, {dec(ind['ma_30'], 12, 4)} AS ma_30, {dec(ind['rsi_14'], 5, 2)} AS rsi, {dec('daily_return', 8, 4)} AS daily_return,
  {dec(ind['volatility_7'], 8, 4)} AS volatility, coalesce(nullif(sector, ''), 'Technology') AS sector, coalesce(nullif(industry, ''), 'Software') AS industry,
  coalesce(market_cap, 1000000000) AS market_cap FROM i"""


COMPANY_FACTS_SQL = _facts_sql()
