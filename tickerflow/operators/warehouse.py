"""Star-schema warehouse: ticker, date and time dimensions, the price fact, and reads of it.

Dimension keys are consecutive integers in natural-key order. A dimension has one
row per ticker, trading date or load period, so numbering it with one global
``row_number`` is bounded by the ticker universe and the calendar, not by the
bar volume. Facts never pass through a global window: their keys come from joins
to the dimensions and from the date itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tickerflow.config import TransformConfig
from tickerflow.functions import sqltext as _sql
from tickerflow.functions.numeric import r4, to_decimal, units
from tickerflow.functions.periods import DEFAULT_PERIOD
from tickerflow.functions.text import strip_space, utc_date
from tickerflow.operators.history import FIRST_WRITE_COLUMNS, first_write_bars
from tickerflow.operators.metrics import daily_return
from tickerflow.operators.numbering import numbered
from tickerflow.operators import series as _series
from tickerflow.operators.series import INDICATOR_COLUMNS, add_indicators, indicator_values
from tickerflow.session import checkpointed

# Placeholders for a company without a usable profile.
PLACEHOLDER_SECTOR = "Technology"
PLACEHOLDER_INDUSTRY = "Software"
PLACEHOLDER_MARKET_CAP = 1_000_000_000
NAME_SUFFIX = " Corporation"
# The loader stamps every bar at the 16:00 close.
LOAD_HOUR, LOAD_MINUTE = 16, 0

DIM_TICKER_COLUMNS = ("ticker_key", "ticker_symbol", "company_name", "sector", "industry", "market_cap",
                      "effective_date", "end_date", "is_current", "version")
FACT_KEY = ("ticker_key", "date_key", "time_key")
FACT_COLUMNS = (*FACT_KEY, "open_price", "high_price", "low_price", "close_price", "volume", "ma_7", "ma_30",
                "rsi", "daily_return", "volatility")


def date_key(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def trading_session(hour: Column, minute: Column) -> Column:
    """Before 09:30 pre_market, from 17:00 after_hours, otherwise regular."""
    minutes = hour * 60 + minute
    return (F.when(minutes < 9 * 60 + 30, "pre_market").when(hour >= 17, "after_hours").otherwise("regular"))


def _blank_to(c: Column, default: str) -> Column:
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)


def ticker_attributes(symbol: Column, long_name: Column, sector: Column, industry: Column,
                      market_cap: Column) -> list[Column]:
    """Company attributes of a dimension row, placeholders where the profile has none."""
    name = strip_space(long_name)
    return [
        F.when(name.isNull() | (name == ""), F.concat(symbol, F.lit(NAME_SUFFIX))).otherwise(name).alias("company_name"),
        _blank_to(sector, PLACEHOLDER_SECTOR).alias("sector"),
        _blank_to(industry, PLACEHOLDER_INDUSTRY).alias("industry"),
        F.coalesce(market_cap, F.lit(PLACEHOLDER_MARKET_CAP).cast("long")).alias("market_cap"),
    ]


def ticker_first_fetch(fetches: DataFrame) -> DataFrame:
    """Each loaded ticker with the UTC date of its earliest valid fetch.

    ``fetches`` may be the valid fetches or their first writes (the same earliest
    fetch per ticker); the first writes are far fewer rows and already aggregated.
    """
    return fetches.groupBy("ticker").agg(utc_date(F.min("fetched_at")).alias("effective_date"))


def ticker_members(first_fetch: DataFrame, company: DataFrame) -> DataFrame:
    """Dimension rows without keys: one current version-1 row per ticker."""
    prof = company.select("ticker", "long_name", "sector", "industry", "market_cap")
    joined = first_fetch.join(prof, "ticker", "left")
    return joined.select(F.col("ticker").alias("ticker_symbol"),
                         *ticker_attributes(F.col("ticker"), F.col("long_name"), F.col("sector"),
                                            F.col("industry"), F.col("market_cap")),
                         "effective_date", F.lit(None).cast("date").alias("end_date"),
                         F.lit(True).alias("is_current"), F.lit(1).alias("version"))


def number_rows(df: DataFrame, order_cols, start: Column | int = 1, name: str = "ticker_key") -> DataFrame:
    """Consecutive integer keys in ``order_cols`` order, from ``start``. For dimension-sized inputs."""
    start_col = start if isinstance(start, Column) else F.lit(start)
    rn = F.row_number().over(Window.orderBy(*order_cols))
    return df.withColumn(name, (rn - 1 + start_col).cast("int"))


def dim_ticker(clean: DataFrame, company: DataFrame) -> DataFrame:
    """Ticker dimension built fresh: keys 1, 2, ... in ticker order."""
    members = ticker_members(ticker_first_fetch(clean), company)
    return number_rows(members, ["ticker_symbol"]).select(*DIM_TICKER_COLUMNS)


def upsert_dim_ticker(stored: DataFrame, members: DataFrame) -> DataFrame:
    """A stored ticker dimension plus the members whose symbol it lacks, keyed after its highest key.

    Stored rows are returned unchanged.
    """
    new = members.join(stored.select("ticker_symbol"), "ticker_symbol", "left_anti")
    top = F.coalesce(stored.select(F.max("ticker_key")).scalar(), F.lit(0))
    keyed = number_rows(new, ["ticker_symbol"], start=top + 1)
    return stored.select(*DIM_TICKER_COLUMNS).unionByName(keyed.select(*DIM_TICKER_COLUMNS))


def dim_ticker_scd2(profiles_normalized: DataFrame) -> DataFrame:
    """Type 2 ticker history: a new version whenever name, sector or industry changes between fetches.

    Input: profiles with a normalised ``ticker`` and the fetched ``raw_ticker``. A
    ticker's snapshots are ordered by fetch time; a snapshot whose attributes differ
    from the previous one opens a version, the previous version ends on that date.
    """
    rows = profiles_normalized.distinct().select(
        "ticker", "raw_ticker", "fetched_at",
        *ticker_attributes(F.col("ticker"), F.col("long_name"), F.col("sector"), F.col("industry"),
                           F.col("market_cap")))
    w = Window.partitionBy("ticker").orderBy("fetched_at", "raw_ticker", "company_name", "sector", "industry",
                                             "market_cap")
    state = F.struct("company_name", "sector", "industry")
    starts = (rows.withColumn("_prev", F.lag(state).over(w))
              .filter(F.col("_prev").isNull() | (F.col("_prev") != state)))
    wv = Window.partitionBy("ticker").orderBy("fetched_at", "raw_ticker", "company_name", "sector", "industry",
                                              "market_cap")
    versions = (starts.withColumn("version", F.row_number().over(wv))
                .withColumn("effective_date", utc_date("fetched_at"))
                .withColumn("end_date", F.lead("effective_date").over(wv))
                .withColumn("is_current", F.col("end_date").isNull() & F.lead("version").over(wv).isNull()))
    keyed = numbered(checkpointed(versions.withColumnRenamed("ticker", "ticker_symbol")), ["ticker_symbol", "version"], "ticker_key")
    return keyed.withColumn("ticker_key", F.col("ticker_key").cast("int")).select(*DIM_TICKER_COLUMNS)


def dim_date(dates: DataFrame, column: str = "trade_date") -> DataFrame:
    """Date dimension: one row per distinct date with calendar attributes; Monday = 0."""
    d = dates.select(F.col(column).alias("full_date")).distinct()
    wd = F.weekday("full_date")
    return d.select(date_key("full_date").alias("date_key"), "full_date",
                    F.year("full_date").alias("year"), F.quarter("full_date").alias("quarter"),
                    F.month("full_date").alias("month"), F.dayofmonth("full_date").alias("day"),
                    wd.alias("day_of_week"), F.date_format("full_date", "EEEE").alias("day_name"),
                    F.date_format("full_date", "MMMM").alias("month_name"), (wd >= 5).alias("is_weekend"),
                    F.lit(False).alias("is_holiday"))


def time_members(periods: DataFrame, column: str = "period") -> DataFrame:
    """Distinct load periods (null as the default period) at the fixed load time, without keys."""
    p = periods.select(F.coalesce(F.col(column), F.lit(DEFAULT_PERIOD)).alias("period")).distinct()
    hour, minute = F.lit(LOAD_HOUR), F.lit(LOAD_MINUTE)
    return p.select("period", hour.alias("hour"), minute.alias("minute"),
                    trading_session(hour, minute).alias("trading_session"))


def dim_time(periods: DataFrame, column: str = "period") -> DataFrame:
    """Time dimension: one row per load period, keys 1, 2, ... in period text order."""
    keyed = number_rows(time_members(periods, column), ["period"], name="time_key")
    return keyed.select("time_key", "period", "hour", "minute", "trading_session")


# ---- facts ----------------------------------------------------------------------------------------

BATCH_ORDER = ("trade_date", "open", "high", "low", "close", "volume", "dividend", "fetched_at")
VALUE_COLUMNS = ("open", "high", "low", "close", "volume")


FACT_INDICATORS = ("ma_7", "ma_30", "rsi_14", "daily_return", "volatility_7")


def first_written_rows(clean: DataFrame, cfg: TransformConfig = TransformConfig()) -> DataFrame:
    """The warehouse grain with indicators: ``first_write_bars`` rows, each seen in its own batch's series.

    Identical rows stay separate rows of a batch's series; each of a run of rows with
    equal date and values carries the indicators of the first, the one a loader writes.
    The fetches are shuffled once for the series and once for the keys. Indicators are
    rounded last, for the rows that are kept.
    """
    series = ("batch_id", "ticker")
    w = Window.partitionBy(*series).orderBy(*BATCH_ORDER)
    same = F.struct("trade_date", *VALUE_COLUMNS)
    marked = clean.withColumns({"daily_return": daily_return(), "_starts": F.coalesce(F.lag(same).over(w) != same, F.lit(True))})
    # The count is a window of its own, so that the projection that computes the indicators stays short enough to be compiled.
    ind = indicator_values(marked, series, BATCH_ORDER, cfg).withColumn("_n_all", F.count(F.lit(1)).over(Window.partitionBy(*series)))
    shared = (ind.withColumn("_first", F.when(F.col("_starts"), F.struct("_n_all", *FACT_INDICATORS)))
              .withColumn("_written", F.last("_first", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))))
    rounded = [F.when(F.col("_written._n_all") >= cfg.min_history, r4(f"_written.{c}")).alias(c) if c in INDICATOR_COLUMNS else F.col(f"_written.{c}")
               for c in FACT_INDICATORS]
    return first_write_bars(shared, carried="_written").select(*FIRST_WRITE_COLUMNS, *rounded)


def new_facts(incoming: DataFrame, existing: DataFrame, key=("ticker", "trade_date", "period")) -> DataFrame:
    """Incoming rows whose key is not stored yet (an anti-join; the first write wins)."""
    return incoming.join(existing.select(*key), list(key), "left_anti")


def fact_rows(written: DataFrame, dim_ticker_df: DataFrame, dim_time_df: DataFrame) -> DataFrame:
    """Fact rows of the warehouse grain with dimension keys and decimal measures.

    ``written`` holds one row per (ticker, trade_date, period) with its indicators.
    """
    tickers = dim_ticker_df.filter("is_current").select(F.col("ticker_symbol").alias("ticker"), "ticker_key")
    times = dim_time_df.select("period", "time_key")
    return fact_measures(written.join(tickers, "ticker").join(times, "period"))


def measure_columns() -> list[Column]:
    """A fact's decimal measures and volume, from a bar with its indicators."""
    return [
        to_decimal("open", 12, 4).alias("open_price"), to_decimal("high", 12, 4).alias("high_price"),
        to_decimal("low", 12, 4).alias("low_price"), to_decimal("close", 12, 4).alias("close_price"),
        F.col("volume"), to_decimal("ma_7", 12, 4).alias("ma_7"), to_decimal("ma_30", 12, 4).alias("ma_30"),
        to_decimal("rsi_14", 5, 2).alias("rsi"), to_decimal("daily_return", 8, 4).alias("daily_return"),
        to_decimal("volatility_7", 8, 4).alias("volatility")]


def fact_measures(keyed: DataFrame, *more: str) -> DataFrame:
    """Fact columns of rows that have their ``ticker_key`` and ``time_key``; ``more`` names columns to keep beside them."""
    return keyed.select(*more, "ticker_key", date_key("trade_date").alias("date_key"), "time_key", *measure_columns())


MEASURES = FACT_COLUMNS[len(FACT_KEY):]


def restated_facts(facts: DataFrame, tickers: DataFrame, history: DataFrame, cfg: TransformConfig = TransformConfig()) -> DataFrame:
    """Every fact as the newest bars and the whole history have it, with its ticker, date, and whether that ``changed`` it.

    A fact without a bar in the history stays as it is. Two nulls are equal.
    """
    bars = add_indicators(history.withColumn("daily_return", daily_return()), cfg=cfg)
    now = bars.select(F.col("ticker").alias("_ticker"), "trade_date", date_key("trade_date").alias("_date_key"), F.struct(*measure_columns()).alias("_now"))
    named = facts.join(tickers.select("ticker_key", F.col("ticker_symbol").alias("ticker")), "ticker_key")
    joined = named.join(now, (F.col("ticker") == F.col("_ticker")) & (F.col("date_key") == F.col("_date_key")), "left")
    before = F.struct(*MEASURES)
    date = F.coalesce("trade_date", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"))
    return (joined.withColumn("_new", F.coalesce("_now", before)).withColumn("changed", ~before.eqNullSafe(F.col("_new")))
            .select("ticker", date.alias("trade_date"), *FACT_KEY, "_new.*", "changed"))


def series_of_latest_facts(first_writes: DataFrame, dim_time_df: DataFrame, limit: int = 100) -> DataFrame:
    """``(batch_id, ticker)`` of the series that hold each ticker's newest ``limit`` facts; only these need indicators."""
    newest = Window.partitionBy("ticker").orderBy(F.col("trade_date").desc(), F.col("time_key").asc())
    return (first_writes.select("ticker", "trade_date", "period", "batch_id").join(dim_time_df.select("period", "time_key"), "period")
            .withColumn("_rank", F.row_number().over(newest)).filter(F.col("_rank") <= limit).select("batch_id", "ticker").distinct())


def latest_facts(facts: DataFrame, dim_ticker_df: DataFrame, dim_date_df: DataFrame, dim_time_df: DataFrame,
                 tickers=None, limit: int = 100) -> DataFrame:
    """Each ticker's newest ``limit`` facts, newest first, decimals as doubles.

    Ranks come from a per-ticker window with a rank filter, which Spark plans as a
    partial top-k before the shuffle, so a ticker with a long history sends only its
    newest rows.
    """
    dims = dim_ticker_df.select("ticker_key", F.col("ticker_symbol").alias("ticker"))
    if tickers is not None:
        wanted = [t.strip().upper() for t in tickers if t and t.strip()]
        dims = dims.filter(F.col("ticker").isin(*wanted))
    w = Window.partitionBy("ticker").orderBy(F.col("date_key").desc(), F.col("time_key").asc())
    ranked = (facts.join(dims, "ticker_key")
              .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit))
    with_dims = (ranked.join(dim_date_df.select("date_key", F.col("full_date").alias("trade_date")), "date_key")
                 .join(dim_time_df.select("time_key", "period"), "time_key"))
    dbl = {"open": "open_price", "high": "high_price", "low": "low_price", "close": "close_price", "ma_7": "ma_7",
           "ma_30": "ma_30", "rsi": "rsi", "daily_return": "daily_return", "volatility": "volatility"}
    return with_dims.select("ticker", "trade_date", "period", F.col("rank").cast("int").alias("rank"),
                            *[F.col(src).cast("double").alias(dst) for dst, src in list(dbl.items())[:4]],
                            "volume", *[F.col(src).cast("double").alias(dst) for dst, src in list(dbl.items())[4:]])


def warehouse_stats(facts: DataFrame, dim_ticker_df: DataFrame) -> DataFrame:
    """One row: stored facts, current tickers, distinct fact dates (a count, not a span). Of ``facts`` only ``date_key`` is read."""
    f = facts.select(F.lit(1).alias("_fact"), "date_key", F.lit(0).alias("_current"))
    d = dim_ticker_df.select(F.lit(0).alias("_fact"), F.lit(None).cast("int").alias("date_key"),
                             F.col("is_current").cast("int").alias("_current"))
    return (f.unionByName(d)
            .agg(F.coalesce(F.sum("_fact"), F.lit(0)).cast("long").alias("total_records"),
                 F.coalesce(F.sum("_current"), F.lit(0)).cast("long").alias("unique_tickers"),
                 F.count_distinct("date_key").alias("date_range")))


def warehouse_rollup(facts: DataFrame, dim_ticker_df: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """Traded value, mean return and active tickers by sector and calendar quarter, with subtotals; null stands for all.

    A bar stored under several periods counts once. Facts are first summed per ticker and
    quarter, so only those sums are copied for the subtotals.
    """
    once = (facts.groupBy("ticker_key", "date_key").agg(F.min(F.struct("time_key", "close_price", "volume", "daily_return")).alias("f"))
            .select("ticker_key", "date_key", "f.*"))
    value = (F.col("close_price") * F.col("volume").cast("decimal(20,0)")).cast("decimal(38,4)")
    per_ticker = (once.join(dim_date_df.select("date_key", "year", "quarter"), "date_key").groupBy("ticker_key", "year", "quarter")
                  .agg(F.count(F.lit(1)).alias("bars"), F.sum(value).alias("value"), F.sum(units("daily_return")).alias("returns"), F.count("daily_return").alias("n")))
    rows = per_ticker.join(dim_ticker_df.select("ticker_key", "sector"), "ticker_key")
    sector, year, quarter = F.col("sector"), F.col("year"), F.col("quarter")
    sets = [[*who, *when] for who in ([sector], []) for when in ([year, quarter], [year], [])]
    return (rows.groupingSets(sets, sector, year, quarter)
            .agg(F.count_distinct("ticker_key").alias("tickers"), F.sum("bars").alias("bars"), F.sum("value").cast("decimal(38,4)").alias("traded_value"),
                 r4(F.try_divide(F.sum("returns"), F.sum("n")) / 10000.0).alias("avg_daily_return")))


# ---- reference statements (DuckDB) over the raw tables --------------------------------------------

_CLEAN_BASE = (_sql.FLAGGED, _sql.CLEAN)
_UTC_DATE = "CAST(timezone('UTC', {}) AS DATE)"
CUTOFF_SQL = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"


def attributes_sql(symbol: str = "ticker") -> str:
    name = "regexp_replace(long_name, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN {name} IS NULL OR {name} = '' THEN {symbol} || ' Corporation' ELSE {name} END AS company_name,"
            " CASE WHEN sector IS NULL OR sector = '' THEN 'Technology' ELSE sector END AS sector,"
            " CASE WHEN industry IS NULL OR industry = '' THEN 'Software' ELSE industry END AS industry,"
            " coalesce(market_cap, 1000000000) AS market_cap")


DIM_DATE_SQL = _sql.with_ctes(base=_CLEAN_BASE) + """SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER)
  AS date_key, d AS full_date, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
  CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day, CAST(isodow(d) - 1 AS INTEGER) AS day_of_week,
  dayname(d) AS day_name, monthname(d) AS month_name, isodow(d) >= 6 AS is_weekend, false AS is_holiday
FROM (SELECT DISTINCT trade_date AS d FROM clean)"""

_DIM_TIME = """tm AS (SELECT CAST(row_number() OVER (ORDER BY period) AS INTEGER) AS time_key, period, 16 AS hour,
  0 AS minute, CASE WHEN 16 * 60 + 0 < 570 THEN 'pre_market' WHEN 16 >= 17 THEN 'after_hours' ELSE 'regular' END
  AS trading_session FROM (SELECT DISTINCT coalesce(period, '1mo') AS period FROM clean))"""
DIM_TIME_SQL = _sql.with_ctes(_DIM_TIME, base=_CLEAN_BASE) + "SELECT * FROM tm"

_MEMBERS = f"""mem AS (SELECT f.ticker AS ticker_symbol, {attributes_sql('f.ticker')}, f.eff AS effective_date,
  CAST(NULL AS DATE) AS end_date, true AS is_current, 1 AS version, f.first_ts FROM (
    SELECT ticker, min(fetched_at) AS first_ts, {_UTC_DATE.format('min(fetched_at)')} AS eff FROM clean GROUP BY ticker
  ) f LEFT JOIN company c ON c.ticker = f.ticker)"""
_DIM_TICKER = "dt AS (SELECT CAST(row_number() OVER (ORDER BY ticker_symbol) AS INTEGER) AS ticker_key, * EXCLUDE (first_ts) FROM mem)"
_TICKER_COLS = ", ".join(DIM_TICKER_COLUMNS)
_DIM_BASE = (_sql.FLAGGED, _sql.CLEAN, _sql.COMPANY)
DIM_TICKER_SQL = _sql.with_ctes(_MEMBERS, _DIM_TICKER, base=_DIM_BASE) + f"SELECT {_TICKER_COLS} FROM dt"
DIM_TICKER_INCREMENTAL_SQL = _sql.with_ctes(_MEMBERS, base=_DIM_BASE) + f"""SELECT {_TICKER_COLS} FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY first_ts >= {CUTOFF_SQL}, ticker_symbol) AS INTEGER) AS ticker_key
  FROM mem)"""

DIM_TICKER_SCD2_SQL = f"""WITH p AS (SELECT DISTINCT * FROM (
  SELECT * REPLACE ({_sql.norm_ticker('ticker')} AS ticker), ticker AS raw_ticker FROM company_profiles)
  WHERE regexp_full_match(ticker, '[A-Z]{{1,5}}')),
a AS (SELECT ticker, raw_ticker, fetched_at, {attributes_sql()} FROM p),
s AS (SELECT *, lag((company_name, sector, industry)) OVER w AS prev FROM a
  WINDOW w AS (PARTITION BY ticker ORDER BY fetched_at, raw_ticker, company_name, sector, industry, market_cap)),
v AS (SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, {_UTC_DATE.format('fetched_at')} AS effective_date
  FROM s WHERE prev IS NULL OR prev <> (company_name, sector, industry)
  WINDOW w AS (PARTITION BY ticker ORDER BY fetched_at, raw_ticker, company_name, sector, industry, market_cap)),
e AS (SELECT *, lead(effective_date) OVER w AS end_date, lead(version) OVER w IS NULL AS is_current FROM v
  WINDOW w AS (PARTITION BY ticker ORDER BY version))
SELECT CAST(row_number() OVER (ORDER BY ticker, version) AS INTEGER) AS ticker_key, ticker AS ticker_symbol,
  company_name, sector, industry, market_cap, effective_date, end_date, is_current, version FROM e"""

FIRST_WRITES_CTE = """fw AS (SELECT * FROM (SELECT * REPLACE (coalesce(period, '1mo') AS period), row_number() OVER (
    PARTITION BY ticker, trade_date, coalesce(period, '1mo') ORDER BY fetched_at, batch_id, close, volume, open,
    high, low, dividend, period) AS rn FROM clean) WHERE rn = 1)"""
_FACT_CTES = (
    _sql.COMPANY,
    f"b AS (SELECT *, {_sql.r4('coalesce((close - open) / nullif(open, 0) * 100.0, 0.0)')} AS daily_return FROM clean)",
    None,
    """bf AS (SELECT *, rn = min(rn) OVER (PARTITION BY batch_id, ticker, trade_date, open, high, low, close, volume)
  AS first_copy FROM bi)""",
    FIRST_WRITES_CTE,
    _MEMBERS, _DIM_TICKER, _DIM_TIME,
)


def decimal_sql(x: str, p: int, s: int) -> str:
    return f"TRY_CAST(TRY_CAST(CASE WHEN NOT (isnan({x}) OR isinf({x})) THEN {x} END AS DECIMAL(38,4)) AS DECIMAL({p},{s}))"


def _fact_sql() -> str:
    ctes = list(_FACT_CTES)
    ctes[2] = _series.indicator_cte("bi", "b", ("batch_id", "ticker"), BATCH_ORDER)
    ind = _series.INDICATOR_SQL
    facts = f"""facts AS (SELECT dt.ticker_key, CAST(year(fw.trade_date) * 10000 + month(fw.trade_date) * 100
    + day(fw.trade_date) AS INTEGER) AS date_key, tm.time_key,
  {decimal_sql('fw.open', 12, 4)} AS open_price, {decimal_sql('fw.high', 12, 4)} AS high_price, {decimal_sql('fw.low', 12, 4)} AS low_price,
  {decimal_sql('fw.close', 12, 4)} AS close_price, fw.volume, {decimal_sql(ind['ma_7'], 12, 4)} AS ma_7,
  {decimal_sql(ind['ma_30'], 12, 4)} AS ma_30, {decimal_sql(ind['rsi_14'], 5, 2)} AS rsi, {decimal_sql('m.daily_return', 8, 4)} AS daily_return,
  {decimal_sql(ind['volatility_7'], 8, 4)} AS volatility
FROM fw LEFT JOIN (SELECT * FROM bf WHERE first_copy) m
  ON m.batch_id = fw.batch_id AND m.ticker = fw.ticker AND m.trade_date = fw.trade_date AND m.open = fw.open
  AND m.high = fw.high AND m.low = fw.low AND m.close = fw.close AND m.volume = fw.volume
JOIN dt ON dt.ticker_symbol = fw.ticker AND dt.is_current JOIN tm ON tm.period = fw.period)"""
    return _sql.with_ctes(*ctes, facts, base=(_sql.FLAGGED, _sql.CLEAN))


_FACTS = _fact_sql()
FACT_PRICES_SQL = _FACTS + "SELECT * FROM facts"
NEW_FACTS_SQL = _sql.with_ctes(FIRST_WRITES_CTE, base=_CLEAN_BASE) + f"""SELECT ticker, trade_date, period, open, high, low,
  close, volume, dividend, batch_id, fetched_at FROM fw WHERE fetched_at >= {CUTOFF_SQL}"""
LATEST_FACTS_SQL = _FACTS + """, dd AS (SELECT DISTINCT trade_date AS full_date,
  CAST(year(trade_date) * 10000 + month(trade_date) * 100 + day(trade_date) AS INTEGER) AS date_key FROM clean)
SELECT * FROM (SELECT dt.ticker_symbol AS ticker, dd.full_date AS trade_date, tm.period,
  CAST(row_number() OVER (PARTITION BY dt.ticker_symbol ORDER BY f.date_key DESC, f.time_key) AS INTEGER) AS rank,
  CAST(open_price AS DOUBLE) AS open, CAST(high_price AS DOUBLE) AS high, CAST(low_price AS DOUBLE) AS low,
  CAST(close_price AS DOUBLE) AS close, volume, CAST(f.ma_7 AS DOUBLE) AS ma_7, CAST(f.ma_30 AS DOUBLE) AS ma_30,
  CAST(rsi AS DOUBLE) AS rsi, CAST(f.daily_return AS DOUBLE) AS daily_return, CAST(volatility AS DOUBLE) AS volatility
  FROM facts f JOIN dt USING (ticker_key) JOIN dd USING (date_key) JOIN tm USING (time_key)) WHERE rank <= 100"""
WAREHOUSE_STATS_SQL = _FACTS + """SELECT (SELECT count(*) FROM facts) AS total_records,
  (SELECT count(*) FROM dt WHERE is_current) AS unique_tickers, (SELECT count(DISTINCT date_key) FROM facts) AS date_range"""

WAREHOUSE_ROLLUP_SQL = _FACTS + f""", once AS (SELECT f.*, dt.sector, f.date_key // 10000 AS year, (f.date_key // 100 % 100 + 2) // 3 AS quarter
  FROM facts f JOIN dt USING (ticker_key) QUALIFY time_key = min(time_key) OVER (PARTITION BY f.ticker_key, f.date_key))
SELECT sector, year, quarter, count(DISTINCT ticker_key) AS tickers, count(*) AS bars, sum(close_price * CAST(volume AS DECIMAL(20,0))) AS traded_value,
  {_sql.r4("sum(CAST(daily_return * 10000 AS BIGINT)) / count(daily_return) / 10000.0")} AS avg_daily_return
FROM once GROUP BY GROUPING SETS ((sector, year, quarter), (sector, year), (sector), (year, quarter), (year), ())"""


def _restated_sql() -> str:
    ind, dec = _series.INDICATOR_SQL, decimal_sql
    names = ", ".join(MEASURES)
    return _FACTS + f""", {_sql.HISTORY}, hb AS (SELECT *, {_sql.r4('coalesce((close - open) / nullif(open, 0) * 100.0, 0.0)')} AS daily_return FROM history),
{_series.indicator_cte("hi", "hb")}, now AS (SELECT ticker, trade_date, {dec('open', 12, 4)} AS open_price, {dec('high', 12, 4)} AS high_price,
  {dec('low', 12, 4)} AS low_price, {dec('close', 12, 4)} AS close_price, volume, {dec(ind['ma_7'], 12, 4)} AS ma_7, {dec(ind['ma_30'], 12, 4)} AS ma_30,
  {dec(ind['rsi_14'], 5, 2)} AS rsi, {dec('daily_return', 8, 4)} AS daily_return, {dec(ind['volatility_7'], 8, 4)} AS volatility FROM hi)
SELECT n.ticker, n.trade_date, tm.period, {', '.join(f'n.{m}' for m in MEASURES)},
  {' OR '.join(f'n.{m} IS DISTINCT FROM f.{m}' for m in MEASURES)} AS changed
FROM facts f JOIN dt USING (ticker_key) JOIN tm USING (time_key) JOIN now n ON n.ticker = dt.ticker_symbol
  AND f.date_key = year(n.trade_date) * 10000 + month(n.trade_date) * 100 + day(n.trade_date)"""


RESTATED_FACTS_SQL = _restated_sql()
