"""End-to-end jobs over the raw tables under one root folder.

Each public function takes ``(spark, root)`` and returns a DataFrame; ``root``
holds ``bar_fetches``, ``company_profiles``, ``extract_batches`` and
``job_requests`` as Parquet. Jobs that write (warehouse, JSON, streams) put their
output in a fresh folder under the session's ``spark.checkpoint.dir`` and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.config import TransformConfig
from tickerflow.operators import (analytics, cleaning, company, history, metrics, nested, peers, periods,
                                  reconcile, requests, series, warehouse)
from tickerflow.functions.numeric import r4_product
from tickerflow.plans import dashboard, history_store, load, provider_load, quarantine, restate, transform, versions
from tickerflow.session import checkpointed, scratch_path
from tickerflow.sources import envelopes, jdbc, provider, sinks, tables
from tickerflow.streaming import streams


class Inputs:
    """Shared intermediate views of one root, built lazily and reused within a job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def raw_bars(self) -> DataFrame:
        return self._get("raw_bars", lambda: tables.bar_fetches(self.spark, self.root))

    @property
    def profiles(self) -> DataFrame:
        return self._get("profiles", lambda: tables.company_profiles(self.spark, self.root))

    @property
    def envelopes(self) -> DataFrame:
        return self._get("envelopes", lambda: tables.extract_batches(self.spark, self.root))

    @property
    def requests(self) -> DataFrame:
        return self._get("requests", lambda: tables.job_requests(self.spark, self.root))

    @property
    def clean(self) -> DataFrame:
        return self._get("clean", lambda: cleaning.clean_bars(self.raw_bars))

    @property
    def history(self) -> DataFrame:
        return self._get("history", lambda: history.daily_history(self.clean))

    @property
    def latest_date(self) -> Column:
        """The latest trade date, read from the valid fetches without grouping them into a history."""
        return periods.latest_trade_date(self.clean)

    @property
    def company(self) -> DataFrame:
        return self._get("company", lambda: company.company_latest(self.profiles))

    @property
    def first_writes(self) -> DataFrame:
        """First valid fetch per (ticker, trade_date, period)."""
        return self._get("first_writes", lambda: history.first_write_bars(self.clean))

    @property
    def dim_ticker(self) -> DataFrame:
        return self._get("dim_ticker", lambda: warehouse.dim_ticker(self.clean, self.company))

    @property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: warehouse.dim_date(self.clean))

    @property
    def dim_time(self) -> DataFrame:
        return self._get("dim_time", lambda: warehouse.dim_time(self.clean))

    @property
    def metric_rows(self) -> DataFrame:
        """daily_history with the newest profile and the row metrics; '' for a missing group."""
        def build():
            prof = self.company.select("ticker", "sector", "industry", "market_cap", "average_volume",
                                       "trailing_pe", "forward_pe")
            rows = (self.history.join(prof, "ticker", "left")
                    .withColumn("sector", F.coalesce("sector", F.lit("")))
                    .withColumn("industry", F.coalesce("industry", F.lit(""))))
            return metrics.add_row_metrics(rows)
        return self._get("metric_rows", build)

    @property
    def indicators(self) -> DataFrame:
        def build():
            base = self.history.withColumn("daily_return", metrics.daily_return())
            return series.add_indicators(base, keep_previous_close=True)
        return self._get("indicators", build)


KEY = ("ticker", "trade_date")


# ---- validation -------------------------------------------------------------------------------

def clean_bars(spark: SparkSession, root: str) -> DataFrame:
    """Raw fetches that pass every check, in canonical form (repeats kept)."""
    return Inputs(spark, root).clean


def rejected_bars(spark: SparkSession, root: str) -> DataFrame:
    """Raw fetches that fail a check, unchanged, with the first failed check; stored beside the valid ones."""
    return quarantine.split_bars(Inputs(spark, root).raw_bars, scratch_path(spark, "bars")).rejected


def transform_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per extract batch: rows kept and rows dropped by validation."""
    return cleaning.transform_counts(Inputs(spark, root).raw_bars)


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per extract batch and reject reason: rejected rows and their share of the batch."""
    return cleaning.reject_summary(Inputs(spark, root).raw_bars)


def sanitize_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Raw fetches with non-finite prices nulled and the rest rounded to 4 places."""
    return cleaning.sanitize_numeric(Inputs(spark, root).raw_bars)


# ---- history and profiles ---------------------------------------------------------------------

def daily_history(spark: SparkSession, root: str) -> DataFrame:
    """One canonical bar per ticker and day: the latest valid fetch."""
    return Inputs(spark, root).history


def company_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest profile snapshot per ticker."""
    return Inputs(spark, root).company


def first_write_bars(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, day and period: the first valid fetch, never revised."""
    return history.first_write_bars(Inputs(spark, root).clean)


def bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose values changed between fetches."""
    return history.bar_revisions(Inputs(spark, root).clean)


# The three tickers the scheduler reloads for one month on every run.
SCHEDULED_TICKERS = ("VRDX", "KOLT", "PMAQ")


def scheduler_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per scheduled ticker and day: how often it was fetched and whether it was revised."""
    return history.scheduler_coverage(Inputs(spark, root).clean, SCHEDULED_TICKERS)


def enrich_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every valid fetch with the profile its ticker had at fetch time."""
    inp = Inputs(spark, root)
    joined = company.attach_profile_as_of(inp.clean, inp.profiles)
    return joined.select(*cleaning.CLEAN_COLUMNS, "sector", "industry", "market_cap", "average_volume",
                         "trailing_pe", "forward_pe", "dividend_yield", "previous_close", "profile_fetched_at")


def total_return_series(spark: SparkSession, root: str) -> DataFrame:
    """Growth of one unit of every ticker, with and without reinvested dividends."""
    return series.total_returns(Inputs(spark, root).history)


def reconcile_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Whether each bar that the extract envelopes delivered is in the history, and with the same values."""
    inp = Inputs(spark, root)
    return reconcile.reconcile_deliveries(cleaning.clean_envelope_bars(envelopes.flatten_envelopes(inp.envelopes)), inp.history)


def history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of trading days that are missing inside a ticker's history."""
    return history.history_gaps(Inputs(spark, root).history)


def resample_bars(spark: SparkSession, root: str) -> DataFrame:
    """Weekly and monthly bars of every ticker."""
    return history.resample_bars(Inputs(spark, root).history)


# ---- row metrics, indicators, risk ------------------------------------------------------------

def row_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-bar return, range, typical price, relative volume, traded value, P/E growth, size class."""
    return Inputs(spark, root).metric_rows.select(*KEY, *metrics.ROW_METRIC_COLUMNS)


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """7- and 30-bar moving averages of close and the close's distance from them."""
    return Inputs(spark, root).indicators.select(*KEY, "close", "ma_7", "ma_30", "price_vs_ma7", "price_vs_ma30")


def volatility_windows(spark: SparkSession, root: str) -> DataFrame:
    """Rolling sample deviation of daily returns over 7 and 30 bars."""
    return Inputs(spark, root).indicators.select(*KEY, "volatility_7", "volatility_30")


def price_change(spark: SparkSession, root: str) -> DataFrame:
    """Close-to-close percent change from the previous bar."""
    return Inputs(spark, root).indicators.select(
        *KEY, "close", F.col("previous_bar_close").alias("previous_close"), "price_change_pct")


def volume_trend(spark: SparkSession, root: str) -> DataFrame:
    """Seven-bar mean volume and the bar's volume relative to it."""
    return Inputs(spark, root).indicators.select(*KEY, "volume", "volume_ma_7", "volume_trend")


def rsi_14(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen-bar relative strength index with simple means."""
    return Inputs(spark, root).indicators.select(*KEY, "rsi_14")


def drawdown_series(spark: SparkSession, root: str) -> DataFrame:
    """Running growth of one unit and the drawdown from its running peak."""
    base = Inputs(spark, root).history.withColumn("daily_return", metrics.daily_return())
    dd = series.add_drawdown(base)
    return dd.select(*KEY, r4_product("_growth").alias("cumulative_growth"),
                     r4_product("_drawdown").alias("drawdown"))


def volume_direction(spark: SparkSession, root: str) -> DataFrame:
    """Whether each close held or rose against the previous bar."""
    ind = Inputs(spark, root).indicators
    up = F.coalesce(F.col("close") >= F.col("previous_bar_close"), F.lit(True))
    return ind.select(*KEY, "volume", F.when(up, "up").otherwise("down").alias("direction"))


def risk_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker drawdown, Sharpe ratio, 5% value at risk, skewness and kurtosis."""
    base = Inputs(spark, root).history.withColumn("daily_return", metrics.daily_return())
    return series.risk_figures(base)


def approx_value_at_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker approximate 5% value at risk from a mergeable quantile sketch."""
    base = Inputs(spark, root).history.withColumn("r", metrics.daily_return() / 100.0)
    return (base.groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("bars"), F.percentile_approx("r", 0.05, 10000).alias("value_at_risk_5"))
            .filter(F.col("bars") >= TransformConfig().min_risk_history))


# ---- peers ----------------------------------------------------------------------------------------

def sector_returns(spark: SparkSession, root: str) -> DataFrame:
    """Mean return and P/E per sector and per industry over every bar."""
    return peers.sector_returns(Inputs(spark, root).metric_rows)


def peer_performance(spark: SparkSession, root: str) -> DataFrame:
    """Each bar's return against its sector and industry means, P/E against the sector's."""
    rows = Inputs(spark, root).metric_rows
    return peers.add_peer_columns(rows).select(*KEY, "sector", "industry", *peers.PEER_COLUMNS)


def sector_returns_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Mean intraday return per sector and trading day."""
    return peers.sector_returns_by_day(Inputs(spark, root).metric_rows)


def sector_beta(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker beta and correlation of its daily returns against its sector peers' mean."""
    return peers.sector_beta(Inputs(spark, root).metric_rows)


def approx_sector_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of daily return per sector."""
    return peers.approx_sector_return_quantiles(Inputs(spark, root).metric_rows)


# ---- the full enrichment --------------------------------------------------------------------------

def transform_history(spark: SparkSession, root: str) -> DataFrame:
    """All 46 enrichment columns over the canonical history."""
    inp = Inputs(spark, root)
    return transform.transform_history(inp.history, inp.company, run_ts=transform.NEWEST_FETCH)


# ---- periods, summaries and charts ----------------------------------------------------------------

def filter_period(spark: SparkSession, root: str) -> DataFrame:
    """Bars of the default one-month look-back ending at the latest trade date."""
    inp = Inputs(spark, root)
    return periods.filter_period(inp.history, "1mo", inp.latest_date)


def period_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker summary over the default one-month look-back."""
    inp = Inputs(spark, root)
    rows = periods.filter_period(inp.history, "1mo", inp.latest_date).withColumn("daily_return", metrics.daily_return())
    return periods.period_summary(rows)


def period_summary_all(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker summaries for every period token, as of the latest trade date."""
    inp = Inputs(spark, root)
    return periods.period_summary_all(inp.history.withColumn("daily_return", metrics.daily_return()), inp.latest_date)


def first_last_bar(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's first and latest bar."""
    return analytics.first_last_bar(Inputs(spark, root).history)


def price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker least-squares trend of close over calendar days."""
    return analytics.price_trend(Inputs(spark, root).history)


def return_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker histogram of daily returns in 0.5-point bins."""
    return analytics.return_histogram(Inputs(spark, root).metric_rows)


def sector_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Mean latest daily return per sector."""
    return analytics.sector_heatmap(Inputs(spark, root).metric_rows)


def _chart_rows(inp: "Inputs") -> DataFrame:
    ind = inp.indicators
    up = F.coalesce(F.col("close") >= F.col("previous_bar_close"), F.lit(True))
    return ind.withColumn("direction", F.when(up, "up").otherwise("down"))


def candlestick_series(spark: SparkSession, root: str) -> DataFrame:
    """Candle chart data: prices, candle colour, both moving averages."""
    return analytics.candlestick_series(_chart_rows(Inputs(spark, root)))


def rsi_zones(spark: SparkSession, root: str) -> DataFrame:
    """RSI panel data with overbought and oversold zones."""
    return analytics.rsi_zones(_chart_rows(Inputs(spark, root)))


def volatility_series(spark: SparkSession, root: str) -> DataFrame:
    """Volatility panel data in percent."""
    return analytics.volatility_series(_chart_rows(Inputs(spark, root)))


def return_direction(spark: SparkSession, root: str) -> DataFrame:
    """Daily returns coloured by sign."""
    return analytics.return_direction(_chart_rows(Inputs(spark, root)))


def volume_series(spark: SparkSession, root: str) -> DataFrame:
    """Volume bars beside the seven-bar mean volume and their colours."""
    return analytics.volume_series(_chart_rows(Inputs(spark, root)))


# ---- extract envelopes ----------------------------------------------------------------------------

def flatten_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """One typed record per delivered bar in the extract envelopes; those that do not parse are stored beside them."""
    return quarantine.split_envelopes(Inputs(spark, root).envelopes, scratch_path(spark, "envelopes")).kept


def extract_errors(spark: SparkSession, root: str) -> DataFrame:
    """Per envelope, the requested tickers that returned an error or no data."""
    return envelopes.extract_errors(Inputs(spark, root).envelopes)


def clean_envelope_bars(spark: SparkSession, root: str) -> DataFrame:
    """Validated records of the extract envelopes, as the enrichment receives them; rejects are stored beside them."""
    records = envelopes.flatten_envelopes(Inputs(spark, root).envelopes)
    return quarantine.split_envelope_bars(records, scratch_path(spark, "envelope-bars")).kept


def sanitize_nested(spark: SparkSession, root: str) -> DataFrame:
    """Envelope data as nested records with every non-finite float replaced by 0.0."""
    return nested.sanitize_nested(envelopes.envelope_data_nested(Inputs(spark, root).envelopes))


# ---- warehouse ------------------------------------------------------------------------------------

# Fetches at or after this instant form the incremental load of the incremental-load jobs.
DEFAULT_CUTOFF = "2024-07-01 00:00:00Z"


def _cutoff():
    return F.lit(DEFAULT_CUTOFF).cast("timestamp")


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension over every trading date seen in valid fetches."""
    return Inputs(spark, root).dim_date


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension: one row per load period at the 16:00 load time."""
    return Inputs(spark, root).dim_time


def dim_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Ticker dimension built fresh from the loaded tickers and their newest profiles."""
    return Inputs(spark, root).dim_ticker


def dim_ticker_incremental(spark: SparkSession, root: str) -> DataFrame:
    """A ticker dimension stored from fetches before the cutoff, upserted with the symbols first seen after."""
    inp = Inputs(spark, root)
    firsts = inp.clean.groupBy("ticker").agg(F.min("fetched_at").alias("_first_ts"))
    members = warehouse.ticker_members(warehouse.ticker_first_fetch(inp.clean), inp.company)
    members = members.join(firsts.withColumnRenamed("ticker", "ticker_symbol"), "ticker_symbol")
    stored = warehouse.number_rows(members.filter(F.col("_first_ts") < _cutoff()), ["ticker_symbol"])
    arriving = members.filter(F.col("_first_ts") >= _cutoff())
    return warehouse.upsert_dim_ticker(stored, arriving)


def dim_ticker_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 ticker history from the profile snapshots."""
    return warehouse.dim_ticker_scd2(company.normalized_profiles(Inputs(spark, root).profiles))


def _facts(inp: Inputs) -> DataFrame:
    return warehouse.fact_rows(warehouse.first_written_rows(inp.clean), inp.dim_ticker, inp.dim_time)


def fact_prices(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows as the loader stores them, indicators computed within each row's own batch."""
    return _facts(Inputs(spark, root))


def warehouse_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Traded value, mean return and active tickers by sector and quarter, with subtotals."""
    inp = Inputs(spark, root)
    return warehouse.warehouse_rollup(_facts(inp), inp.dim_ticker, inp.dim_date)


def new_facts(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse keys that the fetches after the cutoff add to a warehouse of everything before it."""
    # A key is new exactly if its first write is.
    return Inputs(spark, root).first_writes.filter(F.col("fetched_at") >= _cutoff())


def latest_facts(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's newest 100 stored facts with indicators, computed only for the series that hold them."""
    inp = Inputs(spark, root)
    needed = warehouse.series_of_latest_facts(inp.first_writes, inp.dim_time).alias("n")
    rows = inp.clean.alias("c").join(needed, F.expr("c.ticker = n.ticker and c.batch_id <=> n.batch_id"), "left_semi")
    facts = warehouse.fact_rows(warehouse.first_written_rows(rows), inp.dim_ticker, inp.dim_time)
    return warehouse.latest_facts(facts, inp.dim_ticker, inp.dim_date, inp.dim_time)


def warehouse_stats(spark: SparkSession, root: str) -> DataFrame:
    """Stored facts, current tickers and distinct fact dates."""
    inp = Inputs(spark, root)
    # Every first write is a fact, so no indicator is needed to count them.
    return warehouse.warehouse_stats(inp.first_writes.select(warehouse.date_key("trade_date").alias("date_key")), inp.dim_ticker)


def transform_batches(spark: SparkSession, root: str) -> DataFrame:
    """The enrichment run on each extract batch alone, with the profiles as of fetch time."""
    inp = Inputs(spark, root)
    enriched = company.attach_profile_as_of(inp.clean, inp.profiles)
    return transform.transform_batches(enriched, run_ts=transform.NEWEST_FETCH)


# ---- request replays ------------------------------------------------------------------------------

def request_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per load or transform request and ticker: whether data exists for its period, and how many bars."""
    inp = Inputs(spark, root)
    return requests.request_coverage(inp.requests, inp.history)


def transform_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each logged transform request answered with the enrichment of just its tickers over just its period.

    Requests without bars are reported in the ``errors`` table of the job's own folder.
    """
    inp = Inputs(spark, root)
    transform.unanswered_requests(inp.requests, inp.history).write.parquet(f"{scratch_path(spark, 'transform-requests')}/errors")
    return transform.transform_requests(inp.requests, inp.history, inp.company, run_ts=transform.NEWEST_FETCH)


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Replay of the logged load requests: per request and ticker, success and new keys inserted."""
    inp = Inputs(spark, root)
    return requests.load_report(inp.requests, inp.history)


def dashboard_request_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Each logged dashboard request answered with its ticker's period summary as of the request date."""
    inp = Inputs(spark, root)
    return requests.dashboard_request_summaries(inp.requests, inp.history)


def transform_raw_data(bodies: DataFrame) -> DataFrame:
    """The enrichment of posted JSON bodies (``batch_id``, ``body``), each alone.

    The job's own folder takes what is left out and what was kept: ``unreadable`` bodies,
    ``rejected`` records with their reason, and the ``counts`` of records per body.
    """
    out = scratch_path(bodies.sparkSession, "raw-data")
    records = checkpointed(envelopes.read_raw_data(bodies))
    envelopes.unreadable_bodies(bodies).write.parquet(f"{out}/unreadable")
    cleaning.rejected_posted_bars(records).write.parquet(f"{out}/rejected")
    flagged = cleaning.with_reject_reason(records, whole_volume=True)
    (flagged.groupBy("batch_id").agg(F.count_if(F.col("reject_reason").isNull()).alias("records_processed"),
                                     F.count_if(F.col("reject_reason").isNotNull()).alias("records_cleaned"))
     .write.parquet(f"{out}/counts"))
    return transform.transform_raw_data(bodies, records=records)


# ---- writers: warehouse load, history merge, JSON, JDBC, provider, dashboard -----------------------

# The instant that stamps a load of recorded answers, which carry no time of their own.
PROVIDER_LOADED_AT = "2024-12-31 16:00:00"


def load_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load all valid fetches into a fresh warehouse, then load them again.

    Returns rows per table after each load (``load`` 1 and 2); the second load adds
    nothing.
    """
    inp = Inputs(spark, root)
    target = scratch_path(spark, "warehouse")
    first = load.load_warehouse(spark, inp.clean, inp.company, target).withColumn("load", F.lit(1))
    first = spark.createDataFrame(first.collect(), first.schema)
    second = load.load_warehouse(spark, inp.clean, inp.company, target).withColumn("load", F.lit(2))
    return first.unionByName(second)


def restate_facts(spark: SparkSession, root: str) -> DataFrame:
    """Load a fresh warehouse, then correct its first-fetched values from the newest bars and the whole history."""
    inp = Inputs(spark, root)
    target = scratch_path(spark, "restated-warehouse")
    load.load_warehouse(spark, inp.clean, inp.company, target)
    return restate.restate(spark, inp.history, target)


def load_from_provider(spark: SparkSession, root: str) -> DataFrame:
    """A whole load of the provider's answers into a fresh warehouse: its facts with the companies they belong to."""
    fetched = provider.answered_bars(tables.read_table(spark, root, "provider_responses"))
    target = scratch_path(spark, "provider-warehouse")
    provider_load.load_fetched(spark, fetched, target, "first", PROVIDER_LOADED_AT)
    return provider_load.company_facts(spark, target)


def load_warehouse_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Load all valid fetches into a fresh warehouse that keeps type 2 company history; its versions with their facts."""
    inp = Inputs(spark, root)
    return versions.load_warehouse(spark, inp.clean, inp.profiles, scratch_path(spark, "versioned-warehouse"))


def upsert_daily_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge the fetches into a stored history one quarter of fetch time at a time, out of order and with
    one quarter applied twice; return the stored history, which equals ``daily_history``."""
    raw = Inputs(spark, root).raw_bars
    target = scratch_path(spark, "history")
    store, quarantine = f"{target}/store", f"{target}/quarantine"
    quarter = F.quarter(F.col("fetched_at"))
    for q in (3, 1, 4, 2, 1):
        history_store.merge_increment(spark, raw.filter(quarter == q), store, quarantine, f"q{q}")
    return history_store.read_history(spark, store)


def write_enriched_json(spark: SparkSession, root: str) -> DataFrame:
    """Write the full enrichment as strict JSON lines and return the written lines."""
    target = scratch_path(spark, "json")
    sinks.write_json(transform_history(spark, root), target)
    return spark.read.text(target)


# An in-process database: the round trip needs no server, and the data lives only in this JVM.
JDBC_URL_TEMPLATE = "jdbc:derby:memory:{name};create=true"
JDBC_PROPERTIES = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def jdbc_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the four warehouse tables to a relational database and read them back; rows per table."""
    inp = Inputs(spark, root)
    url = JDBC_URL_TEMPLATE.format(name=scratch_path(spark, "db").rsplit("/", 1)[-1].replace("-", "_"))
    tables = {
        "dim_ticker": inp.dim_ticker,
        "dim_date": inp.dim_date,
        "dim_time": inp.dim_time,
        "fact_stock_prices": _facts(inp),
    }
    counts = []
    for name, df in tables.items():
        jdbc.write_jdbc(df, url, name, mode="overwrite", properties=JDBC_PROPERTIES)
        if name == "fact_stock_prices":
            back = jdbc.read_jdbc(spark, url, name, JDBC_PROPERTIES, "date_key", jdbc.key_bounds(df, "date_key"))
        else:
            back = jdbc.read_jdbc(spark, url, name, JDBC_PROPERTIES)
        counts.append((name, back.count()))
    return spark.createDataFrame(counts, "table string, rows long")


def provider_source(spark: SparkSession, root: str) -> DataFrame:
    """Bars and company profile of every ticker the quote provider was called for, after retries; failures as rows."""
    return provider.answered_bars(tables.read_table(spark, root, "provider_responses"))


def dashboard_tables(spark: SparkSession, root: str) -> DataFrame:
    """Build all nine dashboard panels for every ticker over one month; rows per panel."""
    inp = Inputs(spark, root)
    cut = periods.filter_period(inp.history, "1mo", inp.latest_date)
    enriched = transform.transform_history(cut, inp.company, run_ts=transform.NEWEST_FETCH)
    tables = dashboard.dashboard_tables(enriched)
    counts = [(name, tables[name].count()) for name in dashboard.PANELS]
    dashboard.release(tables)
    return spark.createDataFrame(counts, "panel string, rows long")


# ---- streams --------------------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_clean_bars(spark: SparkSession, root: str) -> DataFrame:
    """Validate the fetch table as a stream (run twice: the restart adds nothing); return the clean table."""
    out, ck = _stream_dirs(spark, "stream-clean")
    source = tables.table_path(root, "bar_fetches")
    for _ in range(2):
        streams.stream_clean_bars(spark, source, out, ck)
    return spark.read.parquet(f"{out}/clean")


def stream_extract_batches(spark: SparkSession, root: str) -> DataFrame:
    """Flatten the envelope table as a stream (run twice); return the records table."""
    out, ck = _stream_dirs(spark, "stream-envelopes")
    source = tables.table_path(root, "extract_batches")
    for _ in range(2):
        streams.stream_extract_batches(spark, source, out, ck)
    schema = envelopes.flatten_envelopes(Inputs(spark, root).envelopes).schema
    return streams.read_epochs(spark, f"{out}/records", schema)


def stream_refresh_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-ticker summaries kept current from the fetch table read as a stream."""
    out, ck = _stream_dirs(spark, "stream-summary")
    streams.stream_refresh_summary(spark, tables.table_path(root, "bar_fetches"), out, ck)
    return streams.read_summary(spark, out)


def stream_load(spark: SparkSession, root: str) -> DataFrame:
    """Keep a warehouse current from the fetch table read as a stream; rows per table afterwards."""
    out, ck = _stream_dirs(spark, "stream-load")
    streams.stream_load(spark, tables.table_path(root, "bar_fetches"), Inputs(spark, root).company, out, ck)
    return load.warehouse_row_counts(spark, out)
