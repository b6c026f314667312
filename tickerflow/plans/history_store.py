"""A stored daily history that increments of raw fetches merge into.

The store is an append-only Parquet table, dealt into buckets by a hash of the ticker. An
increment is validated (rejects go to a quarantine table with the increment's id), reduced
to its best version per (ticker, trade_date), and only versions that beat the stored one
for their key are appended; reading resolves each key to its greatest version. An
increment arriving out of order never replaces a later-fetched bar, and re-applying an
increment appends nothing.

An increment reads the buckets of its own tickers only. Increments leave small files and
replaced versions behind; ``compact`` writes what is left of them into a new generation
folder, which counts as soon as it is complete. Older generations stay until someone
removes them. A store has one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.operators import cleaning, history
from tickerflow.session import checkpointed, path_exists
from tickerflow.sources.storage import append, read_or_empty

# One bucket's history should fit a few tasks. The number holds for the life of a store.
BUCKETS = 32

STORE_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()), T.StructField("dividend", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("batch_id", T.StringType()),
    T.StructField("period", T.StringType()), T.StructField("bucket", T.IntegerType())])
KEY = ("bucket", "ticker", "trade_date")


def _version():
    return F.struct(*[F.col(c) for c in history.VERSION_ORDER], F.col("dividend"), F.col("period"))


def bucket_of(ticker: Column | str = "ticker") -> Column:
    return F.pmod(F.xxhash64(ticker), F.lit(BUCKETS)).cast("int")


def touched_buckets(rows: DataFrame) -> list[int]:
    """The buckets that hold the tickers of ``rows``: ``BUCKETS`` numbers at most."""
    return [r[0] for r in rows.select(bucket_of()).distinct().collect()]


def best_versions(clean: DataFrame) -> DataFrame:
    """The greatest version of each (ticker, trade_date) among valid rows, with its batch and period."""
    return (clean.repartition("ticker", "trade_date").groupBy("ticker", "trade_date").agg(F.max(_version()).alias("v"))
            .select("ticker", "trade_date", "v.*")
            .withColumn("bucket", bucket_of()))


def generation(spark: SparkSession, store: str) -> str:
    """The folder of the newest complete generation; the first one where nothing is stored."""
    n = 0
    while path_exists(spark, f"{store.rstrip('/')}/generation-{n + 1}/_SUCCESS"):
        n += 1
    return f"{store.rstrip('/')}/generation-{n}"


def stored_versions(spark: SparkSession, store: str, buckets: list[int] | None = None) -> DataFrame:
    """All stored versions, or those of some buckets; the others' files are not opened."""
    rows = read_or_empty(spark, generation(spark, store), STORE_SCHEMA)
    return rows if buckets is None else rows.filter(F.col("bucket").isin(buckets))


def _append(rows: DataFrame, folder: str) -> None:
    append(rows.select(*STORE_SCHEMA.fieldNames()).hint("rebalance", "bucket"), folder, partition_by=["bucket"])


def merge_increment(spark: SparkSession, raw_increment: DataFrame, store: str, quarantine: str,
                    increment_id: str, clean: DataFrame | None = None) -> None:
    """Merge one increment of raw fetches into the store; quarantine its invalid rows.

    Rejects go to ``quarantine/increment=<id>``, replaced when the same increment is
    applied again, so a retried increment leaves one copy. ``clean`` are the increment's valid
    rows, where a caller has stored them already. The best version of each bar is stored before
    it meets the history, so that the fetches are validated and grouped once.
    """
    rejects = cleaning.rejected_bars(raw_increment)
    rejects.write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/increment={increment_id}")
    candidates = checkpointed(best_versions(cleaning.clean_bars(raw_increment) if clean is None else clean))
    stored = stored_versions(spark, store, touched_buckets(candidates))
    touched = stored.join(candidates.select(*KEY), list(KEY), "left_semi")
    current = touched.groupBy(*KEY).agg(F.max(_version()).alias("_cur"))
    winners = (candidates.join(current, list(KEY), "left")
               .filter(F.col("_cur").isNull() | (_version() > F.col("_cur"))))
    _append(winners, generation(spark, store))


def compact(spark: SparkSession, store: str) -> None:
    """Write the greatest version of every bar, one file per bucket and task, as the store's next generation."""
    current = generation(spark, store)
    number = int(current.rsplit("-", 1)[1]) + 1
    resolved = stored_versions(spark, store).groupBy(*KEY).agg(F.max(_version()).alias("v")).select(*KEY, "v.*")
    # A run that stopped half-way left files in this folder, but no mark that it is complete.
    resolved.select(*STORE_SCHEMA.fieldNames()).hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{store.rstrip('/')}/generation-{number}")


def read_history(spark: SparkSession, store: str, buckets: list[int] | None = None) -> DataFrame:
    """The stored history resolved to one bar per (ticker, trade_date), as ``daily_history`` shapes it."""
    stored = stored_versions(spark, store, buckets)
    return (stored.repartition("ticker", "trade_date").groupBy("ticker", "trade_date").agg(F.max(_version()).alias("v"))
            .select("ticker", "trade_date", "v.open", "v.high", "v.low", "v.close", "v.volume", "v.dividend",
                    "v.fetched_at"))
