"""Streaming jobs over arriving files.

Each job reads a folder of Parquet files as a stream, keeps its progress in a
checkpoint folder and can be stopped and restarted at any point: file sinks commit
through their own log, and ``foreachBatch`` writers replace the folder of their
micro-batch id, so a replayed micro-batch leaves exactly one copy. Tests and
catch-up runs use ``availableNow``; a live deployment passes a processing-time
trigger such as 30 seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.config import TransformConfig
from tickerflow.operators import cleaning, history, periods, series, warehouse
from tickerflow.operators.metrics import daily_return
from tickerflow.plans import history_store
from tickerflow.plans.load import load_dimensions, read_warehouse, table_path
from tickerflow.session import checkpointed, is_file, path_exists
from tickerflow.sources import envelopes
from tickerflow.sources.storage import append


# First-arrived warehouse keys as kept by the streaming load, with the values first seen.
FIRST_KEY_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("trade_date", T.DateType()),
    T.StructField("period", T.StringType()), T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()), T.StructField("volume", T.LongType()),
    T.StructField("dividend", T.DoubleType()), T.StructField("batch_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType())])


def _trigger(writer, processing_time: str | None):
    return writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)


def _stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """``source`` is a landing folder of Parquet files, or one file.

    A single file is streamed through a glob that matches only it (the file source
    treats a plain path as a folder).
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if is_file(spark, source):
        source = f"{source[:-1]}[{source[-1]}]"
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def stream_clean_bars(spark: SparkSession, source: str, out: str, checkpoint: str,
                      processing_time: str | None = None, max_files: int | None = None, wait: bool = True):
    """Validate arriving bar fetches: clean rows to ``out/clean``, rejects with reason to ``out/rejected``."""
    raw = _stream(spark, source, max_files)
    clean_q = _trigger(cleaning.clean_bars(raw).writeStream.format("parquet")
                       .option("path", f"{out}/clean").option("checkpointLocation", f"{checkpoint}/clean"),
                       processing_time).start()
    rej_q = _trigger(cleaning.rejected_bars(raw).writeStream.format("parquet")
                     .option("path", f"{out}/rejected").option("checkpointLocation", f"{checkpoint}/rejected"),
                     processing_time).start()
    if wait:
        clean_q.awaitTermination()
        rej_q.awaitTermination()
    return clean_q, rej_q


def _epoch_path(base: str, epoch_id: int) -> str:
    return f"{base.rstrip('/')}/epoch={epoch_id}"


def stream_extract_batches(spark: SparkSession, source: str, out: str, checkpoint: str,
                           processing_time: str | None = None, max_files: int | None = None, wait: bool = True):
    """Flatten arriving envelopes: records, error entries and unparseable bodies, each to its own table.

    A re-delivered envelope is dropped by a state store of seen batch ids, however
    late it comes.
    """
    raw = _stream(spark, source, max_files).dropDuplicates(["batch_id"])

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        envelopes.flatten_envelopes(batch).write.mode("overwrite").parquet(_epoch_path(f"{out}/records", epoch_id))
        envelopes.extract_errors(batch).write.mode("overwrite").parquet(_epoch_path(f"{out}/errors", epoch_id))
        envelopes.unparseable_envelopes(batch).write.mode("overwrite").parquet(
            _epoch_path(f"{out}/quarantine", epoch_id))
        batch.unpersist()

    query = _trigger(raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint),
                     processing_time).start()
    if wait:
        query.awaitTermination()
    return query


def read_epochs(spark: SparkSession, path: str, schema: T.StructType, leave_out: int | None = None) -> DataFrame:
    """Union of the micro-batch folders of a foreachBatch table, without the epoch column.

    ``leave_out`` is a micro-batch that is being written again.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
    rows = spark.read.schema(full).parquet(path)
    return (rows if leave_out is None else rows.filter(F.col("epoch") != leave_out)).drop("epoch")


SUMMARY_PART_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("year", T.IntegerType()), T.StructField("bars", T.LongType()),
    T.StructField("first_date", T.DateType()), T.StructField("last_date", T.DateType()),
    T.StructField("last_close", T.DoubleType()), T.StructField("first_open", T.DoubleType()),
    T.StructField("max_high", T.DoubleType()), T.StructField("min_low", T.DoubleType()),
    T.StructField("volume", T.DecimalType(38, 0)), T.StructField("volumes", T.LongType())])


def stream_refresh_summary(spark: SparkSession, source: str, out: str, checkpoint: str,
                           processing_time: str | None = None, max_files: int | None = None, wait: bool = True,
                           compact_every: int | None = None):
    """Keep per-ticker summaries current as bars arrive, late ones included.

    Each micro-batch merges into a stored history. The summary is kept in parts, one per
    ticker and year, and only the parts that hold an arrived bar are computed again, from
    the history of those tickers and years. ``compact_every`` so many micro-batches the
    history is compacted.
    """
    raw = _stream(spark, source, max_files)
    store, quarantine = f"{out}/history", f"{out}/quarantine"

    def write(batch: DataFrame, epoch_id: int) -> None:
        clean = checkpointed(cleaning.clean_bars(batch))
        history_store.merge_increment(spark, batch, store, quarantine, str(epoch_id), clean)
        touched = clean.select("ticker", F.year("trade_date").alias("_year")).distinct().persist()
        years = [r[0] for r in touched.select("_year").distinct().collect()]
        hist = history_store.read_history(spark, store, history_store.touched_buckets(touched)).withColumn("_year", F.year("trade_date"))
        # The range of dates reaches the scan; the years within it are told apart afterwards.
        if years:
            hist = hist.filter(F.col("trade_date").between(F.make_date(F.lit(min(years)), F.lit(1), F.lit(1)), F.make_date(F.lit(max(years)), F.lit(12), F.lit(31))))
        parts = periods.summary_parts(hist.join(touched, ["ticker", "_year"], "left_semi"))
        parts.select(*SUMMARY_PART_SCHEMA.fieldNames()).write.mode("overwrite").parquet(_epoch_path(f"{out}/summary", epoch_id))
        if compact_every and (epoch_id + 1) % compact_every == 0:
            history_store.compact(spark, store)
        touched.unpersist()

    query = _trigger(raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint),
                     processing_time).start()
    if wait:
        query.awaitTermination()
    return query


def read_summary(spark: SparkSession, out: str) -> DataFrame:
    """The current summary per ticker: its parts from the newest micro-batch that computed each, merged."""
    path, schema = f"{out}/summary", T.StructType([*SUMMARY_PART_SCHEMA.fields, T.StructField("epoch", T.LongType())])
    rows = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    own = [c for c in SUMMARY_PART_SCHEMA.fieldNames() if c not in ("ticker", "year")]
    latest = rows.groupBy("ticker", "year").agg(F.max_by(F.struct(*own), "epoch").alias("s")).select("ticker", "year", "s.*")
    return periods.merge_summary_parts(latest)


def stream_load(spark: SparkSession, source: str, company: DataFrame, warehouse_root: str, checkpoint: str,
                processing_time: str | None = None, max_files: int | None = None, wait: bool = True,
                cfg: TransformConfig = TransformConfig()):
    """Keep the warehouse current as fetches arrive.

    Each micro-batch merges into a stored history (so windows are warmed from stored
    bars), appends the keys it sees first to a key store (the first arrival of a key
    wins), and appends new dimension members. Facts are then written for the stored
    keys of the tickers it touched that have no fact yet: prices from the key's first
    arrival, indicators from the ticker's full stored series (null while that has fewer
    than ``cfg.min_history`` bars). The valid fetches are stored first, so that no later step
    validates them again. A micro-batch that failed half-way is replayed
    without regard to the keys it had stored itself, so it loses nothing. The key store has one row per
    (ticker, trade_date, period), not one per fetch.
    """
    raw = _stream(spark, source, max_files)
    store, quarantine = f"{warehouse_root}/_history", f"{warehouse_root}/_quarantine"
    key_store = f"{warehouse_root}/_first_keys"

    def write(batch: DataFrame, epoch_id: int) -> None:
        clean = checkpointed(cleaning.clean_bars(batch))
        history_store.merge_increment(spark, batch, store, quarantine, str(epoch_id), clean)
        stored_keys = read_epochs(spark, key_store, FIRST_KEY_SCHEMA, leave_out=epoch_id)
        arriving = warehouse.new_facts(history.first_write_bars(clean), stored_keys)
        arriving.select(*FIRST_KEY_SCHEMA.fieldNames()).write.mode("overwrite").parquet(
            _epoch_path(key_store, epoch_id))
        load_dimensions(spark, clean, company, warehouse_root)
        tables = read_warehouse(spark, warehouse_root)
        touched = checkpointed(clean.select("ticker").distinct())
        hist = history_store.read_history(spark, store, history_store.touched_buckets(touched)).join(touched, "ticker", "left_semi")
        ind = series.add_indicators(hist.withColumn("daily_return", daily_return()), cfg=cfg)
        firsts = read_epochs(spark, key_store, FIRST_KEY_SCHEMA).join(touched, "ticker", "left_semi")
        metrics_rows = ind.select("ticker", "trade_date", "ma_7", "ma_30", "rsi_14", "daily_return", "volatility_7")
        keyed = firsts.join(metrics_rows, ["ticker", "trade_date"], "left")
        facts = warehouse.fact_rows(keyed, tables["dim_ticker"], tables["dim_time"])
        fresh = warehouse.new_facts(facts, tables["fact_stock_prices"], key=warehouse.FACT_KEY)
        append(fresh.withColumn("year", (F.col("date_key") / 10000).cast("int")),
               table_path(warehouse_root, "fact_stock_prices"), partition_by=["year"])

    query = _trigger(raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint),
                     processing_time).start()
    if wait:
        query.awaitTermination()
    return query
