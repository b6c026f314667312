"""The operators over the tables of a data folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickerflow.session import ship_package
from tickerflow.sources.tables import read_table

from . import (chat, decontamination, language, license_scan, mixing, packing, periodicity, quality_rules, resampling, secret_scan, simhash, site_quality,
               substring_dedup)

TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """A raw table, with this package made known to the Python workers first."""
    ship_package(spark)
    return read_table(spark, root, name, columns)


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and sum up, per conversation, what the result says."""
    ship_package(conversations.sparkSession)
    return chat.read_back(chat.format_turns(conversations))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold copies of test items, edited ones included."""
    return decontamination.find_leaks(table(spark, root, "documents", "doc_id", "text"), table(spark, root, "benchmark", "item_id", "text"))


def repeats_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 20 words and more that also start earlier, as a digest."""
    return substring_dedup.remove_repeats(table(spark, root, "documents", "doc_id", "text"), digest=True).withColumnRenamed("kept", "kept_sha256")


def licenses(spark: SparkSession, root: str) -> DataFrame:
    """Which licenses each document names, and where."""
    return license_scan.scan_licenses(table(spark, root, "documents", "doc_id", "text"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(table(spark, root, "documents", "doc_id", "text"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def learnable(docs: DataFrame) -> DataFrame:
    """The labelled documents that a language model may learn from: three in four, by the id's checksum."""
    return docs.filter("lang is not null and pmod(crc32(cast(doc_id as string)), 4) <> 2")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language by its text, learned from the labels of three quarters of them."""
    docs = table(spark, root, "documents", "doc_id", "text", "lang")
    model = language.fit_languages(learnable(docs))
    return language.identify_languages(docs, model).withColumn("held_out", F.expr("pmod(crc32(cast(doc_id as string)), 4) = 2"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds credentials."""
    found = secret_scan.find_secrets(table(spark, root, "documents", "doc_id", "text"))
    # One parameter only: Spark would pass the position of a span as a second one.
    count = lambda k: F.size(F.filter("known", lambda x: x["kind"] == k)).cast("long")
    counts = [count(k).alias(f"n_{kind}") for k, kind in enumerate(secret_scan.KNOWN)]
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_text("known"), 256).alias("base_sha256"), secret_scan.span_text("spans").alias("spans"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, root, "documents", "doc_id", "text"), tokenizer_file())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, with the measures behind it."""
    judged = quality_rules.judge_quality(table(spark, root, "documents", "doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def site_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality and toxicity by its text and its source's record."""
    return site_quality.score_documents(table(spark, root, "documents", "doc_id", "text", "source", "lang"), table(spark, root, "labels", "doc_id", "quality", "toxic"))


def collapsed_runs(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs and the text without their repetitions, as digests, with the longest run spelled out."""
    ship_package(docs.sparkSession)
    found = periodicity.collapse_runs(docs)
    line = lambda x: F.concat_ws(",", x["start"].cast("string"), x["length"].cast("string"), x["period"].cast("string"))
    every = F.concat(F.array_join(F.transform("runs", line), "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    best = F.array_max(F.transform("runs", lambda x: F.struct(x["length"], -x["start"], -x["period"])))
    run = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.sha2(every, 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256"), best.alias("best"))
    start, length, period = -F.col("best.col2"), F.col("best.length"), -F.col("best.col3")
    return run.select("doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
                      F.expr("1000 * best.length div -best.col3").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    drawn = mixing.draw_copies(table(spark, root, "documents", "doc_id", "text", "source"))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the one in twenty drawn by it."""
    drawn = resampling.resample(table(spark, root, "documents", "doc_id", "text"), table(spark, root, "benchmark", "text"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
