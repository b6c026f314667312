"""Corpus preparation: raw documents in, packed training sequences out.

Each stage reads what the one before kept. ``run`` writes every stage's result as a
table in the cluster's shared folder, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickerflow.llm import decontamination, language, packing, secret_scan, simhash
from tickerflow.llm.queries import learnable, table, tokenizer_file
from tickerflow.llm.storage import stored


ROW = "_row"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of each row's own; ids can be missing or repeat. It is stored, so that every read gives the same keys."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "row-keys")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no language that the labels teach."""
    model = language.fit_languages(learnable(table(spark, sf_dir, "documents", "doc_id", "text", "lang")))
    return language.keep_identified(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: one with the smallest id, or without any if no row of the group has one."""
    keyed = with_row_keys(docs)
    groups = simhash.near_duplicates(keyed.select(F.col(ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias(ROW), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))
    kept = groups.join(keyed.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(first.alias("first")).select(f"first.{ROW}")
    return keyed.join(kept, ROW, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold copies of test items."""
    keyed = with_row_keys(docs)
    leaks = decontamination.find_leaks(keyed.select(F.col(ROW).alias("doc_id"), "text"), table(spark, sf_dir, "benchmark", "item_id", "text"))
    # Stored, their size is known: Spark sends few keys to the texts instead of shuffling these.
    found = stored(leaks.select(F.col("doc_id").alias(ROW)).distinct(), "leaks")
    return keyed.join(found, ROW, "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    clean = secret_scan.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokenised documents in sequences of a fixed length."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
