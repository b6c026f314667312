"""Mixing sources to target weights by systematic sampling.

Each source gets a share of the mix. Its documents then stand in a row, each as long as
the number of copies expected of it; a comb with one tooth per copy, shifted by a random
offset, is laid over the row, and a document is taken once for every tooth that meets it.
Within a source the row is sorted by size, so the words taken miss the target by less
than one or two of its longest documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickerflow.operators.numbering import numbered

from .storage import stored

WEIGHTS = (3.0, 1.0, 2.0)
WORD = r"[^\x20\x09-\x0D]+"
OFFSETS = 1 << 20


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` with ``target``: ``share`` of all sizes dealt by ``weight``, none above ``most`` times its ``source_size``.

    What the full sources leave over is dealt to the others by weight again, until none
    is above. Each turn sends two sums to Spark's driver.
    """
    full, level = F.lit(False), None
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    n_full = -1
    while True:
        fixed, weight, n = sources.agg(F.sum(F.when(full, most * F.col("source_size")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight"))),
                                       F.count_if(full)).first()
        if n == n_full or not weight:
            break
        n_full, level = n, (budget - fixed) / weight
        full = most * F.col("source_size") < level * F.col("weight")
    return sources.withColumn("target", F.least(most * F.col("source_size"), F.lit(level or 0.0) * F.col("weight")))


def draw_copies(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 42) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies)`` for every row of ``docs``.

    ``size`` counts words, runs of characters other than ASCII white space; null and
    wordless texts have 0. Sources in code-point order, null last, take ``weights`` in
    turn, and together ``share`` of all sizes; none gets more than ``most`` times its own.
    ``copies`` says how often the mix takes the document, at most ``most`` rounded up. The
    draw depends on ``seed`` and the rows alone, so reruns agree; rows equal in source,
    size and id are interchangeable.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select(F.col("doc_id").cast("long"), "source", size.alias("size")), "sizes")
    placed = numbered(sized, [F.col("source").isNull(), "source", "size", "doc_id"], "place", start=0)
    sources = stored(placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("place").alias("first")), "sources")
    turns = F.array(*map(F.lit, weights))
    ranked = numbered(sources, ["first"], "turn", start=0).withColumn("weight", F.get(turns, (F.col("turn") % len(weights)).cast("int")))
    targets = source_targets(stored(ranked, "source-weights"), share, most)
    # Offsets lie between whole steps, so that no rounding of a long row moves a document over a tooth.
    offset = (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(OFFSETS)) + 0.5) / OFFSETS
    rates = targets.select(F.col("source").alias("_source"), "source_size", "target", "first", offset.alias("offset"),
                           F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0)).alias("rate"))
    at = F.col("place") - F.col("first")
    teeth = lambda end: F.floor(end * F.col("rate") + F.col("offset"))
    return (placed.join(rates, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", F.least(teeth(at + 1) - teeth(at), F.ceil("rate")))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def mixed_documents(docs: DataFrame, drawn: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``drawn`` says, with all its columns.

    Rows that share an id all come as often as the one of them drawn most; a null id
    counts as one. A document that is not drawn never leaves the join.
    """
    copies = drawn.groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies")).filter("_copies > 0")
    joined = docs.join(copies, docs["doc_id"].cast("long").eqNullSafe(copies["_id"]))
    own = [docs[c] for c in docs.columns]
    return joined.select(*own, F.explode(F.sequence(F.lit(1), copies["_copies"].cast("int")))).toDF(*docs.columns, "_").drop("_")
