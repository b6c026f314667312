"""Connected components of a graph given as links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .storage import stored

ROUNDS = 60


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def _hook(links: DataFrame) -> DataFrame:
    """Every node's higher neighbours link to its lowest one."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _shorten(links: DataFrame) -> DataFrame:
    """A node's lower neighbours link to the lowest of them; ``links`` go from the higher to the lower node."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    across = links.join(lowest, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return across.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node but the roots; a root is its component's smallest node.

    ``links`` has columns ``a`` and ``b``. Neighbours are re-linked to their minimum
    until nothing changes, which takes a number of rounds logarithmic in the size of a
    component. Only a count and a checksum reach the driver. A null end, or a link from
    a node to itself, links nothing.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    before = _signature(links)
    for _ in range(ROUNDS if before[0] else 0):
        links = stored(_shorten(_hook(links)), "links")
        after = _signature(links)
        if after == before:
            break
        before = after
    else:
        if before[0]:
            raise RuntimeError(f"components did not settle within {ROUNDS} rounds")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
