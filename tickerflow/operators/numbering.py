"""Consecutive numbers over a whole table, without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickerflow.session import scratch_path

# ``monotonically_increasing_id`` holds the partition above this bit and the row's place in it below.
PLACE_BITS = 33


def numbered(df: DataFrame, order, name: str = "number", start: int = 1) -> DataFrame:
    """``df`` with the column ``name``: consecutive numbers from ``start`` in the order of ``order``, as ``row_number`` gives them.

    Rows are dealt to partitions by ranges of ``order``, sorted there and written once to
    the shared checkpoint folder. A row's number is its place in its partition plus the
    sizes of the partitions before; one size per partition reaches the driver. The ranges
    come from a sample, which costs another run of ``df``: hand over a stored table, with
    unique keys in ``order`` if the numbers must be the same in every run.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "numbered")
    df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.parquet(path)
    sizes = sorted(tuple(r) for r in placed.groupBy(F.shiftright("_at", PLACE_BITS)).count().collect())
    before = []
    for part, size in sizes:
        before.append((part, start))
        start += size
    offsets = spark.createDataFrame(before, "_part long, _before long")
    place = F.col("_at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return (placed.withColumn("_part", F.shiftright("_at", PLACE_BITS)).join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_before") + place).select(*[c for c in df.columns if c != name], name))
