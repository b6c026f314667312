"""Numbers over a whole table against ``row_number``."""

from __future__ import annotations

from pyspark.sql import Window, functions as F

from tickerflow.operators.numbering import numbered


def test_numbers_equal_row_number(spark):
    table = spark.range(5000).select(F.expr("pmod(id * 7919, 5000)").alias("key"), F.expr("if(id % 3 = 0, 1, id % 5)").alias("group")).repartition(7)
    order = [F.col("group").desc(), "key"]
    want = table.withColumn("n", F.row_number().over(Window.orderBy(*order)) + 9)
    got = numbered(table, order, "n", start=10)
    assert got.columns == ["key", "group", "n"]
    assert got.count() == 5000 and got.exceptAll(want.withColumn("n", F.col("n").cast("long"))).count() == 0
    assert numbered(table.filter("key < 0"), order).count() == 0
