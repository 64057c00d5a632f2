"""Distributed global numbering equals a single-partition row_number."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tagwave.operators.ordering import global_position


def test_matches_row_number_over_a_total_order(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("c"), F.format_string("t%05d", "id").alias("k"))
    order = [F.desc("c"), F.asc("k")]
    got = {r.k: r.position for r in global_position(df, order, parts=7, one_task_rows=100).collect()}
    want = {r.k: r.p for r in df.withColumn("p", F.row_number().over(Window.orderBy(*order)) - 1).collect()}
    assert got == want


def test_empty_and_tiny_inputs(spark):
    df = spark.createDataFrame([("x", 4), ("y", 4), ("z", 9)], "k string, c long")
    order = [F.desc("c"), F.asc("k")]
    for limit in (0, 100):
        got = global_position(df, order, one_task_rows=limit).collect()
        assert sorted((r.k, r.position) for r in got) == [("x", 1), ("y", 2), ("z", 0)]
    assert global_position(df.where("c > 100"), order).count() == 0
