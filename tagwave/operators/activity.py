"""When authors post, and post counts that can be cut any way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP = "30 minutes"


def merge_sessions(spans: DataFrame, keys: list, gap: str = SESSION_GAP) -> DataFrame:
    """Joins the spans (``keys..., session_start, session_end, posts``) of a group that lie less than ``gap`` apart."""
    in_order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    starts = F.coalesce(F.col("session_start") >= F.max("session_end").over(before) + F.expr(f"INTERVAL {gap}"), F.lit(True))
    numbered = spans.withColumn("starts", starts.cast("int")).withColumn("number", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("posts").alias("posts")
    ).drop("number")


def author_sessions(posts: DataFrame, day: Column, gap: str = SESSION_GAP) -> DataFrame:
    """``(user_id, session_start, session_end, posts)`` from one row per post (``user_id, event_ts``).

    A post belongs to the session before it if less than ``gap`` lies between them.
    Sessions are found within each author's ``day`` first and joined across days
    afterwards, so an account that never stops posting is dealt out by day.
    """
    single = posts.select("user_id", day.alias("day"), F.col("event_ts").alias("session_start"), F.col("event_ts").alias("session_end"), F.lit(1).cast("bigint").alias("posts"))
    # Posts of one instant meet before the shuffle.
    instants = single.groupBy("user_id", "day", "session_start", "session_end").agg(F.sum("posts").alias("posts"))
    return merge_sessions(merge_sessions(instants, ["user_id", "day"], gap).drop("day"), ["user_id"], gap)


def count_cube(rows: DataFrame, **names: str) -> DataFrame:
    """Row counts for every subset of the columns ``names``, each with a flag that tells whether it is in the subset.

    ``names`` maps flags to columns. Rows are counted by all columns first, and the
    subtotals are sums of those counts, so the table is read and shuffled once.
    """
    columns = list(names.values())
    counts = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("posts"))
    flags = [(F.grouping(column) == 0).alias(flag) for flag, column in names.items()]
    return counts.cube(*columns).agg(*flags, F.sum("posts").alias("posts")).select(*names, *columns, "posts")
