"""Approximate counts in bounded memory, from Spark's built-in sketches.

Each estimate is an aggregate whose per-group buffer has a fixed size (a
HyperLogLog++ register set, a frequent-items map or a KLL quantile sketch), so
partial aggregation merges sketches instead of shuffling rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwave.functions import time as tf
from tagwave.operators import hashtags as ht
from tagwave.operators import reports

# Relative standard deviation of the distinct-count sketches: five times finer
# than the 5% bound the reports promise.
DISTINCT_RSD = 0.01
# Frequent-items map size: its error bound, about 3.5 / size of all
# occurrences, stays well under half a percent.
TOP_K_TRACKED = 10000
# KLL sketch size; rank error about 1.65 / k.
QUANTILE_K = 1000


def distinct_tags_per_country(posts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``(country_code, distinct_tags)`` estimated; 0 when a country's rows carry no tag."""
    occ = posts.where(F.col("country_code").isNotNull()).select(
        "country_code", F.explode_outer("hashtags").alias("hashtag")
    )
    return occ.groupBy("country_code").agg(F.approx_count_distinct("hashtag", rsd).alias("distinct_tags"))


def top_hashtags(posts: DataFrame, k: int = ht.TOP_K, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """``(hashtag, count)``: about the ``k`` most frequent tags with estimated counts."""
    occ = ht.occurrences(posts)
    sketch = occ.agg(F.expr(f"approx_top_k(hashtag, {int(k)}, {int(tracked)})").alias("top"))
    return sketch.select(F.inline("top")).select(F.col("item").alias("hashtag"), F.col("count").cast("bigint").alias("count"))


def daily_distinct_users(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``(day, users, posts)``: estimated distinct authors and exact rows per UTC day."""
    timed = reports.with_event_time(raw).where(F.col("event_ts").isNotNull())
    return timed.groupBy(tf.utc_date("event_ts").alias("day")).agg(
        F.approx_count_distinct("user.id", rsd).alias("users"), F.count(F.lit(1)).alias("posts")
    )


def tag_count_percentiles(posts: DataFrame, k: int = QUANTILE_K) -> DataFrame:
    """``(tags, p50, p90, p99, max)`` of per-tag occurrence counts.

    Exact counts per tag first (one row per tag), then a KLL sketch of those
    counts gives the quantiles; ``tags`` and ``max`` are exact.
    """
    counts = ht.tag_counts(posts)
    sk = counts.agg(
        F.kll_sketch_agg_bigint("count", k).alias("sk"),
        F.count(F.lit(1)).alias("tags"),
        F.max("count").alias("max"),
    )
    q = lambda p: F.kll_sketch_get_quantile_bigint("sk", F.lit(p)).cast("bigint")
    return sk.select("tags", q(0.5).alias("p50"), q(0.9).alias("p90"), q(0.99).alias("p99"), F.col("max").cast("bigint").alias("max"))
