"""Hashtags that belong together: spelling slips and sets that posts carry together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FREQUENT_POSTS = 10
FREQUENT_SHARE = 1000
SLIP_RATIO = 10


def without_one(tag: str | Column) -> Column:
    """A tag and all that is left of it when one code point is deleted."""
    tag = F.col(tag) if isinstance(tag, str) else tag
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(tag)), lambda i: F.concat(F.substring(tag, F.lit(1), i - 1), F.substring(tag, i + 1, F.length(tag)))
    )
    return F.when(F.length(tag) > 0, F.array_distinct(F.concat(F.array(tag), shorter))).otherwise(F.array(tag))


def one_slip_apart(a: Column, b: Column) -> Column:
    """Whether inserting, deleting or replacing one code point, or swapping two neighbours, turns ``a`` into ``b``."""
    swapped = lambda i: F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a)))
    swap = (F.length(a) == F.length(b)) & (F.length(a) > 1) & F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: swapped(i) == b)
    return F.when(F.levenshtein(a, b) == 1, True).when(F.levenshtein(a, b) == 2, swap).otherwise(False)


def misspelt(counts: DataFrame, ratio: int = SLIP_RATIO) -> DataFrame:
    """``(hashtag, count, suggestion, suggestion_count)`` from one row per tag (``hashtag, count``).

    A tag is listed if one that is one slip away has at least ``ratio`` times its
    count; the most frequent such tag is suggested, ties by tag. Tags one slip apart
    become equal when each loses one code point at most, so they meet in an equi-join
    on those shortened forms, and nothing is compared with all tags.
    """
    forms = counts.select("hashtag", "count", F.explode(without_one("hashtag")).alias("form"))
    other = forms.select("form", F.col("hashtag").alias("suggestion"), F.col("count").alias("suggestion_count"))
    near = forms.join(other, "form").where((F.col("suggestion_count") >= ratio * F.col("count")) & (F.col("hashtag") != F.col("suggestion")))
    near = near.where(one_slip_apart(F.col("hashtag"), F.col("suggestion")))
    best = F.min(F.struct((-F.col("suggestion_count")).alias("rank"), F.col("suggestion"))).alias("best")
    return near.groupBy("hashtag", "count").agg(best).select("hashtag", "count", "best.suggestion", (-F.col("best.rank")).alias("suggestion_count"))


def frequent_sets(posts: DataFrame, fewest: int = FREQUENT_POSTS, share: int = FREQUENT_SHARE) -> DataFrame:
    """``(hashtags, posts)``: every set of tags that at least ``fewest`` posts and one post in ``share`` carry.

    ``posts`` has one row per post. Spark's FP-growth finds the sets; it groups posts by
    the frequent tags they hold, so its trees stay within single tasks.
    """
    tags = posts.select(F.array_distinct(F.filter("hashtags", lambda t: t.isNotNull())).alias("items")).where(F.size("items") > 0)
    total = tags.count()
    needed = max(fewest, -(-total // share))
    # Halfway to the next smaller count, so that rounding cannot move the limit.
    model = FPGrowth(minSupport=min((needed - 0.5) / max(total, 1), 1.0), minConfidence=1.0).fit(tags)
    found = model.freqItemsets.where(F.col("freq") >= needed)
    return found.select(F.array_sort("items").alias("hashtags"), F.col("freq").cast("bigint").alias("posts"))
