"""Hashtag rankings and topic assignment over clean posts.

Tags compare exactly: case, accents and Unicode form all matter and nothing is
trimmed. Ties in every ranking are broken by tag in code-point order, which is
Spark's binary string order. Counts are of occurrences unless a function says
otherwise: a post carrying a tag three times adds three.

Counting by tag is a hash aggregate with a map-side partial step, so a hot tag
is pre-summed in every task before the shuffle and never lands in one task as
raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwave.operators.joins import join_hot

TOP_K = 20


def _tags(once_per_post: bool) -> Column:
    tags = F.col("hashtags")
    return F.array_distinct(tags) if once_per_post else tags


def occurrences(posts: DataFrame, *keep: str, once_per_post: bool = False) -> DataFrame:
    """One row per non-NULL tag occurrence, with the ``keep`` columns of its post.

    NULL and empty tag lists give no row.
    """
    return posts.select(*keep, F.explode(_tags(once_per_post)).alias("hashtag")).where(
        F.col("hashtag").isNotNull()
    )


def positioned_occurrences(posts: DataFrame, *keep: str) -> DataFrame:
    """Tag occurrences with their zero-based index in the post's list (NULL elements count)."""
    return posts.select(*keep, F.posexplode("hashtags").alias("position", "hashtag")).where(
        F.col("hashtag").isNotNull()
    )


def tag_counts(posts: DataFrame, *keys: str, once_per_post: bool = False) -> DataFrame:
    """``(keys..., hashtag, count)``: occurrences per tag within each key group."""
    return occurrences(posts, *keys, once_per_post=once_per_post).groupBy(*keys, "hashtag").count()


def rank_order(count_col: str = "count", tag_col: str = "hashtag") -> list:
    """Ranking order of every tag report: count descending, then tag in code-point order."""
    return [F.desc(count_col), F.asc(tag_col)]


def top_hashtags(posts: DataFrame, k: int = TOP_K, once_per_post: bool = False) -> DataFrame:
    """The ``k`` tags with the largest count, ties by tag: ``(hashtag, count)``.

    ``orderBy`` next to ``limit`` plans as a per-partition top-k followed by a
    single small merge, not a global sort.
    """
    return tag_counts(posts, once_per_post=once_per_post).orderBy(*rank_order()).limit(k)


def hashtag_list(top: DataFrame) -> DataFrame:
    """One row: the ranked tags joined by commas, empty when there are none."""
    ranked = F.sort_array(F.collect_list(F.struct(-F.col("count"), F.col("hashtag"))))
    return top.agg(F.coalesce(F.array_join(F.transform(ranked, lambda s: s["hashtag"]), ","), F.lit("")).alias("hashtags"))


def top_tag_array(posts: DataFrame, k: int = TOP_K) -> Column:
    """The global top-``k`` tags as one array value, evaluated once as a scalar subquery.

    The array holds at most ``k`` strings, so it is attached to every row as a
    constant instead of joining or shuffling the posts.
    """
    return top_hashtags(posts, k).agg(F.collect_list("hashtag")).scalar()


def first_listed_tag(tags: Column, listed: Column) -> Column:
    """First element of ``tags``, in the post's order, that is in ``listed``; else NULL."""
    return F.get(F.array_intersect(tags, listed), 0)


def assign_topics(posts: DataFrame, k: int = TOP_K, listed: Column | None = None) -> DataFrame:
    """Clean posts whose topic is their first tag among the global top ``k``.

    Posts without such a tag, including NULL or empty lists, are dropped;
    repeated posts are kept. ``listed`` overrides the top list (a fixed list
    computed beforehand).
    """
    top = top_tag_array(posts, k) if listed is None else listed
    topic = first_listed_tag(F.col("hashtags"), top)
    cols = [topic.alias("topic") if c == "hashtags" else c for c in posts.columns]
    return posts.select(*cols).where(F.col("topic").isNotNull())


def assign_topics_as_of(posts: DataFrame, day: Column, k: int = TOP_K) -> DataFrame:
    """Clean posts whose topic is their first tag among the top ``k`` of an earlier day, with that day as ``list_date``.

    The list is that of the latest day before the post's own on which any tag occurs, so
    later posts never change a topic. Posts without such a tag or without a day are
    dropped. One list of ``k`` tags is kept for each calendar day, whatever the number of posts.
    """
    dated = posts.withColumn("day", day).where(F.col("day").isNotNull())
    ranked = top_per_group(tag_counts(dated, "day"), ["day"], k)
    lists = ranked.groupBy("day").agg(F.collect_list("hashtag").alias("listed"))
    # One row for each calendar day: small enough for one task.
    before = Window.orderBy("day")
    lists = lists.select("day", F.lag("day").over(before).alias("list_date"), F.lag("listed").over(before).alias("listed"))
    with_list = join_hot(dated, lists, "day", "inner")
    topic = first_listed_tag(F.col("hashtags"), F.col("listed"))
    cols = [topic.alias("topic") if c == "hashtags" else c for c in posts.columns]
    return with_list.select(*cols, "list_date").where(F.col("topic").isNotNull())


def top_per_group(counts: DataFrame, keys: list, k: int, count_col: str = "count", tag_col: str = "hashtag") -> DataFrame:
    """Keep ranks 1..k per key group, ranked by count descending then tag.

    Filtering directly on ``row_number`` lets Spark insert a group limit on both
    sides of the shuffle, so each group sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(F.desc(count_col), F.asc(tag_col))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def cooccurrence(posts: DataFrame) -> DataFrame:
    """``(tag_a, tag_b, posts)``: rows holding both of two different tags, ``tag_a < tag_b``.

    Each row contributes its distinct tags once. Pairs are generated inside the
    row's own tag set (bounded by the post, not by the table) and summed with a
    map-side partial aggregate.
    """
    tags = posts.select(F.array_sort(F.array_distinct(F.filter("hashtags", lambda t: t.isNotNull()))).alias("tags")).where(
        F.size("tags") > 1
    )
    a = tags.select("tags", F.posexplode("tags").alias("i", "tag_a"))
    pairs = a.select(
        "tag_a",
        F.explode(F.slice("tags", F.col("i") + 2, F.lit(1 << 30))).alias("tag_b"),
    )
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts"))


def trending(posts_with_time: DataFrame, last_start, this_start, this_end, k: int = TOP_K) -> DataFrame:
    """Tags gaining the most occurrences from one week to the next.

    ``posts_with_time`` carries ``event_ts``; bounds are aware UTC datetimes,
    each week inclusive of its start and exclusive of its end.
    """
    ts = F.col("event_ts")
    windowed = posts_with_time.where((ts >= F.lit(last_start)) & (ts < F.lit(this_end))).select(
        "hashtags", (ts >= F.lit(this_start)).alias("this")
    )
    occ = occurrences(windowed, "this")
    counts = occ.groupBy("hashtag").agg(
        F.count_if(~F.col("this")).cast("bigint").alias("last_week"),
        F.count_if(F.col("this")).cast("bigint").alias("this_week"),
    )
    return (
        counts.where(F.col("this_week") > 0)
        .withColumn("gain", F.col("this_week") - F.col("last_week"))
        .orderBy(F.desc("gain"), F.asc("hashtag"))
        .limit(k)
    )


def first_seen(posts_with_time: DataFrame) -> DataFrame:
    """``(hashtag, first_seen, last_seen, posts)`` over rows with an event time."""
    occ = occurrences(posts_with_time.where(F.col("event_ts").isNotNull()), "event_ts", once_per_post=True)
    return occ.groupBy("hashtag").agg(
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("posts"),
    )


def engagement(posts: DataFrame) -> DataFrame:
    """``(hashtag, posts, retweets, replies)``: each row counted once per distinct tag."""
    occ = occurrences(posts, "retweet_count", "reply_count", once_per_post=True)
    return occ.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("posts"),
        F.coalesce(F.sum("retweet_count"), F.lit(0)).cast("bigint").alias("retweets"),
        F.coalesce(F.sum("reply_count"), F.lit(0)).cast("bigint").alias("replies"),
    )


def case_variants(posts: DataFrame) -> DataFrame:
    """Tags written in more than one letter case: ``(folded, variants, occurrences)``.

    Occurrences are first counted per exact tag (a partial aggregate), so the
    fold step sees one row per distinct tag.
    """
    exact = tag_counts(posts)
    folded = exact.groupBy(F.lower("hashtag").alias("folded")).agg(
        F.array_sort(F.collect_list("hashtag")).alias("variants"),
        F.sum("count").cast("bigint").alias("occurrences"),
    )
    return folded.where(F.size("variants") > 1)
