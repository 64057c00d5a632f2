"""Country, calendar and author reports over clean posts.

Reports that need an event time take posts carrying ``event_ts`` (see
``with_event_time``); rows without a readable creation time drop out of them.
Calendar keys are UTC dates computed from epoch seconds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwave.functions import time as tf
from tagwave.operators import hashtags as ht

MIN_COUNTRY_POSTS = 50
TOP_PER_COUNTRY = 5
TOP_PER_USER = 3


def with_event_time(posts: DataFrame, created_at: str = "created_at") -> DataFrame:
    """Posts with ``event_ts``, the UTC instant of ``created_at`` or NULL."""
    return posts.withColumn("event_ts", tf.event_time(created_at))


def event_times(posts: DataFrame) -> DataFrame:
    """``(id, country_code, created_ts, created_date)`` of posts with a country and an event time."""
    timed = with_event_time(posts.where(F.col("country_code").isNotNull()))
    return timed.where(F.col("event_ts").isNotNull()).select(
        "id",
        "country_code",
        F.col("event_ts").alias("created_ts"),
        tf.utc_date("event_ts").alias("created_date"),
    )


def posts_by_country(posts: DataFrame, start: str, end: str, more_than: int = MIN_COUNTRY_POSTS) -> DataFrame:
    """Posts per country created from ``start`` to ``end`` (``MM/dd/yyyy``, both inclusive).

    Keeps countries with more than ``more_than`` posts, largest first, ties by
    code. Malformed bounds raise before any work is planned.
    """
    first = tf.day_number(tf.parse_us_date(start))
    last = tf.day_number(tf.parse_us_date(end))
    day = tf.unix_day(tf.event_time())
    return (
        posts.where(F.col("country_code").isNotNull())
        .where(day.between(first, last))
        .groupBy("country_code")
        .count()
        .where(F.col("count") > more_than)
        .orderBy(F.desc("count"), F.asc("country_code"))
    )


def weekly_topics(
    posts: DataFrame,
    start: str,
    k: int = TOP_PER_COUNTRY,
    once_per_post: bool = False,
    full_last_day: bool = False,
) -> DataFrame:
    """Top ``k`` tags per country in the week from ``start`` (``MM/dd/yyyy``).

    By default the week runs from ``start`` 00:00 UTC to 00:00 on day seven,
    both inclusive, which loses nearly all of the seventh day; with
    ``full_last_day`` it runs up to, but excluding, ``start`` plus seven days.
    Columns ``country_code, hashtag, count, rank``, ordered by country, count
    descending and tag.
    """
    first = tf.parse_us_date(start)
    lo = tf.utc_instant(first)
    if full_last_day:
        hi = tf.utc_instant(first + _dt.timedelta(days=7))
        in_week = (F.col("event_ts") >= F.lit(lo)) & (F.col("event_ts") < F.lit(hi))
    else:
        hi = tf.utc_instant(first + _dt.timedelta(days=6))
        in_week = F.col("event_ts").between(F.lit(lo), F.lit(hi))
    timed = with_event_time(posts.where(F.col("country_code").isNotNull())).where(in_week)
    counts = ht.tag_counts(timed, "country_code", once_per_post=once_per_post)
    return ht.top_per_group(counts, ["country_code"], k).orderBy("country_code", F.desc("count"), "hashtag")


def weekly_topics_all_weeks(posts: DataFrame, k: int = TOP_PER_COUNTRY) -> DataFrame:
    """Top ``k`` tags per country for every Monday-to-Sunday UTC week."""
    timed = with_event_time(posts.where(F.col("country_code").isNotNull())).where(F.col("event_ts").isNotNull())
    weekly = timed.withColumn("week_start", tf.utc_week_start("event_ts"))
    counts = ht.tag_counts(weekly, "week_start", "country_code")
    return ht.top_per_group(counts, ["week_start", "country_code"], k).select(
        "week_start", "country_code", "hashtag", "count", "rank"
    )


def posts_by_country_by_day(posts: DataFrame) -> DataFrame:
    """``(day, country_code, posts)`` with no threshold."""
    timed = with_event_time(posts.where(F.col("country_code").isNotNull())).where(F.col("event_ts").isNotNull())
    return timed.groupBy(tf.utc_date("event_ts").alias("day"), "country_code").agg(F.count(F.lit(1)).alias("posts"))


def hashtag_counts_by_day(posts: DataFrame) -> DataFrame:
    """``(day, hashtag, count)`` of tag occurrences by UTC creation date."""
    timed = with_event_time(posts).where(F.col("event_ts").isNotNull())
    dated = timed.select(tf.utc_date("event_ts").alias("day"), "hashtags")
    return ht.tag_counts(dated, "day")


def country_tag_counts(posts: DataFrame) -> DataFrame:
    """``(country_code, hashtag, count)`` over the whole period."""
    return ht.tag_counts(posts.where(F.col("country_code").isNotNull()), "country_code")


def top_hashtags_per_country(posts: DataFrame, k: int = TOP_PER_COUNTRY) -> DataFrame:
    """Each country's ``k`` most frequent tags over the whole period."""
    return ht.top_per_group(country_tag_counts(posts), ["country_code"], k)


def distinct_hashtags_per_country(posts: DataFrame) -> DataFrame:
    """``(country_code, distinct_tags, posts)``; a country whose rows carry no tag has 0.

    Counted in two aggregates joined on the country code, so the distinct count
    runs over (country, tag) pairs that a partial aggregate has already
    deduplicated in every task.
    """
    with_country = posts.where(F.col("country_code").isNotNull())
    rows = with_country.groupBy("country_code").agg(F.count(F.lit(1)).alias("posts"))
    pairs = ht.occurrences(with_country, "country_code").distinct()
    tags = pairs.groupBy("country_code").agg(F.count(F.lit(1)).alias("distinct_tags"))
    return rows.join(tags, "country_code", "left").select(
        "country_code", F.coalesce("distinct_tags", F.lit(0)).cast("bigint").alias("distinct_tags"), "posts"
    )


def hourly_post_counts(posts: DataFrame) -> DataFrame:
    """``(hour, posts, tagged)``; ``tagged`` counts posts with a non-NULL tag text."""
    timed = with_event_time(posts).where(F.col("event_ts").isNotNull())
    tagged = F.coalesce(F.exists("hashtags", lambda t: t.isNotNull()), F.lit(False))
    return timed.groupBy(tf.utc_hour("event_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(tagged).cast("bigint").alias("tagged")
    )


# Delay buckets between creation and receipt, by upper bound in seconds.
DELAY_BUCKETS = [("under_1_minute", 60), ("under_1_hour", 3600), ("under_1_day", 86400)]


def late_post_counts(posts: DataFrame) -> DataFrame:
    """Rows per delay bucket of ``received_at`` minus event time."""
    timed = with_event_time(posts)
    delay = F.col("received_at").cast("double") - F.col("event_ts").cast("double")
    bucket = F.when(F.col("event_ts").isNull(), F.lit("no_event_time")).when(delay < 0, F.lit("negative"))
    for name, bound in DELAY_BUCKETS:
        bucket = bucket.when(delay < bound, F.lit(name))
    bucket = bucket.otherwise(F.lit("over_1_day"))
    return timed.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))


def posts_per_user(raw: DataFrame) -> DataFrame:
    """``(user_id, posts, distinct_posts, first_received, last_received)`` per author."""
    return raw.groupBy(F.col("user.id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("id").alias("distinct_posts"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def user_top_hashtags(posts_with_user: DataFrame, k: int = TOP_PER_USER) -> DataFrame:
    """Each author's ``k`` most used tags: ``(user_id, hashtag, count, rank)``."""
    counts = ht.tag_counts(posts_with_user, "user_id")
    return ht.top_per_group(counts, ["user_id"], k)


def topic_counts_by_country(topic_posts: DataFrame) -> DataFrame:
    """``(country_code, topic, posts)``; a NULL country is its own group."""
    return topic_posts.groupBy("country_code", "topic").agg(F.count(F.lit(1)).alias("posts"))


def topic_share_by_week(topic_posts: DataFrame) -> DataFrame:
    """``(week_start, topic, posts, share)``: each topic's part of a UTC week's topic posts.

    Rows without a readable creation time drop out. Counting is one partial
    aggregate per (week, topic); the week totals come from the same counts
    through a window over one row per topic in the week.
    """
    timed = with_event_time(topic_posts).where(F.col("event_ts").isNotNull())
    counts = timed.groupBy(tf.utc_week_start("event_ts").alias("week_start"), "topic").agg(
        F.count(F.lit(1)).alias("posts")
    )
    week_total = F.sum("posts").over(Window.partitionBy("week_start"))
    return counts.withColumn("share", F.col("posts") / week_total)
