"""Reports on authors' sittings, on topics without hindsight, and on hashtags that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave.functions import time as tf
from tagwave.operators import activity, dedup, tag_mining
from tagwave.operators import hashtags as ht
from tagwave.operators import normalize as nz
from tagwave.plans.hashtag_reports import TOP_LIST_CTE, clean_posts
from tagwave.plans.sql_parts import CLEAN_POSTS, TAG_OCCURRENCES, event_ts
from tagwave.sources import tables


def topics_as_of_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic posts whose topic comes from the top hashtags of the day before, never from later days."""
    posts = ht.assign_topics_as_of(clean_posts(spark, data_dir), tf.utc_date(tf.event_time()))
    return posts.select(*nz.with_topic_columns(posts).columns, "list_date")


TOPICS_AS_OF_POSTING_SQL = f"""
WITH clean AS (SELECT *, CAST({event_ts()} AS DATE) AS day FROM ({CLEAN_POSTS})), occ AS ({TAG_OCCURRENCES}),
counts AS (SELECT day, hashtag, count(*) AS n FROM occ WHERE day IS NOT NULL GROUP BY day, hashtag
           QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, hashtag) <= 20),
lists AS (SELECT day, list(hashtag) AS listed FROM counts GROUP BY day),
dates AS (SELECT day, lag(day) OVER (ORDER BY day) AS list_date, lag(listed) OVER (ORDER BY day) AS listed FROM lists)
SELECT id, text, created_at, country_code, list_filter(hashtags, lambda t: list_contains(listed, t))[1] AS topic,
       user_description, retweet_count, reply_count, quoted_status_id, list_date
FROM clean JOIN dates USING (day) WHERE topic IS NOT NULL
"""


def author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's sittings: posts created less than 30 minutes apart."""
    raw = tables.raw_posts(spark, data_dir).select("id", "received_at", F.col("user.id").alias("user_id"), tf.event_time().alias("event_ts"))
    posts = dedup.latest_per_id(raw).where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    return activity.author_sessions(posts, tf.utc_date("event_ts"))


AUTHOR_SESSIONS_SQL = f"""
WITH latest AS (SELECT id, "user".id AS user_id, {event_ts()} AS ts FROM raw_posts
                QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1),
posts AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= INTERVAL 30 MINUTE, true) AS starts
          FROM latest WHERE user_id IS NOT NULL AND ts IS NOT NULL),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts) AS number FROM posts)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS posts FROM numbered GROUP BY user_id, number
"""


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post counts by country, week and topic, with all subtotals."""
    posts = clean_posts(spark, data_dir)
    topic = ht.first_listed_tag(F.col("hashtags"), ht.top_tag_array(posts))
    rows = posts.select("country_code", tf.utc_week_start(tf.event_time()).alias("week_start"), topic.alias("topic"))
    return activity.count_cube(rows, by_country="country_code", by_week="week_start", by_topic="topic")


ACTIVITY_CUBE_SQL = f"""
WITH {TOP_LIST_CTE},
rows AS (SELECT country_code, CAST(date_trunc('week', {event_ts()}) AS DATE) AS week_start, topic FROM topics)
SELECT grouping(country_code) = 0 AS by_country, grouping(week_start) = 0 AS by_week, grouping(topic) = 0 AS by_topic,
       country_code, week_start, topic, count(*)::BIGINT AS posts
FROM rows GROUP BY CUBE (country_code, week_start, topic)
"""


def misspelt_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely misspelt hashtags, each with the far more frequent one that is one typing slip away."""
    occurrences = ht.occurrences(clean_posts(spark, data_dir)).withColumn("hashtag", F.lower("hashtag"))
    return tag_mining.misspelt(occurrences.groupBy("hashtag").count())


def frequent_hashtag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sets of hashtags, of any size, that many posts carry together."""
    return tag_mining.frequent_sets(dedup.latest_per_id(clean_posts(spark, data_dir, "received_at").select("id", "hashtags", "received_at")))
