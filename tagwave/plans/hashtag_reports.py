"""Hashtag reports over raw posts: rankings, topics, per-day and per-country counts."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tagwave import schemas, session
from tagwave.functions import text as tx
from tagwave.operators import graph, hashtags as ht, normalize as nz, reports
from tagwave.plans.sql_parts import CLEAN_POSTS, TAG_OCCURRENCES, event_ts
from tagwave.sources import files, tables

log = logging.getLogger(__name__)


def clean_posts(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Raw posts of ``data_dir`` flattened to clean posts (plus ``extra`` raw columns)."""
    return nz.normalize(tables.raw_posts(spark, data_dir), *extra)


# ---------------------------------------------------------------- rankings

def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent tags, counting every occurrence."""
    return ht.top_hashtags(clean_posts(spark, data_dir))


def top_hashtags_once_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 tags carried by the most posts, each post counting a tag once."""
    return ht.top_hashtags(clean_posts(spark, data_dir), once_per_post=True)


def top_hashtag_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top 20 tags as one comma-separated string in rank order."""
    return ht.hashtag_list(ht.top_hashtags(clean_posts(spark, data_dir)))


TOP_HASHTAGS_SQL = f"""
WITH clean AS ({CLEAN_POSTS}), occ AS ({TAG_OCCURRENCES})
SELECT hashtag, count(*)::BIGINT AS count FROM occ GROUP BY hashtag
ORDER BY count DESC, hashtag LIMIT 20
"""

TOP_HASHTAGS_ONCE_PER_POST_SQL = f"""
WITH clean AS ({CLEAN_POSTS}),
d AS (SELECT list_distinct(hashtags) AS hashtags FROM clean),
occ AS (SELECT u.hashtag FROM d, unnest(d.hashtags) AS u(hashtag) WHERE u.hashtag IS NOT NULL)
SELECT hashtag, count(*)::BIGINT AS count FROM occ GROUP BY hashtag
ORDER BY count DESC, hashtag LIMIT 20
"""

TOP_HASHTAG_LIST_SQL = f"""
WITH top AS ({TOP_HASHTAGS_SQL})
SELECT coalesce(string_agg(hashtag, ',' ORDER BY count DESC, hashtag), '') AS hashtags FROM top
"""

TOP_LIST_CTE = f"""
clean AS ({CLEAN_POSTS}), occ AS ({TAG_OCCURRENCES}),
top AS (SELECT list(hashtag) AS tl FROM
        (SELECT hashtag FROM occ GROUP BY hashtag ORDER BY count(*) DESC, hashtag LIMIT 20)),
topics AS (SELECT c.*, list_filter(c.hashtags, lambda x: list_contains(top.tl, x))[1] AS topic FROM clean c, top)
"""

# ---------------------------------------------------------------- topics

def topic_posts_of(posts: DataFrame) -> DataFrame:
    """Topic posts (clean columns with ``topic`` for ``hashtags``) of clean posts."""
    return nz.with_topic_columns(ht.assign_topics(posts))


def write_topic_posts(posts: DataFrame, out_path: str) -> int:
    """Write the topic posts of clean posts as JSON Lines; returns how many were written.

    The count is observed while the rows are written, so no second scan is needed.
    """
    observed = Observation("topic_posts")
    topics = topic_posts_of(posts).observe(observed, F.count(F.lit(1)).alias("rows"))
    files.write_json_lines(topics, out_path)
    written = observed.get["rows"]
    log.info("wrote %d topic posts to %s", written, out_path)
    return written


def assign_topics_job(spark: SparkSession, clean_path: str, out_path: str) -> int:
    """Read clean posts (JSON Lines or Parquet by suffix), write topic posts as JSON Lines.

    Returns the number of topic posts written.
    """
    return write_topic_posts(files.read_posts(spark, clean_path, schemas.CLEAN_POST), out_path)


def assign_topics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Topic posts of the raw posts: each post's first tag among the global top 20.

    Writes them as JSON Lines to ``out_dir`` (replacing it), logs the count and
    returns the written table.
    """
    out = out_dir or session.output_dir(spark, "topic_posts", data_dir)
    write_topic_posts(clean_posts(spark, data_dir), out)
    return files.read_json_lines(spark, out, schemas.TOPIC_POST)


def topic_post_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of posts that receive a topic from the global top 20."""
    return ht.assign_topics(clean_posts(spark, data_dir)).agg(F.count(F.lit(1)).alias("count"))


def topic_counts_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per country and assigned topic."""
    return reports.topic_counts_by_country(ht.assign_topics(clean_posts(spark, data_dir)))


ASSIGN_TOPICS_SQL = f"""
WITH {TOP_LIST_CTE}
SELECT id, text, created_at, country_code, topic, user_description, retweet_count, reply_count, quoted_status_id
FROM topics WHERE topic IS NOT NULL
"""

TOPIC_POST_COUNT_SQL = f"""
WITH {TOP_LIST_CTE}
SELECT count(*)::BIGINT AS count FROM topics WHERE topic IS NOT NULL
"""

TOPIC_COUNTS_BY_COUNTRY_SQL = f"""
WITH {TOP_LIST_CTE}
SELECT country_code, topic, count(*)::BIGINT AS posts FROM topics WHERE topic IS NOT NULL
GROUP BY country_code, topic
"""

# ---------------------------------------------------------------- occurrences and counts

def hashtag_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tag occurrence with its zero-based position in the post's list."""
    return ht.positioned_occurrences(clean_posts(spark, data_dir), "id").select(
        "id", F.col("position").cast("int").alias("position"), "hashtag"
    )


HASHTAG_OCCURRENCES_SQL = f"""
WITH clean AS ({CLEAN_POSTS}), occ AS ({TAG_OCCURRENCES})
SELECT id, position::INTEGER AS position, hashtag FROM occ
"""


def hashtag_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily tag occurrence counts by UTC creation date."""
    return reports.hashtag_counts_by_day(clean_posts(spark, data_dir)).select("day", "hashtag", "count")


HASHTAG_COUNTS_BY_DAY_SQL = f"""
WITH clean AS ({CLEAN_POSTS}), occ AS ({TAG_OCCURRENCES})
SELECT CAST({event_ts()} AS DATE) AS day, hashtag, count(*)::BIGINT AS count
FROM occ WHERE {event_ts()} IS NOT NULL GROUP BY ALL
"""


def country_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag occurrence counts per country over the whole period."""
    return reports.country_tag_counts(clean_posts(spark, data_dir))


COUNTRY_TAG_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_POSTS}), occ AS ({TAG_OCCURRENCES})
SELECT country_code, hashtag, count(*)::BIGINT AS count FROM occ
WHERE country_code IS NOT NULL GROUP BY ALL
"""


def top_hashtags_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's five most frequent tags."""
    return reports.top_hashtags_per_country(clean_posts(spark, data_dir)).select(
        "country_code", "hashtag", "count", F.col("rank").cast("int").alias("rank")
    )


TOP_HASHTAGS_PER_COUNTRY_SQL = f"""
WITH c AS ({COUNTRY_TAG_COUNTS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY count DESC, hashtag)::INTEGER AS rank FROM c)
SELECT country_code, hashtag, count, rank FROM r WHERE rank <= 5
"""


def weekly_topics_all_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 tags per country for every Monday-to-Sunday UTC week."""
    df = reports.weekly_topics_all_weeks(clean_posts(spark, data_dir))
    return df.withColumn("rank", F.col("rank").cast("int"))


WEEKLY_TOPICS_ALL_WEEKS_SQL = f"""
WITH clean AS ({CLEAN_POSTS}), occ AS ({TAG_OCCURRENCES}),
t AS (SELECT CAST(date_trunc('week', {event_ts()}) AS DATE) AS week_start, country_code, hashtag
      FROM occ WHERE country_code IS NOT NULL AND {event_ts()} IS NOT NULL),
c AS (SELECT week_start, country_code, hashtag, count(*)::BIGINT AS count FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY week_start, country_code ORDER BY count DESC, hashtag)::INTEGER AS rank FROM c)
SELECT week_start, country_code, hashtag, count, rank FROM r WHERE rank <= 5
"""


def distinct_hashtags_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of different tags per country, with the country's row count."""
    return reports.distinct_hashtags_per_country(clean_posts(spark, data_dir))


DISTINCT_HASHTAGS_PER_COUNTRY_SQL = f"""
WITH clean AS ({CLEAN_POSTS}), occ AS ({TAG_OCCURRENCES}),
p AS (SELECT country_code, count(*)::BIGINT AS posts FROM clean WHERE country_code IS NOT NULL GROUP BY ALL),
d AS (SELECT country_code, count(DISTINCT hashtag)::BIGINT AS n FROM occ WHERE country_code IS NOT NULL GROUP BY ALL)
SELECT p.country_code, coalesce(d.n, 0)::BIGINT AS distinct_tags, p.posts FROM p LEFT JOIN d USING (country_code)
"""


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows holding both of two different tags, per unordered tag pair."""
    return ht.cooccurrence(clean_posts(spark, data_dir))


HASHTAG_COOCCURRENCE_SQL = f"""
WITH clean AS ({CLEAN_POSTS}),
d AS (SELECT list_distinct(list_filter(hashtags, lambda x: x IS NOT NULL)) AS tags FROM clean),
t AS (SELECT tags, unnest(tags) AS tag FROM d)
SELECT a.tag AS tag_a, b AS tag_b, count(*)::BIGINT AS posts
FROM t a, unnest(a.tags) AS u(b) WHERE a.tag < b GROUP BY ALL
"""

# Weeks compared by the trending report: the previous and the current week.
TRENDING_LAST_WEEK = _dt.datetime(2024, 3, 11, tzinfo=_dt.timezone.utc)
TRENDING_THIS_WEEK = _dt.datetime(2024, 3, 18, tzinfo=_dt.timezone.utc)
TRENDING_END = _dt.datetime(2024, 3, 25, tzinfo=_dt.timezone.utc)


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 tags that gained the most occurrences from one week to the next."""
    timed = reports.with_event_time(clean_posts(spark, data_dir))
    return ht.trending(timed, TRENDING_LAST_WEEK, TRENDING_THIS_WEEK, TRENDING_END)


TRENDING_HASHTAGS_SQL = f"""
WITH clean AS ({CLEAN_POSTS}), occ AS ({TAG_OCCURRENCES}),
t AS (SELECT hashtag, {event_ts()} AS ts FROM occ),
c AS (SELECT hashtag,
        count(*) FILTER (WHERE ts >= TIMESTAMP '2024-03-11' AND ts < TIMESTAMP '2024-03-18')::BIGINT AS last_week,
        count(*) FILTER (WHERE ts >= TIMESTAMP '2024-03-18' AND ts < TIMESTAMP '2024-03-25')::BIGINT AS this_week
      FROM t GROUP BY hashtag)
SELECT hashtag, last_week, this_week, (this_week - last_week)::BIGINT AS gain FROM c
WHERE this_week > 0 ORDER BY gain DESC, hashtag LIMIT 20
"""


def hashtag_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last appearance of each tag, and the rows carrying it."""
    return ht.first_seen(reports.with_event_time(clean_posts(spark, data_dir)))


HASHTAG_FIRST_SEEN_SQL = f"""
WITH clean AS ({CLEAN_POSTS}),
d AS (SELECT list_distinct(hashtags) AS hashtags, {event_ts()} AS ts FROM clean),
occ AS (SELECT u.hashtag, ts FROM d, unnest(d.hashtags) AS u(hashtag) WHERE u.hashtag IS NOT NULL AND ts IS NOT NULL)
SELECT hashtag, min(ts) AS first_seen, max(ts) AS last_seen, count(*)::BIGINT AS posts FROM occ GROUP BY hashtag
"""


def hashtag_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retweets and replies collected by the rows carrying each tag."""
    return ht.engagement(clean_posts(spark, data_dir))


HASHTAG_ENGAGEMENT_SQL = f"""
WITH clean AS ({CLEAN_POSTS}),
d AS (SELECT list_distinct(hashtags) AS hashtags, retweet_count, reply_count FROM clean),
occ AS (SELECT u.hashtag, retweet_count, reply_count FROM d, unnest(d.hashtags) AS u(hashtag) WHERE u.hashtag IS NOT NULL)
SELECT hashtag, count(*)::BIGINT AS posts, coalesce(sum(retweet_count), 0)::BIGINT AS retweets,
       coalesce(sum(reply_count), 0)::BIGINT AS replies FROM occ GROUP BY hashtag
"""


def user_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's three most used tags."""
    posts = nz.normalize(tables.raw_posts(spark, data_dir), F.col("user.id").alias("user_id"))
    return reports.user_top_hashtags(posts).select("user_id", "hashtag", "count", F.col("rank").cast("int").alias("rank"))


USER_TOP_HASHTAGS_SQL = """
WITH occ AS (SELECT "user".id AS user_id, u.h.text AS hashtag FROM raw_posts, unnest(entities.hashtags) AS u(h)
             WHERE u.h.text IS NOT NULL),
c AS (SELECT user_id, hashtag, count(*)::BIGINT AS count FROM occ GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY count DESC, hashtag)::INTEGER AS rank FROM c)
SELECT user_id, hashtag, count, rank FROM r WHERE rank <= 3
"""


def case_variant_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags written in more than one letter case."""
    return ht.case_variants(clean_posts(spark, data_dir))


def word_counts_all_posts(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words across all post texts, tokenised as the classifier does."""
    raw = tables.raw_posts(spark, data_dir)
    words = raw.select(F.explode(tx.words(tx.document_text("text"))).alias("word"))
    return words.groupBy("word").count().orderBy(F.desc("count"), F.asc("word")).limit(k)


WORD_COUNTS_ALL_POSTS_SQL = """
WITH w AS (SELECT unnest(regexp_split_to_array(lower(text), '[ \\t\\n\\x0B\\f\\r]+')) AS word FROM raw_posts)
SELECT word, count(*)::BIGINT AS count FROM w WHERE length(word) > 2
GROUP BY word ORDER BY count DESC, word LIMIT 100
"""


def hashtag_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected clusters of tags that ever appear together in a post."""
    return graph.components(clean_posts(spark, data_dir), checkpoint=session.checkpoint)


CASE_VARIANT_HASHTAGS_SQL = f"""
WITH clean AS ({CLEAN_POSTS}), occ AS ({TAG_OCCURRENCES}),
e AS (SELECT hashtag, count(*) AS c FROM occ GROUP BY hashtag)
SELECT lower(hashtag) AS folded, list_sort(list(hashtag)) AS variants, sum(c)::BIGINT AS occurrences
FROM e GROUP BY 1 HAVING count(*) > 1
"""


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrence count of every tag over all posts."""
    return ht.tag_counts(clean_posts(spark, data_dir))


HASHTAG_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_POSTS}), occ AS ({TAG_OCCURRENCES})
SELECT hashtag, count(*)::BIGINT AS count FROM occ GROUP BY hashtag
"""


HASHTAG_GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE clean AS ({CLEAN_POSTS}),
d AS (SELECT list_sort(list_distinct(list_filter(hashtags, lambda x: x IS NOT NULL))) AS tags FROM clean),
nodes AS (SELECT DISTINCT unnest(tags) AS hashtag FROM d),
star AS (SELECT DISTINCT tags[1] AS u, unnest(tags[2:]) AS v FROM d WHERE len(tags) > 1),
edges AS (SELECT u, v FROM star UNION SELECT v, u FROM star),
reach(node, comp) AS (
  SELECT hashtag, hashtag FROM nodes
  UNION
  SELECT e.v, r.comp FROM reach r JOIN edges e ON e.u = r.node
),
lab AS (SELECT node AS hashtag, min(comp) AS component FROM reach GROUP BY node)
SELECT hashtag, component, (count(*) OVER (PARTITION BY component))::BIGINT AS component_size FROM lab
"""


def topic_share_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly share of posts per assigned topic, to see topics rise and fall."""
    return reports.topic_share_by_week(ht.assign_topics(clean_posts(spark, data_dir)))


TOPIC_SHARE_BY_WEEK_SQL = f"""
WITH {TOP_LIST_CTE},
t AS (SELECT CAST(date_trunc('week', {event_ts()}) AS DATE) AS week_start, topic FROM topics
      WHERE topic IS NOT NULL AND {event_ts()} IS NOT NULL),
c AS (SELECT week_start, topic, count(*)::BIGINT AS posts FROM t GROUP BY ALL)
SELECT week_start, topic, posts, (posts / sum(posts) OVER (PARTITION BY week_start))::DOUBLE AS share FROM c
"""
