"""Country, calendar and author reports over raw posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave import schemas, session
from tagwave.operators import reports
from tagwave.plans.hashtag_reports import clean_posts
from tagwave.plans.sql_parts import CLEAN_POSTS, TAG_OCCURRENCES, event_ts
from tagwave.sources import files, tables

# Date range and threshold of the country report.
COUNTRY_START = "03/04/2024"
COUNTRY_END = "03/10/2024"
COUNTRY_MORE_THAN = 50
# First day of the weekly topic report.
WEEK_START = "03/04/2024"

COUNTRY_COUNTS_SCHEMA = "country_code string, count bigint"


def posts_by_country_job(
    spark: SparkSession, clean_path: str, out_path: str, start: str, end: str, more_than: int = COUNTRY_MORE_THAN
) -> DataFrame:
    """Country report from stored clean posts, written as one headed CSV file."""
    posts = files.read_posts(spark, clean_path, schemas.CLEAN_POST)
    report = reports.posts_by_country(posts, start, end, more_than)
    files.write_csv_report(report, out_path, [F.desc("count"), "country_code"])
    return report


def posts_by_country(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Posts per country from 03/04/2024 to 03/10/2024 inclusive, countries above 50.

    Written as one headed CSV file to ``out_dir`` (replacing it); returns the written report.
    """
    report = reports.posts_by_country(clean_posts(spark, data_dir), COUNTRY_START, COUNTRY_END, COUNTRY_MORE_THAN)
    out = out_dir or session.output_dir(spark, "country_counts", data_dir)
    files.write_csv_report(report, out, [F.desc("count"), "country_code"])
    return files.read_csv_report(spark, out, COUNTRY_COUNTS_SCHEMA)


POSTS_BY_COUNTRY_SQL = f"""
WITH clean AS ({CLEAN_POSTS})
SELECT country_code, count(*)::BIGINT AS count FROM clean
WHERE country_code IS NOT NULL AND CAST({event_ts()} AS DATE) BETWEEN DATE '2024-03-04' AND DATE '2024-03-10'
GROUP BY country_code HAVING count(*) > 50 ORDER BY count DESC, country_code
"""


def weekly_topics(spark: SparkSession, data_dir: str, full_last_day: bool = False) -> DataFrame:
    """Top 5 tags per country in the week from 03/04/2024.

    By default the week ends at 00:00 on its seventh day, both ends inclusive;
    ``full_last_day`` counts the whole seventh day.
    """
    return reports.weekly_topics(clean_posts(spark, data_dir), WEEK_START, full_last_day=full_last_day).withColumn(
        "rank", F.col("rank").cast("int")
    )


def weekly_topics_full_last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 tags per country in the seven whole days from 03/04/2024."""
    return weekly_topics(spark, data_dir, full_last_day=True)


WEEKLY_TOPICS_SQL = f"""
WITH clean AS ({CLEAN_POSTS}), occ AS ({TAG_OCCURRENCES}),
c AS (SELECT country_code, hashtag, count(*)::BIGINT AS count FROM occ
      WHERE country_code IS NOT NULL AND {event_ts()} BETWEEN TIMESTAMP '2024-03-04' AND TIMESTAMP '2024-03-10'
      GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY count DESC, hashtag)::INTEGER AS rank FROM c)
SELECT country_code, hashtag, count, rank FROM r WHERE rank <= 5 ORDER BY country_code, count DESC, hashtag
"""

WEEKLY_TOPICS_FULL_LAST_DAY_SQL = WEEKLY_TOPICS_SQL.replace(
    f"{event_ts()} BETWEEN TIMESTAMP '2024-03-04' AND TIMESTAMP '2024-03-10'",
    f"{event_ts()} >= TIMESTAMP '2024-03-04' AND {event_ts()} < TIMESTAMP '2024-03-11'",
)


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed UTC event time and date of posts with a country and a readable creation time."""
    return reports.event_times(clean_posts(spark, data_dir))


EVENT_TIMES_SQL = f"""
WITH clean AS ({CLEAN_POSTS}), t AS (SELECT id, country_code, {event_ts()} AS created_ts FROM clean)
SELECT id, country_code, created_ts, CAST(created_ts AS DATE) AS created_date FROM t
WHERE country_code IS NOT NULL AND created_ts IS NOT NULL
"""


def posts_by_country_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily post counts per country, no threshold."""
    return reports.posts_by_country_by_day(clean_posts(spark, data_dir))


POSTS_BY_COUNTRY_BY_DAY_SQL = f"""
WITH clean AS ({CLEAN_POSTS})
SELECT CAST({event_ts()} AS DATE) AS day, country_code, count(*)::BIGINT AS posts FROM clean
WHERE country_code IS NOT NULL AND {event_ts()} IS NOT NULL GROUP BY ALL
"""


def hourly_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per UTC hour of creation, tag-carrying posts counted apart."""
    return reports.hourly_post_counts(clean_posts(spark, data_dir))


HOURLY_POST_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_POSTS})
SELECT date_trunc('hour', {event_ts()}) AS hour, count(*)::BIGINT AS posts,
       count(*) FILTER (WHERE coalesce(list_count(hashtags) > 0, false))::BIGINT AS tagged
FROM clean WHERE {event_ts()} IS NOT NULL GROUP BY ALL
"""


def late_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per delay bucket between creation and receipt."""
    return reports.late_post_counts(clean_posts(spark, data_dir, "received_at"))


LATE_POST_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_POSTS}),
d AS (SELECT {event_ts()} AS ts, epoch(timezone('UTC', received_at)) - epoch({event_ts()}) AS delay FROM clean)
SELECT CASE WHEN ts IS NULL THEN 'no_event_time' WHEN delay < 0 THEN 'negative'
            WHEN delay < 60 THEN 'under_1_minute' WHEN delay < 3600 THEN 'under_1_hour'
            WHEN delay < 86400 THEN 'under_1_day' ELSE 'over_1_day' END AS bucket,
       count(*)::BIGINT AS rows
FROM d GROUP BY ALL
"""


def posts_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct posts per author."""
    return reports.posts_per_user(tables.raw_posts(spark, data_dir))


POSTS_PER_USER_SQL = """
SELECT "user".id AS user_id, count(*)::BIGINT AS posts, count(DISTINCT id)::BIGINT AS distinct_posts,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM raw_posts GROUP BY ALL
"""
