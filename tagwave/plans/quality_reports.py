"""Data-quality and quote-link reports over raw posts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tagwave import session
from tagwave.operators import quality, quotes
from tagwave.plans.sql_parts import event_ts
from tagwave.sources import files, tables

log = logging.getLogger(__name__)


def validate_raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of repeats, missing or unreadable times, missing countries and tags."""
    return quality.validate(tables.raw_posts(spark, data_dir))


VALIDATE_RAW_POSTS_SQL = f"""
WITH f AS (SELECT id, received_at,
  created_at IS NULL AS null_created_at,
  (created_at IS NOT NULL AND {event_ts()} IS NULL) AS bad_created_at,
  place.country_code IS NULL AS no_country,
  (entities.hashtags IS NULL OR len(entities.hashtags) = 0) AS no_hashtags,
  coalesce(list_bool_or(list_transform(entities.hashtags, lambda x: x.text IS NULL)), false) AS null_hashtag_text
FROM raw_posts),
t AS (SELECT count(*) AS rows, count(DISTINCT (id, received_at)) AS versions, count(DISTINCT id) AS ids,
  count(*) FILTER (WHERE null_created_at) AS null_created_at, count(*) FILTER (WHERE bad_created_at) AS bad_created_at,
  count(*) FILTER (WHERE no_country) AS no_country, count(*) FILTER (WHERE no_hashtags) AS no_hashtags,
  count(*) FILTER (WHERE null_hashtag_text) AS null_hashtag_text FROM f)
SELECT * FROM (
  SELECT 'rows' AS check, rows::BIGINT AS rows FROM t
  UNION ALL SELECT 'repeated_rows', (rows - versions)::BIGINT FROM t
  UNION ALL SELECT 'repeated_ids', (rows - ids)::BIGINT FROM t
  UNION ALL SELECT 'null_created_at', null_created_at::BIGINT FROM t
  UNION ALL SELECT 'bad_created_at', bad_created_at::BIGINT FROM t
  UNION ALL SELECT 'no_country', no_country::BIGINT FROM t
  UNION ALL SELECT 'no_hashtags', no_hashtags::BIGINT FROM t
  UNION ALL SELECT 'null_hashtag_text', null_hashtag_text::BIGINT FROM t)
"""


def duplicate_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids delivered more than once, with copies, versions and arrival times."""
    return quality.duplicate_ids(tables.raw_posts(spark, data_dir))


DUPLICATE_POST_IDS_SQL = """
SELECT id, count(*)::BIGINT AS rows, count(DISTINCT received_at)::BIGINT AS versions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM raw_posts GROUP BY id HAVING count(*) > 1
"""


def bad_created_at(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows whose creation time is present but unreadable, written to a quarantine table."""
    out = out_dir or session.output_dir(spark, "quarantine_created_at", data_dir)
    files.write_parquet(quality.bad_created_at(tables.raw_posts(spark, data_dir)), out)
    return spark.read.parquet(out)


BAD_CREATED_AT_SQL = f"""
SELECT id, created_at, received_at FROM raw_posts WHERE created_at IS NOT NULL AND {event_ts()} IS NULL
"""


def quote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct quoting posts per quoted id, and whether the quoted post is present."""
    return quotes.quote_counts(tables.raw_posts(spark, data_dir))


QUOTE_COUNTS_SQL = """
SELECT q.quoted_status_id AS quoted_id, count(DISTINCT q.id)::BIGINT AS quotes,
       bool_or(p.id IS NOT NULL) AS present
FROM raw_posts q LEFT JOIN (SELECT DISTINCT id FROM raw_posts) p ON p.id = q.quoted_status_id
WHERE q.quoted_status_id IS NOT NULL GROUP BY 1
"""


def quote_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root post and depth of every id's quote chain."""
    return quotes.quote_chains(tables.raw_posts(spark, data_dir), checkpoint=session.checkpoint)


QUOTE_CHAINS_SQL = """
WITH RECURSIVE q AS (
  SELECT id, arg_max_null(quoted_status_id, received_at) AS q FROM raw_posts GROUP BY id),
walk AS (
  SELECT id AS start, id AS node, q AS nxt, 0 AS depth, [id] AS seen, false AS cyc FROM q
  UNION ALL
  SELECT w.start, w.nxt, q2.q, w.depth + 1, list_append(w.seen, w.nxt), list_contains(w.seen, w.nxt)
  FROM walk w JOIN q q2 ON q2.id = w.nxt
  WHERE w.nxt IS NOT NULL AND NOT w.cyc),
last AS (SELECT start, arg_max_null(node, depth) AS node, arg_max_null(nxt, depth) AS nxt, max(depth) AS depth,
                bool_or(cyc) AS cyc FROM walk GROUP BY start)
SELECT start AS id,
  CASE WHEN cyc THEN NULL WHEN nxt IS NULL THEN node ELSE nxt END AS root_id,
  (CASE WHEN cyc THEN NULL WHEN nxt IS NULL THEN depth ELSE depth + 1 END)::INTEGER AS depth,
  CASE WHEN cyc THEN false WHEN nxt IS NULL THEN true ELSE false END AS root_present
FROM last
"""
