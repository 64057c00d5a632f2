"""Validated ingest of raw JSON Lines files into clean posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagwave import session
from tagwave.schemas import CLEAN_POST
from tagwave.sources import files, lines, tables

KEYS = ("file_name", "line_no")


def read_post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permissive read of raw lines: a row of NULL post fields for each unreadable line."""
    return lines.read_lines(tables.post_lines(spark, data_dir), *KEYS)


def quarantine_bad_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every raw line that is not a usable post, with its reason, written to a quarantine table."""
    out = out_dir or session.output_dir(spark, "quarantine_lines", data_dir)
    files.write_parquet(lines.quarantine(tables.post_lines(spark, data_dir), *KEYS), out)
    return spark.read.parquet(out)


def ingest_lines_job(spark: SparkSession, raw_lines: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write usable lines as clean posts (JSON Lines) and flagged lines to quarantine (Parquet).

    Every line is parsed once. The checked table keeps the raw text only for
    flagged lines and the post fields only for usable ones, so the checkpoint
    that both outputs read back is about the size of the input.
    """
    checked = lines.check_lines(raw_lines)
    good = F.col("reason").isNull()
    slim = checked.select(
        *KEYS,
        "reason",
        F.when(~good, F.col("line")).alias("line"),
        *[F.when(good, c) for c in lines.post_fields(F.col("v"))],
    )
    slim = session.checkpoint(slim.toDF(*KEYS, "reason", "line", *[f[0] for f in lines.POST_FIELDS]))
    bad = slim.where(~good).select(*KEYS, "line", "reason")
    clean = slim.where(good).select(*KEYS, *[f[0] for f in lines.POST_FIELDS])
    files.write_parquet(bad, quarantine_path)
    files.write_json_lines(clean, clean_path)
    return clean


def normalize_post_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean posts from raw lines, with flagged lines quarantined; returns the written clean posts."""
    base = out_dir or session.output_dir(spark, "ingest", data_dir)
    clean_path, quarantine_path = f"{base}/clean_posts", f"{base}/quarantine"
    ingest_lines_job(spark, tables.post_lines(spark, data_dir), clean_path, quarantine_path)
    schema = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())] + CLEAN_POST.fields)
    return files.read_json_lines(spark, clean_path, schema)


# The same three checks as DuckDB SQL, with DuckDB's JSON functions.
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
CHECKED_LINES_CTE = f"""
l AS (SELECT file_name, line_no, line, trim(line, {_WS}) AS body FROM post_lines
      WHERE NOT regexp_full_match(line, '[ \\t\\n\\r\\f\\x0B]*')),
v AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jv FROM l),
c AS (SELECT * EXCLUDE (jv), coalesce(left(body, 1) = '{{' AND json_type(jv) = 'OBJECT', false) AS ok,
      CASE WHEN left(body, 1) = '{{' AND json_type(jv) = 'OBJECT' THEN jv END AS jb FROM v),
r AS (SELECT *, CASE
  WHEN NOT ok THEN 'invalid_json'
  WHEN coalesce(json_type(jb, '$.id'), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
    OR coalesce(json_type(jb, '$.retweet_count'), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
    OR coalesce(json_type(jb, '$.reply_count'), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
    OR coalesce(json_type(jb, '$.quoted_status_id'), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
    OR coalesce(json_type(jb, '$.text'), 'NULL') NOT IN ('VARCHAR', 'NULL')
    OR coalesce(json_type(jb, '$.created_at'), 'NULL') NOT IN ('VARCHAR', 'NULL')
    OR coalesce(json_type(jb, '$.place'), 'NULL') NOT IN ('OBJECT', 'NULL')
    OR coalesce(json_type(jb, '$.user'), 'NULL') NOT IN ('OBJECT', 'NULL')
    OR coalesce(json_type(jb, '$.entities'), 'NULL') NOT IN ('OBJECT', 'NULL') THEN 'wrong_type'
  WHEN json_type(jb, '$.id') IS NULL OR json_type(jb, '$.id') = 'NULL' THEN 'not_post'
  END AS reason FROM c),
f AS (SELECT file_name, line_no, reason,
  CASE WHEN reason IS NULL OR reason = 'not_post' THEN json_extract(jb, '$.id')::BIGINT END AS id,
  CASE WHEN reason IS NULL OR reason = 'not_post' THEN json_extract_string(jb, '$.text') END AS text,
  CASE WHEN reason IS NULL OR reason = 'not_post' THEN json_extract_string(jb, '$.created_at') END AS created_at,
  CASE WHEN reason IS NULL OR reason = 'not_post' THEN json_extract_string(jb, '$.place.country_code') END AS country_code,
  CASE WHEN (reason IS NULL OR reason = 'not_post') AND json_type(jb, '$.entities.hashtags') = 'ARRAY'
       THEN list_transform(CAST(json_extract(jb, '$.entities.hashtags') AS JSON[]), lambda x: json_extract_string(x, '$.text')) END AS hashtags,
  CASE WHEN reason IS NULL OR reason = 'not_post' THEN json_extract_string(jb, '$.user.description') END AS user_description,
  CASE WHEN reason IS NULL OR reason = 'not_post' THEN json_extract(jb, '$.retweet_count')::BIGINT END AS retweet_count,
  CASE WHEN reason IS NULL OR reason = 'not_post' THEN json_extract(jb, '$.reply_count')::BIGINT END AS reply_count,
  CASE WHEN reason IS NULL OR reason = 'not_post' THEN json_extract(jb, '$.quoted_status_id')::BIGINT END AS quoted_status_id
  FROM r)
"""

READ_POST_LINES_SQL = f"""WITH {CHECKED_LINES_CTE}
SELECT file_name, line_no, id, text, created_at, country_code, hashtags, user_description, retweet_count, reply_count,
       quoted_status_id, coalesce(reason IN ('invalid_json', 'wrong_type'), false) AS bad FROM f"""

QUARANTINE_BAD_LINES_SQL = f"""WITH {CHECKED_LINES_CTE}
SELECT file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL"""

NORMALIZE_POST_LINES_SQL = f"""WITH {CHECKED_LINES_CTE}
SELECT file_name, line_no, id, text, created_at, country_code, hashtags, user_description, retweet_count, reply_count,
       quoted_status_id FROM f WHERE reason IS NULL"""
