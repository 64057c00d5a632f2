"""The six jobs chained through their written outputs, as one entry point.

normalise → top hashtags → assign topics → posts per country → topics of the
week → topic classifier. Each job reads what the one before it wrote, so any
step can be rerun on its own; every output folder is replaced by its job.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagwave import schemas, session
from tagwave.operators import hashtags as ht
from tagwave.operators import normalize as nz
from tagwave.operators import reports
from tagwave.plans import classifier_jobs as cj
from tagwave.plans import country_reports as cr
from tagwave.plans import hashtag_reports as hr
from tagwave.plans import post_tables as pt
from tagwave.sources import files, tables

log = logging.getLogger(__name__)

TOP_HASHTAGS_SCHEMA = T.StructType([T.StructField("hashtag", T.StringType()), T.StructField("count", T.LongType())])
COUNTRY_SCHEMA = T.StructType([T.StructField("country_code", T.StringType()), T.StructField("count", T.LongType())])
WEEKLY_SCHEMA = T.StructType(
    [
        T.StructField("Country", T.StringType()),
        T.StructField("Topic-of-the-Week", T.StringType()),
        T.StructField("# of tweets", T.LongType()),
    ]
)
METRICS_SCHEMA = T.StructType(
    [
        T.StructField("total", T.LongType()),
        T.StructField("correct", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
    ]
)


def run(
    spark: SparkSession,
    raw_path: str,
    out_dir: str,
    country_start: str = cr.COUNTRY_START,
    country_end: str = cr.COUNTRY_END,
    week_start: str = cr.WEEK_START,
) -> DataFrame:
    """Run the six jobs from raw posts; returns ``(output, rows)`` for the seven outputs."""
    paths = {name: f"{out_dir.rstrip('/')}/{FOLDERS.get(name, name)}" for name in OUTPUTS}
    clean_path = paths["clean_posts"]

    pt.normalize_job(spark, raw_path, clean_path)

    top, _ = top_hashtags_of(spark, clean_path)
    files.write_csv_report(top, paths["top_hashtags"], [F.desc("count"), "hashtag"])

    written = hr.assign_topics_job(spark, clean_path, paths["topic_posts"])
    log.info("topic posts: %d", written)

    cr.posts_by_country_job(spark, clean_path, paths["country_counts"], country_start, country_end)

    weekly_topics_job(spark, clean_path, paths["weekly_topics"], week_start)

    topic_posts = files.read_json_lines(spark, paths["topic_posts"], schemas.TOPIC_POST)
    _, metrics = cj.topic_classifier_job(spark, topic_posts, paths["topic_predictions"], single_file=False)
    files.write_csv_report(metrics, paths["classifier_metrics"])

    return output_sizes(spark, paths)


# Folders of the JSON Lines outputs carry the suffix that later jobs read them by.
FOLDERS = {"clean_posts": "clean_posts.json", "topic_posts": "topic_posts.json"}

OUTPUTS = [
    "clean_posts",
    "top_hashtags",
    "topic_posts",
    "country_counts",
    "weekly_topics",
    "topic_predictions",
    "classifier_metrics",
]


def output_sizes(spark: SparkSession, paths: dict) -> DataFrame:
    """``(output, rows)``: the row count of each written output, read back from its folder."""
    readers = {
        "clean_posts": lambda p: files.read_json_lines(spark, p, schemas.CLEAN_POST),
        "top_hashtags": lambda p: files.read_csv_report(spark, p, TOP_HASHTAGS_SCHEMA),
        "topic_posts": lambda p: files.read_json_lines(spark, p, schemas.TOPIC_POST),
        "country_counts": lambda p: files.read_csv_report(spark, p, COUNTRY_SCHEMA),
        "weekly_topics": lambda p: files.read_csv_report(spark, p, WEEKLY_SCHEMA),
        "topic_predictions": lambda p: files.read_csv_report(spark, p, schemas.PREDICTION),
        "classifier_metrics": lambda p: files.read_csv_report(spark, p, METRICS_SCHEMA),
    }
    parts = [readers[name](paths[name]).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows") for name in OUTPUTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_all_jobs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the six jobs on the raw posts of ``data_dir``, replacing every output."""
    out = out_dir or session.output_dir(spark, "all_jobs", data_dir)
    return run(spark, tables.table_path(data_dir, "raw_posts"), out)


# The size of each output, from the DuckDB statements of the jobs that write them.
RUN_ALL_JOBS_SQL = f"""
SELECT 'clean_posts' AS output, (SELECT count(*) FROM raw_posts)::BIGINT AS rows
UNION ALL SELECT 'top_hashtags', (SELECT count(*) FROM ({hr.TOP_HASHTAGS_SQL}))::BIGINT
UNION ALL SELECT 'topic_posts', (SELECT count FROM ({hr.TOPIC_POST_COUNT_SQL}))::BIGINT
UNION ALL SELECT 'country_counts', (SELECT count(*) FROM ({cr.POSTS_BY_COUNTRY_SQL}))::BIGINT
UNION ALL SELECT 'weekly_topics', (SELECT count(*) FROM ({cr.WEEKLY_TOPICS_SQL}))::BIGINT
UNION ALL SELECT 'topic_predictions', (SELECT total FROM ({cj.RAW_TOPIC_CLASSIFIER_METRICS_SQL}))::BIGINT
UNION ALL SELECT 'classifier_metrics', 1::BIGINT
"""


def top_hashtags_of(spark: SparkSession, clean_path: str, k: int = 20) -> tuple[DataFrame, str]:
    """The ``k`` most used tags of stored clean posts, as a table and as one string in rank order.

    ``clean_path`` ends in ``.json`` or ``.parquet``; any other suffix raises before anything is read.
    """
    top = ht.top_hashtags(files.read_posts(spark, clean_path, schemas.CLEAN_POST), k)
    rows = top.collect()  # at most k rows
    return spark.createDataFrame(rows, top.schema), ", ".join(r.hashtag for r in rows)


def top_hashtags_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publishes the clean posts as JSON Lines and as Parquet and reports the top tags of each copy."""
    out = out_dir or session.run_dir(spark, "published_posts")
    clean = nz.normalize(tables.raw_posts(spark, data_dir))
    files.write_json_lines(clean, f"{out}/clean_posts.json")
    files.write_parquet(clean, f"{out}/clean_posts.parquet")
    reports_by_format = []
    for kind in ("json", "parquet"):
        top, listed = top_hashtags_of(spark, f"{out}/clean_posts.{kind}")
        log.info("top hashtags (%s): %s", kind, listed)
        reports_by_format.append(top.select(F.lit(kind).alias("input_format"), "hashtag", "count"))
    return reports_by_format[0].unionByName(reports_by_format[1])


TOP_HASHTAGS_JOB_SQL = f"""
WITH top AS ({hr.TOP_HASHTAGS_SQL})
SELECT f AS input_format, hashtag, count FROM top CROSS JOIN (SELECT unnest(['json', 'parquet']) AS f)
"""


def weekly_topics_job(spark: SparkSession, clean_path: str, out_path: str, start: str = cr.WEEK_START) -> DataFrame:
    """Topics of the week from stored clean posts (by suffix), written as one headed CSV file; returns the report."""
    posts = files.read_posts(spark, clean_path, schemas.CLEAN_POST)
    weekly = reports.weekly_topics(posts, start).select(
        F.col("country_code").alias("Country"), F.col("hashtag").alias("Topic-of-the-Week"), F.col("count").alias("# of tweets")
    )
    files.write_csv_report(weekly, out_path, ["Country", F.desc("# of tweets"), "Topic-of-the-Week"])
    return weekly
