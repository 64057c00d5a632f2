"""A stored report of posts per day and country that takes in one day's deliveries a night.

A later delivery of a post replaces the numbers of the earlier one, and may move the post
to another date or country. The job keeps three tables under one folder:

* ``deliveries``: the last delivery of each post on each day, in ranges of ids. Ids grow
  with time, so a night looks up earlier deliveries in a few recent ranges only.
* ``changes``: what each night added to a date and country, and what it took away.
* ``report``: the sums of the changes, a folder for each date.

Each table follows from the one before it, and a night replaces only its own part of
each. So a night that failed, wherever it stopped, is mended by running it again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave import session
from tagwave.functions import time as tf
from tagwave.operators.dedup import latest_per_id
from tagwave.plans.sql_parts import event_ts
from tagwave.sources import tables

#: Ids that share their bits above these were created within about 19 hours.
ID_RANGE_SHIFT = 48

DELIVERY = "id bigint, received_at timestamp, created_date date, country_code string, retweets bigint, replies bigint"
STORED_DELIVERY = f"{DELIVERY}, id_range bigint, received_on date"
CHANGE = "country_code string, counted_on date, posts bigint, retweets bigint, replies bigint, created_date date, received_on date"
REPORT = "country_code string, posts bigint, retweets bigint, replies bigint, updated_on date, created_date date"


def deliveries(raw: DataFrame) -> DataFrame:
    """What the report needs of raw posts."""
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    return raw.select(
        "id", "received_at", tf.utc_date(tf.event_time()).alias("created_date"), F.col("place.country_code").alias("country_code"),
        count("retweet_count").alias("retweets"), count("reply_count").alias("replies"),
    )


def _replace(df: DataFrame, path: str, *folders: str) -> None:
    """Writes the rows in place of the folders that they belong to, once all are complete."""
    out = df.hint("rebalance", folders[0]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    out.partitionBy(*folders).parquet(path)


def _sums() -> list:
    return [F.sum(c).alias(c) for c in ("posts", "retweets", "replies")]


def _changes(stored: DataFrame, day) -> DataFrame:
    """What the deliveries of ``day`` add to each date and country, and what the ones they replace take away."""
    row = F.struct("created_date", "country_code", F.col("received_on").alias("counted_on"), "retweets", "replies")
    last = lambda when: F.max_by(row, F.when(when, F.col("received_at")))
    posts = stored.groupBy("id").agg(last(F.col("received_on") == day).alias("new"), last(F.col("received_on") < day).alias("old"))
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("post")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("post")))
    moves = posts.where("new IS NOT NULL").select(F.inline(signed)).where("post.created_date IS NOT NULL AND post.country_code IS NOT NULL")
    amounts = moves.select(
        "post.created_date", "post.country_code", "post.counted_on", F.col("sign").cast("bigint").alias("posts"),
        (F.col("sign") * F.col("post.retweets")).alias("retweets"), (F.col("sign") * F.col("post.replies")).alias("replies"),
    )
    return amounts.groupBy("created_date", "country_code", "counted_on").agg(*_sums())


def refresh_job(spark: SparkSession, base_dir: str, received_on: dt.date, batch: DataFrame) -> None:
    """Folds the deliveries (see ``deliveries``) received on one UTC date into the report under ``base_dir``.

    Dates must come in order. Only report dates that the batch changes are rewritten.
    Running the last date again, with the same deliveries, changes nothing.
    """
    day = F.lit(received_on)
    kept = latest_per_id(batch).withColumn("id_range", F.shiftright("id", ID_RANGE_SHIFT)).withColumn("received_on", day)
    _replace(kept, f"{base_dir}/deliveries", "id_range", "received_on")

    stored = spark.read.schema(STORED_DELIVERY).parquet(f"{base_dir}/deliveries").where(F.col("received_on") <= day)
    # A few ranges, and never more than 2^16.
    ranges = [r.id_range for r in stored.where(F.col("received_on") == day).select("id_range").distinct().collect()]
    changes = _changes(stored.where(F.col("id_range").isin(ranges)), day).withColumn("received_on", day)
    _replace(changes, f"{base_dir}/changes", "created_date", "received_on")

    changes = spark.read.schema(CHANGE).parquet(f"{base_dir}/changes").where(F.col("received_on") <= day)
    # No more than the calendar has.
    dates = [r.created_date for r in changes.where(F.col("received_on") == day).select("created_date").distinct().collect()]
    by_receipt = changes.where(F.col("created_date").isin(dates)).groupBy("created_date", "country_code", "counted_on").agg(*_sums())
    last = F.max(F.when(F.col("posts") > 0, F.col("counted_on"))).alias("updated_on")
    # A country that lost all its posts keeps a row of zeros, so that its date is rewritten even if nothing else is left there.
    _replace(by_receipt.groupBy("created_date", "country_code").agg(*_sums(), last), f"{base_dir}/report", "created_date")


def read_country_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report as the last complete run of ``refresh_job`` left it."""
    report = spark.read.schema(REPORT).parquet(f"{base_dir}/report").where("posts > 0")
    return report.select("created_date", "country_code", "posts", "retweets", "replies", "updated_on")


def refresh_country_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the report from the raw posts as the nights would have: one run for each date of receipt, in order."""
    base = session.run_dir(spark, "country_report")
    arrived = f"{base}/arrived"
    dated = deliveries(tables.raw_posts(spark, data_dir)).withColumn("received_on", tf.utc_date("received_at"))
    _replace(dated, arrived, "received_on")
    days = spark.read.schema(f"{DELIVERY}, received_on date").parquet(arrived)
    for day in sorted(r.received_on for r in days.select("received_on").distinct().collect()):
        refresh_job(spark, base, day, days.where(F.col("received_on") == F.lit(day)).drop("received_on"))
    return read_country_report(spark, base)


REFRESH_COUNTRY_REPORT_SQL = f"""
WITH latest AS (SELECT *, place.country_code AS country_code, CAST({event_ts()} AS DATE) AS created_date FROM raw_posts
                QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1)
SELECT created_date, country_code, count(*)::BIGINT AS posts, sum(coalesce(retweet_count, 0))::BIGINT AS retweets,
       sum(coalesce(reply_count, 0))::BIGINT AS replies, max(CAST(received_at AS DATE)) AS updated_on
FROM latest WHERE created_date IS NOT NULL AND country_code IS NOT NULL GROUP BY created_date, country_code
"""
