"""Reports hashtags from the post stream that are suddenly used far more than in the week before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagwave import session
from tagwave.functions import time as tf
from tagwave.streaming import jobs

#: A burst takes this many uses on a day, and this many times the daily mean of the week before.
FEWEST = 5
TIMES_USUAL = 3

COUNTS = "hashtag string, day int, uses bigint"
BURST = "hashtag string, day date, burst_at timestamp, previous_week bigint"

HASHTAG_BURSTS_SQL = f"""
WITH uses AS (SELECT u.tag.text AS hashtag, CAST(received_at AS DATE) AS day, received_at
              FROM raw_posts, unnest(entities.hashtags) AS u(tag) WHERE u.tag.text IS NOT NULL),
days AS (SELECT hashtag, day, count(*) AS n FROM uses GROUP BY ALL),
usual AS (SELECT hashtag, day, coalesce(sum(n) OVER (PARTITION BY hashtag ORDER BY day RANGE BETWEEN INTERVAL 7 DAY PRECEDING
                                                     AND INTERVAL 1 DAY PRECEDING), 0)::BIGINT AS previous_week FROM days),
running AS (SELECT *, count(*) OVER (PARTITION BY hashtag, day ORDER BY received_at) AS so_far FROM uses)
SELECT hashtag, day, min(received_at) AS burst_at, previous_week FROM running JOIN usual USING (hashtag, day)
WHERE so_far >= {FEWEST} AND 7 * so_far >= {TIMES_USUAL} * previous_week
  AND day >= (SELECT min(CAST(received_at AS DATE)) + 7 FROM raw_posts)
GROUP BY hashtag, day, previous_week
"""


def _first_reaching(steps: DataFrame, step: str) -> DataFrame:
    """For each tag and day the first ``step`` up to which ``uses`` add up to ``missing``, and what is missing before it."""
    so_far = F.sum("uses").over(Window.partitionBy("hashtag", "day").orderBy(step))
    reached = steps.withColumn("so_far", so_far).where(F.col("so_far") >= F.col("missing"))
    first = F.min(F.struct(step, (F.col("missing") - F.col("so_far") + F.col("uses")).alias("missing"))).alias("first")
    return reached.groupBy("hashtag", "day", "previous_week").agg(first).select("hashtag", "day", "previous_week", "first.*")


def find_bursts(uses: DataFrame, counts: DataFrame, before: DataFrame, first_day: int) -> DataFrame:
    """The bursts that ``uses`` (``hashtag, day, received_at``) bring about, after the counts ``before`` them.

    ``counts`` has the uses of each tag and day with those of this batch. How many uses a
    tag needs on a day is known from the days before, so a burst is found where the
    number missing is reached: first the minute, then the instant within it. A tag that
    most posts carry is thus counted by minutes and never sorted whole.
    """
    week = Window.partitionBy("hashtag").orderBy("day").rangeBetween(-7, -1)
    usual = counts.withColumn("previous_week", F.coalesce(F.sum("uses").over(week), F.lit(0)))
    needed = F.greatest(F.lit(FEWEST), F.ceil(F.col("previous_week") * TIMES_USUAL / 7))
    earlier = before.select("hashtag", "day", F.col("uses").alias("earlier"))
    rising = usual.where((F.col("day") >= first_day + 7) & (F.col("uses") >= needed)).join(earlier, ["hashtag", "day"], "left")
    # Tags that had enough uses before this batch have been reported.
    rising = rising.withColumn("missing", needed - F.coalesce("earlier", F.lit(0))).where("missing > 0")
    rising = rising.select("hashtag", "day", "previous_week", "missing")

    minute = F.floor(F.unix_seconds("received_at") / 60).alias("minute")
    minutes = uses.groupBy("hashtag", "day", minute).agg(F.count("*").alias("uses"))
    at_minute = _first_reaching(minutes.join(rising, ["hashtag", "day"]), "minute")
    instants = uses.withColumn("minute", minute).join(at_minute, ["hashtag", "day", "minute"])
    instants = instants.groupBy("hashtag", "day", "previous_week", "missing", "received_at").agg(F.count("*").alias("uses"))
    found = _first_reaching(instants, "received_at")
    return found.select("hashtag", F.date_from_unix_date("day").alias("day"), F.col("received_at").alias("burst_at"), "previous_week")


def hashtag_bursts_stream(
    spark: SparkSession, source_dir: str, base_dir: str, max_files_per_trigger: int = jobs.FILES_PER_BATCH, interval: str | None = None,
) -> StreamingQuery:
    """Reports each burst once, in the micro-batch that brings it about, also across restarts.

    Days are UTC dates of receipt, and posts must arrive in that order. The first seven
    dates have no full week before them and report nothing. Each micro-batch hands the
    counts of its last day and the week before on to the next one. Two folders take turns
    in holding them, so older counts go, and a batch that is run again after a failure
    finds the counts it started from.
    """
    posts = jobs.post_stream(spark, source_dir, max_files_per_trigger).select("received_at", F.col("entities.hashtags.text").alias("hashtags"))
    held = lambda batch_id: f"{base_dir}/counts-{batch_id % 2}"

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("day", tf.unix_day("received_at"))
        before = spark.read.schema(COUNTS).parquet(held(batch_id - 1)) if batch_id else spark.createDataFrame([], COUNTS)
        # The row without a tag tells the first day of the stream.
        first_day = before.where("hashtag IS NULL").select("day").unionByName(rows.select("day")).agg(F.min("day")).first()[0]
        before = before.where("hashtag IS NOT NULL")
        uses = rows.select(F.explode("hashtags").alias("hashtag"), "day", "received_at").where("hashtag IS NOT NULL")
        new = uses.groupBy("hashtag", "day").agg(F.count("*").alias("uses"))
        counts = session.checkpoint(before.unionByName(new).groupBy("hashtag", "day").agg(F.sum("uses").alias("uses")))
        if first_day is not None:
            jobs.write_batch(find_bursts(uses, counts, before, first_day), f"{base_dir}/bursts", batch_id)
        last_day = rows.agg(F.max("day")).first()[0]
        recent = counts.where(F.col("day") >= last_day - 7) if last_day is not None else counts
        start = spark.createDataFrame([(None, first_day, 0)], COUNTS)
        recent.unionByName(start).write.mode("overwrite").parquet(held(batch_id))

    return jobs.run_stream(posts.writeStream.foreachBatch(publish), f"{base_dir}/checkpoint", interval)


def read_hashtag_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All bursts reported so far by ``hashtag_bursts_stream``."""
    return jobs.read_batches(spark, f"{base_dir}/bursts", f"{BURST}, {jobs.BATCH_COLUMN} bigint").drop(jobs.BATCH_COLUMN)
