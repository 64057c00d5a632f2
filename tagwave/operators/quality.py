"""Data-quality checks of raw deliveries: repeats, unreadable times, missing fields.

Raw rows with equal ``id`` and ``received_at`` are copies of one delivery, so
distinct rows are counted as distinct ``(id, received_at)`` pairs instead of
hashing whole nested rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwave.functions import time as tf


def bad_created_at(raw: DataFrame) -> DataFrame:
    """Rows whose ``created_at`` is present but not a readable creation time."""
    return raw.where(F.col("created_at").isNotNull() & tf.event_time("created_at").isNull()).select(
        "id", "created_at", "received_at"
    )


def _row_flags() -> list:
    tags = F.col("entities.hashtags")
    texts = F.col("entities.hashtags.text")
    return [
        F.col("created_at").isNull().alias("null_created_at"),
        (F.col("created_at").isNotNull() & tf.event_time("created_at").isNull()).alias("bad_created_at"),
        F.col("place.country_code").isNull().alias("no_country"),
        (tags.isNull() | (F.size(tags) == 0)).alias("no_hashtags"),
        F.coalesce(F.exists(texts, lambda t: t.isNull()), F.lit(False)).alias("null_hashtag_text"),
    ]


FLAG_CHECKS = ["null_created_at", "bad_created_at", "no_country", "no_hashtags", "null_hashtag_text"]
CHECK_ORDER = ["rows", "repeated_rows", "repeated_ids"] + FLAG_CHECKS


def validate(raw: DataFrame) -> DataFrame:
    """One row per check: ``(check, rows)``.

    Rows are first grouped by ``(id, received_at)`` (one group per delivery),
    then by ``id``. Both aggregates combine map-side before their shuffle, so
    even a delivery copied millions of times reaches the shuffle as one row
    per task; the flag sums ride along in the same aggregates.
    """
    flagged = raw.select("id", "received_at", *_row_flags())
    sums = [F.sum(F.col(c).cast("long")).alias(c) for c in FLAG_CHECKS]
    deliveries = flagged.groupBy("id", "received_at").agg(F.count(F.lit(1)).alias("n"), *sums)
    per_id = deliveries.groupBy("id").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("versions"), *[F.sum(c).alias(c) for c in FLAG_CHECKS]
    )
    totals = per_id.agg(
        F.sum("n").alias("rows"),
        F.sum("versions").alias("versions"),
        F.count(F.lit(1)).alias("ids"),
        *[F.sum(c).alias(c) for c in FLAG_CHECKS],
    )
    checks = [
        ("rows", F.col("rows")),
        ("repeated_rows", F.col("rows") - F.col("versions")),
        ("repeated_ids", F.col("rows") - F.col("ids")),
    ] + [(c, F.col(c)) for c in FLAG_CHECKS]
    pairs = F.array(*[F.struct(F.lit(name).alias("check"), F.coalesce(v, F.lit(0)).cast("bigint").alias("rows")) for name, v in checks])
    return totals.select(F.inline(pairs))


def duplicate_ids(raw: DataFrame) -> DataFrame:
    """Ids delivered more than once: ``(id, rows, versions, first_received, last_received)``."""
    # The distinct count plans as two map-side-combined aggregates, by
    # (id, received_at) and then by id, so heavily copied ids do not pile up in one task.
    return (
        raw.select("id", "received_at")
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("received_at").alias("versions"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("rows") > 1)
    )
