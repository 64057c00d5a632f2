"""Flatten raw nested posts into the nine-column clean post table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwave.schemas import CLEAN_COLUMNS


def clean_columns() -> list:
    """Clean-post columns as expressions over the raw nested shape.

    ``entities.hashtags.text`` keeps order, repeats, case and NULL elements; it
    is NULL when ``entities`` or ``hashtags`` is NULL and empty for an empty list.
    """
    return [
        F.col("id"),
        F.col("text"),
        F.col("created_at"),
        F.col("place.country_code").alias("country_code"),
        F.col("entities.hashtags.text").alias("hashtags"),
        F.col("user.description").alias("user_description"),
        F.col("retweet_count"),
        F.col("reply_count"),
        F.col("quoted_status_id"),
    ]


def normalize(raw: DataFrame, *extra: str) -> DataFrame:
    """One clean row per raw row: no filter, no deduplication.

    ``extra`` names raw columns to carry along after the clean ones, such as
    ``received_at``.
    """
    return raw.select(*clean_columns(), *extra)


def with_topic_columns(posts: DataFrame, topic: str = "topic") -> DataFrame:
    """Clean posts with ``topic`` in place of ``hashtags``."""
    cols = [topic if c == "hashtags" else c for c in CLEAN_COLUMNS]
    return posts.select(*cols)
