"""Sketch-based estimates over raw posts: distinct tags and users, top tags, count percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwave.operators import approx
from tagwave.operators import normalize as nz
from tagwave.sources import tables


def approx_distinct_hashtags_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of different tags per country (HyperLogLog++, 1% standard error)."""
    return approx.distinct_tags_per_country(nz.normalize(tables.raw_posts(spark, data_dir)))


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 20 most frequent tags with estimated counts, from a frequent-items sketch."""
    return approx.top_hashtags(nz.normalize(tables.raw_posts(spark, data_dir)))


def approx_daily_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors and exact rows per UTC day."""
    return approx.daily_distinct_users(tables.raw_posts(spark, data_dir))


def approx_tag_count_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of per-tag occurrence counts, from a KLL sketch."""
    return approx.tag_count_percentiles(nz.normalize(tables.raw_posts(spark, data_dir)))
