"""Scans of the post tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwave import schemas


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw posts in the nested delivery shape, with the declared schema."""
    return spark.read.schema(schemas.RAW_POST).parquet(table_path(data_dir, "raw_posts"))


def topic_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled posts in the topic-post shape."""
    return spark.read.schema(schemas.TOPIC_POST).parquet(table_path(data_dir, "topic_posts"))


def post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw JSON Lines files, one row per physical line."""
    return spark.read.schema(schemas.POST_LINE).parquet(table_path(data_dir, "post_lines"))
