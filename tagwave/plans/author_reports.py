"""Reports on authors and on posts completed from what is known of their authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave import session
from tagwave.operators import authors
from tagwave.operators.dedup import latest_per_id
from tagwave.sources import files, tables


def _latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivery of each post, with its author."""
    return latest_per_id(
        tables.raw_posts(spark, data_dir).select(
            "id", "received_at", "quoted_status_id", F.col("user.id").alias("user_id"), F.col("place.country_code").alias("country_code")
        )
    )


def fill_missing_countries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes one row per post with its country, taken from the author's home where the post names none."""
    out = out_dir or session.output_dir(spark, "post_countries", data_dir)
    posts = authors.fill_countries(_latest_posts(spark, data_dir))
    files.write_parquet(posts.select("id", "country_code", "inferred"), out)
    return spark.read.parquet(out)


FILL_MISSING_COUNTRIES_SQL = """
WITH latest AS (SELECT id, "user".id AS user_id, place.country_code AS country_code FROM raw_posts
                QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1),
home AS (SELECT user_id, country_code AS home FROM
         (SELECT user_id, country_code, count(*) AS n FROM latest WHERE user_id IS NOT NULL AND country_code IS NOT NULL GROUP BY ALL)
         QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, country_code) = 1)
SELECT id, coalesce(country_code, home) AS country_code, (country_code IS NULL AND home IS NOT NULL) AS inferred
FROM latest LEFT JOIN home USING (user_id)
"""


def influential_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors by influence: those quoted by authors who are themselves much quoted score high."""
    return authors.influence(_latest_posts(spark, data_dir))


def author_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of authors who quote each other, the same on every run."""
    return authors.communities(_latest_posts(spark, data_dir))
