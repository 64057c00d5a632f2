"""Removes posts whose authors deleted them, as the collected stream reports it.

The posts are stored in buckets of ids. A notice rewrites only the bucket of its post,
where a row with nothing but the id and ``deleted`` stays behind. It shows that the
post existed and was removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagwave import schemas, session
from tagwave.operators import normalize as nz
from tagwave.operators.joins import join_hot
from tagwave.plans import post_tables
from tagwave.plans.ingest import CHECKED_LINES_CTE
from tagwave.sources import lines, tables

DELETED = T.StructField("deleted", T.BooleanType())
STORED_POST = T.StructType([*schemas.CLEAN_POST.fields, DELETED, *post_tables.BUCKET_FIELDS])


def store_posts(posts: DataFrame, path: str, bucket_rows: int = post_tables.BUCKET_ROWS) -> None:
    """Stores clean posts, every delivery of them, as a table from which posts can be deleted."""
    post_tables.write_keyed_table(posts.select(*schemas.CLEAN_COLUMNS, F.lit(False).alias("deleted")), path, bucket_rows)


def read_stored_posts(spark: SparkSession, path: str) -> DataFrame:
    """The clean posts at ``path`` that have not been deleted."""
    return spark.read.schema(STORED_POST).parquet(path).where(~F.col("deleted")).select(schemas.CLEAN_COLUMNS)


def delete_posts_job(spark: SparkSession, posts_path: str, raw_lines: DataFrame) -> DataFrame:
    """Takes every post that a delete notice in ``raw_lines`` names out of the table of ``store_posts`` at ``posts_path``.

    Returns ``(id, rows_removed)`` for each id named, 0 where the table had no such
    post. All deliveries of a post go; posts that quote it stay. Only buckets that lose
    posts are rewritten. They are written beside the old ones and take their place once
    all are complete, so a write that fails leaves the table as it was.
    """
    stored = spark.read.schema(STORED_POST).parquet(posts_path)
    notices = session.checkpoint(lines.delete_notices(raw_lines))
    live = stored.where(~F.col("deleted")).select("id", "buckets", "bucket")
    removed = session.checkpoint(
        join_hot(live, notices, "id", "left_semi").groupBy("id", "buckets", "bucket").agg(F.count(F.lit(1)).alias("n"))
    )
    touched = stored.join(F.broadcast(removed.select("buckets", "bucket").distinct()), ["buckets", "bucket"], "left_semi")
    kept = join_hot(touched, removed.select("id"), "id", "left_anti").select(STORED_POST.names)
    gone = removed.select("id", "buckets", "bucket", F.lit(True).alias("deleted"))
    post_tables.replace_buckets(kept.unionByName(gone, allowMissingColumns=True), posts_path)
    return notices.join(removed, "id", "left").select("id", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_removed"))


def apply_delete_notices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores the clean posts of raw posts and raw lines, then applies the delete notices among the lines."""
    path = f"{out_dir or session.output_dir(spark, 'posts_without_deleted', data_dir)}/stored_posts"
    raw_lines = tables.post_lines(spark, data_dir)
    store_posts(nz.normalize(tables.raw_posts(spark, data_dir)).unionByName(lines.clean_lines(raw_lines)), path)
    return delete_posts_job(spark, path, raw_lines)


APPLY_DELETE_NOTICES_SQL = f"""WITH {CHECKED_LINES_CTE},
notices AS (SELECT DISTINCT try_cast(json_extract(jb, '$.delete.status.id') AS BIGINT) AS id FROM c
            WHERE json_type(jb, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')),
posts AS (SELECT id FROM raw_posts UNION ALL SELECT id FROM f WHERE reason IS NULL)
SELECT n.id, count(p.id)::BIGINT AS rows_removed FROM notices n LEFT JOIN posts p ON p.id = n.id
WHERE n.id IS NOT NULL GROUP BY n.id"""
