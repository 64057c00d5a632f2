"""Delete notices take posts out of the stored table and are accounted for."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tagwave import schemas
from tagwave.plans import deletions
from tests.compare import assert_same, duck

# Posts and notices are made up for the test.
NOTICE = json.dumps({"delete": {"status": {"id": 1}}})
LINES = [
    NOTICE,
    f"  {NOTICE}\r",
    '{"delete": {"status": {"id": 9}}}',
    '{"delete": {"status": {"id": "2"}}}',
    '{"delete": {"status": {"id": 2.5}}}',
    '{"delete": {"status": {"id": 2}}',
    '{"delete": {"status": {"id": 2}}} {}',
    '{"delete": 2}',
    "",
]


def test_named_posts_go_with_all_their_deliveries(spark, scratch_dir):
    path = f"{scratch_dir}/posts"
    posts = [(1, "a"), (1, "a again"), (2, "b"), (3, "quotes 1")]
    rows = [(i, text, None, None, None, None, 0, 0, 1 if i == 3 else None) for i, text in posts]
    deletions.store_posts(spark.createDataFrame(rows, schemas.CLEAN_POST), path)
    lines = spark.createDataFrame([("f", n, line) for n, line in enumerate(LINES)], schemas.POST_LINE)
    account = deletions.delete_posts_job(spark, path, lines)
    assert sorted(map(tuple, account.collect())) == [(1, 2), (9, 0)]
    assert sorted(r.id for r in deletions.read_stored_posts(spark, path).collect()) == [2, 3]
    # The same notices again find nothing more to remove.
    assert sorted(map(tuple, deletions.delete_posts_job(spark, path, lines).collect())) == [(1, 0), (9, 0)]


def stored_posts(spark, path, ids):
    rows = [(i, f"post {i}", None, None, None, None, 0, 0, None) for i in ids]
    deletions.store_posts(spark.createDataFrame(rows, schemas.CLEAN_POST), path, bucket_rows=10)


def test_one_notice_rewrites_one_bucket(spark, scratch_dir):
    stored_posts(spark, scratch_dir, range(100))
    files = lambda: set(spark.read.parquet(scratch_dir).inputFiles())
    folders = lambda some: {os.path.dirname(f) for f in some}
    before = files()
    deletions.delete_posts_job(spark, scratch_dir, spark.createDataFrame([("f", 1, NOTICE)], schemas.POST_LINE))
    assert len(folders(before)) == 10 and len(folders(before ^ files())) == 1
    assert sorted(r.id for r in deletions.read_stored_posts(spark, scratch_dir).collect()) == [0, *range(2, 100)]


def test_a_bucket_may_lose_all_its_posts(spark, scratch_dir):
    stored_posts(spark, scratch_dir, [1])
    lines = spark.createDataFrame([("f", 1, NOTICE)], schemas.POST_LINE)
    assert deletions.delete_posts_job(spark, scratch_dir, lines).first() == (1, 1)
    assert deletions.read_stored_posts(spark, scratch_dir).count() == 0


def test_a_failed_write_leaves_the_table_as_it_was(spark, scratch_dir, monkeypatch):
    stored_posts(spark, scratch_dir, range(20))
    replace = deletions.post_tables.replace_buckets
    broken = lambda df, path: replace(df.withColumn("text", F.when(F.col("deleted"), F.raise_error(F.lit("disk full"))).otherwise(F.col("text"))), path)
    monkeypatch.setattr(deletions.post_tables, "replace_buckets", broken)
    with pytest.raises(Exception, match="disk full"):
        deletions.delete_posts_job(spark, scratch_dir, spark.createDataFrame([("f", 1, NOTICE)], schemas.POST_LINE))
    assert sorted(r.id for r in deletions.read_stored_posts(spark, scratch_dir).collect()) == list(range(20))


def test_account_matches_sql(spark, data_dir, scratch_dir):
    assert_same(deletions.apply_delete_notices(spark, data_dir, scratch_dir), duck(data_dir), deletions.APPLY_DELETE_NOTICES_SQL)
