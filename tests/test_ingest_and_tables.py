"""Raw line ingest, quality reports and post-table storage compared with DuckDB."""

import pytest

from tagwave.plans import ingest
from tests.compare import assert_same, duck


def test_ingest_writes_quarantine_beside_clean_posts(spark, data_dir, scratch_dir):
    out = f"{scratch_dir}/ingest"
    ingest.normalize_post_lines(spark, data_dir, out_dir=out)
    assert_same(spark.read.parquet(f"{out}/quarantine"), duck(data_dir), ingest.QUARANTINE_BAD_LINES_SQL)
