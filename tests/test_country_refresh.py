"""The nightly country report equals one counted afresh, also after reruns and failures."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagwave.plans import country_refresh as cr
from tests.compare import assert_same, duck


def day(d):
    return dt.date(2024, 3, d)


def night(spark, base, d, posts):
    """Folds made-up deliveries ``(id, hour, created, country, retweets, replies)`` received on day ``d``."""
    rows = [(i, dt.datetime(2024, 3, d, hour), *rest) for i, hour, *rest in posts]
    cr.refresh_job(spark, base, day(d), spark.createDataFrame(rows, cr.DELIVERY))


def report(spark, base):
    return sorted(map(tuple, cr.read_country_report(spark, base).collect()))


FIRST = [(1, 1, day(1), "DE", 1, 0), (1, 2, day(1), "DE", 2, 1), (2, 1, day(1), "FR", 5, 0), (3, 3, None, "FR", 9, 9), (4, 3, day(1), None, 9, 9)]
# Post 1 counts more, 2 moves to another country, 3 gets a date, 5 is new on another date.
SECOND = [(1, 1, day(1), "DE", 7, 1), (2, 1, day(1), "DE", 5, 2), (3, 1, day(2), "FR", 1, 1), (5, 1, day(2), "FR", 0, 0)]


def test_later_deliveries_replace_earlier_ones(spark, scratch_dir):
    night(spark, scratch_dir, 1, FIRST)
    assert report(spark, scratch_dir) == [(day(1), "DE", 1, 2, 1, day(1)), (day(1), "FR", 1, 5, 0, day(1))]
    after = [(day(1), "DE", 2, 12, 3, day(2)), (day(2), "FR", 2, 1, 1, day(2))]
    for _ in range(2):
        night(spark, scratch_dir, 2, SECOND)
        assert report(spark, scratch_dir) == after
    # The only posts of day 2 move away, and day 1 is not touched.
    files = lambda: {f for f in spark.read.parquet(f"{scratch_dir}/report").inputFiles() if "created_date=2024-03-01" in f}
    before = files()
    night(spark, scratch_dir, 4, [(3, 1, day(3), "FR", 1, 1), (5, 1, None, "FR", 0, 0)])
    assert report(spark, scratch_dir) == [after[0], (day(3), "FR", 1, 1, 1, day(4))]
    assert files() == before


@pytest.mark.parametrize("table", ["deliveries", "changes", "report"])
def test_a_failed_night_leaves_the_report_and_can_be_run_again(spark, scratch_dir, monkeypatch, table):
    night(spark, scratch_dir, 1, FIRST)
    before = report(spark, scratch_dir)
    replace = cr._replace

    def broken(df, path, *folders):
        if path.endswith(table):
            df = df.withColumn("country_code", F.when(F.col("country_code") == "DE", F.raise_error(F.lit("disk full"))).otherwise(F.col("country_code")))
        replace(df, path, *folders)

    with monkeypatch.context() as patch:
        patch.setattr(cr, "_replace", broken)
        with pytest.raises(Exception, match="disk full"):
            night(spark, scratch_dir, 2, SECOND)
    assert report(spark, scratch_dir) == before
    night(spark, scratch_dir, 2, SECOND)
    assert report(spark, scratch_dir) == [(day(1), "DE", 2, 12, 3, day(2)), (day(2), "FR", 2, 1, 1, day(2))]


def test_report_of_all_nights_equals_counting_afresh(spark, data_dir):
    assert_same(cr.refresh_country_report(spark, data_dir), duck(data_dir), cr.REFRESH_COUNTRY_REPORT_SQL)
