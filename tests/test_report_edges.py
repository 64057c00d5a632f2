"""Co-occurrence, trending and delay buckets on hand-built posts with worked answers."""

import datetime as dt

from tagwave import schemas
from tagwave.operators import hashtags as ht
from tagwave.operators import reports


def clean(spark, rows):
    # (id, created_at, hashtags); posts made up for the test.
    return spark.createDataFrame([(i, None, c, None, h, None, None, None, None) for i, c, h in rows], schemas.CLEAN_POST)


def test_cooccurrence_counts_each_pair_once_per_row(spark):
    posts = clean(spark, [(1, None, ["b", "a", "b", None]), (2, None, ["a", "A", "b"]), (2, None, ["a", "b"]), (3, None, ["c"])])
    got = sorted((r.tag_a, r.tag_b, r.posts) for r in ht.cooccurrence(posts).collect())
    assert got == [("A", "a", 1), ("A", "b", 1), ("a", "b", 3)]


def test_trending_compares_two_weeks(spark):
    last, this, end = (dt.datetime(2024, 3, d, tzinfo=dt.timezone.utc) for d in (11, 18, 25))
    posts = clean(
        spark,
        [
            (1, "Mon Mar 11 00:00:00 +0000 2024", ["x", "y"]),
            (2, "Sun Mar 17 23:59:59 +0000 2024", ["x"]),
            (3, "Mon Mar 18 00:00:00 +0000 2024", ["x", "z", "z"]),
            (4, "Mon Mar 25 00:00:00 +0000 2024", ["y"]),  # after the current week
            (5, "Sun Mar 10 23:59:59 +0000 2024", ["z"]),  # before the previous week
        ],
    )
    got = [(r.hashtag, r.last_week, r.this_week, r.gain) for r in ht.trending(reports.with_event_time(posts), last, this, end).collect()]
    assert got == [("z", 0, 2, 2), ("x", 2, 1, -1)]


def test_delay_buckets(spark):
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [
        ("Fri Mar 01 00:00:10 +0000 2024", 0),  # received before it was created
        ("Fri Mar 01 00:00:00 +0000 2024", 59),
        ("Fri Mar 01 00:00:00 +0000 2024", 60),
        ("Fri Mar 01 00:00:00 +0000 2024", 86399),
        ("Fri Mar 01 00:00:00 +0000 2024", 86400),
        (None, 5),
        ("junk", 5),
    ]
    df = spark.createDataFrame(
        [(i, c, base + dt.timedelta(seconds=s)) for i, (c, s) in enumerate(rows)], "id long, created_at string, received_at timestamp"
    )
    got = {r.bucket: r.rows for r in reports.late_post_counts(df).collect()}
    assert got == {"negative": 1, "under_1_minute": 1, "under_1_hour": 1, "under_1_day": 1, "over_1_day": 1, "no_event_time": 2}
