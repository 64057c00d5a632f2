"""Data-quality checks on hand-built raw deliveries with worked answers."""

import datetime as dt

from tagwave import schemas
from tagwave.operators import quality

T0 = dt.datetime(2024, 3, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def raw(spark, rows):
    # (id, created_at, country, tags, received second); deliveries made up for the test.
    data = []
    for i, created, country, tags, sec in rows:
        place = None if country is None else (country, None)
        entities = None if tags == "none" else (None if tags is None else [(t,) for t in tags],)
        data.append((i, created, "t", None, (7, None, None), place, entities, 0, 0, None, T0 + dt.timedelta(seconds=sec)))
    return spark.createDataFrame(data, schemas.RAW_POST)


ROWS = [
    (1, "Fri Mar 01 00:00:00 +0000 2024", "US", ["a"], 1),
    (1, "Fri Mar 01 00:00:00 +0000 2024", "US", ["a"], 1),  # an exact copy
    (1, "Fri Mar 01 00:00:00 +0000 2024", "US", ["a"], 9),  # a re-delivery
    (2, None, None, [], 2),
    (3, "2024-03-01T00:00:00Z", "FR", [None, "b"], 3),
    (4, "Fri Mar 01 00:00:00 +0000 2024", "FR", "none", 4),
    (5, "Fri Feb 30 00:00:00 +0000 2024", "FR", None, 5),
]


def test_validate_counts(spark):
    got = {r.check: r.rows for r in quality.validate(raw(spark, ROWS)).collect()}
    assert got == {
        "rows": 7,
        "repeated_rows": 1,
        "repeated_ids": 2,
        "null_created_at": 1,
        "bad_created_at": 2,
        "no_country": 1,
        "no_hashtags": 3,
        "null_hashtag_text": 1,
    }


def test_duplicate_ids(spark):
    rows = quality.duplicate_ids(raw(spark, ROWS)).collect()
    assert [(r.id, r.rows, r.versions) for r in rows] == [(1, 3, 2)]
    assert rows[0].first_received < rows[0].last_received


def test_bad_created_at(spark):
    got = sorted(r.id for r in quality.bad_created_at(raw(spark, ROWS)).collect())
    assert got == [3, 5]
