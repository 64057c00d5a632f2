"""Latest and first deliveries, the upsert merge and quote counts on hand-built rows."""

import datetime as dt

import pytest

from tagwave import schemas
from tagwave.operators import quotes

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def posts(spark, rows):
    # (id, retweet_count, received second); deliveries made up for the test.
    return spark.createDataFrame([(i, n, T0 + dt.timedelta(seconds=s)) for i, n, s in rows], "id long, retweet_count long, received_at timestamp")


def test_quote_counts_count_distinct_quoting_posts(spark):
    rows = [
        # (id, quoted id, received second)
        (10, 1, 0), (10, 1, 5),  # a re-delivered quoting post counts once
        (11, 1, 0),
        (12, 99, 0),  # quotes a post that is not present
        (1, None, 0),
    ]
    data = [(i, None, "t", None, (1, None, None), None, None, None, None, q, T0 + dt.timedelta(seconds=s)) for i, q, s in rows]
    raw = spark.createDataFrame(data, schemas.RAW_POST)
    got = {r.quoted_id: (r.quotes, r.present) for r in quotes.quote_counts(raw).collect()}
    assert got == {1: (2, True), 99: (1, False)}
