"""Hashtags that are suddenly used far more are reported once, however the stream is cut."""

import datetime as dt
import random
from collections import Counter

import pytest

from tagwave import schemas
from tagwave.streaming import bursts

START = dt.datetime(2024, 3, 1, 9)


def arrive(spark, source, name, posts):
    """Raw posts ``(time of receipt, tags)``, made up for the test, as one file."""
    rows = [(i, None, None, None, None, None, None if tags is None else ([(t,) for t in tags],), 0, 0, None, at) for i, (at, tags) in enumerate(posts)]
    spark.createDataFrame(rows, schemas.RAW_POST).coalesce(1).write.parquet(f"{source}/{name}")


def found(spark, base):
    return sorted(map(tuple, bursts.read_hashtag_bursts(spark, base).collect()))


def plain_bursts(posts):
    uses = sorted((at, tag) for at, tags in posts for tag in tags or [] if tag is not None)
    per_day = Counter((tag, at.date()) for at, tag in uses)
    first = min(at for at, _ in posts).date()
    so_far, out = Counter(), {}
    for at, tag in uses:
        key = tag, at.date()
        so_far[key] += 1
        week = sum(per_day[tag, at.date() - dt.timedelta(days=back)] for back in range(1, 8))
        if key not in out and so_far[key] >= 5 and 7 * so_far[key] >= 3 * week and (at.date() - first).days >= 7:
            out[key] = (*key, at, week)
    return sorted(out.values())


@pytest.fixture(scope="module")
def posts():
    rng = random.Random(3)
    made = [(START + dt.timedelta(seconds=rng.randrange(12 * 24) * 3600 + rng.choice([0, 0, 59, 60])), rng.choices(["a", "a", "a", "b", "c", None], k=2)) for _ in range(900)]
    # The first post has no tags, and b is used more and more on two late days.
    made += [(START - dt.timedelta(hours=1), None), *((START + dt.timedelta(days=d, seconds=20 * i), ["b", "b"]) for d in (8, 10) for i in range(60))]
    return sorted(made, key=lambda post: post[0])


@pytest.mark.parametrize("cuts", [[], [500, 501, 800]])
def test_bursts_do_not_depend_on_batches(spark, scratch_dir, posts, cuts):
    want = plain_bursts(posts)
    assert {tag for tag, *_ in want} >= {"b"}
    for i, (start, end) in enumerate(zip([0, *cuts], [*cuts, len(posts)])):
        arrive(spark, f"{scratch_dir}/source", f"part-{i}", posts[start:end])
        bursts.hashtag_bursts_stream(spark, f"{scratch_dir}/source/*", scratch_dir)
        # A burst is out as soon as its posts are in.
        seen = plain_bursts(posts[:end])
        assert found(spark, scratch_dir) == seen
    assert seen == want


def test_counts_older_than_a_week_are_let_go(spark, scratch_dir):
    for i, day in enumerate([0, 7, 9]):
        arrive(spark, f"{scratch_dir}/source", f"part-{i}", [(START + dt.timedelta(days=day), ["a"] * 5)])
        bursts.hashtag_bursts_stream(spark, f"{scratch_dir}/source/*", scratch_dir)
    held = spark.read.schema(bursts.COUNTS).parquet(f"{scratch_dir}/counts-0").where("hashtag IS NOT NULL").collect()
    first = (START.date() - dt.date(1970, 1, 1)).days
    assert sorted(r.day - first for r in held) == [7, 9]
    assert [r[1:] for r in found(spark, scratch_dir)] == [(START.date() + dt.timedelta(days=d), START + dt.timedelta(days=d), 5) for d in (7, 9)]
