"""Sessions, the activity cube, topics as of posting, spelling slips and frequent tag sets."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagwave.operators import activity, tag_mining
from tagwave.operators import hashtags as ht
from tagwave.plans import activity_reports as ar
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", ["topics_as_of_posting", "author_sessions", "activity_cube"])
def test_report_equals_its_sql(spark, data_dir, name):
    assert_same(getattr(ar, name)(spark, data_dir), duck(data_dir), getattr(ar, f"{name.upper()}_SQL"))


def test_sessions_break_at_thirty_minutes_and_cross_midnight(spark):
    at = lambda day, hour, minute, second=0: dt.datetime(2024, 3, day, hour, minute, second)
    posts = [(1, at(1, 23, 0)), (1, at(1, 23, 29, 59)), (1, at(1, 23, 59)), (1, at(2, 0, 10)), (1, at(2, 0, 40)), (2, at(1, 23, 10)), (2, at(1, 23, 10))]
    rows = activity.author_sessions(spark.createDataFrame(posts, "user_id long, event_ts timestamp"), F.to_date("event_ts")).collect()
    assert sorted(map(tuple, rows)) == [
        (1, at(1, 23, 0), at(2, 0, 10), 4),
        (1, at(2, 0, 40), at(2, 0, 40), 1),
        (2, at(1, 23, 10), at(1, 23, 10), 2),
    ]


def test_topics_use_the_last_day_with_tags(spark):
    day = lambda d: dt.date(2024, 3, d)
    posts = [(1, day(1), ["a"]), (2, day(1), ["a", "b"]), (3, day(2), None), (4, day(4), ["c", "b", "a"]), (5, day(4), ["c"]), (6, day(5), ["a", "c"]), (7, None, ["a"])]
    rows = ht.assign_topics_as_of(spark.createDataFrame(posts, "id long, own date, hashtags array<string>"), F.col("own"), k=1).collect()
    assert sorted((r.id, r.topic, r.list_date) for r in rows) == [(4, "a", day(1)), (6, "c", day(4))]


def plain_slip(a, b):
    """Whether one insertion, deletion, replacement or swap of neighbours turns ``a`` into ``b``."""
    letters = set(b)
    made = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + x + a[i:] for i in range(len(a) + 1) for x in letters}
    made |= {a[:i] + x + a[i + 1 :] for i in range(len(a)) for x in letters} | {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return a != b and b in made


def plain_misspelt(counts):
    for a, n in counts.items():
        near = [(-m, b) for b, m in counts.items() if m >= 10 * n and plain_slip(a, b)]
        if near:
            yield a, n, min(near)[1], -min(near)[0]


def test_slips_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    tags = {"".join(rng.choices("abé𝒳", k=rng.randint(0, 5))): rng.choice([1, 2, 9, 10, 20, 100]) for _ in range(400)}
    got = tag_mining.misspelt(spark.createDataFrame(list(tags.items()), "hashtag string, count long"))
    assert sorted(map(tuple, got.collect())) == sorted(plain_misspelt(tags))


def test_misspelt_hashtags_of_posts(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/raw_posts.parquet").select(F.explode("entities.hashtags.text").alias("t")).where("t IS NOT NULL").collect()
    assert sorted(map(tuple, ar.misspelt_hashtags(spark, data_dir).collect())) == sorted(plain_misspelt(Counter(r.t.lower() for r in rows)))


def test_frequent_sets_equal_counting_all_subsets(spark, data_dir):
    latest = {}
    for r in spark.read.parquet(f"{data_dir}/raw_posts.parquet").select("id", "received_at", F.col("entities.hashtags.text").alias("tags")).collect():
        if r.id not in latest or r.received_at > latest[r.id].received_at:
            latest[r.id] = r
    posts = [sorted({t for t in r.tags or [] if t is not None}) for r in latest.values()]
    posts = [tags for tags in posts if tags]
    counts = Counter(some for tags in posts for size in range(1, len(tags) + 1) for some in itertools.combinations(tags, size))
    want = {tags: n for tags, n in counts.items() if n >= 10 and n * 1000 >= len(posts)}
    got = ar.frequent_hashtag_sets(spark, data_dir).collect()
    assert {tuple(r.hashtags): r.posts for r in got} == want and len(got) == len(want)


def test_frequent_sets_of_nothing(spark):
    assert tag_mining.frequent_sets(spark.createDataFrame([(None,), ([],), ([None],)], "hashtags array<string>")).count() == 0
