"""Small hand-built posts with worked answers: ordering, ties, case, time edges."""

import pytest
from pyspark.sql import functions as F

from tagwave import schemas
from tagwave.operators import hashtags as ht
from tagwave.operators import reports

# Clean posts; columns not listed are NULL. Made up for the test.
EDGE = [
    (1, "Mon Jan 08 00:00:00 +0000 2024", "US", ["b", "a"]),
    (2, "Tue Jan 09 12:00:00 +0000 2024", "US", ["a", "a", "a"]),
    (3, "Sun Jan 14 00:00:00 +0000 2024", "US", ["A"]),
    (4, "Sun Jan 14 00:00:01 +0000 2024", "US", ["b"]),
    (5, "Sun Jan 07 23:59:59 +0000 2024", "FR", ["c", "b"]),
    (6, "Mon Jan 08 01:00:00 +0530 2024", "FR", ["c"]),
    (7, "Wed Jan 10 08:00:00 +0000 2024", None, ["a"]),
    (8, None, "FR", []),
    (9, "junk", "FR", None),
    (10, "Thu Jan 11 09:00:00 +0000 2024", "FR", ["é"]),
    (10, "Thu Jan 11 09:00:00 +0000 2024", "FR", ["é"]),
]


@pytest.fixture()
def posts(spark):
    rows = [(i, None, c, cc, h, None, None, None, None) for i, c, cc, h in EDGE]
    return spark.createDataFrame(rows, schemas.CLEAN_POST)


def pairs(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_top_hashtags_counts_occurrences(posts):
    got = [(r.hashtag, r["count"]) for r in ht.top_hashtags(posts).collect()]
    assert got == [("a", 5), ("b", 3), ("c", 2), ("é", 2), ("A", 1)]


def test_top_hashtags_once_per_post(posts):
    got = [(r.hashtag, r["count"]) for r in ht.top_hashtags(posts, once_per_post=True).collect()]
    assert got == [("a", 3), ("b", 3), ("c", 2), ("é", 2), ("A", 1)]


def test_topic_is_first_listed_tag_in_post_order(posts):
    got = pairs(ht.assign_topics(posts, k=2), "id", "topic")
    assert got == [(1, "b"), (2, "a"), (4, "b"), (5, "b"), (7, "a")]


def test_hashtag_list_in_rank_order(posts):
    assert ht.hashtag_list(ht.top_hashtags(posts)).first()["hashtags"] == "a,b,c,é,A"


def test_hashtag_list_empty_when_no_tags(spark):
    empty = spark.createDataFrame([(1, None, None, None, [], None, None, None, None)], schemas.CLEAN_POST)
    assert ht.hashtag_list(ht.top_hashtags(empty)).first()["hashtags"] == ""


def test_posts_by_country_inclusive_dates_strict_threshold(posts):
    assert pairs(reports.posts_by_country(posts, "01/08/2024", "01/14/2024", 1), "country_code", "count") == [("FR", 2), ("US", 4)]
    assert pairs(reports.posts_by_country(posts, "1/8/2024", "1/14/2024", 2), "country_code", "count") == [("US", 4)]


def test_malformed_bound_raises(posts):
    with pytest.raises(ValueError):
        reports.posts_by_country(posts, "2024-01-08", "01/14/2024")


def test_week_ends_at_midnight_of_day_seven(posts):
    got = pairs(reports.weekly_topics(posts, "01/08/2024"), "country_code", "hashtag", "count")
    assert got == [("FR", "é", 2), ("US", "A", 1), ("US", "a", 4), ("US", "b", 1)]


def test_week_with_full_last_day(posts):
    got = pairs(reports.weekly_topics(posts, "01/08/2024", full_last_day=True), "country_code", "hashtag", "count")
    assert got == [("FR", "é", 2), ("US", "A", 1), ("US", "a", 4), ("US", "b", 2)]


def test_offset_converts_to_utc(posts):
    got = {r.id: r.created_date.isoformat() for r in reports.event_times(posts).collect()}
    assert got[6] == "2024-01-07"
    assert 8 not in got and 9 not in got and 7 not in got


def test_event_time_rejects_near_misses(spark):
    from tagwave.functions.time import event_time

    values = [
        "Fri Mar 01 00:01:20 +0000 2024",
        "Fri Mar 1 00:01:20 +0000 2024",
        "Fri Feb 30 00:01:20 +0000 2024",
        "Fri Mar 01 99:01:20 +0000 2024",
        "Fri Mar 01 00:01:20 +0000 2024 ",
        "Fri Mar 01 00:01:20 +0000 2024\n",
        "Fri MAR 01 00:01:20 +0000 2024",
        "Xyz Mar 01 00:01:20 +0000 2024",
        "2024-03-01T00:01:20Z",
        "1709251280000",
        "",
        "null",
    ]
    df = spark.createDataFrame([(v,) for v in values], "created_at string")
    got = [r[0] is not None for r in df.select(event_time("created_at")).collect()]
    assert got == [True] + [False] * (len(values) - 1)


def test_results_survive_repartitioning(posts):
    a = pairs(ht.tag_counts(posts, "country_code"), "country_code", "hashtag", "count")
    b = pairs(ht.tag_counts(posts.repartition(7), "country_code"), "country_code", "hashtag", "count")
    assert a == b


def test_top_per_group_never_exceeds_k(spark, data_dir):
    from tagwave.plans import hashtag_reports as hr

    df = hr.top_hashtags_per_country(spark, data_dir)
    assert df.groupBy("country_code").count().agg(F.max("count")).first()[0] <= 5


def test_topics_from_a_fixed_list(posts):
    listed = F.array(F.lit("c"), F.lit("A")).cast("array<string>")
    got = pairs(ht.assign_topics(posts, listed=listed), "id", "topic")
    assert got == [(3, "A"), (5, "c"), (6, "c")]


def test_case_variants(posts):
    got = [(r.folded, r.variants, r.occurrences) for r in ht.case_variants(posts).collect()]
    assert got == [("a", ["A", "a"], 6)]
