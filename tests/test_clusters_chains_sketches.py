"""Iterative and approximate jobs checked against brute force and stated error bounds."""

import math

from pyspark.sql import functions as F

from tagwave import schemas, session
from tagwave.operators import graph, quotes
from tagwave.plans import approx_reports as ar
from tagwave.plans import hashtag_reports as hr
from tagwave.sources import tables


def test_components_match_union_find(spark, data_dir):
    posts = hr.clean_posts(spark, data_dir)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in posts.select("hashtags").collect():
        tags = [t for t in (r.hashtags or []) if t is not None]
        for t in tags:
            parent.setdefault(t, t)
        for t in tags[1:]:
            a, b = find(tags[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for t in parent:
        groups.setdefault(find(t), []).append(t)
    want = {t: (min(g), len(g)) for g in groups.values() for t in g}
    got = {r.hashtag: (r.component, r.component_size) for r in graph.components(posts, session.checkpoint).collect()}
    assert got == want


def test_components_of_a_long_path(spark):
    # A path a0-a1-...-a40, one link per post, plus a lone tag.
    rows = [(i, None, None, None, [f"a{i:02d}", f"a{i + 1:02d}"], None, None, None, None) for i in range(40)]
    rows.append((99, None, None, None, ["zz"], None, None, None, None))
    posts = spark.createDataFrame(rows, schemas.CLEAN_POST)
    got = {r.hashtag: (r.component, r.component_size) for r in graph.components(posts).collect()}
    assert got["a40"] == ("a00", 41) and got["a17"] == ("a00", 41) and got["zz"] == ("zz", 1)


def _raw(spark, rows):
    # Raw deliveries (id, quoted id, received second); made up for the test.
    data = [
        (i, None, "t", None, (1, None, None), None, None, None, None, q, __import__("datetime").datetime(2024, 3, 1, 0, 0, s))
        for i, q, s in rows
    ]
    return spark.createDataFrame(data, schemas.RAW_POST)


def test_quote_chains_with_cycles_and_missing_roots(spark):
    raw = _raw(
        spark,
        [
            (1, 2, 0), (2, 1, 0),  # a cycle
            (3, 1, 0),  # leads into the cycle
            (4, 5, 0),  # quotes a post that is not present
            (6, 6, 0),  # quotes itself
            (7, None, 0),
            (8, 7, 0), (9, 8, 0), (10, 9, 0),  # 10 -> 9 -> 8 -> 7
            (11, 7, 0), (11, None, 5),  # the latest delivery quotes nothing
        ],
    )
    got = {r.id: (r.root_id, r.depth, r.root_present) for r in quotes.quote_chains(raw).collect()}
    assert got == {
        1: (None, None, False), 2: (None, None, False), 3: (None, None, False),
        4: (5, 1, False), 6: (None, None, False), 7: (7, 0, True),
        8: (7, 1, True), 9: (7, 2, True), 10: (7, 3, True), 11: (11, 0, True),
    }


def test_approx_distinct_within_five_percent(spark, data_dir):
    exact = {r.country_code: r.distinct_tags for r in hr.distinct_hashtags_per_country(spark, data_dir).collect()}
    est = {r.country_code: r.distinct_tags for r in ar.approx_distinct_hashtags_per_country(spark, data_dir).collect()}
    assert set(est) == set(exact)
    for k, d in exact.items():
        assert (est[k] == 0) if d == 0 else abs(est[k] - d) <= 0.05 * d


def test_approx_top_hashtags_within_bounds(spark, data_dir):
    counts = {r.hashtag: r["count"] for r in hr.hashtag_counts(spark, data_dir).collect()}
    n = sum(counts.values())
    ranked = sorted(counts.values(), reverse=True)
    c20 = ranked[19] if len(ranked) >= 20 else 0
    got = {r.hashtag: r["count"] for r in ar.approx_top_hashtags(spark, data_dir).collect()}
    assert len(got) == min(20, len(counts))
    for t, c in got.items():
        assert counts[t] >= c20 - 0.005 * n
        assert abs(c - counts[t]) <= 0.005 * n
    for t, c in counts.items():
        if c > c20 + 0.005 * n:
            assert t in got


def test_approx_daily_users_within_five_percent(spark, data_dir):
    from tagwave.functions import time as tf

    raw = tables.raw_posts(spark, data_dir)
    exact = {
        r.day: (r.u, r.p)
        for r in raw.withColumn("ts", tf.event_time("created_at"))
        .where("ts is not null")
        .groupBy(tf.utc_date("ts").alias("day"))
        .agg(F.count_distinct("user.id").alias("u"), F.count(F.lit(1)).alias("p"))
        .collect()
    }
    got = {r.day: (r.users, r.posts) for r in ar.approx_daily_distinct_users(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for d, (u, p) in exact.items():
        assert got[d][1] == p and abs(got[d][0] - u) <= 0.05 * u


def test_tag_count_percentiles_within_rank_error(spark, data_dir):
    counts = sorted(r["count"] for r in hr.hashtag_counts(spark, data_dir).collect())
    n = len(counts)
    got = ar.approx_tag_count_percentiles(spark, data_dir).first()
    assert got.tags == n and got["max"] == counts[-1]
    for q, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        exact_rank = math.ceil(q * n)
        positions = [i + 1 for i, c in enumerate(counts) if c == v]
        assert positions and min(abs(p - exact_rank) for p in positions) <= 0.01 * n
