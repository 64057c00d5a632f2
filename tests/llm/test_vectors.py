"""Vector search against scoring every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagwave.llm import cover_tree, kmeans_tree, queries

SCHEMA = "vec_id bigint, embedding array<float>, score string, bin string"


def clustered(rng, n, size=16, centres=12, spread=0.15):
    middle = rng.normal(size=(centres, size))
    points = middle[rng.integers(0, centres, n)] + spread * rng.normal(size=(n, size))
    return points / np.linalg.norm(points, axis=1)[:, None]


def all_pairs(vectors: dict[int, np.ndarray], queries: list[int], k: int) -> dict[int, list[tuple]]:
    ids = np.array(sorted(vectors))
    matrix = np.stack([vectors[i] for i in ids])
    out = {}
    for q in queries:
        scores = (matrix * vectors[q]).sum(axis=1)
        out[q] = [(int(ids[j]), scores[j]) for j in np.lexsort((ids, -scores)) if ids[j] != q][:k]
    return out


def test_cover_tree_nests_and_covers():
    points = clustered(np.random.default_rng(1), 3000)

    def walk(node):
        assert np.sqrt(((points[node.members] - node.centre) ** 2).sum(axis=1)).max() <= node.radius + 1e-12
        if node.children:
            assert sorted(np.concatenate([c.members for c in node.children])) == sorted(node.members)
        return 1 + sum(map(walk, node.children))

    assert walk(cover_tree.build(points)) > 12


@pytest.fixture(scope="module")
def rows():
    """Clustered vectors with copies, and vectors that take no part."""
    points = clustered(np.random.default_rng(2), 1500)
    points[40:90] = points[40]
    good = [(i, [float(x) for x in p.astype(np.float32)], "x", "y") for i, p in enumerate(points)]
    odd = [None, [], [float("nan")] * 16, [float("inf")] + [0.0] * 15, [None] + [1.0] * 15]
    return good, [(2000 + 100 * i, v, "x", "y") for i, v in enumerate(odd)] + [(None, good[0][1], "x", "y"), good[100]]


def test_exact_search_equals_all_pairs(spark, rows):
    good, odd = rows
    steps = queries.whole_steps("embedding", 1024)
    got = cover_tree.nearest(spark.createDataFrame(good + odd, SCHEMA), steps, F.col("vec_id") % 20 == 0, 10).collect()
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 1024) for i, v, *_ in good}
    want = all_pairs(whole, [i for i in whole if i % 20 == 0], 10)
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in got) == sorted(
        (q, rank, i, s) for q, found in want.items() for rank, (i, s) in enumerate(found, 1)
    )


def test_queries_in_small_leaves_get_all_their_rows(spark, monkeypatch):
    """One leaf is enough for the wanted recall here, but holds fewer vectors than a query asks for."""
    monkeypatch.setattr(kmeans_tree, "SPLIT_FROM", 12)
    points = clustered(np.random.default_rng(4), 600)
    rows = spark.createDataFrame([(i, p.tolist(), "x", "y") for i, p in enumerate(points)], SCHEMA)
    got = kmeans_tree.nearest(rows, F.col("embedding"), F.col("vec_id") % 20 == 0, 20, recall=0.05)
    assert {r.query_id: r["count"] for r in got.groupBy("query_id").count().collect()} == {i: 20 for i in range(0, 600, 20)}


def test_approximate_search_finds_most(spark, rows):
    good, odd = rows
    zero = (3000, [0.0] * 16, "x", "y")
    got = kmeans_tree.nearest(spark.createDataFrame([*good, *odd, zero], SCHEMA), F.col("embedding"), F.col("vec_id") % 20 == 0, 20)
    vectors = {i: np.array(v, np.float32).astype(float) for i, v, *_ in good}
    want = all_pairs(vectors, [i for i in vectors if i % 20 == 0], 20)
    found = {}
    for r in got.collect():
        assert r.vec_id != r.query_id and r.vec_id in vectors
        assert r.score == pytest.approx(float(vectors[r.query_id] @ vectors[r.vec_id]), abs=1e-12)
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == set(want)
    hits = 0
    for q, own in found.items():
        own.sort()
        assert [x[0] for x in own] == list(range(1, 21)) and own == sorted(own, key=lambda x: (-x[2], x[1]))
        hits += sum(x[2] >= want[q][-1][1] - 1e-12 for x in own)
    assert hits >= 0.9 * 20 * len(want)


def test_few_and_no_vectors(spark):
    for nearest in (cover_tree.nearest, kmeans_tree.nearest):
        for n, pairs in ((0, 0), (1, 0), (3, 2)):
            some = spark.createDataFrame([(i, [1.0, float(i)], "x", "y") for i in range(n)], SCHEMA)
            assert nearest(some, F.col("embedding"), F.col("vec_id") == 0, 10).count() == pairs
