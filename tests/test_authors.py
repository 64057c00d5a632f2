"""Author reports on small made-up posts and against SQL."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tagwave.operators import authors
from tagwave.plans import author_reports as au
from tests.compare import assert_same, duck


def test_filled_countries_match_sql(spark, data_dir):
    assert_same(au.fill_missing_countries(spark, data_dir), duck(data_dir), au.FILL_MISSING_COUNTRIES_SQL)


def test_influence_solves_its_equation(spark):
    # Author 1 quotes 2 twice and 3 once, 2 quotes 3, 4 quotes itself and a missing post, 3 is silent.
    posts = [(10, 1, 20), (11, 1, 20), (12, 1, 30), (20, 2, 30), (30, 3, None), (40, 4, 40), (41, 4, 999), (50, None, 20)]
    got = authors.influence(spark.createDataFrame(posts, "id bigint, user_id bigint, quoted_status_id bigint")).collect()
    w = np.zeros((4, 4))
    w[0, 1], w[0, 2], w[1, 2] = 2, 1, 1
    step = np.where(w.sum(1, keepdims=True) > 0, w / np.maximum(w.sum(1, keepdims=True), 1), 0.25)
    want = np.linalg.solve(np.eye(4) - 0.85 * step.T, np.full(4, 0.15 / 4))
    assert {r.user_id: r.score for r in got} == pytest.approx({i + 1: x for i, x in enumerate(want)}, rel=1e-5)
    assert {r.user_id: r.quoted_by for r in got} == {1: 0, 2: 1, 3: 2, 4: 0}


def test_no_round_broadcasts_its_scores(spark):
    plans = []

    def cut(df):
        done = df.checkpoint()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return done

    posts = spark.createDataFrame([(i, i % 50, i * 7 % 400) for i in range(400)], "id bigint, user_id bigint, quoted_status_id bigint")
    authors.influence(posts, checkpoint=cut)
    ranks, plans = plans[2:], []
    assert len(ranks) > 3 and not any("Broadcast" in p for p in ranks)
    authors.communities(posts, 3, cut)
    assert len(plans) == 6 and not any("Broadcast" in p for p in plans[3:])


def plain_communities(posts, rounds):
    author = {i: user for i, user, _ in posts}
    links = Counter()
    for _, user, quoted in posts:
        other = author.get(quoted)
        if user is not None and other is not None and other != user:
            links[user, other] += 1
            links[other, user] += 1
    near = defaultdict(dict)
    for (a, b), w in links.items():
        near[a][b] = w
    home = {a: a for a in near}
    for _ in range(rounds):
        moved = {}
        for a, weights in near.items():
            pull = Counter({home[a]: max(weights.values())})
            for b, w in weights.items():
                pull[home[b]] += w
            moved[a] = min(pull, key=lambda c: (-pull[c], c))
        home = moved
    sizes = Counter(home.values())
    return sorted((a, c, sizes[c]) for a, c in home.items())


@pytest.mark.parametrize("rounds", [1, 4])
def test_communities_equal_moving_authors_one_by_one(spark, rounds):
    rng = random.Random(rounds)
    # Two thirds of the quotes are of one author; some posts have no author, quote themselves or quote an absent post.
    posts = [(i, rng.choice([None, *range(40)]) if i else 7, rng.choice([0, 0, 0, 0, rng.randrange(330), None])) for i in range(300)]
    got = authors.communities(spark.createDataFrame(posts, "id bigint, user_id bigint, quoted_status_id bigint"), rounds).collect()
    assert sorted(map(tuple, got)) == plain_communities(posts, rounds)


def test_author_communities_of_posts(spark, data_dir):
    latest = {}
    for r in spark.read.parquet(f"{data_dir}/raw_posts.parquet").select("id", "user.id", "quoted_status_id", "received_at").collect():
        if r[0] not in latest or r.received_at > latest[r[0]].received_at:
            latest[r[0]] = r
    want = plain_communities([tuple(r)[:3] for r in latest.values()], 10)
    assert sorted(map(tuple, au.author_communities(spark, data_dir).collect())) == want


def test_nobody_quotes_anybody(spark):
    assert authors.communities(spark.createDataFrame([(1, 1, None)], "id bigint, user_id bigint, quoted_status_id bigint"), 2).count() == 0
