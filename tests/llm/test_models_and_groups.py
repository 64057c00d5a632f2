"""Quality scores, SimHash groups and the language model against direct computation."""

import itertools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tagwave.llm import language_model, quality, queries, simhash, tables

ODD = [None, "", " \t\n", "One", "one two three", "ONE two three", "a b c d e", "a b c d e"]


def test_quality_of_held_out_documents(spark, data_dir):
    scores = queries.quality_scores(spark, data_dir).where("held_out")
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    rows = scores.join(labels, "doc_id").select("score", "predicted", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert np.mean([g > b for g in good for b in bad]) > 0.9
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.9


def test_quality_with_few_or_no_labels(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id int, text string")
    for labels in ([], [(4, 1)], [(4, 1), (6, 0), (5, None), (7, 2)]):
        model = quality.train(docs, spark.createDataFrame(labels, "doc_id int, quality int"))
        assert all(0 <= r.s <= 1 for r in docs.select(model.score().alias("s")).collect())


def test_quality_keeps_the_odds_of_large_samples(spark, monkeypatch):
    """Texts that say nothing of their label score the share of good ones, also when labels outnumber the sample."""
    monkeypatch.setattr(quality, "SAMPLE_TEXTS", 200)
    docs = spark.range(2100).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 7 != 0).cast("int").alias("quality"))
    score = docs.limit(1).select(quality.train(docs, labels).score().alias("s")).first().s
    assert score == pytest.approx(6 / 7, abs=0.08)


def plain_fingerprint(text, shingle=4):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance=4):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= distance:
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return [find(i) for i in range(len(prints))]


def test_index_positions_meet_every_close_pair():
    for distance in range(1, 8):
        sets = simhash.index_positions(distance)
        for agreeing in itertools.combinations(range(8), 8 - distance):
            assert any(set(s) <= set(agreeing) for s in sets)


@pytest.mark.parametrize("longest", [1 << 14, 5])
def test_links_connect_as_all_pairs_do(spark, monkeypatch, longest):
    monkeypatch.setattr(simhash, "LONGEST_LIST", longest)
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(300):  # chains and dense groups
        value = rng.choice(prints)
        for bit in rng.sample(range(64), rng.randint(1, 5)):
            value ^= 1 << bit
        prints.append(value)
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")).collect()
    unsigned = [p & (1 << 64) - 1 for p in prints]
    want, place = plain_groups(unsigned), {p: i for i, p in enumerate(prints)}
    joined = list(range(len(prints)))

    def find(i):
        while joined[i] != i:
            i = joined[i]
        return i

    for link in links:
        a, b = sorted((find(place[link.u]), find(place[link.v])))
        joined[b] = a
    assert [find(i) for i in range(len(prints))] == want


def test_groups_equal_all_pairs(spark, data_dir):
    texts = [r.text for r in spark.read.parquet(os.path.join(data_dir, "documents.parquet")).orderBy("doc_id").limit(400).collect()] + ODD
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, fingerprint string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint & (1 << 64) - 1 for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == plain_groups(prints)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def plain_score(texts, words, order=3):
    """The text's log-probability by the definition: discounted counts, the rest to the shorter context."""
    grams = [Counter() for _ in range(order)]
    for text in texts:
        row = [language_model.END, *language_model.tokens(text)]
        for end in range(1, len(row)):
            for size in range(1, min(order, end + 1) + 1):
                grams[size - 1][tuple(row[end + 1 - size : end + 1])] += 1
    total = grams[0].total() + len(grams[0]) + 1
    after = {}
    for level in grams[1:]:
        for gram, n in level.items():
            after.setdefault(gram[:-1], {})[gram[-1]] = n

    def chance(context, word):
        if not context:
            return (grams[0][(word,)] + 1) / total
        followers = after.get(context)
        if not followers:
            return chance(context[1:], word)
        own = grams[len(context) - 1][context]
        spent = {w: (n - language_model.DISCOUNT) / own for w, n in followers.items()}
        return spent.get(word, 0) + (1 - sum(spent.values())) * chance(context[1:], word)

    history, score = [language_model.END], 0.0
    for word in words:
        context = tuple(history[-(order - 1) :]) if order > 1 else ()
        score += math.log10(chance(context, word))
        history.append(word)
    last = tuple(history[:-1][-(order - 1) :]) if order > 1 else ()
    return score, sum(chance(last, w) for w in [*(g[0] for g in grams[0]), b"never seen"])


@pytest.mark.parametrize(("order", "block", "bucket"), [(3, 1 << 19, 8 << 20), (3, 20, 100), (1, 20, 100), (4, 50, 300)])
def test_language_model_follows_its_definition(spark, monkeypatch, order, block, bucket):
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", block)
    monkeypatch.setattr(language_model, "BUCKET_BYTES", bucket)
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["the", "cat", "sat", "On", "a", "mat"], [6, 3, 3, 2, 2, 1], k=rng.randint(0, 12))) for _ in range(60)] + [None, ""]
    train = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string").repartition(3)
    model = language_model.train(train, order=order)
    counts = Counter(w for t in texts for w in language_model.tokens(t))
    assert (model.tokens, model.vocabulary) == (counts.total(), len(counts))
    fresh = ["the cat sat on the mat", None, "the dog sat", "zebra", "THE the the", "the cat sat on the mat"] * 20
    got = {r.doc_id: r for r in model.score(spark.createDataFrame(list(enumerate(fresh)), "doc_id bigint, text string")).collect()}
    assert len(got) == len(fresh)
    for i, text in enumerate(fresh):
        words = language_model.tokens(text)
        base = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in words)
        score, whole = plain_score(texts, words, order)
        assert (got[i].n_tokens, got[i].n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert got[i].base_score == pytest.approx(base) and got[i].score == pytest.approx(score)
        assert whole == pytest.approx(1)


def test_rare_phrases_count_in_a_large_corpus(spark):
    """A phrase seen once among 600,000 tokens is still known as a phrase."""
    texts = ["red green blue " * 2000] * 100 + ["green red violet"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    row = language_model.train(docs).score(docs.where("doc_id = 100")).first()
    assert row.n_known == row.n_tokens == 4
    assert row.score == pytest.approx(plain_score(texts, language_model.tokens(texts[-1]))[0])


def test_training_and_scoring_together(spark, tmp_path, monkeypatch):
    """Same scores as from a model trained first, and few bytes a token are stored, though most phrases are new."""
    monkeypatch.setattr(language_model.session, "run_dir", lambda spark, name: f"file://{tmp_path}/{name}-{next(run)}")
    run, rng = itertools.count(), np.random.default_rng(3)
    texts = [" ".join(f"w{n}" for n in rng.zipf(1.3, 2000) % 50_000) for _ in range(100)] + ODD
    docs = spark.createDataFrame([(f"d{i}", t) for i, t in enumerate(texts)], "doc_id string, text string")
    learned = F.crc32("doc_id") % 3 > 0
    got = sorted(language_model.train_and_score(docs, learned).collect())
    stored = sum(f.stat().st_size for f in tmp_path.rglob("*") if f.is_file())
    assert len(got) == len(texts) and stored < 10 * sum(r.n_tokens for r in got)
    want = sorted(language_model.train(docs.where(learned)).score(docs).collect())
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert [r[4:] for r in got] == [pytest.approx(r[4:]) for r in want]
    assert language_model.train_and_score(docs.limit(0), learned).count() == 0


def test_language_model_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    row = language_model.train(docs.limit(0)).score(docs).first()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, 0.0)


def test_pipeline_stages(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    odd = [(5000 + i, t, None, "x", None) for i, t in enumerate(ODD)]
    docs = docs.union(spark.createDataFrame(odd, docs.schema))
    columns, kept = docs.columns, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = tables.saved(stage(spark, kept, data_dir), "stage")
        assert kept.columns == columns and 0 < kept.count() <= docs.count(), name
        assert kept.count() == kept.select("doc_id").distinct().count()
    assert kept.where(F.col("text").rlike("AKIA[A-Z0-9]{12}")).count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, data_dir)
    assert packed.select("doc_id").distinct().count() == kept.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), data_dir).count() == 0


def test_one_row_of_each_group_stays(spark):
    """Repeated rows, copies without an id, and an id that a copy and a unique text share."""
    first, second, unique = (" ".join(f"{word}{i}" for i in range(40)) for word in ("first", "second", "unique"))
    rows = [(1, first), (1, first), (None, second), (None, second), (3, first), (3, unique), (None, first)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert sorted(kept.collect(), key=lambda r: r.text) == [(1, first), (None, second), (3, unique)]


def test_folds_follow_the_id(spark):
    rows = spark.range(100).select("id", queries.id_remainder("id", 7).alias("r")).collect()
    assert all(r.r == zlib.crc32(str(r.id).encode()) % 7 for r in rows)
