"""The topic classifier on hand-built posts with a given split and worked answers."""

import pytest
from pyspark.sql import functions as F

from tagwave.functions import text as tx
from tagwave.operators import classifier as clf
from tagwave.plans import classifier_jobs as cj
from tests.test_plans import plan

# (id, train, topic, text, user_description); made up for the test.
POSTS = [
    (1, True, "x", "red red apple", None),
    (2, True, "x", "red pie", "ok"),
    (3, True, "y", "blue sky", "red"),
    (4, False, "x", "RED sky", None),
    (5, False, "y", "sky sky blue", None),
    (6, False, "y", "red", None),
    (7, False, "y", "zz unseen", None),
    (8, False, "x", "pie sky", None),
]


@pytest.fixture()
def docs(spark):
    df = spark.createDataFrame(POSTS, "id long, train boolean, topic string, text string, user_description string")
    prepared = clf.prepare(df).join(df.select("id", "train"), "id")
    return clf.labelled(prepared)


def test_labels_by_class_size_then_topic(docs):
    index = {r.topic: r.label for r in clf.label_index(docs.drop("label")).collect()}
    assert index == {"x": 0, "y": 1}


def test_model_counts(docs):
    model = clf.train(docs.where("train"))
    got = sorted((r.label, r.word, r.word_count) for r in model.collect())
    assert got == [(0, "apple", 1), (0, "pie", 1), (0, "red", 3), (1, "blue", 1), (1, "red", 1), (1, "sky", 1)]


def test_predictions_and_accuracy(docs):
    model = clf.train(docs.where("train"))
    test = docs.where(~F.col("train")).drop("train")
    pred = {r.id: r.prediction for r in clf.predict(test, model, fallback=None).collect()}
    assert pred == {4: 0, 5: 1, 6: 0, 7: None, 8: 0}
    with_fallback = clf.evaluate(clf.predict(test, model)).first()
    assert (with_fallback.total, with_fallback.correct, with_fallback.unmatched) == (5, 4, 1)
    assert with_fallback.accuracy == pytest.approx(0.8)
    without = clf.evaluate(clf.predict(test, model, fallback=None)).first()
    assert without.accuracy == pytest.approx(0.6)


def test_empty_test_set_gives_zero_accuracy(docs):
    model = clf.train(docs.where("train"))
    empty = docs.where(F.lit(False)).drop("train")
    m = clf.evaluate(clf.predict(empty, model)).first()
    assert (m.total, m.correct, m.unmatched, m.accuracy) == (0, 0, 0, 0.0)


def test_tokens_split_only_on_ascii_whitespace_and_fold_final_sigma(spark):
    from tagwave.functions import text as tx

    # Non-breaking (U+00A0) and ideographic (U+3000) spaces stay inside tokens.
    df = spark.createDataFrame([("ΟΔΟΣ a bc\tx　yz #Tag ok\x0bgood",)], "t string")
    words = df.select(tx.words("t")).first()[0]
    assert words == ["οδος", "a bc", "x　yz", "#tag", "good"]


def test_split_hash_matches_known_values(spark):
    from tagwave.functions import split as sp

    df = spark.createDataFrame([(0,), (1,), (42,), (900000000000000001,)], "id long")
    got = [(r.h, r.t) for r in df.select(sp.id_hash("id").alias("h"), sp.is_train("id").alias("t")).collect()]
    assert got == [(-1670924195, True), (-1712319331, True), (1316951768, False), (892964411, True)]


def test_rows_scored_in_place_equal_joined_scores(docs):
    model = clf.train(docs)
    words = tx.words(tx.document_text("text", "user_description"))
    got = docs.select("id", clf.best_label_in_place(model)(words).alias("best")).select("id", "best.*").collect()
    want = {r.id: (r.predicted_label, r.confidence) for r in clf.best_label(clf.score(clf.tokens(docs, "id"), model)).collect()}
    assert {r.id: r[1:] for r in got} == {r.id: want.get(r.id, (None, None)) for r in got} and len(got) == len(POSTS)
    nothing = docs.select(clf.best_label_in_place(model.limit(0))(words).alias("best")).distinct().collect()
    assert [tuple(r.best) for r in nothing] == [(None, None)]


def test_unlabelled_posts_are_not_shuffled(spark, data_dir, monkeypatch):
    in_place = cj.score_unlabelled_posts(spark, data_dir)
    assert "hashpartitioning" not in plan(in_place)
    monkeypatch.setattr(clf, "MAX_BROADCAST_ROWS", 100)
    joined = cj.score_unlabelled_posts(spark, data_dir)
    assert "hashpartitioning" in plan(joined)
    assert sorted(in_place.collect(), key=repr) == sorted(joined.collect(), key=repr)
