"""Classifier stages compared with the DuckDB queries kept beside them."""

import pytest

from tagwave.plans import classifier_jobs as cj
from tests.compare import assert_same, duck

CASES = [
    (cj.labelled_posts, cj.LABELLED_POSTS_SQL),
    (cj.label_index, cj.LABEL_INDEX_SQL),
    (cj.hash_split, cj.HASH_SPLIT_SQL),
    (cj.post_tokens, cj.POST_TOKENS_SQL),
    (cj.label_word_counts, cj.LABEL_WORD_COUNTS_SQL),
    (cj.label_top_words, cj.LABEL_TOP_WORDS_SQL),
    (cj.top_words_per_topic, cj.TOP_WORDS_PER_TOPIC_SQL),
    (cj.label_scores, cj.LABEL_SCORES_SQL),
    (cj.best_labels, cj.BEST_LABELS_SQL),
    (cj.topic_predictions, cj.TOPIC_PREDICTIONS_SQL),
    (cj.classifier_metrics, cj.CLASSIFIER_METRICS_SQL),
    (cj.classifier_metrics_no_fallback, cj.CLASSIFIER_METRICS_NO_FALLBACK_SQL),
    (cj.classifier_confusion_matrix, cj.CLASSIFIER_CONFUSION_MATRIX_SQL),
    (cj.classifier_metrics_by_topic, cj.CLASSIFIER_METRICS_BY_TOPIC_SQL),
    (cj.unmatched_test_posts, cj.UNMATCHED_TEST_POSTS_SQL),
    (cj.label_vocabulary_size, cj.LABEL_VOCABULARY_SIZE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_written_predictions_match(spark, data_dir, scratch_dir):
    df = cj.topic_classifier(spark, data_dir, out_dir=f"{scratch_dir}/predictions")
    assert_same(df, duck(data_dir), cj.TOPIC_PREDICTIONS_SQL)


def test_split_is_disjoint_and_complete_with_one_prediction_per_test_row(spark, data_dir):
    from pyspark.sql import functions as F

    from tagwave.sources import tables

    s = cj.Split(tables.topic_posts(spark, data_dir))
    total = tables.topic_posts(spark, data_dir).count()
    train, test = s.train_docs.count(), s.test_docs.count()
    assert train + test == total and train > test > 0
    train_ids = s.train_docs.select("id").distinct()
    assert s.test_docs.select("id").distinct().join(train_ids, "id").count() == 0
    pred = s.predictions()
    assert pred.count() == test
    assert pred.where(F.col("prediction").isNull()).count() == 0


def test_prediction_sample_is_the_ten_smallest_ids(spark, data_dir):
    got = [(r.id, r.label, r.prediction) for r in cj.prediction_sample(spark, data_dir).collect()]
    want = duck(data_dir).execute(
        f"SELECT id, label, prediction FROM ({cj.TOPIC_PREDICTIONS_SQL}) ORDER BY id LIMIT 10"
    ).fetchall()
    assert [g[0] for g in got] == [w[0] for w in want]
    assert sorted(got) == sorted(tuple(w) for w in want)
