"""Topic classifier jobs over labelled posts (``topic_posts``) and raw posts.

The stages are in ``tagwave.operators.classifier``; these jobs wire them to the
tables: label index, hash split, model, scores, predictions and evaluations.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tagwave import schemas, session
from tagwave.functions import split as sp
from tagwave.functions import text as tx
from tagwave.operators import classifier as clf
from tagwave.operators import hashtags as ht
from tagwave.operators import normalize as nz
from tagwave.operators.joins import join_hot
from tagwave.plans.sql_parts import murmur_sql
from tagwave.sources import files, tables

log = logging.getLogger(__name__)

PREDICTION_COLUMNS = ["id", "text", "topic", "user_description", "label", "prediction"]


def materialized_index(docs: DataFrame) -> DataFrame:
    """The label index, whose per-topic counts are computed once and kept as a reliable checkpoint.

    It has one row per topic and is read by several stages (sizing, labelling,
    naming predictions); the checkpoint spares each of them a scan of the
    documents' topic column.
    """
    return clf.label_index(docs)


class Sizes:
    """Label count of a document table, measured once, deciding which lookups are broadcast."""

    def __init__(self, index: DataFrame, model_words: int = clf.MODEL_WORDS):
        self.labels = index.count()
        self.small_index = self.labels <= clf.MAX_BROADCAST_ROWS
        self.small_model = self.labels * model_words <= clf.MAX_BROADCAST_ROWS


class Split:
    """Labelled documents of a topic-post table with their train flag, and the label index.

    Building a split runs one small job: counting the labels, which bounds the
    size of the label index and of the model before either is broadcast.
    """

    def __init__(self, topic_posts: DataFrame, train_folds: int = sp.TRAIN_FOLDS):
        docs = clf.prepare(topic_posts)
        self.index = materialized_index(docs)
        self.sizes = Sizes(self.index)
        self.docs = clf.with_split(clf.labelled(docs, self.index, self.sizes.small_index), train_folds)

    @property
    def train_docs(self) -> DataFrame:
        return self.docs.where(F.col("train")).drop("train")

    @property
    def test_docs(self) -> DataFrame:
        return self.docs.where(~F.col("train")).drop("train")

    def model(self, n: int = clf.MODEL_WORDS) -> DataFrame:
        return clf.train(self.train_docs, n)

    def predictions(self, fallback: str | None = "label") -> DataFrame:
        return clf.predict(self.test_docs, self.model(), fallback, self.sizes.small_model)


def _split(spark: SparkSession, data_dir: str) -> Split:
    return Split(tables.topic_posts(spark, data_dir))


def labelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier documents with their label number."""
    docs = clf.prepare(tables.topic_posts(spark, data_dir))
    index = materialized_index(docs)
    return clf.labelled(docs, index, Sizes(index).small_index)


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label number of each topic by falling class size."""
    return clf.label_index(clf.prepare(tables.topic_posts(spark, data_dir)))


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test flag of every labelled post."""
    return tables.topic_posts(spark, data_dir).select("id", "topic", sp.is_train("id").alias("train"))


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of every labelled post."""
    return clf.tokens(labelled_posts(spark, data_dir), "id", "label")


def label_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word per label in the training posts."""
    return clf.word_counts(clf.tokens(_split(spark, data_dir).train_docs, "label"))


def label_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model: 200 most frequent training words per label."""
    return _split(spark, data_dir).model()


def top_words_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model with topic names in place of label numbers."""
    s = _split(spark, data_dir)
    return s.model().join(s.index.select("label", "topic"), "label").select("topic", "word", "word_count", "rank")


def label_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words, token occurrences and rows per label in training."""
    s = _split(spark, data_dir)
    train = s.train_docs
    toks = clf.tokens(train, "label").groupBy("label").agg(
        F.count_distinct("word").alias("words"), F.count(F.lit(1)).alias("tokens")
    )
    rows = train.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    out = rows.join(toks, "label", "left").join(s.index.select("label", "topic"), "label")
    return out.select(
        "label",
        "topic",
        F.coalesce("words", F.lit(0)).cast("bigint").alias("words"),
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        "rows",
    )


def _for_each_label(s: Split, per_id: DataFrame) -> DataFrame:
    """Results of held-out ids, once for each ``actual_label`` that an id's rows carry."""
    labels = s.test_docs.select("id", F.col("label").alias("actual_label")).distinct()
    return labels.join(per_id, "id")


def label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches and summed weight per held-out id, actual label and candidate label; rows sharing an id pool their tokens."""
    s = _split(spark, data_dir)
    return _for_each_label(s, clf.score(clf.tokens(s.test_docs, "id"), s.model(), small_model=s.sizes.small_model))


def best_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest-scoring label of each held-out id with at least one match."""
    s = _split(spark, data_dir)
    return _for_each_label(s, clf.best_label(clf.score(clf.tokens(s.test_docs, "id"), s.model(), small_model=s.sizes.small_model)))


def _prediction_rows(pred: DataFrame) -> DataFrame:
    return pred.select(*PREDICTION_COLUMNS)


def topic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One prediction per held-out row; unmatched rows take their true label."""
    return _prediction_rows(_split(spark, data_dir).predictions())


def prediction_sample(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` predictions with the smallest ids."""
    return topic_predictions(spark, data_dir).orderBy("id").limit(n)


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy with unmatched held-out rows given their true label."""
    return clf.evaluate(_split(spark, data_dir).predictions())


def classifier_metrics_no_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy with unmatched held-out rows counted wrong."""
    return clf.evaluate(_split(spark, data_dir).predictions(fallback=None))


def _named(pred: DataFrame, index: DataFrame) -> DataFrame:
    names = index.select(F.col("label").alias("prediction"), F.col("topic").alias("predicted_topic"))
    return pred.join(names, "prediction", "left")


def classifier_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows by true and predicted topic; unmatched rows have a NULL prediction."""
    s = _split(spark, data_dir)
    pred = _named(s.predictions(fallback=None), s.index)
    return pred.groupBy(F.col("topic").alias("actual_topic"), "predicted_topic").agg(F.count(F.lit(1)).alias("rows"))


def classifier_metrics_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-topic precision and recall on the held-out rows (no true-label fallback)."""
    s = _split(spark, data_dir)
    pred = _named(s.predictions(fallback=None), s.index)
    actual = pred.groupBy("topic").agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col("prediction") == F.col("label")).alias("correct")
    )
    predicted = pred.where(F.col("predicted_topic").isNotNull()).groupBy(F.col("predicted_topic").alias("topic")).agg(
        F.count(F.lit(1)).alias("predicted_rows")
    )
    out = s.index.select("topic").join(actual, "topic", "left").join(predicted, "topic", "left")
    tr = F.coalesce("test_rows", F.lit(0)).cast("bigint")
    pr = F.coalesce("predicted_rows", F.lit(0)).cast("bigint")
    co = F.coalesce("correct", F.lit(0)).cast("bigint")
    return out.select(
        "topic",
        tr.alias("test_rows"),
        pr.alias("predicted_rows"),
        co.alias("correct"),
        F.try_divide(co.cast("double"), F.when(pr > 0, pr.cast("double"))).alias("precision"),
        F.try_divide(co.cast("double"), F.when(tr > 0, tr.cast("double"))).alias("recall"),
    )


def unmatched_test_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows whose id shares no word with the model."""
    s = _split(spark, data_dir)
    pred = s.predictions(fallback=None)
    return pred.where(~F.col("matched")).select("id", "topic", "text", "user_description")


METRICS_SCHEMA = "total bigint, correct bigint, accuracy double"


def topic_classifier_job(
    spark: SparkSession, topic_posts: DataFrame, out_path: str, single_file: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Train, predict the held-out rows, write them as headed CSV and evaluate.

    ``total`` and ``correct`` are observed while the predictions are written,
    so the model is trained once and the output is not read again. Returns
    ``(predictions, metrics)``: the written predictions and a one-row
    ``(total, correct, accuracy)``; accuracy is 0.0 when there are no rows.
    """
    observed = Observation("predictions")
    pred = _prediction_rows(Split(topic_posts).predictions()).observe(
        observed,
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
    )
    files.write_csv_report(pred, out_path, ["id"], single_file=single_file)
    got = observed.get
    total, correct = int(got.get("total") or 0), int(got.get("correct") or 0)
    accuracy = correct / total if total else 0.0
    metrics = spark.createDataFrame([(total, correct, accuracy)], METRICS_SCHEMA)
    written = files.read_csv_report(spark, out_path, schemas.PREDICTION).withColumn(
        "user_description", F.coalesce("user_description", F.lit(""))
    )
    return written, metrics


def topic_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hash-split train and predict; write predictions as one headed CSV file and log the metrics."""
    out = out_dir or session.output_dir(spark, "topic_predictions", data_dir)
    pred, metrics = topic_classifier_job(spark, tables.topic_posts(spark, data_dir), out)
    m = metrics.first()
    log.info("predictions %d, correct %d, accuracy %.4f", m["total"], m["correct"], m["accuracy"])
    return pred


def raw_topic_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end from raw posts: assign topics from the top 20 tags, then train and evaluate."""
    posts = nz.normalize(tables.raw_posts(spark, data_dir))
    # The topic posts feed the index, the training and the test side: assign once.
    topic_posts = session.checkpoint(nz.with_topic_columns(ht.assign_topics(posts)))
    return clf.evaluate(Split(topic_posts).predictions())


def score_unlabelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on every labelled post and predict a topic for every raw post.

    Posts are scored as they are read, unless the model is too large to be sent to
    every task. A post without an id or a time of receipt gets no prediction.
    """
    docs = clf.prepare(tables.topic_posts(spark, data_dir))
    index = materialized_index(docs)
    sizes = Sizes(index)
    model = clf.train(clf.labelled(docs, index, sizes.small_index))
    raw = tables.raw_posts(spark, data_dir)
    words = tx.words(tx.document_text("text", "user.description"))
    names = clf.broadcast_if(index.select(F.col("label").alias("predicted_label"), F.col("topic").alias("predicted_topic")), sizes.small_index)
    if sizes.small_model:
        known = F.col("id").isNotNull() & F.col("received_at").isNotNull()
        best = raw.select("id", clf.best_label_in_place(model)(F.when(known, words)).alias("best")).select("id", "best.*")
        return best.join(names, "predicted_label", "left").select("id", "predicted_topic", F.coalesce("confidence", F.lit(0)).alias("score"))
    return _scored_by_delivery(raw, words, model, names)


def _scored_by_delivery(raw: DataFrame, words: Column, model: DataFrame, names: DataFrame) -> DataFrame:
    """Predictions by a model of any size, which meets the posts' words in a join.

    A raw row is identified by its delivery ``(id, received_at)`` up to exact
    copies. Token matches are summed per delivery, so copies pool their
    tokens; dividing by the number of copies gives each row its own score. Each
    delivery then returns as often as it was copied.
    Only keys and tokens are shuffled, never the post text.
    """
    keys = ("id", "received_at")
    scores = clf.score(raw.select(*keys, F.explode(words).alias("word")), model, keys=keys)
    named = clf.best_label(scores, keys=keys).join(names, "predicted_label").select(*keys, "predicted_topic", "confidence")
    copies = raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    rows = copies.join(named, list(keys), "left").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
    return rows.select("id", "predicted_topic", F.coalesce(F.expr("confidence div copies"), F.lit(0)).alias("score"))


def score_unlabelled_posts_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write predictions for all raw posts as Parquet and return the written table."""
    out = out_dir or session.output_dir(spark, "raw_post_topics", data_dir)
    files.write_parquet(score_unlabelled_posts(spark, data_dir), out)
    return spark.read.parquet(out)


def classifier_cross_validation(spark: SparkSession, data_dir: str, folds: int = sp.FOLDS) -> DataFrame:
    """Ten-fold evaluation, each hash bucket of ids held out once, no true-label fallback.

    All fold models come from one pass: word counts are taken per fold, and the
    model of held-out fold ``f`` uses the total minus fold ``f``'s counts. Test
    tokens then join the model of their own fold.
    """
    docs = clf.prepare(tables.topic_posts(spark, data_dir))
    index = materialized_index(docs)
    sizes = Sizes(index, clf.MODEL_WORDS * folds)
    lab = clf.labelled(docs, index, sizes.small_index).withColumn("fold", sp.fold("id"))
    toks = clf.tokens(lab, "id", "label", "fold")
    per_fold = toks.groupBy("label", "word", "fold").agg(F.count(F.lit(1)).alias("n"))
    per_word = per_fold.groupBy("label", "word").agg(
        F.sum("n").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("fold", "n"))).alias("by_fold"),
    )
    fold_ids = F.array(*[F.lit(i) for i in range(folds)])
    expanded = per_word.select(
        "label", "word", F.explode(fold_ids).alias("fold"), "total", "by_fold"
    ).select(
        "fold", "label", "word", (F.col("total") - F.coalesce(F.element_at("by_fold", F.col("fold")), F.lit(0))).alias("word_count")
    ).where(F.col("word_count") > 0)
    w = Window.partitionBy("fold", "label").orderBy(F.desc("word_count"), F.asc("word"))
    model = expanded.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= clf.MODEL_WORDS)
    test_toks = toks.select("fold", "id", "word")
    m = clf.broadcast_if(model.select("fold", "word", F.col("label").alias("candidate_label"), "word_count"), sizes.small_model)
    scores = test_toks.join(m, ["fold", "word"]).groupBy("fold", "id", "candidate_label").agg(
        F.count(F.lit(1)).alias("matching_words"), F.sum("word_count").cast("bigint").alias("total_weight")
    )
    # An id lies in one fold, so the id alone names its prediction.
    best = clf.best_label(scores, keys=("fold", "id")).select("id", "predicted_label")
    pred = join_hot(lab.select("fold", "id", "label"), best, "id").select("fold", "label", "predicted_label")
    return pred.groupBy("fold").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("predicted_label") == F.col("label")).alias("correct"),
        F.count_if(F.col("predicted_label").isNull()).alias("unmatched"),
    ).select(
        F.col("fold").cast("int").alias("fold"),
        "total",
        "correct",
        "unmatched",
        (F.col("correct").cast("double") / F.col("total").cast("double")).alias("accuracy"),
    )


# ---------------------------------------------------------------- the same results as DuckDB SQL

CLASSIFIER_CTES = f"""
docs AS (SELECT id, text, topic, coalesce(user_description, '') AS user_description FROM topic_posts),
idx AS (SELECT topic, (row_number() OVER (ORDER BY count(*) DESC, topic) - 1)::INTEGER AS label, count(*)::BIGINT AS count
        FROM docs WHERE topic IS NOT NULL GROUP BY topic),
lab AS (SELECT d.*, i.label FROM docs d JOIN idx i USING (topic)),
{murmur_sql('lab', 'hashed')},
split AS (SELECT *, (abs(h % 10) < 7 OR h = -2147483648) AS train FROM hashed),
tok_all AS (SELECT id, label, train,
            unnest(regexp_split_to_array(lower(text || ' ' || user_description), '[ \\t\\n\\x0B\\f\\r]+')) AS word FROM split),
tok AS (SELECT * FROM tok_all WHERE length(word) > 2),
wc AS (SELECT label, word, count(*)::BIGINT AS word_count FROM tok WHERE train GROUP BY ALL),
model AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY label ORDER BY word_count DESC, word)::INTEGER AS rank FROM wc)
          WHERE rank <= 200),
id_scores AS (SELECT t.id, m.label AS candidate_label, count(*)::BIGINT AS matching_words,
                     sum(m.word_count)::BIGINT AS total_weight
              FROM tok t JOIN model m USING (word) WHERE NOT t.train GROUP BY ALL),
id_best AS (SELECT id, candidate_label AS predicted_label, total_weight AS confidence FROM
            (SELECT *, row_number() OVER (PARTITION BY id ORDER BY total_weight DESC, candidate_label) AS r FROM id_scores)
            WHERE r = 1),
id_labels AS (SELECT DISTINCT id, label AS actual_label FROM split WHERE NOT train),
scores AS (SELECT * FROM id_labels JOIN id_scores USING (id)),
best AS (SELECT * FROM id_labels JOIN id_best USING (id)),
pred AS (SELECT s.id, s.text, s.topic, s.user_description, s.label, b.predicted_label
         FROM split s LEFT JOIN id_best b USING (id) WHERE NOT s.train)
"""

LABELLED_POSTS_SQL = f"WITH {CLASSIFIER_CTES} SELECT id, text, topic, user_description, label FROM lab"
LABEL_INDEX_SQL = f"WITH {CLASSIFIER_CTES} SELECT topic, label, count FROM idx"
HASH_SPLIT_SQL = f"""WITH t AS (SELECT id, topic FROM topic_posts), {murmur_sql('t', 'hashed')}
SELECT id, topic, (abs(h % 10) < 7 OR h = -2147483648) AS train FROM hashed"""
POST_TOKENS_SQL = f"WITH {CLASSIFIER_CTES} SELECT id, label, word FROM tok"
LABEL_WORD_COUNTS_SQL = f"WITH {CLASSIFIER_CTES} SELECT label, word, word_count FROM wc"
LABEL_TOP_WORDS_SQL = f"WITH {CLASSIFIER_CTES} SELECT label, word, word_count, rank FROM model"
TOP_WORDS_PER_TOPIC_SQL = f"WITH {CLASSIFIER_CTES} SELECT i.topic, m.word, m.word_count, m.rank FROM model m JOIN idx i USING (label)"
LABEL_SCORES_SQL = f"WITH {CLASSIFIER_CTES} SELECT id, actual_label, candidate_label, matching_words, total_weight FROM scores"
BEST_LABELS_SQL = f"WITH {CLASSIFIER_CTES} SELECT id, actual_label, predicted_label::INTEGER AS predicted_label, confidence FROM best"
TOPIC_PREDICTIONS_SQL = f"""WITH {CLASSIFIER_CTES}
SELECT id, text, topic, user_description, label, coalesce(predicted_label, label)::INTEGER AS prediction FROM pred"""
CLASSIFIER_METRICS_SQL = f"""WITH {CLASSIFIER_CTES}
SELECT count(*)::BIGINT AS total, count(*) FILTER (WHERE coalesce(predicted_label, label) = label)::BIGINT AS correct,
       count(*) FILTER (WHERE predicted_label IS NULL)::BIGINT AS unmatched,
       coalesce(count(*) FILTER (WHERE coalesce(predicted_label, label) = label) / nullif(count(*), 0), 0.0)::DOUBLE AS accuracy
FROM pred"""
CLASSIFIER_METRICS_NO_FALLBACK_SQL = f"""WITH {CLASSIFIER_CTES}
SELECT count(*)::BIGINT AS total, count(*) FILTER (WHERE predicted_label = label)::BIGINT AS correct,
       count(*) FILTER (WHERE predicted_label IS NULL)::BIGINT AS unmatched,
       coalesce(count(*) FILTER (WHERE predicted_label = label) / nullif(count(*), 0), 0.0)::DOUBLE AS accuracy
FROM pred"""
CLASSIFIER_CONFUSION_MATRIX_SQL = f"""WITH {CLASSIFIER_CTES}
SELECT p.topic AS actual_topic, i.topic AS predicted_topic, count(*)::BIGINT AS rows
FROM pred p LEFT JOIN idx i ON i.label = p.predicted_label GROUP BY ALL"""
CLASSIFIER_METRICS_BY_TOPIC_SQL = f"""WITH {CLASSIFIER_CTES},
named AS (SELECT p.*, i.topic AS predicted_topic FROM pred p LEFT JOIN idx i ON i.label = p.predicted_label),
a AS (SELECT topic, count(*) AS test_rows, count(*) FILTER (WHERE predicted_label = label) AS correct FROM named GROUP BY topic),
b AS (SELECT predicted_topic AS topic, count(*) AS predicted_rows FROM named WHERE predicted_topic IS NOT NULL GROUP BY ALL)
SELECT idx.topic, coalesce(a.test_rows, 0)::BIGINT AS test_rows, coalesce(b.predicted_rows, 0)::BIGINT AS predicted_rows,
       coalesce(a.correct, 0)::BIGINT AS correct,
       (coalesce(a.correct, 0) / nullif(coalesce(b.predicted_rows, 0), 0))::DOUBLE AS precision,
       (coalesce(a.correct, 0) / nullif(coalesce(a.test_rows, 0), 0))::DOUBLE AS recall
FROM idx LEFT JOIN a USING (topic) LEFT JOIN b USING (topic)"""
UNMATCHED_TEST_POSTS_SQL = f"""WITH {CLASSIFIER_CTES}
SELECT id, topic, text, user_description FROM pred WHERE predicted_label IS NULL"""
LABEL_VOCABULARY_SIZE_SQL = f"""WITH {CLASSIFIER_CTES},
r AS (SELECT label, count(*)::BIGINT AS rows FROM split WHERE train GROUP BY label),
t AS (SELECT label, count(DISTINCT word)::BIGINT AS words, count(*)::BIGINT AS tokens FROM tok WHERE train GROUP BY label)
SELECT r.label, idx.topic, coalesce(t.words, 0)::BIGINT AS words, coalesce(t.tokens, 0)::BIGINT AS tokens, r.rows
FROM r JOIN idx USING (label) LEFT JOIN t USING (label)"""

_TOKENS_OF = "unnest(regexp_split_to_array(lower({t}), '[ \\t\\n\\x0B\\f\\r]+'))"

CLASSIFIER_CROSS_VALIDATION_SQL = f"""WITH {CLASSIFIER_CTES},
ftok AS (SELECT id, label, abs(h % 10) AS fold, {_TOKENS_OF.format(t="text || ' ' || user_description")} AS word FROM hashed),
fw AS (SELECT * FROM ftok WHERE length(word) > 2),
folds AS (SELECT range AS f FROM range(10)),
fwc AS (SELECT folds.f AS fold, t.label, t.word, count(*)::BIGINT AS word_count FROM folds JOIN fw t ON t.fold <> folds.f GROUP BY ALL),
fmodel AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fold, label ORDER BY word_count DESC, word) AS rank FROM fwc)
           WHERE rank <= 200),
fscores AS (SELECT t.fold, t.id, m.label AS cand, sum(m.word_count) AS tw
            FROM fw t JOIN fmodel m ON m.fold = t.fold AND m.word = t.word GROUP BY ALL),
fbest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fold, id ORDER BY tw DESC, cand) AS r FROM fscores)
          WHERE r = 1),
fpred AS (SELECT abs(s.h % 10) AS fold, s.label, b.cand FROM hashed s
          LEFT JOIN fbest b ON b.fold = abs(s.h % 10) AND b.id = s.id)
SELECT fold::INTEGER AS fold, count(*)::BIGINT AS total, count(*) FILTER (WHERE cand = label)::BIGINT AS correct,
       count(*) FILTER (WHERE cand IS NULL)::BIGINT AS unmatched,
       (count(*) FILTER (WHERE cand = label) / count(*))::DOUBLE AS accuracy
FROM fpred GROUP BY fold"""

SCORE_UNLABELLED_POSTS_SQL = f"""WITH {CLASSIFIER_CTES},
awc AS (SELECT label, word, count(*)::BIGINT AS word_count FROM tok GROUP BY ALL),
amodel AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY label ORDER BY word_count DESC, word) AS rank FROM awc)
           WHERE rank <= 200),
d AS (SELECT DISTINCT id, received_at, text || ' ' || coalesce("user".description, '') AS doc FROM raw_posts),
rt AS (SELECT id, received_at, {_TOKENS_OF.format(t="doc")} AS word FROM d),
rs AS (SELECT r.id, r.received_at, m.label, sum(m.word_count) AS tw FROM rt r JOIN amodel m USING (word)
       WHERE length(r.word) > 2 GROUP BY ALL),
rb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, received_at ORDER BY tw DESC, label) AS r FROM rs) WHERE r = 1)
SELECT p.id, i.topic AS predicted_topic, coalesce(rb.tw, 0)::BIGINT AS score
FROM raw_posts p LEFT JOIN rb USING (id, received_at) LEFT JOIN idx i ON i.label = rb.label"""


def _raw_topic_classifier_metrics_sql() -> str:
    from tagwave.plans.hashtag_reports import TOP_LIST_CTE

    raw_ctes = CLASSIFIER_CTES.replace("FROM topic_posts", "FROM raw_topics")
    return f"""WITH {TOP_LIST_CTE},
raw_topics AS (SELECT id, text, topic, user_description FROM topics WHERE topic IS NOT NULL),
{raw_ctes}
SELECT count(*)::BIGINT AS total, count(*) FILTER (WHERE coalesce(predicted_label, label) = label)::BIGINT AS correct,
       count(*) FILTER (WHERE predicted_label IS NULL)::BIGINT AS unmatched,
       coalesce(count(*) FILTER (WHERE coalesce(predicted_label, label) = label) / nullif(count(*), 0), 0.0)::DOUBLE AS accuracy
FROM pred"""


RAW_TOPIC_CLASSIFIER_METRICS_SQL = _raw_topic_classifier_metrics_sql()
