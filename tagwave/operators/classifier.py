"""Word-count topic classifier.

The model is, for each label, the ``n`` most frequent training words with their
counts. A post's score for a label is the sum of those counts over every token
occurrence of the post that is among the label's model words; the label of
highest score wins, ties to the smaller label number. There is no prior,
smoothing or normalisation, so large classes are favoured. It is not naive
Bayes, and an MLlib classifier would give different answers.

Labels number the topics from 0 by falling class size over all rows, ties by
topic. Rows sharing an id pool their tokens when scored, and share the
resulting prediction.

Scale: the label index has one row per topic and the model at most ``n`` rows
per label, both tiny next to the token stream. Joins against them are plain
equi-joins; adaptive execution turns them into broadcast joins after measuring
their size at run time, and keeps a shuffled join when a model is too large to
broadcast. Scores are summed with a map-side partial aggregate per
``(id, label)`` before any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tagwave.functions import split as sp
from tagwave.functions import text as tx
from tagwave.operators.joins import join_hot
from tagwave.operators.ordering import global_position

MODEL_WORDS = 200
# Largest lookup table (label index or model) shipped whole to every executor.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """Mark ``df`` for broadcast only when its size was checked to be small."""
    return F.broadcast(df) if small else df


def prepare(topic_posts: DataFrame) -> DataFrame:
    """Classifier documents ``(id, text, topic, user_description)``; NULL description becomes ''."""
    return topic_posts.select(
        "id", "text", "topic", F.coalesce(F.col("user_description"), F.lit("")).alias("user_description")
    )


def label_index(docs: DataFrame) -> DataFrame:
    """``(topic, label, count)``: topics numbered from 0 by row count descending, ties by topic.

    Counting is a partial aggregate; numbering is a distributed global
    position (``ordering.global_position``), so no task gathers all topics.
    """
    counts = docs.where(F.col("topic").isNotNull()).groupBy("topic").count()
    numbered = global_position(counts, [F.desc("count"), F.asc("topic")], "label")
    return numbered.select("topic", F.col("label").cast("int").alias("label"), "count")


def labelled(docs: DataFrame, index: DataFrame | None = None, small_index: bool = False) -> DataFrame:
    """Documents with their ``label``; rows with a NULL topic drop out.

    ``small_index`` broadcasts the index (one row per topic) instead of
    shuffling the documents on their topic, a key with very uneven class sizes.
    """
    idx = label_index(docs) if index is None else index
    return docs.join(broadcast_if(idx.select("topic", "label"), small_index), "topic").select(*docs.columns, "label")


def with_split(docs: DataFrame, train_folds: int = sp.TRAIN_FOLDS) -> DataFrame:
    """Documents with ``train``: true for the hash folds below ``train_folds``."""
    return docs.withColumn("train", sp.is_train("id", train_folds))


def tokens(docs: DataFrame, *keep: str, min_length: int = tx.MIN_TOKEN_LENGTH) -> DataFrame:
    """One row per kept token occurrence: ``(keep..., word)``."""
    doc = tx.document_text("text", "user_description")
    return docs.select(*keep, F.explode(tx.words(doc, min_length)).alias("word"))


def word_counts(train_tokens: DataFrame) -> DataFrame:
    """``(label, word, word_count)`` over training token occurrences."""
    return train_tokens.groupBy("label", "word").agg(F.count(F.lit(1)).alias("word_count"))


def top_words(counts: DataFrame, n: int = MODEL_WORDS) -> DataFrame:
    """The model: ranks 1..n of words per label by count, ties by word."""
    w = Window.partitionBy("label").orderBy(F.desc("word_count"), F.asc("word"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        "label", "word", "word_count", F.col("rank").cast("int").alias("rank")
    )


def train(train_docs: DataFrame, n: int = MODEL_WORDS) -> DataFrame:
    """Model from labelled training documents."""
    return top_words(word_counts(tokens(train_docs, "label")), n)


def score(
    test_tokens: DataFrame, model: DataFrame, keys: tuple = ("id",), small_model: bool = False
) -> DataFrame:
    """``(keys..., candidate_label, matching_words, total_weight)`` for every matching label.

    ``test_tokens`` carries the ``keys`` and ``word``; each token occurrence
    matching a model word adds one match and that word's count.
    """
    m = broadcast_if(model.select("word", F.col("label").alias("candidate_label"), "word_count"), small_model)
    return (
        test_tokens.join(m, "word")
        .groupBy(*keys, "candidate_label")
        .agg(F.count(F.lit(1)).alias("matching_words"), F.sum("word_count").cast("bigint").alias("total_weight"))
    )


def best_label(scores: DataFrame, keys: tuple = ("id",)) -> DataFrame:
    """``(keys..., predicted_label, confidence)``: highest total weight, ties to the smaller label.

    Taken as the maximum of ``(total_weight, -label)`` per key, an aggregate with
    a map-side partial step rather than a sorted window.
    """
    best = scores.groupBy(*keys).agg(
        F.max(F.struct(F.col("total_weight"), (-F.col("candidate_label")).alias("neg"))).alias("b")
    )
    return best.select(
        *keys, (-F.col("b.neg")).cast("int").alias("predicted_label"), F.col("b.total_weight").alias("confidence")
    )


def best_label_in_place(model: DataFrame) -> Callable[[Column], Column]:
    """A function of a row's array of words: its ``struct<predicted_label, confidence>``, as ``best_label`` of ``score`` gives.

    Rows are scored as they are read, so nothing is shuffled and a task holds the scores
    of one batch of rows. Every task gets the whole ``model``, which must be small.
    Without a matching word both fields are NULL.
    """
    entries = model.select("word", "label", "word_count").toArrow().group_by("word").aggregate([("label", "list"), ("word_count", "list")])
    vocabulary, labels, counts = (entries[c].combine_chunks() for c in ("word", "label_list", "word_count_list"))

    @arrow_udf("predicted_label int, confidence bigint")
    def best(words: pa.Array) -> pa.Array:
        place = pc.index_in(words.flatten(), value_set=vocabulary)
        row = np.repeat(np.arange(len(words)), pc.fill_null(pc.list_value_length(words), 0).to_numpy())
        row, place = row[place.is_valid().to_numpy(zero_copy_only=False)], place.drop_null()
        matched = labels.take(place)
        row = np.repeat(row, pc.list_value_length(matched).to_numpy())
        matches = pa.table({"row": row, "label": matched.flatten(), "weight": counts.take(place).flatten()})
        totals = matches.group_by(["row", "label"], use_threads=False).aggregate([("weight", "sum")])
        totals = totals.sort_by([("row", "ascending"), ("weight_sum", "descending"), ("label", "ascending")])
        found, first = np.unique(totals["row"].to_numpy(), return_index=True)
        at = np.full(len(words), -1)
        at[found] = first
        at = pa.array(at, mask=at < 0)
        columns = [totals[c].combine_chunks().take(at) for c in ("label", "weight_sum")]
        return pa.StructArray.from_arrays([columns[0].cast(pa.int32()), columns[1]], ["predicted_label", "confidence"])

    return best


def predict(
    test_docs: DataFrame, model: DataFrame, fallback: str | None = "label", small_model: bool = False
) -> DataFrame:
    """One prediction per test row: the docs' columns plus ``prediction`` and ``matched``.

    Rows that share an id pool their tokens and get one prediction, whatever their
    labels. With ``fallback="label"`` a row matching no model word is given its true
    label (and so counts as correct); with ``fallback=None`` it stays NULL.
    """
    best = best_label(score(tokens(test_docs, "id"), model, small_model=small_model)).select("id", "predicted_label")
    joined = join_hot(test_docs, best, "id")
    pred = F.col("predicted_label")
    if fallback == "label":
        pred = F.coalesce(pred, F.col("label"))
    return joined.select(
        *test_docs.columns,
        pred.cast("int").alias("prediction"),
        F.col("predicted_label").isNotNull().alias("matched"),
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """One row ``(total, correct, unmatched, accuracy)``; accuracy is 0.0 for no rows.

    Accuracy is what a single-label report calls both precision and recall.
    """
    agg = predictions.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("prediction") == F.col("label")).cast("bigint").alias("correct"),
        F.count_if(~F.col("matched")).cast("bigint").alias("unmatched"),
    )
    return agg.select(
        "total",
        "correct",
        "unmatched",
        F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("total").cast("double")), F.lit(0.0)).alias("accuracy"),
    )
