"""A topic classifier that treats small topics like large ones.

The word-count model of ``classifier_jobs`` adds up raw counts, so posts drift to
the largest topics. This one is a complement naive Bayes model: each topic is
described by the words of all other topics, which evens out class sizes. Words
keep their case and their ``#``, because topics that differ in case are different.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave import session
from tagwave.functions import split as sp
from tagwave.functions import text as tx
from tagwave.sources import tables

log = logging.getLogger(__name__)

WORD = r"[\p{L}\p{M}\p{N}_#]+"
#: Words are hashed to so many features, which bounds the model whatever the vocabulary.
FEATURES = 1 << 16


def _documents(posts: DataFrame) -> DataFrame:
    return posts.select("id", "topic", tx.document_text("text", "user_description").alias("document"))


def train(posts: DataFrame) -> PipelineModel:
    """Learns from labelled posts; those without a topic are left out. At least one must have a topic."""
    docs = _documents(posts.where(F.col("topic").isNotNull()))
    topics = StringIndexer(inputCol="topic", outputCol="label").fit(docs)
    stages = [
        RegexTokenizer(inputCol="document", outputCol="words", pattern=WORD, gaps=False, toLowercase=False),
        HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True),
        NaiveBayes(modelType="complement"),
        IndexToString(inputCol="prediction", outputCol="predicted_topic", labels=topics.labels),
    ]
    return Pipeline(stages=stages).fit(topics.transform(docs))


def predict(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """``(id, topic, predicted_topic)`` for every post; the prediction depends on text and description alone."""
    return model.transform(_documents(posts)).select("id", "topic", "predicted_topic")


def quality(predictions: DataFrame) -> DataFrame:
    """One row ``(accuracy, mean_recall)``; in the mean recall every topic weighs the same."""
    right = F.count_if(F.col("topic") == F.col("predicted_topic"))
    by_topic = predictions.groupBy("topic").agg(right.alias("right"), F.count(F.lit(1)).alias("rows"))
    return by_topic.agg(
        (F.sum("right") / F.sum("rows")).alias("accuracy"), F.avg(F.col("right") / F.col("rows")).alias("mean_recall")
    )


def text_topic_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trains on the training split, saves the model, and predicts the held-out posts with the model as loaded back."""
    path = f"{out_dir or session.output_dir(spark, 'text_topic_model', data_dir)}/model"
    posts = tables.topic_posts(spark, data_dir)
    train(posts.where(sp.is_train("id"))).write().overwrite().save(path)
    predictions = predict(PipelineModel.load(path), posts.where(~sp.is_train("id")))
    measured = quality(predictions).first()
    log.info("accuracy %s, mean recall %s", measured.accuracy, measured.mean_recall)
    return predictions
