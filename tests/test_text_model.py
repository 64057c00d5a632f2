"""The saved topic model serves small topics as well as large ones."""

from pyspark.sql import functions as F

from tagwave.functions import split as sp
from tagwave.plans import classifier_jobs as cj
from tagwave.plans import text_model
from tagwave.sources import tables


def test_mean_recall_beats_the_word_count_model(spark, data_dir, scratch_dir):
    predicted = text_model.text_topic_model(spark, data_dir, scratch_dir)
    posts = tables.topic_posts(spark, data_dir)
    assert predicted.count() == posts.where(~sp.is_train("id")).count()
    learnt = posts.where(sp.is_train("id")).select(F.col("topic").alias("predicted_topic"))
    assert predicted.join(learnt, "predicted_topic", "left_anti").isEmpty()

    counted = cj.Split(posts).predictions(fallback=None)
    right = F.coalesce(F.col("prediction") == F.col("label"), F.lit(False)).cast("int")
    baseline = counted.groupBy("topic").agg(F.avg(right).alias("r")).agg(F.avg("r")).first()[0]
    assert text_model.quality(predicted).first().mean_recall >= min(0.9, 1.5 * baseline)
