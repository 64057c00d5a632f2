"""The six jobs chained through their written outputs."""

from pyspark.sql import functions as F

from tagwave.plans import classifier_jobs as cj
from tagwave.plans import country_reports as cr
from tagwave.plans import hashtag_reports as hr
from tagwave.plans import jobs
from tagwave.sources import tables


def test_chain_reports_each_output(spark, data_dir, scratch_dir):
    out = f"{scratch_dir}/all"
    sizes = {r.output: r.rows for r in jobs.run_all_jobs(spark, data_dir, out_dir=out).collect()}
    assert set(sizes) == set(jobs.OUTPUTS)
    assert sizes["clean_posts"] == tables.raw_posts(spark, data_dir).count()
    assert sizes["top_hashtags"] == hr.top_hashtags(spark, data_dir).count()
    assert sizes["topic_posts"] == hr.topic_post_count(spark, data_dir).first()["count"]
    assert sizes["country_counts"] == cr.posts_by_country(spark, data_dir, out_dir=f"{scratch_dir}/cc").count()
    assert sizes["weekly_topics"] == cr.weekly_topics(spark, data_dir).count()
    assert sizes["classifier_metrics"] == 1
    # The classifier ran on the topic posts just produced, split by id hash.
    topic_rows = spark.read.schema("id long").json(f"{out}/topic_posts.json")
    from tagwave.functions import split as sp

    assert sizes["topic_predictions"] == topic_rows.where(~sp.is_train("id")).count()
    # A rerun replaces every output and reports the same sizes.
    again = {r.output: r.rows for r in jobs.run_all_jobs(spark, data_dir, out_dir=out).collect()}
    assert again == sizes


def test_metrics_of_written_predictions_match_the_evaluation(spark, data_dir, scratch_dir):
    written, metrics = cj.topic_classifier_job(spark, tables.topic_posts(spark, data_dir), f"{scratch_dir}/pred")
    m = metrics.first()
    e = cj.classifier_metrics(spark, data_dir).first()
    assert (m.total, m.correct) == (e.total, e.correct)
    assert abs(m.accuracy - e.accuracy) < 1e-12
    assert written.where(F.col("prediction").isNull()).count() == 0


def test_chain_sizes_match_sql(spark, data_dir, scratch_dir):
    from tests.compare import assert_same, duck

    assert_same(jobs.run_all_jobs(spark, data_dir, out_dir=f"{scratch_dir}/chain"), duck(data_dir), jobs.RUN_ALL_JOBS_SQL)


def test_written_country_report_falls_by_count(spark, data_dir, scratch_dir):
    out = f"{scratch_dir}/ordered"
    jobs.run_all_jobs(spark, data_dir, out_dir=out)
    counts = [r["count"] for r in spark.read.option("header", "true").schema(jobs.COUNTRY_SCHEMA).csv(f"{out}/country_counts").collect()]
    assert len(counts) > 1 and counts == sorted(counts, reverse=True)
