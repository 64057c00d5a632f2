"""Plan shapes: no Python UDFs, top-k and group limits, pruned scans, checked broadcasts."""

import contextlib
import io

import pytest

from tagwave.plans import classifier_jobs as cj
from tagwave.plans import country_reports as cr
from tagwave.plans import hashtag_reports as hr
from tagwave.plans import quality_reports as qr


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


LAZY = [
    hr.top_hashtags, hr.top_hashtags_per_country, hr.weekly_topics_all_weeks, hr.topic_post_count,
    hr.hashtag_cooccurrence, hr.trending_hashtags, cr.weekly_topics, cr.posts_per_user, qr.validate_raw_posts,
    cj.classifier_metrics, cj.label_top_words, cj.classifier_cross_validation,
]


@pytest.mark.parametrize("job", LAZY, ids=[j.__name__ for j in LAZY])
def test_no_python_udf(spark, data_dir, job):
    text = plan(job(spark, data_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_global_top_k_is_not_a_full_sort(spark, data_dir):
    text = plan(hr.top_hashtags(spark, data_dir))
    assert "TakeOrderedAndProject" in text
    assert "ReadSchema: struct<entities:struct<hashtags:array<struct<text:string>>>>" in text


def test_per_group_top_k_limits_before_the_shuffle(spark, data_dir):
    text = plan(hr.top_hashtags_per_country(spark, data_dir))
    assert text.count("WindowGroupLimit") >= 2


def test_topic_assignment_has_no_join(spark, data_dir):
    text = plan(hr.topic_post_count(spark, data_dir))
    assert "Join" not in text.split("===== Subqueries =====")[0]
    assert "Subquery" in text


def test_classifier_broadcasts_checked_model(spark, data_dir):
    text = plan(cj.classifier_metrics(spark, data_dir))
    assert "BroadcastHashJoin" in text


def test_delivery_checks_combine_copies_before_each_shuffle(spark, data_dir):
    text = plan(qr.duplicate_post_ids(spark, data_dir))
    tree = text.split("\n\n")[0].splitlines()
    exchanges = [i for i, line in enumerate(tree) if "Exchange" in line]
    assert exchanges
    for i in exchanges:
        assert "HashAggregate" in tree[i + 1]
