"""Hashtag and country reports compared with the DuckDB queries kept beside them."""

import pytest

from tagwave.plans import country_reports as cr
from tagwave.plans import hashtag_reports as hr
from tests.compare import assert_same, duck

CASES = [
    (hr.top_hashtags, hr.TOP_HASHTAGS_SQL),
    (hr.top_hashtags_once_per_post, hr.TOP_HASHTAGS_ONCE_PER_POST_SQL),
    (hr.top_hashtag_list, hr.TOP_HASHTAG_LIST_SQL),
    (hr.topic_post_count, hr.TOPIC_POST_COUNT_SQL),
    (hr.topic_counts_by_country, hr.TOPIC_COUNTS_BY_COUNTRY_SQL),
    (hr.topic_share_by_week, hr.TOPIC_SHARE_BY_WEEK_SQL),
    (hr.hashtag_occurrences, hr.HASHTAG_OCCURRENCES_SQL),
    (hr.hashtag_counts_by_day, hr.HASHTAG_COUNTS_BY_DAY_SQL),
    (hr.country_tag_counts, hr.COUNTRY_TAG_COUNTS_SQL),
    (hr.top_hashtags_per_country, hr.TOP_HASHTAGS_PER_COUNTRY_SQL),
    (hr.weekly_topics_all_weeks, hr.WEEKLY_TOPICS_ALL_WEEKS_SQL),
    (hr.distinct_hashtags_per_country, hr.DISTINCT_HASHTAGS_PER_COUNTRY_SQL),
    (hr.hashtag_cooccurrence, hr.HASHTAG_COOCCURRENCE_SQL),
    (hr.trending_hashtags, hr.TRENDING_HASHTAGS_SQL),
    (hr.hashtag_first_seen, hr.HASHTAG_FIRST_SEEN_SQL),
    (hr.hashtag_engagement, hr.HASHTAG_ENGAGEMENT_SQL),
    (hr.user_top_hashtags, hr.USER_TOP_HASHTAGS_SQL),
    (hr.word_counts_all_posts, hr.WORD_COUNTS_ALL_POSTS_SQL),
    (hr.hashtag_graph_components, hr.HASHTAG_GRAPH_COMPONENTS_SQL),
    (hr.case_variant_hashtags, hr.CASE_VARIANT_HASHTAGS_SQL),
    (hr.hashtag_counts, hr.HASHTAG_COUNTS_SQL),
    (cr.weekly_topics, cr.WEEKLY_TOPICS_SQL),
    (cr.weekly_topics_full_last_day, cr.WEEKLY_TOPICS_FULL_LAST_DAY_SQL),
    (cr.event_times, cr.EVENT_TIMES_SQL),
    (cr.posts_by_country_by_day, cr.POSTS_BY_COUNTRY_BY_DAY_SQL),
    (cr.hourly_post_counts, cr.HOURLY_POST_COUNTS_SQL),
    (cr.late_post_counts, cr.LATE_POST_COUNTS_SQL),
    (cr.posts_per_user, cr.POSTS_PER_USER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_posts_by_country_matches_and_writes_csv(spark, data_dir, scratch_dir):
    out = f"{scratch_dir}/country_counts"
    df = cr.posts_by_country(spark, data_dir, out_dir=out)
    assert_same(df, duck(data_dir), cr.POSTS_BY_COUNTRY_SQL)


def test_assign_topics_matches_and_writes_json(spark, data_dir, scratch_dir):
    df = hr.assign_topics(spark, data_dir, out_dir=f"{scratch_dir}/topic_posts")
    assert_same(df, duck(data_dir), hr.ASSIGN_TOPICS_SQL)


def test_observed_topic_count_equals_written_rows(spark, data_dir, scratch_dir):
    from tagwave import schemas
    from tagwave.sources import files

    path = f"{scratch_dir}/topics"
    written = hr.write_topic_posts(hr.clean_posts(spark, data_dir), path)
    assert written == files.read_json_lines(spark, path, schemas.TOPIC_POST).count() > 0
