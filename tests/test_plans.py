"""Physical plans keep the properties the jobs are designed for."""

from __future__ import annotations

import pytest

from khabar.plans import corpus_jobs, feed_jobs, message_jobs, model_jobs, page_jobs
from tests.conftest import data_dir

SF = data_dir("sf0.001")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_page_filters_and_columns_reach_the_scan(spark):
    plan = plan_of(page_jobs.extract_anchor_headlines(spark, SF))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "html" in line)
    assert "EqualTo(status,200)" in scan and "IsNull(category_id)" in scan
    assert "content_type" not in scan and "url" not in scan


def test_group_limits_run_before_the_shuffle(spark):
    plan = plan_of(corpus_jobs.cap_titles_per_topic(spark, SF))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    lines = plan.splitlines()
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert partial > exchange  # printed below the exchange: it runs before it


BATCH_JOBS = [
    corpus_jobs.topic_distribution, corpus_jobs.title_word_frequencies, corpus_jobs.shuffle_corpus,
    corpus_jobs.titles_for_topic, corpus_jobs.site_topic_mix, corpus_jobs.near_duplicate_titles,
    message_jobs.top_headlines, message_jobs.query_registered_views, message_jobs.cross_site_shared_headlines,
    message_jobs.stream_late_records_batch, message_jobs.site_daily_headline_churn,
    page_jobs.extraction_yield_per_page, page_jobs.extract_archive_titles,
    feed_jobs.feed_daily_change, feed_jobs.feed_latest_value_per_code,
    model_jobs.tfidf_weights, model_jobs.idf_vocabulary, model_jobs.top_words_per_topic,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda f: f.__name__)
def test_no_cartesian_products(spark, job):
    plan = plan_of(job(spark, SF))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
