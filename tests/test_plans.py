"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest

from postpulse.queries import (
    archive,
    buckets,
    evaluation,
    examples,
    feed,
    published,
    reports,
    text,
)

# Number of shuffles each query needs. Except for ROC AUC, every shuffle follows a partial aggregation.
EXPECTED_SHUFFLE_COUNTS = {
    archive.audit_late_posts: 1,
    archive.keyword_match_gap: 1,
    archive.local_hour_buckets: 2,
    archive.query_archive_by_sql: 1,
    archive.select_recent_keyword_posts: 0,
    buckets.build_bucket_index: 1,
    buckets.find_unindexed_buckets: 1,
    evaluation.approx_area_under_roc: 1,
    evaluation.area_under_roc: 3,
    evaluation.holdout_accuracy: 1,
    examples.hash_term_counts: 0,
    examples.split_train_test: 0,
    feed.audit_feed_messages: 1,
    feed.parse_post_times: 0,
    published.reconcile_published_files: 1,
    reports.approx_arrival_delay: 1,
    reports.approx_distinct_keyword_texts: 1,
    reports.hourly_keyword_sentiment: 1,
    reports.keyword_sentiment_by_width: 2,
    reports.tag_post_keywords: 0,
    reports.trailing_keyword_sentiment: 2,
    text.normalize_post_text: 0,
    text.tokenize_sentences: 0,
}


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(query):
        query(spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query", EXPECTED_SHUFFLE_COUNTS, ids=lambda query: query.__name__
)
def test_no_extra_shuffles_cartesian_products_or_python_udfs(plan_of, query):
    plan = plan_of(query)
    # Ignore round-robin exchanges: they only repartition tiny tables across the cores.
    assert (
        len(re.findall(r"\bExchange (?!RoundRobin)", plan))
        == EXPECTED_SHUFFLE_COUNTS[query]
    )
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|MapInArrow", plan)


@pytest.mark.parametrize(
    "query, parser",
    [
        (feed.audit_feed_messages, "from_json"),
        (archive.select_recent_keyword_posts, "from_json"),
        (examples.hash_term_counts, "regexp_extract_all"),
    ],
)
def test_each_line_is_parsed_once(plan_of, query, parser):
    assert plan_of(query).count(parser) == 1


def test_scan_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of(buckets.build_bucket_index)
    assert "ReadSchema: struct<created_at:timestamp>" in plan
    assert "PushedFilters: [IsNotNull(created_at)]" in plan


def test_preview_applies_limit_before_shuffle(plan_of):
    plan = plan_of(evaluation.preview_predictions)
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_roc_auc_avoids_range_partitioning(plan_of):
    assert "rangepartitioning" not in plan_of(evaluation.area_under_roc)


def test_watchlist_report_uses_only_equi_joins(plan_of):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", plan_of(reports.watchlist_sentiment)
    )
