"""Every query whose result SQL can state gives exactly what DuckDB gives."""

import pytest

from postpulse.queries import (
    archive,
    archive_sql,
    buckets,
    buckets_sql,
    evaluation,
    evaluation_sql,
    examples,
    examples_sql,
    feed,
    feed_sql,
    published,
    published_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    text,
    text_sql,
)
from tests.support import assert_same_rows, map_concurrently, run_sql

REFERENCE_SQL = {
    feed.audit_feed_messages: feed_sql.MESSAGE_AUDIT,
    feed.parse_post_times: feed_sql.POST_TIMES,
    feed.relay_topic_feed: feed_sql.RELAYED_MESSAGES,
    feed.ingest_topic_to_archive: feed_sql.INGESTED_POSTS,
    feed.resume_ingest_after_stop: feed_sql.POSTS_BY_RUN,
    feed.compact_archive_days: feed_sql.POSTS_AFTER_COMPACTION,
    feed.stream_batch_counts: feed_sql.TRAFFIC_BY_MINUTE,
    archive.import_archive_lines: archive_sql.IMPORTED_POSTS,
    archive.append_batches_to_archive: archive_sql.ACCUMULATED_POSTS,
    archive.query_archive_by_sql: archive_sql.DAILY_MENTIONS,
    archive.select_recent_keyword_posts: archive_sql.DUE_POSTS,
    archive.local_hour_buckets: archive_sql.POSTS_BY_LOCAL_HOUR,
    archive.keyword_match_gap: archive_sql.MATCH_GAP,
    archive.audit_late_posts: archive_sql.LATENESS_AUDIT,
    reports.hourly_keyword_sentiment: reports_sql.HOURLY_SENTIMENT,
    reports.keyword_sentiment_by_width: reports_sql.SENTIMENT_BY_WIDTH,
    reports.trailing_keyword_sentiment: reports_sql.TRAILING_SENTIMENT,
    reports.watchlist_sentiment: reports_sql.WATCHLIST_SENTIMENT,
    reports.tag_post_keywords: reports_sql.TAGGED_POSTS,
    reports.spread_posts_over_hours: reports_sql.SPREAD_POSTS,
    buckets.build_bucket_index: buckets_sql.NEW_INDEX,
    buckets.find_unindexed_buckets: buckets_sql.UNINDEXED_BUCKETS,
    buckets.list_available_buckets: buckets_sql.AVAILABLE_BUCKETS,
    buckets.merge_bucket_index: buckets_sql.MERGED_INDEX,
    buckets.replace_stored_buckets: buckets_sql.STORE_AFTER_TWO_WRITES,
    buckets.list_hour_posts: buckets_sql.POSTS_OF_CHOSEN_HOUR,
    buckets.export_bucket_files: buckets_sql.EXPORTED_TRIPLES,
    buckets.export_scored_csv: buckets_sql.EXPORTED_CSV_ROWS,
    published.report_latest_hour: published_sql.LATEST_HOUR_SENTIMENT,
    published.report_published_hours: published_sql.SENTIMENT_OF_ALL_HOURS,
    published.list_published_posts: published_sql.POSTS_OF_LISTED_HOUR,
    published.import_bucket_files: published_sql.IMPORTED_TRIPLES,
    published.import_index_files: published_sql.IMPORTED_ENTRIES,
    published.reconcile_published_files: published_sql.FILE_STATUSES,
    published.repair_report_indexes: published_sql.REPAIRED_ENTRIES,
    text.normalize_post_text: text_sql.SENTENCES,
    text.normalize_post_text_tagged: text_sql.TAGGED_SENTENCES,
    text.mask_post_markup: text_sql.MASKED_MARKUP,
    text.strip_post_characters: text_sql.STRIPPED_CHARACTERS,
    text.tokenize_sentences: text_sql.SENTENCE_WORDS,
    examples.load_labelled_csv: examples_sql.LABELLED_LINE_STATUSES,
    examples.load_polarity_csv: examples_sql.POLARITY_LINE_STATUSES,
    examples.index_and_restore_labels: examples_sql.INDEXED_LABELS,
    examples.index_categorical_features: examples_sql.TERM_CATEGORIES,
    evaluation.holdout_accuracy: evaluation_sql.ACCURACY,
    evaluation.class_recall: evaluation_sql.RECALL_BY_CLASS,
    evaluation.misclassified_examples: evaluation_sql.WRONG_PREDICTIONS,
    evaluation.preview_predictions: evaluation_sql.FIRST_PREDICTIONS,
    evaluation.area_under_roc: evaluation_sql.ROC_AREA,
    streams.stream_keyword_sentiment: streams_sql.ON_TIME_KEYWORD_COUNTS,
    streams.stream_publish_closed_hours: streams_sql.CLOSED_HOUR_TOTALS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_its_sql(spark, query, medium_dir, awkward_dir, empty_dir):
    def compare(data_dir):
        assert_same_rows(
            query(spark, data_dir).toArrow(), run_sql(REFERENCE_SQL[query], data_dir)
        )

    map_concurrently(spark, compare, [medium_dir, awkward_dir, empty_dir])
