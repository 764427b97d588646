"""Tests for keyword, watchlist and lateness report behavior not covered by the reference SQL."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from postpulse.operators import keywords, timeline
from postpulse.operators.watchlists import count_watchlist_sentiment
from postpulse.queries import reports, reports_sql
from postpulse.sources.tables import read_table
from tests.plain_python import floor_to_epoch_hour, find_keywords
from tests.support import (
    assert_same_rows,
    at,
    collect_multiset,
    to_epoch_seconds,
    make_df,
    records,
    run_sql,
    read_table_rows,
)


@pytest.fixture
def one_post(spark):
    row = (at("2025-11-03 23:10"), "Swamp swamp", 4.0)
    return make_df(
        spark, "created_at timestamp, tweet string, prediction double", [row]
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_watchlist_over_broadcast_limit_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    posts, terms = (
        read_table(spark, data_dir, name) for name in ("scored_posts", "watch_terms")
    )
    total_chars = sum(
        len(row["keyword"] or "") for row in read_table_rows(data_dir, "watch_terms")
    )

    report = count_watchlist_sentiment(
        posts, terms, max_broadcast_bytes=total_chars // 8
    )

    assert_same_rows(
        report.toArrow(), run_sql(reports_sql.WATCHLIST_SENTIMENT, data_dir)
    )


def test_overlapping_phrases_each_count_once_per_post(spark):
    phrases = [
        "drain the swamp",
        "the swamp",
        "Swamp",
        "amp",
        "swamp the",
        "aa",
        "aaa",
        "e s",
        "x",
    ]
    tweets = [
        "Drain the swamp the SWAMP",
        "aaaa",
        "aa ramp",
        "the  swamp",
        "drain the swam",
        "",
    ]
    rows = [
        (at("2025-11-03 23:10"), tweet, float(n % 2)) for n, tweet in enumerate(tweets)
    ]
    posts = make_df(
        spark, "created_at timestamp, tweet string, prediction double", rows
    )
    terms = make_df(
        spark, "watchlist string, keyword string", [("list", p) for p in phrases]
    )

    def count_matching(phrase, texts):
        return sum(phrase.lower() in tweet.lower() for tweet in texts)

    assert collect_multiset(
        count_watchlist_sentiment(posts, terms).select(
            "keyword", "positive", "negative"
        )
    ) == {
        (p.lower(), count_matching(p, tweets[1::2]), count_matching(p, tweets[::2])): 1
        for p in phrases
    }


def test_duplicate_keywords_are_reported_once(one_post):
    hour = to_epoch_seconds("2025-11-03 23:00")
    counts = keywords.count_hourly_sentiment(one_post, ["SWAMP", "swamp", "it's"])
    assert collect_multiset(counts) == {
        (hour, "swamp", 1, 0): 1,
        (hour, "it's", 0, 0): 1,
    }


@pytest.mark.parametrize("unusable", [[], ["swamp", ""]])
def test_rejects_invalid_keywords(one_post, unusable):
    with pytest.raises(ValueError, match="keyword"):
        keywords.count_hourly_sentiment(one_post, unusable)


def test_rejects_unknown_bucket_width(one_post):
    with pytest.raises(ValueError, match="unknown bucket width '2h'"):
        keywords.count_sentiment_by_width(one_post, ["1h", "2h"])


@pytest.mark.parametrize("hours", [-1, 0, 1, 2])
def test_explode_trailing_hours_emits_one_row_per_hour(one_post, hours):
    exploded_df = timeline.explode_trailing_hours(
        one_post, F.col("created_at"), hours
    ).select("spread_at")
    assert collect_multiset(exploded_df) == {
        (at("2025-11-03 23:10") + timedelta(hours=n),): 1 for n in range(hours)
    }


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_approx_distinct_text_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    texts_by_group = defaultdict(list)
    for post in read_table_rows(data_dir, "scored_posts"):
        for keyword in find_keywords(post["tweet"] or "") if post["created_at"] else []:
            texts_by_group[floor_to_epoch_hour(post["created_at"]), keyword].append(
                post["tweet"]
            )

    rows = records(reports.approx_distinct_keyword_texts(spark, data_dir))

    assert sorted((row["ts"], row["keyword"]) for row in rows) == sorted(texts_by_group)
    for row in rows:
        texts = texts_by_group[row["ts"], row["keyword"]]
        assert 1 <= row["distinct_texts"] <= row["posts"] == len(texts)
        assert row["distinct_texts"] == pytest.approx(len(set(texts)), rel=0.05, abs=2)


def test_approx_distinct_text_count_is_accurate_on_large_skewed_input(spark):
    text = F.concat(F.lit("swamp "), F.greatest("id", F.lit(200_000)))
    posts = spark.range(600_000).withColumns(
        {"tweet": text, "created_at": F.lit(at("2025-11-03"))}
    )
    row = keywords.estimate_distinct_texts(posts).first()
    assert row.posts == 600_000 and row.distinct_texts == pytest.approx(
        400_000, rel=0.03
    )


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_delay_percentiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    delays_by_date = defaultdict(list)
    for post in read_table_rows(data_dir, "scored_posts"):
        if post["created_at"]:
            delay = (post["arrived_at"] - post["created_at"]) // timedelta(seconds=1)
            delays_by_date[post["arrived_at"].date()].append(delay)

    rows = records(reports.approx_arrival_delay(spark, data_dir))

    assert sorted(row["arrival_date"] for row in rows) == sorted(delays_by_date)
    for row in rows:
        delays = sorted(delays_by_date[row["arrival_date"]])
        assert (row["posts"], row["max_delay"]) == (len(delays), delays[-1])
        tolerance = 0.001 * len(delays) + 1
        for name, quantile in timeline.DELAY_PERCENTILES.items():
            min_rank = bisect_left(delays, row[name]) + 1
            max_rank = bisect_right(delays, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(delays)
                <= max_rank + tolerance
            )
