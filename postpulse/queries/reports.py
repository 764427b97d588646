"""Keyword sentiment and arrival delay reports over the scored posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.times import BUCKET_WIDTHS
from postpulse.operators import keywords, timeline, watchlists
from postpulse.sources.tables import read_table

TRAILING_HOURS = 3


def hourly_keyword_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the core report: positive and negative post counts and shares per hour and keyword."""
    return keywords.with_shares(
        keywords.count_hourly_sentiment(_read_scored_posts(spark, data_dir))
    )


def keyword_sentiment_by_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keyword counts for every supported bucket width, with date range labels."""
    return keywords.count_sentiment_by_width(
        _read_scored_posts(spark, data_dir), list(BUCKET_WIDTHS)
    )


def trailing_keyword_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum keyword counts over a trailing three-hour window."""
    return keywords.count_trailing_sentiment(
        _read_scored_posts(spark, data_dir), TRAILING_HOURS
    )


def watchlist_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly sentiment counts for every watchlist keyword and phrase."""
    watch_terms = read_table(spark, data_dir, "watch_terms")
    return watchlists.count_watchlist_sentiment(
        _read_scored_posts(spark, data_dir), watch_terms
    )


def tag_post_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per post and matching keyword."""
    tagged = keywords.tag_keywords(_read_scored_posts(spark, data_dir))
    return tagged.select("post_id", "keyword", "created_at", "prediction")


def spread_posts_over_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each timestamped prediction into rows for its own hour and the next two."""
    posts = _read_scored_posts(spark, data_dir)
    exploded = timeline.explode_trailing_hours(
        posts, F.col("created_at"), TRAILING_HOURS
    )
    return exploded.select("post_id", "shift_hours", "spread_at", "prediction")


def approx_distinct_keyword_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct texts per hour and keyword."""
    return keywords.estimate_distinct_texts(_read_scored_posts(spark, data_dir))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily arrival delay percentiles, for sizing the look-back window."""
    return timeline.estimate_arrival_delay(_read_scored_posts(spark, data_dir))


def _read_scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_posts")
