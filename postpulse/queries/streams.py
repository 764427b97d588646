"""Streaming queries for scoring and hourly aggregation."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators.keywords import total_posts
from postpulse.queries.inputs import train_and_save_model
from postpulse.sources import folders
from postpulse.sources.scored_csv import SCORED_CSV_SCHEMA, read_scored_csv
from postpulse.sources.tables import read_table, stream_table
from postpulse.streaming import hourly
from postpulse.streaming.replay import replay
from postpulse.streaming.runner import make_catch_up_run, await_termination
from postpulse.streaming.scoring import start_csv_scoring, start_live_sentiment


def score_stream_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic's posts as a stream, append them to a CSV sink, and return its rows."""
    folder = folders.make_work_folder(spark, "scoring")
    csv_folder, rejects_folder = (
        folders.join(folder, name) for name in ("csv", "rejects")
    )
    schema = f"record_id bigint, {SCORED_CSV_SCHEMA}"
    model_folder = train_and_save_model(spark, data_dir)
    records = stream_table(spark, data_dir, "topic_records")
    await_termination(
        start_csv_scoring(
            records,
            model_folder,
            csv_folder,
            rejects_folder,
            make_catch_up_run(folder),
            schema,
        )
    )
    return read_scored_csv(spark, csv_folder, schema)


def stream_keyword_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the scored posts as a stream and return the counts per hour and keyword."""
    folder = folders.make_work_folder(spark, "keyword-counts")
    topic_folder, counts_folder = (
        folders.join(folder, name) for name in ("topic", "counts")
    )
    replay(
        read_table(spark, data_dir, "scored_posts"),
        "arrived_at",
        topic_folder,
        lambda posts: [
            hourly.start_keyword_counts(posts, counts_folder, make_catch_up_run(folder))
        ],
    )
    return hourly.read_keyword_counts(spark, counts_folder)


def stream_publish_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the scored posts as a stream and return totals for the closed hourly windows.

    The replay is in strict arrival order, so no allowance for out-of-order records is needed.
    """
    folder = folders.make_work_folder(spark, "closed-hours")
    topic_folder, totals_folder, rejects_folder = (
        folders.join(folder, name) for name in ("topic", "totals", "rejects")
    )
    replay(
        read_table(spark, data_dir, "scored_posts"),
        "arrived_at",
        topic_folder,
        lambda posts: hourly.start_closed_hours(
            posts,
            totals_folder,
            rejects_folder,
            make_catch_up_run(folder),
            disorder=timedelta(0),
        ),
    )
    return hourly.read_closed_hours(spark, totals_folder)


def stream_live_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic through streaming decoding, scoring and aggregation; return the counts."""
    folder = folders.make_work_folder(spark, "live")
    topic_folder, counts_folder, rejects_folder = (
        folders.join(folder, name) for name in ("topic", "counts", "rejects")
    )
    model_folder = train_and_save_model(spark, data_dir)
    replay(
        read_table(spark, data_dir, "topic_records", spread=True),
        "appended_at",
        topic_folder,
        lambda records: start_live_sentiment(
            records,
            model_folder,
            counts_folder,
            rejects_folder,
            make_catch_up_run(folder),
        ),
    )
    keyword_counts = hourly.read_keyword_counts(spark, counts_folder)
    return keyword_counts.select(
        "ts", "keyword", total_posts().alias("posts"), "positive", "negative"
    )
