"""Jobs that populate the hourly store with predictions from a trained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.execution import run_concurrently
from postpulse.operators.posts import decode_archive_lines
from postpulse.plans.end_to_end import build_report_from_feed
from postpulse.plans.refresh import RefreshJob, publish_posts
from postpulse.plans.reporting import build_hour_report
from postpulse.queries.inputs import (
    AS_OF,
    load_labelled_corpus,
    train_and_save_model,
    load_bucketed_posts,
)
from postpulse.sources import folders
from postpulse.sources.archive import Archive
from postpulse.sources.rejects import write_by_outcome
from postpulse.sources.report_store import ReportStore
from postpulse.sources.tables import read_table, stream_table
from postpulse.streaming.ingest import start_ingest
from postpulse.streaming.runner import make_catch_up_run, await_termination


def feed_to_keyword_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment counts per hour and keyword from the raw feed and the labelled CSV."""
    feed = read_table(spark, data_dir, "feed_messages", spread=True)
    corpus = load_labelled_corpus(spark, data_dir)
    return build_report_from_feed(
        feed, corpus, folders.make_work_folder(spark, "report")
    )


def refresh_hourly_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the store with earlier refresh output, run one refresh, and return its posts."""
    folder = folders.make_work_folder(spark, "refresh")
    store = ReportStore(folder, "line_id bigint, tweet string, prediction double")
    existing_posts = load_bucketed_posts(spark, data_dir).withColumn(
        "line_id", F.lit(None).cast("bigint")
    )
    model_folder, *_ = run_concurrently(
        spark,
        lambda: train_and_save_model(spark, data_dir),
        lambda: store.buckets.replace(existing_posts),
        lambda: store.index.merge(read_table(spark, data_dir, "bucket_index")),
    )

    lines = read_table(spark, data_dir, "archive_lines", spread=True)
    RefreshJob(model_folder, store).from_lines(
        lines, folders.join(folder, "run"), AS_OF
    )
    # Safe to broadcast: the index is one JSON file with a row per hour, regardless of post volume.
    posts = store.buckets.read(spark).join(
        F.broadcast(store.index.read(spark)), "ts", "left"
    )
    return posts.select("ts", "line_id", "tweet", "prediction", "date_range")


def rescore_archive_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all buckets and the index by scoring the full archive; return the stored posts."""
    folder = folders.make_work_folder(spark, "backfill")
    decoded = decode_archive_lines(
        read_table(spark, data_dir, "archive_lines", spread=True)
    )
    model_folder, lines = run_concurrently(
        spark,
        lambda: train_and_save_model(spark, data_dir),
        lambda: write_by_outcome(decoded, folders.join(folder, "run")),
    )

    schema = "line_id bigint, tweet string, probability double, prediction double"
    store = ReportStore(folder, schema)
    publish_posts(lines.accepted, model_folder, store)
    return store.buckets.read(spark).select(
        "line_id", "ts", "probability", "prediction"
    )


def report_from_live_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the production pipeline: ingest the topic, refresh the store, report the latest hour."""
    folder = folders.make_work_folder(spark, "deployment")
    archive = Archive(folders.join(folder, "archive"))
    store = ReportStore(folder)
    records = stream_table(spark, data_dir, "topic_records").select("payload")
    model_folder, _ = run_concurrently(
        spark,
        lambda: train_and_save_model(spark, data_dir),
        lambda: await_termination(
            start_ingest(records, archive, make_catch_up_run(folder))
        ),
    )
    RefreshJob(model_folder, store).from_archive(spark, archive, AS_OF)
    return build_hour_report(spark, store, AS_OF)
