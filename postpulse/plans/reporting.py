"""Build reports, list posts and export files from the hourly store."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.sentiment import sentiment_label
from postpulse.operators.index import get_available_buckets, collect_bucket_starts
from postpulse.operators.keywords import count_keywords, with_shares
from postpulse.operators.report_files import (
    INDEX_SUFFIX,
    get_readable_index_entries,
    render_bucket_files,
)
from postpulse.settings import KEYWORDS
from postpulse.sources import folders
from postpulse.sources.report_folder import PublishedFiles, publish_files, publish_parts
from postpulse.sources.report_store import ReportStore


@dataclass(frozen=True)
class ExportResult:
    """Export summary: the ``ts`` of each exported bucket and whether the index was written."""

    starts: Sequence[int] = ()
    index: bool = False


def get_available_hours(spark: SparkSession, store: ReportStore) -> DataFrame:
    """Return the hours that are both indexed and stored, without scanning any posts."""
    return get_available_buckets(store.index.read(spark), store.buckets.starts(spark))


def build_hour_report(
    spark: SparkSession,
    store: ReportStore,
    until: datetime | None = None,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Return keyword counts and shares for the latest available hour that starts by ``until``."""
    posts = _read_latest_hour(spark, store, until)
    return with_shares(count_keywords(posts, ["ts", "date_range"], keywords))


def get_hour_posts(
    spark: SparkSession, store: ReportStore, until: datetime | None = None
) -> DataFrame:
    """Return the posts used by ``build_hour_report``, labelled Positive or Negative."""
    sentiment = sentiment_label(F.col("prediction")).alias("sentiment")
    return _read_latest_hour(spark, store, until).select("ts", "tweet", sentiment)


def export_report(
    spark: SparkSession,
    store: ReportStore,
    folder: str,
    starts: Sequence[int] | None = None,
) -> ExportResult:
    """Export the given buckets (all by default) as JSON, followed by the index if it has changed.

    Buckets missing from the published index are also exported. This recovers from an interrupted
    export, even if its hours have since left the lookback window.
    """
    files = PublishedFiles.in_folder(spark, folders.make_folder(spark, folder))
    published = get_readable_index_entries(
        files.read_where(F.col("file_name") == store.name + INDEX_SUFFIX)
    )
    entries = store.index.read(spark)
    unpublished_starts = collect_bucket_starts(
        entries.subtract(published.select(entries.columns))
    )

    buckets = store.buckets
    requested_starts = (
        collect_bucket_starts(buckets.starts(spark)) if starts is None else starts
    )
    export_starts = sorted({*requested_starts, *unpublished_starts})
    if export_starts:
        posts = (
            buckets.read(spark)
            if starts is None
            else buckets.read_buckets(spark, export_starts)
        )
        publish_parts(render_bucket_files(posts, store.name), folder)
    if unpublished_starts:
        publish_files(store.index.render(entries), folder)
    return ExportResult(export_starts, index=bool(unpublished_starts))


def _read_latest_hour(
    spark: SparkSession, store: ReportStore, until: datetime | None
) -> DataFrame:
    hours = get_available_hours(spark, store)
    if until is not None:
        hours = hours.filter(F.col("ts") <= until.timestamp())
    ts, date_range = hours.agg(F.max("ts"), F.max_by("date_range", "ts")).first()
    posts = (
        store.buckets.empty(spark)
        if ts is None
        else store.buckets.read_bucket(spark, ts)
    )
    return posts.withColumn("date_range", F.lit(date_range).cast("string"))
