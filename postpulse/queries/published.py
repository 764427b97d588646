"""Queries that read, import, reconcile and repair published report files."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.keywords import with_shares
from postpulse.operators.published import (
    count_latest_hour_sentiment,
    mark_latest,
    published_posts,
    published_sentiment,
    reconcile_files,
    repair_indexes,
)
from postpulse.operators.report_files import (
    explode_index_entries,
    parse_index_files,
    get_readable_index_entries,
)
from postpulse.plans.importing import import_published_posts
from postpulse.sources import folders
from postpulse.sources.rejects import write_by_outcome
from postpulse.sources.report_folder import (
    PublishedFiles,
    publish_files,
    read_published_files,
)
from postpulse.sources.tables import read_table

LISTED_HOUR = datetime(2025, 11, 3, 21, tzinfo=UTC)


def report_latest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published report's keyword counts for its latest available hour."""
    return with_shares(
        count_latest_hour_sentiment(_load_published_files(spark, data_dir))
    ).drop("negative_share")


def report_published_hours(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return keyword counts and shares for every available hour of each report.

    Files are read from ``folder`` if given, otherwise from the ``report_files`` table.
    """
    return mark_latest(
        with_shares(published_sentiment(_load_published_files(spark, data_dir, folder)))
    )


def list_published_posts(
    spark: SparkSession,
    data_dir: str,
    hour: datetime | None = LISTED_HOUR,
    folder: str | None = None,
) -> DataFrame:
    """List each report's posts for ``hour`` (latest if ``None``), labelled Positive or Negative.

    Files are read from ``folder`` if given, otherwise from the ``report_files`` table.
    """
    posts = published_posts(_load_published_files(spark, data_dir, folder), hour=hour)
    return posts.withColumn("element_no", F.col("element_no").cast("int")).drop("ts")


def import_bucket_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all readable bucket files into a table that can be queried by hour, and return it."""
    folder = folders.join(folders.make_work_folder(spark, "import"), "posts")
    imported = import_published_posts(_files(spark, data_dir), folder)
    return imported.accepted.select("report", "ts", "element_no", "tweet", "prediction")


def import_index_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all readable index files into one table, with a row per report and hour."""
    folder = folders.join(folders.make_work_folder(spark, "import"), "indexes")
    return explode_index_entries(
        write_by_outcome(parse_index_files(_files(spark, data_dir)), folder).accepted
    )


def reconcile_published_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each bucket file as ok, missing, unreadable or unlisted."""
    return reconcile_files(_files(spark, data_dir))


def repair_report_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a repaired index file for each report, and return the entries read back from them."""
    folder = folders.make_work_folder(spark, "repair")
    publish_files(repair_indexes(_files(spark, data_dir)), folder)
    return get_readable_index_entries(read_published_files(spark, folder))


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_files")


def _load_published_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> PublishedFiles:
    if folder is None:
        return PublishedFiles(_files(spark, data_dir))
    return PublishedFiles.in_folder(spark, folder)
