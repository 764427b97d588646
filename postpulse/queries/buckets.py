"""Queries for the hourly store, its index and its exports."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.sentiment import sentiment_label
from postpulse.operators.index import (
    get_available_buckets,
    build_index,
    unindexed_buckets,
)
from postpulse.operators.posts import earliest_open_hour
from postpulse.operators.report_files import parse_exported_triples, render_bucket_files
from postpulse.queries.inputs import AS_OF, load_bucketed_posts
from postpulse.sources import folders
from postpulse.sources.buckets import BucketStore
from postpulse.sources.index_store import IndexStore
from postpulse.sources.report_folder import publish_parts, read_published_files
from postpulse.sources.scored_csv import read_scored_csv, write_scored_csv
from postpulse.sources.tables import read_table

CHOSEN_HOUR = datetime(2025, 11, 3, 22, tzinfo=UTC)

# Time of the first of two writes to the same store; the second is at AS_OF.
FIRST_WRITE_AT = datetime(2025, 11, 3, 21, 30, tzinfo=UTC)

_STORED_COLUMNS = "post_id bigint, tweet string, prediction double"


def build_bucket_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index entry for each hour that has a scored post."""
    return build_index(load_bucketed_posts(spark, data_dir))


def find_unindexed_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored hours missing from the index, e.g. after a failure before the index write."""
    index = read_table(spark, data_dir, "bucket_index")
    return unindexed_buckets(load_bucketed_posts(spark, data_dir), index)


def list_available_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hours that are both indexed and stored, flagging the latest one."""
    index = read_table(spark, data_dir, "bucket_index")
    return get_available_buckets(index, load_bucketed_posts(spark, data_dir))


def merge_bucket_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the existing index as JSON, upsert an entry for each stored hour, and read it back."""
    index_store = IndexStore(folders.make_work_folder(spark, "index"))
    index_store.merge(read_table(spark, data_dir, "bucket_index"))
    index_store.merge(build_index(load_bucketed_posts(spark, data_dir)))
    return index_store.read(spark)


def replace_stored_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an initial snapshot, overwrite the recent hours, and return the resulting rows."""
    store = BucketStore(
        folders.make_work_folder(spark, "buckets"), f"{_STORED_COLUMNS}, write_no int"
    )
    posts = load_bucketed_posts(spark, data_dir)
    initial = posts.filter(F.col("arrived_at") < FIRST_WRITE_AT)
    recent = posts.filter(
        F.col("created_at") >= F.timestamp_seconds(F.lit(earliest_open_hour(AS_OF)))
    )
    store.replace(initial.withColumn("write_no", F.lit(1)))
    store.replace(recent.withColumn("write_no", F.lit(2)))
    return store.read(spark).select("ts", "post_id", "tweet", "prediction", "write_no")


def list_hour_posts(
    spark: SparkSession, data_dir: str, hour: datetime = CHOSEN_HOUR
) -> DataFrame:
    """Store the scored posts by hour and return one hour's posts, labelled Positive or Negative."""
    store = BucketStore(folders.make_work_folder(spark, "buckets"), _STORED_COLUMNS)
    store.replace(load_bucketed_posts(spark, data_dir))
    posts = store.read_bucket(spark, int(hour.timestamp()))
    return posts.select(
        "post_id", "tweet", sentiment_label(F.col("prediction")).alias("sentiment")
    )


def export_bucket_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each hour as JSON arrays of triples, then read back and parse the files."""
    folder = folders.make_work_folder(spark, "export")
    publish_parts(render_bucket_files(load_bucketed_posts(spark, data_dir)), folder)
    return parse_exported_triples(read_published_files(spark, folder))


def export_scored_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scored posts as CSV and read them back."""
    folder = folders.make_work_folder(spark, "export")
    write_scored_csv(
        read_table(spark, data_dir, "scored_posts", spread=True), folder, batch="all"
    )
    return read_scored_csv(spark, folder)
