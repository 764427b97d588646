"""Queries that audit, relay and ingest the raw feed and the topic."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions.times import format_archive_time
from postpulse.operators.messages import audit_messages, parse_message_times
from postpulse.operators.posts import POST_COLUMNS
from postpulse.sources import folders
from postpulse.sources.archive import Archive
from postpulse.sources.tables import SCHEMAS, read_table, stream_table
from postpulse.sources.topics import FolderTopic
from postpulse.streaming.ingest import (
    read_traffic,
    start_ingest,
    start_relay,
    start_traffic_monitor,
)
from postpulse.streaming.replay import replay
from postpulse.streaming.runner import make_catch_up_run, await_termination

# The restart simulation stops after ingesting the records appended before this time.
STOP_AT = datetime(2025, 11, 3, 22, 30, tzinfo=UTC)

# The nightly compaction runs at this time and covers all earlier days.
COMPACT_AT = datetime(2025, 11, 3, tzinfo=UTC)


def audit_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts, delete notices and each type of invalid message per landing hour."""
    feed = read_table(spark, data_dir, "feed_messages", spread=True)
    return audit_messages(feed, by="hour_folder")


def parse_post_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's time string into a timestamp, its minute and the archive format."""
    feed = read_table(spark, data_dir, "feed_messages", spread=True)
    return parse_message_times(feed.select("message_id", "payload"))


def relay_topic_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed through the relay and return the published messages."""
    folder = folders.make_work_folder(spark, "relay")
    feed = stream_table(spark, data_dir, "feed_messages").select(
        "message_id", "payload"
    )
    topic = FolderTopic(folders.join(folder, "topic"), feed.schema.toDDL())
    await_termination(
        start_relay(
            feed, topic, folders.join(folder, "rejects"), make_catch_up_run(folder)
        )
    )
    return topic.read(spark)


def ingest_topic_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a JSON Lines archive and return the archived posts."""
    folder = folders.make_work_folder(spark, "ingest")
    archive = Archive(folders.join(folder, "archive"), "json", "record_id bigint")
    records = stream_table(spark, data_dir, "topic_records").select(
        "record_id", "payload"
    )
    await_termination(start_ingest(records, archive, make_catch_up_run(folder)))
    posts = archive.read(spark).select("record_id", *POST_COLUMNS)
    return posts.withColumn("created_at", format_archive_time(F.col("created_at")))


def resume_ingest_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic in three runs sharing a checkpoint, and tag each post with its run.

    Run 1 reads the records before ``STOP_AT``, run 2 reads the rest, and run 3 has no new input.
    """
    folder = folders.make_work_folder(spark, "restart")
    topic = FolderTopic(folders.join(folder, "topic"), SCHEMAS["topic_records"])
    archive = Archive(
        folders.join(folder, "archive"), extra_columns="record_id bigint, run int"
    )

    def run_ingest(run_number: int) -> None:
        stream = topic.stream(spark).select(
            "record_id", F.lit(run_number).alias("run"), "payload"
        )
        await_termination(start_ingest(stream, archive, make_catch_up_run(folder)))

    records = read_table(spark, data_dir, "topic_records", spread=True)
    topic.publish(records.filter(F.col("appended_at") < STOP_AT), "before-stop")
    run_ingest(run_number=1)
    topic.publish(records.filter(F.col("appended_at") >= STOP_AT), "after-stop")
    run_ingest(run_number=2)
    run_ingest(run_number=3)
    return archive.read(spark).select("record_id", "run", *POST_COLUMNS)


def compact_archive_days(
    spark: SparkSession, data_dir: str, cut_off: datetime = COMPACT_AT
) -> DataFrame:
    """Ingest up to the cut-off, compact earlier days, ingest the rest, and return the archive.

    ``compacted`` is false for posts from later days and for late arrivals to a compacted day.
    """
    folder = folders.make_work_folder(spark, "compaction")
    topic_folder = folders.join(folder, "topic")
    archive = Archive(folders.join(folder, "archive"), extra_columns="record_id bigint")

    def start_queries(stream: DataFrame) -> list[StreamingQuery]:
        return [
            start_ingest(
                stream.select("record_id", "payload"),
                archive,
                make_catch_up_run(folder),
            )
        ]

    records = read_table(spark, data_dir, "topic_records", spread=True)
    replay(
        records.filter(F.col("appended_at") < cut_off),
        "appended_at",
        topic_folder,
        start_queries,
    )
    archive.compact(spark, before=cut_off.astimezone(UTC).date())

    topic = FolderTopic(topic_folder, SCHEMAS["topic_records"])
    topic.publish(records.filter(F.col("appended_at") >= cut_off), "after-cut-off")
    await_termination(*start_queries(topic.stream(spark)))
    return archive.read_with_origin(spark).select(
        "record_id", "post_date", "created_at", "tweet", "sentence", "compacted"
    )


def stream_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the traffic monitor on the topic and return record and post counts per minute."""
    folder = folders.make_work_folder(spark, "traffic")
    counts_folder = folders.join(folder, "counts")
    records = stream_table(spark, data_dir, "topic_records")
    await_termination(
        start_traffic_monitor(records, counts_folder, make_catch_up_run(folder))
    )
    return read_traffic(spark, counts_folder)
