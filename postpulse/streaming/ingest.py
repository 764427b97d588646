"""Stateless ingestion streams: from the live feed to the topic, and on to the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions.times import floor_minute
from postpulse.operators.messages import (
    decode_posts,
    validate_for_relay,
    validate_messages,
)
from postpulse.operators.screening import is_rejected
from postpulse.settings import TOPIC
from postpulse.sources import folders
from postpulse.sources.archive import Archive
from postpulse.sources.topics import Topic
from postpulse.streaming.runner import (
    StreamRun,
    observe_outcomes,
    make_quarantine_writer,
)

TRAFFIC_SCHEMA = "batch_start timestamp, records bigint, posts bigint, rejected bigint"


def start_relay(
    feed: DataFrame,
    sink: Topic,
    rejects_folder: str,
    run: StreamRun,
    topic: str = TOPIC,
) -> StreamingQuery:
    """Publish the feed's on-topic posts unmodified and quarantine malformed messages."""
    write_batch = make_quarantine_writer(sink.publish, rejects_folder)
    return run.start(observe_outcomes(validate_for_relay(feed, topic)), write_batch)


def start_ingest(
    records: DataFrame, archive: Archive, run: StreamRun
) -> StreamingQuery:
    """Archive every valid post exactly once, quarantine other records, and count both."""
    return run.start(observe_outcomes(decode_posts(records)), archive.add)


def start_traffic_monitor(
    records: DataFrame, folder: str, run: StreamRun
) -> StreamingQuery:
    """Count records and posts per minute of ``appended_at``, for ``read_traffic``.

    Each batch stores only its own counts. A running total would need either a watermark, which
    drops late data, or unbounded state.
    """

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        counts = batch_df.groupBy("batch_start").agg(
            F.count("*").alias("records"),
            F.count_if(~is_rejected()).alias("posts"),
            F.count_if(is_rejected()).alias("rejected"),
        )
        folders.batch_writer(counts, batch_name).parquet(folder)

    minute = floor_minute(F.col("appended_at")).alias("batch_start")
    return run.start(validate_messages(records).select(minute, "reason"), write_batch)


def read_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Read the traffic monitor's counts per minute, as of its latest batch."""
    totals = (F.sum(name).alias(name) for name in ("records", "posts", "rejected"))
    return (
        folders.read_batches(spark, folder, TRAFFIC_SCHEMA)
        .groupBy("batch_start")
        .agg(*totals)
    )
