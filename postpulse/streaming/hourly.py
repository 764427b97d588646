"""Hourly windowed counts over a stream of scored posts, keeping state only for open windows.

Posts have a ``created_at`` and an ``arrived_at``. A window stays open for a fixed duration after
its start, and a post is on time if it arrives while its window is open. This depends only on the
post itself, so results are independent of batch boundaries and restarts.

Arrival order is not guaranteed across topic partitions, so window state is retained for an
additional ``disorder``. An on-time post that is delayed even longer is dropped by the watermark;
``await_termination`` logs a warning for each batch in which that happens.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.execution import with_session_options
from postpulse.functions.sentiment import is_positive
from postpulse.functions.times import bucket_start, ceil_time
from postpulse.operators.keywords import count_keywords, total_posts
from postpulse.settings import MAX_OUT_OF_ORDERNESS, KEYWORDS, LOOK_BACK
from postpulse.sources import folders
from postpulse.sources.buckets import BucketStore
from postpulse.streaming.runner import (
    StreamRun,
    make_append_writer,
    start_quarantine_stream,
)

KEYWORD_COUNT_COLUMNS = "keyword string, positive bigint, negative bigint"
CLOSED_HOUR_SCHEMA = "ts bigint, posts bigint, positive bigint, negative bigint"

# The resolution of Spark's watermarks.
_WATERMARK_RESOLUTION = timedelta(milliseconds=1)

# The state is one row per open window, and every task pre-aggregates before the shuffle, so
# two state partitions are enough at any volume.
_STATE_OPTIONS = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
}


def start_keyword_counts(
    scored: DataFrame,
    folder: str,
    run: StreamRun,
    keywords: Sequence[str] = KEYWORDS,
    open_duration: timedelta = LOOK_BACK,
    arrivals: DataFrame | None = None,
    disorder: timedelta = MAX_OUT_OF_ORDERNESS,
) -> StreamingQuery:
    """Start a stream that maintains counts per hour and keyword for ``read_keyword_counts``.

    An hour's state holds all its keywords, so each batch upserts by replacing the hours that it
    changed. ``arrivals`` is an optional, cheaper stream to derive the arrival watermark from.
    """
    on_time = _filter_on_time_posts(
        scored, scored if arrivals is None else arrivals, open_duration, disorder
    )
    counts = count_keywords(on_time, ["closes_at", "ts"], keywords).filter(
        total_posts() > 0
    )
    store = BucketStore(folder, KEYWORD_COUNT_COLUMNS)
    # A no-data batch would only evict state for closed windows, which the next batch does anyway.
    options = {
        **_STATE_OPTIONS,
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    counts = with_session_options(counts, options)
    return run.start(counts, lambda updates, _: store.replace(updates), mode="update")


def read_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the counts per hour and keyword as of the latest batch, including open windows."""
    counts = BucketStore(folder, KEYWORD_COUNT_COLUMNS).read(spark)
    return counts.select("ts", "keyword", "positive", "negative")


def start_closed_hours(
    scored: DataFrame,
    folder: str,
    rejects_folder: str,
    run: StreamRun,
    open_duration: timedelta = LOOK_BACK,
    disorder: timedelta = MAX_OUT_OF_ORDERNESS,
) -> list[StreamingQuery]:
    """Append each window's totals once, when it closes, and quarantine late and undated posts."""
    positive = is_positive(F.col("prediction"))
    totals = (
        _filter_on_time_posts(scored, scored, open_duration, disorder)
        .groupBy("closes_at", "ts")
        .agg(
            F.count("*").alias("posts"),
            F.count_if(positive).alias("positive"),
            F.count_if(~positive).alias("negative"),
        )
        .drop("closes_at")
    )
    reason = F.when(F.col("created_at").isNull(), "undated").otherwise("late")
    rejected_posts = scored.filter(
        _closing_time(open_duration) == _rounded_arrival_time()
    ).withColumn("reason", reason)
    totals = with_session_options(totals, _STATE_OPTIONS)
    totals_query = run.part("totals").start(totals, make_append_writer(folder))
    return [
        totals_query,
        start_quarantine_stream(rejected_posts, rejects_folder, run.part("rejects")),
    ]


def read_closed_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Read the totals of the closed hourly windows."""
    return folders.read_batches(spark, folder, CLOSED_HOUR_SCHEMA)


def _filter_on_time_posts(
    posts: DataFrame, arrivals: DataFrame, open_duration: timedelta, disorder: timedelta
) -> DataFrame:
    """Return on-time posts with ``ts`` and event time ``closes_at``, watermarked by arrival time.

    A watermark on creation time alone is unsafe: one future-dated post would close every window.
    A second branch, which emits no rows, therefore carries a watermark on arrival time, and Spark
    uses the minimum of the two. Both filters reference the event-time column, which prevents
    predicate pushdown below the watermarks, so filtered-out rows still advance them.
    """
    closes_at = F.col("closes_at")
    delay = f"{disorder // _WATERMARK_RESOLUTION} milliseconds"
    on_time = (
        posts.withColumns(
            {
                "ts": bucket_start(F.col("created_at")),
                "closes_at": _closing_time(open_duration),
            }
        )
        .withWatermark("closes_at", delay)
        .filter(closes_at > _rounded_arrival_time())
    )
    watermark_branch = (
        arrivals.select(_rounded_arrival_time().alias("closes_at"))
        .withWatermark("closes_at", delay)
        .filter(closes_at < F.timestamp_seconds(F.lit(0)))
    )
    return on_time.unionByName(watermark_branch, allowMissingColumns=True)


def _rounded_arrival_time() -> Column:
    return ceil_time(F.col("arrived_at"), _WATERMARK_RESOLUTION)


def _closing_time(open_duration: timedelta) -> Column:
    """Return the first millisecond a post's window is closed, or its arrival if late or undated."""
    window_start = F.timestamp_seconds(bucket_start(F.col("created_at")))
    window_close = F.timestamp_millis(
        F.unix_millis(window_start) + open_duration // _WATERMARK_RESOLUTION + 1
    )
    return F.greatest(window_close, _rounded_arrival_time())
