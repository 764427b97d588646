"""Time-based operators on posts: bucketing, local-time aggregation and late-arrival metrics."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.times import (
    HOUR,
    bucket_start,
    ceil_time,
    range_labels,
    seconds,
    utc_date,
)
from postpulse.settings import LOOK_BACK, REFRESH_PERIOD

DELAY_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Approximate percentiles have a relative rank error of at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 10_000
_MICROS_PER_SECOND = 1_000_000


def with_bucket(posts: DataFrame, width: str = "1h", zone: str = "UTC") -> DataFrame:
    """Add each post's bucket start time as ``ts``, dropping posts with a null ``created_at``."""
    timestamped_posts = posts.filter(F.col("created_at").isNotNull())
    return timestamped_posts.withColumn(
        "ts", bucket_start(F.col("created_at"), width, zone)
    )


def explode_trailing_hours(df: DataFrame, event_time: Column, hours: int) -> DataFrame:
    """Explode each timestamped row across its own and the following hours, for rolling sums.

    Each output row has a zero-based ``shift_hours`` and a ``spread_at`` timestamp that many elapsed
    hours after ``event_time``. Returns no rows if ``hours`` is zero or negative.
    """
    offsets = (
        F.sequence(F.lit(0), F.lit(hours - 1))
        if hours > 0
        else F.array().cast("array<int>")
    )
    shifted_micros = F.unix_micros(event_time) + F.col("shift_hours") * (
        HOUR * _MICROS_PER_SECOND
    )
    return (
        df.filter(event_time.isNotNull())
        .withColumn("shift_hours", F.explode(offsets))
        .withColumn("spread_at", F.timestamp_micros(shifted_micros))
    )


def count_by_local_hour(posts: DataFrame, zones: Sequence[str]) -> DataFrame:
    """Count posts per local hour in each time zone, with range labels in local time.

    Timestamps have minute precision, so posts are pre-aggregated by ``created_at`` and the time
    zone conversion runs once per minute rather than once per post.
    """

    def build_bucket(zone: str) -> Column:
        ts = bucket_start(F.col("created_at"), "1h", zone)
        return F.struct(F.lit(zone).alias("zone_name"), ts.alias("ts"))

    def build_label(name: str) -> Column:
        zone_labels = [
            F.when(
                F.col("zone_name") == zone, range_labels(F.col("ts"), zone=zone)[name]
            )
            for zone in zones
        ]
        return F.coalesce(*zone_labels).alias(name)

    minute_counts = (
        posts.filter(F.col("created_at").isNotNull()).groupBy("created_at").count()
    )
    return (
        minute_counts.select(
            F.inline(F.array(*map(build_bucket, dict.fromkeys(zones)))), "count"
        )
        .groupBy("zone_name", "ts")
        .agg(F.sum("count").alias("posts"))
        .select(
            "zone_name",
            "ts",
            build_label("drange_low"),
            build_label("drange_top"),
            "posts",
        )
    )


def audit_lateness(
    posts: DataFrame,
    archived_at: Column,
    period: timedelta = REFRESH_PERIOD,
    look_back: timedelta = LOOK_BACK,
) -> DataFrame:
    """Count the posts per hour that a periodic refresh ``published`` and ``missed``.

    Refreshes run at every multiple of ``period``. A post is published if its hour is still within
    the look-back window of the first refresh at or after ``archived_at``.
    """
    first_refresh_at = ceil_time(archived_at, period)
    is_published = first_refresh_at <= F.timestamp_seconds(
        F.col("ts") + seconds(look_back)
    )
    return (
        with_bucket(posts)
        .groupBy("ts")
        .agg(
            F.count("*").alias("posts"),
            F.count_if(is_published).alias("published"),
            F.count_if(~is_published).alias("missed"),
            F.min(F.when(is_published, first_refresh_at)).alias("first_written_at"),
            F.max(F.when(is_published, first_refresh_at)).alias("last_changed_at"),
        )
    )


def estimate_arrival_delay(posts: DataFrame) -> DataFrame:
    """Compute approximate percentile and maximum delays, in whole seconds, per UTC arrival date."""
    delay_micros = F.unix_micros("arrived_at") - F.unix_micros("created_at")
    delays = posts.filter(F.col("created_at").isNotNull()).select(
        utc_date(F.col("arrived_at")).alias("arrival_date"),
        F.unix_seconds(F.timestamp_micros(delay_micros)).alias("delay"),
    )
    quantiles = F.percentile_approx(
        "delay", list(DELAY_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return delays.groupBy("arrival_date").agg(
        F.count("*").alias("posts"),
        *(quantiles[i].alias(name) for i, name in enumerate(DELAY_PERCENTILES)),
        F.max("delay").alias("max_delay"),
    )
