"""Import posts from files published by other reports."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.times import utc_date
from postpulse.operators.report_files import bucket_posts, parse_bucket_files
from postpulse.sources.rejects import OutcomeSplit, write_by_outcome


def import_published_posts(files: DataFrame, folder: str) -> OutcomeSplit:
    """Load posts from all readable bucket files into a new table for ``get_posts_for_hour``.

    Unreadable files are quarantined and counted. They yield no posts, even if they are valid up to
    a truncation point. The table is partitioned by day and sorted by hour, because hourly
    partitioning would create too many directories over years of history.
    """
    posts = bucket_posts(parse_bucket_files(files))
    by_day = posts.withColumn("day", utc_date(F.timestamp_seconds("ts"))).hint(
        "rebalance", "day"
    )
    return write_by_outcome(by_day, folder, partition_by=["day"], order_by=["ts"])


def get_posts_for_hour(imported_posts: DataFrame, ts: int) -> DataFrame:
    """Return one hour of imported posts, using partition pruning and Parquet predicate pushdown."""
    day = datetime.fromtimestamp(ts, UTC).date()
    return imported_posts.filter((F.col("day") == day) & (F.col("ts") == ts))
