"""The bucket index: one entry per published hour, with its file name and display labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.execution import collect_values
from postpulse.functions.times import bucket_length, range_labels
from postpulse.settings import REPORT_NAME

LABEL_COLUMNS = ("date_range", "drange_low", "drange_top")
ENTRY_COLUMNS = ("ts", "file_name", *LABEL_COLUMNS)
ENTRY_SCHEMA = "ts bigint, file_name string, date_range string, drange_low string, drange_top string"

# Bucket count grows with the time range, not data volume. This is 190 years at the smallest width.
_MAX_BUCKETS = 10_000_000


def collect_bucket_starts(bucketed: DataFrame) -> list[int]:
    """Collect the distinct ``ts`` values to the driver in ascending order."""
    return sorted(
        collect_values(bucketed.select("ts").distinct(), _MAX_BUCKETS, "buckets")
    )


def bucket_file_name(report_name: str, ts: Column) -> Column:
    """Return the output file name for a bucket."""
    return F.concat(F.lit(f"{report_name}.txt-"), ts.cast("string"))


def build_index(
    bucketed: DataFrame,
    report_name: str = REPORT_NAME,
    width: str = "1h",
    zone: str = "UTC",
) -> DataFrame:
    """Build one index entry per distinct ``ts``, with labels in the given time zone."""
    ts = F.col("ts")
    labels = range_labels(ts, bucket_length(ts, width, zone), zone)
    buckets = bucketed.select("ts").distinct()
    return buckets.withColumns(
        {"file_name": bucket_file_name(report_name, ts), **labels}
    )


def merge_index(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert index entries by ``ts``, keeping the entry from ``updates`` on conflict."""
    combined = existing.withColumn("is_new", F.lit(False)).unionByName(
        updates.withColumn("is_new", F.lit(True))
    )
    latest_entry = F.max_by(F.struct(*ENTRY_COLUMNS), "is_new")
    return combined.groupBy("ts").agg(latest_entry.alias("entry")).select("entry.*")


def unindexed_buckets(bucketed: DataFrame, index: DataFrame) -> DataFrame:
    """Return the stored buckets missing from the index, with their row counts as ``posts``."""
    counts = bucketed.groupBy("ts").agg(F.count("*").alias("posts"))
    # An anti join would be pushed below the aggregation and run per post instead of per bucket.
    indexed = index.select("ts", F.lit(True).alias("listed"))
    return (
        counts.join(indexed, "ts", "left")
        .filter(F.col("listed").isNull())
        .drop("listed")
    )


def get_available_buckets(index: DataFrame, bucketed: DataFrame) -> DataFrame:
    """Return index entries that have stored posts, numbered by time and with the latest flagged.

    The unpartitioned window processes one row per bucket: 8,760 for a year of hourly buckets,
    regardless of post volume.
    """
    entries = index.select("ts", "date_range").distinct()
    window = Window.orderBy("ts")
    return entries.join(bucketed.select("ts").distinct(), "ts").withColumns(
        {
            "list_no": F.row_number().over(window),
            "is_latest": F.lead("ts").over(window).isNull(),
        }
    )
