"""Read, reconcile and repair a folder of published reports.

An hour is *available* if a readable index lists it and its entry references a readable bucket file.
The read functions return only available hours, with ``ts`` and ``date_range`` taken from the index.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.sentiment import sentiment_label
from postpulse.functions.times import range_labels
from postpulse.operators.index import LABEL_COLUMNS
from postpulse.operators.keywords import count_keywords
from postpulse.operators.report_files import (
    INDEX_SUFFIX,
    parse_bucket_files,
    get_readable_index_entries,
    render_index_files,
    extract_report_name,
)
from postpulse.operators.screening import is_rejected
from postpulse.settings import KEYWORDS
from postpulse.sources.folders import materialize
from postpulse.sources.report_folder import PublishedFiles

# A report's latest files are read first. Each further pass multiplies the limit by the growth factor.
_INITIAL_FILE_LIMIT = 4
_FILE_LIMIT_GROWTH_FACTOR = 16

_HOUR_COLUMNS = ("report", "ts", "date_range")


def published_sentiment(
    files: PublishedFiles,
    keywords: Sequence[str] = KEYWORDS,
    report: str | None = None,
    hour: datetime | None = None,
) -> DataFrame:
    """Return the keyword counts for every available hour, including zero counts.

    If ``report`` or ``hour`` (the hour's start time) is given, only matching bucket files are read.
    Each file is parsed once, even if several entries reference it, and only its counts are shuffled.
    """
    entries = materialize(_get_indexed_hours(files, report, hour), "listed-hours")
    posts = parse_bucket_files(files.read_listed(entries)).select(
        "file_name", "reason", F.inline_outer("posts")
    )
    counts = _filter_to_readable_files(
        count_keywords(posts, ["file_name", "reason"], keywords)
    )
    return entries.join(counts, "file_name").select(
        *_HOUR_COLUMNS, "keyword", "positive", "negative"
    )


def mark_latest(hours: DataFrame) -> DataFrame:
    """Add an ``is_latest`` flag to hourly counts, true where ``ts`` is the maximum for the report."""
    latest_ts = F.max("ts").over(Window.partitionBy("report"))
    return hours.withColumn("is_latest", F.col("ts") == latest_ts)


def count_latest_hour_sentiment(
    files: PublishedFiles,
    keywords: Sequence[str] = KEYWORDS,
    report: str | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Count keywords in each report's latest available hour starting at or before ``until``."""
    parts = _get_latest_hour_parts(
        files, _get_indexed_hours(files, report, until=until)
    )
    counts = count_keywords(
        parts.select(*_HOUR_COLUMNS, F.inline_outer("posts")), _HOUR_COLUMNS, keywords
    )
    return counts.select(
        "report", "keyword", "ts", "date_range", "positive", "negative"
    )


def published_posts(
    files: PublishedFiles,
    report: str | None = None,
    hour: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return one hour of posts per report, labeled Positive or Negative and numbered in file order.

    Select the hour starting at ``hour``, defaulting to the latest available hour starting at or
    before ``until``. Reports where the selected hour is unavailable produce no rows.
    """
    parts = _get_latest_hour_parts(
        files, _get_indexed_hours(files, report, hour, until)
    )
    return parts.select("*", F.posexplode("posts").alias("place", "post")).select(
        *_HOUR_COLUMNS,
        (F.col("posts_before") + F.col("place")).alias("element_no"),
        "post.tweet",
        sentiment_label(F.col("post.prediction")).alias("sentiment"),
    )


def reconcile_files(files: DataFrame) -> DataFrame:
    """Return the ``status`` and ``posts`` count of every bucket file that exists or is indexed.

    The status is the first that applies: ``missing``, ``unreadable``, ``unlisted`` or ``ok``.
    """
    true_literal = F.lit(True)
    present = files.select("file_name", true_literal.alias("present"))
    listed = get_readable_index_entries(files).select(
        "file_name", true_literal.alias("listed")
    )
    buckets = parse_bucket_files(files).select(
        "file_name",
        true_literal.alias("is_bucket"),
        F.array_size("posts").alias("posts"),
        "reason",
    )
    post_count = F.when(_all_parts_readable(), F.sum("posts")).alias("posts")
    file_summary = (
        present.unionByName(listed, allowMissingColumns=True)
        .unionByName(buckets, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            *(F.max(flag).alias(flag) for flag in ("present", "listed", "is_bucket")),
            post_count,
        )
    )
    status = (
        F.when(F.col("present").isNull(), "missing")
        .when(F.col("posts").isNull(), "unreadable")
        .when(F.col("listed").isNull(), "unlisted")
        .otherwise("ok")
    )
    return file_summary.filter(F.col("listed") | F.col("is_bucket")).select(
        "file_name", status.alias("status"), "posts"
    )


def repair_indexes(files: DataFrame) -> DataFrame:
    """Return a rebuilt index file for each report, listing exactly its readable bucket files.

    Existing index labels are preserved, and missing labels are generated in UTC.
    """
    buckets = _get_readable_files(
        parse_bucket_files(files), "report", "ts", "file_name"
    )
    existing_labels = get_readable_index_entries(files).select(
        "report", "ts", *LABEL_COLUMNS
    )
    entries = buckets.join(existing_labels, ["report", "ts"], "left").withColumns(
        {
            name: F.coalesce(name, label)
            for name, label in range_labels(F.col("ts")).items()
        }
    )
    reports = files.select(
        extract_report_name(F.col("file_name")).alias("report")
    ).dropna()
    return render_index_files(entries, reports)


def _get_indexed_hours(
    files: PublishedFiles,
    report: str | None,
    hour: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    file_name = F.col("file_name")
    is_index = (
        file_name.endswith(INDEX_SUFFIX)
        if report is None
        else file_name == report + INDEX_SUFFIX
    )
    entries = get_readable_index_entries(files.read_where(is_index)).select(
        *_HOUR_COLUMNS, "file_name"
    )
    if hour is not None:
        entries = entries.filter(F.col("ts") == hour.timestamp())
    if until is not None:
        entries = entries.filter(F.col("ts") <= until.timestamp())
    return entries


def _get_latest_hour_parts(files: PublishedFiles, entries: DataFrame) -> DataFrame:
    """Return ``posts`` and ``posts_before`` for each part of each report's latest available hour.

    Only the latest few indexed files per report are read at first. For reports where none of these
    is readable, the lookback expands until a readable file is found or no entries remain.
    """
    recency_rank = F.row_number().over(
        Window.partitionBy("report").orderBy(F.desc("ts"))
    )
    pending = materialize(entries.withColumn("age", recency_rank), "listed-hours")

    result, file_limit = None, _INITIAL_FILE_LIMIT
    while True:
        candidates = pending.filter(F.col("age") <= file_limit)
        parsed = parse_bucket_files(files.read_listed(candidates), keep=["part"])
        parts_with_size = parsed.drop("report", "ts", "raw").withColumn(
            "size", F.array_size("posts")
        )
        parts = materialize(parts_with_size, "tried-hours")
        latest = mark_latest(
            candidates.join(_compute_part_offsets(parts), "file_name")
        ).filter("is_latest")
        hour_parts = latest.join(parts, ["file_name", "part"]).select(
            *_HOUR_COLUMNS, "posts_before", "posts"
        )
        result = hour_parts if result is None else result.union(hour_parts)
        older = pending.filter(F.col("age") > file_limit)
        pending = older.join(latest, "report", "left_anti")
        file_limit = file_limit * _FILE_LIMIT_GROWTH_FACTOR
        if pending.isEmpty():
            return result


def _compute_part_offsets(parts: DataFrame) -> DataFrame:
    """Compute each part's post offset in its readable file. The window shuffles sizes, not posts."""
    cumulative_size = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("part")
    )
    return _filter_to_readable_files(parts.drop("posts")).select(
        "file_name", "part", (cumulative_size - F.col("size")).alias("posts_before")
    )


def _filter_to_readable_files(df: DataFrame) -> DataFrame:
    is_readable = _all_parts_readable().over(Window.partitionBy("file_name"))
    return (
        df.withColumn("readable", is_readable)
        .filter("readable")
        .drop("readable", "reason")
    )


def _get_readable_files(bucket_files: DataFrame, *by: str) -> DataFrame:
    file_statuses = bucket_files.groupBy(*by).agg(
        _all_parts_readable().alias("readable")
    )
    return file_statuses.filter("readable").drop("readable")


def _all_parts_readable() -> Column:
    return F.bool_and(~is_rejected())
