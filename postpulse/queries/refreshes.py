"""Queries that run successive refreshes, each on the data available at its as-of time."""

from collections.abc import Iterator, Mapping
from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.execution import run_concurrently, create_small_dataframe
from postpulse.functions.sentiment import is_positive
from postpulse.operators.posts import decode_archive_lines
from postpulse.operators.report_files import (
    INDEX_SUFFIX,
    parse_exported_triples,
    get_readable_index_entries,
)
from postpulse.plans.refresh import RefreshJob
from postpulse.queries.inputs import AS_OF, train_and_save_model
from postpulse.settings import LOOK_BACK
from postpulse.sources import folders
from postpulse.sources.archive import Archive
from postpulse.sources.report_folder import PublishedFiles
from postpulse.sources.report_store import ReportStore
from postpulse.sources.tables import read_table

# Maps each refresh's as-of time to its look-back window; None means unbounded.
Schedule = Mapping[datetime, timedelta | None]

PUBLISHING_SCHEDULE = {
    datetime(2025, 11, 3, 22, 50, tzinfo=UTC): None,
    datetime(2025, 11, 3, 23, 0, tzinfo=UTC): LOOK_BACK,
    datetime(2025, 11, 3, 23, 10, tzinfo=UTC): LOOK_BACK,
    datetime(2025, 11, 3, 23, 50, tzinfo=UTC): LOOK_BACK,
    datetime(2025, 11, 4, 0, 0, tzinfo=UTC): LOOK_BACK,
}
ZONED_SCHEDULE = {
    datetime(2025, 11, 2, 12, tzinfo=UTC): None,
    AS_OF: timedelta(hours=48),
}
ZONES_AND_WIDTHS = (("Asia/Kolkata", "1h"), ("UTC", "10m"), ("America/Chicago", "12h"))


def publish_refresh_cycles(
    spark: SparkSession, data_dir: str, schedule: Schedule = PUBLISHING_SCHEDULE
) -> DataFrame:
    """Refresh a published folder on a schedule and summarize each hour after every run.

    ``file_run`` and ``index_run`` are the last runs that wrote the hour's file and the index.
    """
    model_folder = train_and_save_model(spark, data_dir)
    store = ReportStore(folders.make_work_folder(spark, "store"))
    export_folder = folders.make_work_folder(spark, "published")
    snapshots, file_runs, index_run = [], {}, None
    for run_number, (archive, as_of) in enumerate(
        _iter_archive_snapshots(spark, data_dir, schedule), start=1
    ):
        job = RefreshJob(
            model_folder, store, schedule[as_of], export_folder=export_folder
        )
        write_result = job.from_archive(spark, archive, as_of)
        file_runs |= dict.fromkeys(write_result.starts, run_number)
        index_run = run_number if write_result.index else index_run
        write_log = create_small_dataframe(
            spark,
            "run int, ts bigint, file_run int, index_run int",
            [
                (run_number, ts, file_run, index_run)
                for ts, file_run in file_runs.items()
            ],
        )
        hourly_summary = _summarize_published_hours(
            PublishedFiles.in_folder(spark, export_folder), store.name
        )
        snapshot = hourly_summary.join(write_log, "ts").select(
            "run", *hourly_summary.columns, "file_run", "index_run"
        )
        # Materialize now, because the next run modifies the files that a lazy read would use.
        snapshots.append(folders.materialize(snapshot, "published-state"))
    return reduce(DataFrame.union, snapshots)


def refresh_zoned_stores(
    spark: SparkSession, data_dir: str, schedule: Schedule = ZONED_SCHEDULE
) -> DataFrame:
    """Refresh a store per time zone and width pair from one archive, and summarize the buckets."""
    model_folder = train_and_save_model(spark, data_dir)
    stores = [
        ReportStore(folders.make_work_folder(spark, "store"), zone=zone, width=width)
        for zone, width in ZONES_AND_WIDTHS
    ]
    for archive, as_of in _iter_archive_snapshots(spark, data_dir, schedule):
        jobs = (RefreshJob(model_folder, store, schedule[as_of]) for store in stores)
        run_concurrently(
            spark, *(partial(job.from_archive, spark, archive, as_of) for job in jobs)
        )
    return reduce(
        DataFrame.union, (_summarize_stored_buckets(spark, store) for store in stores)
    )


def _iter_archive_snapshots(
    spark: SparkSession, data_dir: str, schedule: Schedule
) -> Iterator[tuple[Archive, datetime]]:
    """Load one archive incrementally, yielding it at each as-of time. Each line is decoded once."""
    archive = Archive(folders.make_work_folder(spark, "archive"))
    pending_lines = read_table(spark, data_dir, "archive_lines", spread=True)
    for as_of in sorted(schedule):
        has_arrived = F.col("batch_at") <= as_of
        batch_name = f"until-{as_of.timestamp():.0f}"
        archive.add(
            decode_archive_lines(pending_lines.filter(has_arrived).select("json_line")),
            batch_name,
        )
        archive.report(spark, batch_name)
        pending_lines = pending_lines.filter(~has_arrived)
        yield archive, as_of


def _summarize_published_hours(files: PublishedFiles, report: str) -> DataFrame:
    file_name = F.col("file_name")
    entries = get_readable_index_entries(
        files.read_where(file_name == report + INDEX_SUFFIX)
    )
    posts = parse_exported_triples(
        files.read_where(file_name.startswith(f"{report}.txt-"))
    )
    return entries.join(
        _aggregate_totals(posts, "file_name"), "file_name", "left"
    ).select("ts", "file_name", "date_range", "posts", "positive")


def _summarize_stored_buckets(spark: SparkSession, store: ReportStore) -> DataFrame:
    bucket_totals = _aggregate_totals(store.buckets.read(spark), "ts").join(
        store.index.read(spark), "ts", "left"
    )
    config_columns = (
        F.lit(store.zone).alias("zone_name"),
        F.lit(store.width).alias("width"),
    )
    return bucket_totals.select(
        *config_columns, "ts", "date_range", "posts", "positive"
    )


def _aggregate_totals(posts: DataFrame, group_key: str) -> DataFrame:
    positive_count = F.count_if(is_positive(F.col("prediction")))
    return posts.groupBy(group_key).agg(
        F.count("*").alias("posts"), positive_count.alias("positive")
    )
