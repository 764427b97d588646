"""The append-only archive of posts."""

import logging
import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.execution import create_small_dataframe
from postpulse.functions.times import ARCHIVE_TIME_FORMAT, utc_date
from postpulse.sources import folders
from postpulse.sources.archive_days import COMPACTED_PREFIX, ArchiveDay, is_before_day
from postpulse.sources.rejects import (
    ACCEPTED,
    REJECTED,
    OutcomeCounts,
    log_outcome_counts,
    with_outcome,
)

POST_SCHEMA = "tweet string, sentence string, created_at timestamp"

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"timestampFormat": ARCHIVE_TIME_FORMAT, "timeZone": "UTC"},
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Archive:
    """Posts in ``<path>/outcome=accepted/post_date=<UTC date>/batch=<name>/``.

    Rejected input lies beside them under ``outcome=rejected``. The format is ``parquet`` or
    ``json``, for JSON lines. ``extra_columns`` declares whatever is kept besides the post itself,
    such as ``record_id bigint``.
    """

    path: str
    format: str = "parquet"
    extra_columns: str = ""

    def __post_init__(self) -> None:
        if self.format not in _FORMAT_OPTIONS:
            raise ValueError(f"unknown archive format {self.format!r}")

    def add(self, validated_df: DataFrame, batch: str) -> None:
        """Append a batch of posts without deduplicating them. Replaying a batch is idempotent."""
        if batch.startswith(COMPACTED_PREFIX):
            raise ValueError(
                f"batch names that start with {COMPACTED_PREFIX!r} are reserved"
            )
        dated_df = validated_df.withColumn("post_date", utc_date(F.col("created_at")))
        self._write(with_outcome(dated_df), batch)

    def compact(self, spark: SparkSession, before: date) -> list[str]:
        """Compact each date partition before the cutoff into as few files as its size requires.

        Partitions with no new batches are skipped. Ingestion may run concurrently and append late
        posts to compacted partitions, but only one compaction may run at a time.

        Superseded batches are deleted only if the archive is in one of this run's work directories.
        Otherwise readers ignore them, and their paths are returned for the owner to expire.
        """
        batches_by_day = {
            day: day.live_batches(spark) for day in self._days(spark, before=before)
        }
        to_compact = {
            day: batches
            for day, batches in batches_by_day.items()
            if set(batches) - {day.compacted}
        }
        if to_compact:
            paths = [
                path
                for day, batches in to_compact.items()
                for path in day.paths(batches)
            ]
            posts_df = self._load(spark, self._posts_root, paths, POST_SCHEMA)
            compacted_batch = COMPACTED_PREFIX + uuid.uuid4().hex
            self._write(
                posts_df.withColumn("outcome", F.lit(ACCEPTED)), compacted_batch
            )
            for day, batches in to_compact.items():
                day.commit(spark, compacted_batch, batches)

        committed_days = self._days(spark, before=before)
        obsolete_paths = [
            path
            for day in committed_days
            for path in day.paths(day.spent_batches(spark))
        ]
        paths_to_expire = [
            path
            for path in obsolete_paths
            if not folders.discard_working_data(spark, path)
        ]
        log.info(
            "%s: %d days compacted, %d folders to expire",
            self.path,
            len(to_compact),
            len(paths_to_expire),
        )
        return paths_to_expire

    def report(self, spark: SparkSession, batch: str | None = None) -> OutcomeCounts:
        """Log and return the accepted and rejected counts for one batch or the whole archive."""
        if batch is None:
            accepted_df = self.read(spark).select(F.lit(ACCEPTED).alias("outcome"))
            outcomes_df = accepted_df.union(
                self.read_rejected(spark).select(F.lit(REJECTED))
            )
        else:
            paths = folders.glob_paths(
                spark, self.path, f"*/*/batch={folders.escape_glob(batch)}"
            )
            outcomes_df = self._load(
                spark, self.path, paths, "reason string, outcome string"
            )
        return log_outcome_counts(outcomes_df, self.path)

    def read(self, spark: SparkSession, since: date | None = None) -> DataFrame:
        """Read posts with their ``post_date``. Partitions before ``since`` are never listed."""
        return self.read_with_origin(spark, since).drop("compacted")

    def read_with_origin(
        self, spark: SparkSession, since: date | None = None
    ) -> DataFrame:
        """Like ``read``, but add a ``compacted`` flag for posts read from compacted files."""
        days, paths = self._days(spark, since=since), []
        for day in days:
            paths += (
                day.paths(day.live_batches(spark)) if day.compacted else [day.folder]
            )
        posts_df = self._load(spark, self._posts_root, paths, POST_SCHEMA)
        is_compacted = F.col("batch").startswith(COMPACTED_PREFIX)
        # A partition read in full may contain uncommitted output from its first compaction.
        is_committed = (
            F.col("post_date")
            .cast("string")
            .isin([d.name for d in days if d.compacted])
        )
        return (
            posts_df.filter(~is_compacted | is_committed)
            .withColumn("compacted", is_compacted)
            .drop("batch")
        )

    def read_rejected(self, spark: SparkSession) -> DataFrame:
        """Read rejected records with their ``reason``, ``raw`` content and ``batch``."""
        root = folders.join(self.path, f"outcome={REJECTED}")
        paths = [root] if folders.exists(spark, root) else []
        return self._load(spark, root, paths, "reason string, raw binary").drop(
            "post_date"
        )

    @property
    def _posts_root(self) -> str:
        return folders.join(self.path, f"outcome={ACCEPTED}")

    def _days(
        self, spark: SparkSession, since: date | None = None, before: date | None = None
    ) -> list[ArchiveDay]:
        return [
            ArchiveDay.load(spark, self._posts_root, partition_date)
            for partition_date in folders.partition_values(
                spark, self._posts_root, "post_date"
            )
            if (since is None or not is_before_day(partition_date, since))
            and (before is None or is_before_day(partition_date, before))
        ]

    def _write(self, df: DataFrame, batch: str) -> None:
        """Write a batch, rebalancing so the file count depends on daily volume, not input tasks."""
        rebalanced_df = df.withColumn("batch", F.lit(batch)).hint(
            "rebalance", "outcome", "post_date"
        )
        writer = folders.partition_overwrite_writer(
            rebalanced_df, "outcome", "post_date", "batch"
        )
        writer.save(self.path, self.format, **_FORMAT_OPTIONS[self.format])

    def _load(
        self, spark: SparkSession, base_path: str, paths: list[str], columns_ddl: str
    ) -> DataFrame:
        schema_parts = (self.extra_columns, columns_ddl, "post_date date, batch string")
        schema = ", ".join(part for part in schema_parts if part)
        if not paths:
            return create_small_dataframe(spark, schema)
        options = _FORMAT_OPTIONS[self.format]
        return spark.read.load(
            paths, self.format, schema, basePath=base_path, **options
        )
