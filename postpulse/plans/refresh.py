"""Periodic refresh and backfill: score archived posts and write them to the hourly store."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession

from postpulse.execution import cached, create_small_dataframe
from postpulse.learning.linear import score
from postpulse.operators.index import collect_bucket_starts, build_index
from postpulse.operators.posts import decode_archive_lines, is_due, look_back_start
from postpulse.operators.screening import filter_keeping_rejects
from postpulse.operators.timeline import with_bucket
from postpulse.plans.reporting import ExportResult, export_report
from postpulse.settings import KEYWORDS, LOOK_BACK
from postpulse.sources.archive import Archive
from postpulse.sources.model_store import load_model
from postpulse.sources.rejects import write_by_outcome
from postpulse.sources.report_store import ReportStore

log = logging.getLogger(__name__)


def publish_posts(posts: DataFrame, model_folder: str, store: ReportStore) -> list[int]:
    """Score posts, overwrite their buckets, upsert the index, and return the buckets' ``ts``.

    Buckets are written first so the index never references a missing hour, and a rerun recovers
    from a failure between the two writes. Empty input is a no-op.
    """
    spark = posts.sparkSession
    bucketed = with_bucket(posts, store.width, store.zone)
    bucket_starts = collect_bucket_starts(bucketed)
    if bucket_starts:
        store.buckets.replace(score(load_model(spark, model_folder), bucketed))
        replaced_buckets = create_small_dataframe(
            spark, "ts bigint", zip(bucket_starts)
        )
        store.index.merge(
            build_index(replaced_buckets, store.name, store.width, store.zone)
        )
    log.info("%s: %d buckets replaced", store.path, len(bucket_starts))
    return bucket_starts


@dataclass(frozen=True)
class RefreshJob:
    """Periodic job that scores recent keyword posts and overwrites their hourly buckets.

    A late-arriving post is included as long as its hour starts within the lookback window; ``None``
    makes the window unbounded. If ``export_folder`` is set, the overwritten hours are also exported
    there as JSON, along with the index if any hour is new. Each run returns what it exported.
    """

    model_folder: str
    store: ReportStore
    look_back: timedelta | None = LOOK_BACK
    keywords: Sequence[str] = KEYWORDS
    export_folder: str | None = None

    def from_archive(
        self, spark: SparkSession, archive: Archive, as_of: datetime
    ) -> ExportResult:
        """Refresh from the ingest archive with a single scan of the days in the lookback window."""
        since = (
            None
            if self.look_back is None
            else look_back_start(as_of, self.look_back).date()
        )
        with cached(
            archive.read(spark, since).filter(self._is_due(as_of))
        ) as due_posts:
            return self._publish(due_posts)

    def from_lines(
        self, lines: DataFrame, run_folder: str, as_of: datetime
    ) -> ExportResult:
        """Refresh from legacy archive lines in a single pass.

        ``run_folder`` must be new; the selected posts and rejected lines are written there.
        """
        due_posts = filter_keeping_rejects(
            decode_archive_lines(lines), self._is_due(as_of)
        )
        return self._publish(write_by_outcome(due_posts, run_folder).accepted)

    def _is_due(self, as_of: datetime) -> Column:
        return is_due(
            as_of, self.look_back, self.keywords, self.store.width, self.store.zone
        )

    def _publish(self, posts: DataFrame) -> ExportResult:
        bucket_starts = publish_posts(posts, self.model_folder, self.store)
        if self.export_folder is None:
            return ExportResult()
        return export_report(
            posts.sparkSession, self.store, self.export_folder, bucket_starts
        )
