"""Hourly storage written by the refresh job and read by the report."""

from dataclasses import dataclass

from postpulse.settings import REPORT_NAME
from postpulse.sources import folders
from postpulse.sources.buckets import SCORED_POST_SCHEMA, BucketStore
from postpulse.sources.index_store import IndexStore


@dataclass(frozen=True)
class ReportStore:
    """Storage for one report: hourly buckets of scored posts and their index.

    ``columns`` is the DDL schema of the stored posts, ``width`` is the bucket duration, and
    ``zone`` is the time zone used for bucket boundaries and labels.
    """

    path: str
    columns: str = SCORED_POST_SCHEMA
    name: str = REPORT_NAME
    zone: str = "UTC"
    width: str = "1h"

    @property
    def buckets(self) -> BucketStore:
        """The scored posts, partitioned by hour."""
        return BucketStore(folders.join(self.path, "buckets"), self.columns)

    @property
    def index(self) -> IndexStore:
        """The index of hourly buckets available to readers."""
        return IndexStore(folders.join(self.path, "index"), self.name)
