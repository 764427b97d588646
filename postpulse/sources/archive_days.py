"""Track the live batches of each archive date partition across compactions.

A compaction writes a day's posts as a new batch, then commits a manifest of the batches it
supersedes. Readers ignore the new batch before the commit and the superseded ones after it, so
each post stays readable exactly once after a failure at any point. The manifest retains superseded
batch names permanently, so a stream that replays one after a crash creates no duplicates.
"""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from postpulse.sources import folders
from postpulse.sources.versions import current_version, write_version

COMPACTED_PREFIX = "compacted-"

# Spark readers skip directories whose names start with an underscore.
_COMPACTIONS_FOLDER = "_compactions"
_COMPACTION_RECORD_FILE = "record.json"


def is_before_day(partition_date: str, cutoff: date) -> bool:
    """Return whether a partition date precedes the cutoff. Years after 9999 have a ``+`` prefix."""
    return not partition_date.startswith("+") and partition_date < cutoff.isoformat()


@dataclass(frozen=True)
class ArchiveDay:
    """A ``post_date`` partition, with its ``compacted`` batch and the batches it ``replaced``."""

    name: str
    folder: str
    compacted: str | None = None
    replaced: frozenset[str] = frozenset()

    @classmethod
    def load(cls, spark: SparkSession, root: str, name: str) -> "ArchiveDay":
        """Load the partition's state as of its latest committed compaction."""
        partition_dir = folders.join(root, f"post_date={name}")
        compactions_dir = folders.join(partition_dir, _COMPACTIONS_FOLDER)
        version_dir = (
            current_version(spark, compactions_dir)
            if folders.exists(spark, compactions_dir)
            else None
        )
        if version_dir is None:
            return cls(name, partition_dir)
        manifest = json.loads(
            folders.read_bytes(
                spark, folders.join(version_dir, _COMPACTION_RECORD_FILE)
            )
        )
        return cls(
            name, partition_dir, manifest["compacted"], frozenset(manifest["replaced"])
        )

    def live_batches(self, spark: SparkSession) -> list[str]:
        """Return the batches that together contain each of the day's posts exactly once."""
        return list(
            filter(self._is_live, folders.partition_values(spark, self.folder, "batch"))
        )

    def spent_batches(self, spark: SparkSession) -> list[str]:
        """Return obsolete batches: those superseded or left by an uncommitted compaction."""
        all_batches = folders.partition_values(spark, self.folder, "batch")
        return [batch for batch in all_batches if not self._is_live(batch)]

    def paths(self, batches: Iterable[str]) -> list[str]:
        """Return the directories of the given batches in this partition."""
        return [folders.join(self.folder, f"batch={batch}") for batch in batches]

    def commit(
        self, spark: SparkSession, compacted_batch: str, replaced_batches: Iterable[str]
    ) -> None:
        """Atomically replace the given batches with a fully written compacted batch."""
        manifest = {
            "compacted": compacted_batch,
            "replaced": sorted(self.replaced.union(replaced_batches)),
        }

        def write_manifest(version_dir: str) -> None:
            path = folders.join(version_dir, _COMPACTION_RECORD_FILE)
            folders.write_bytes(spark, path, json.dumps(manifest).encode())

        write_version(
            spark, folders.join(self.folder, _COMPACTIONS_FOLDER), write_manifest
        )

    def _is_live(self, batch: str) -> bool:
        if batch.startswith(COMPACTED_PREFIX):
            return batch == self.compacted
        return batch not in self.replaced
