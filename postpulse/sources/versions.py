"""Versioned writes that replace a folder's content without disrupting concurrent readers.

Each write goes to the next ``<folder>/version=<n>/`` and ends with a completion marker. Readers use
the latest version that has a marker, so they see the old content until the new one is complete.
This holds on any file system and after a crash. Concurrent writers are not supported.

The ``_LATEST`` hint file points to a recent version to scan forward from. It is only an
optimization: if it is missing or corrupt, the folder is listed instead.
"""

from collections.abc import Callable
from itertools import count, takewhile

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from postpulse.sources import folders

_COMPLETION_MARKER = "_COMPLETE"
_VERSION_HINT_FILE = "_LATEST"


def write_version(
    spark: SparkSession, folder: str, write_fn: Callable[[str], None]
) -> None:
    """Call ``write_fn`` with a new version path, then commit it as the current version."""
    version = max(_list_version_numbers(spark, folder), default=0) + 1
    write_fn(_version_path(folder, version))
    folders.touch(
        spark, folders.join(_version_path(folder, version), _COMPLETION_MARKER)
    )
    folders.write_bytes(
        spark, folders.join(folder, _VERSION_HINT_FILE), b"%d" % version
    )


def current_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete version, or None if there is none."""
    newest_first = sorted(_list_version_numbers(spark, folder), reverse=True)
    return next(
        (
            _version_path(folder, n)
            for n in newest_first
            if _is_complete(spark, folder, n)
        ),
        None,
    )


def _list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    """List versions from the hint onward, or all versions if the hint is unusable."""
    try:
        hint = int(folders.read_bytes(spark, folders.join(folder, _VERSION_HINT_FILE)))
    except (Py4JJavaError, ValueError):
        hint = None
    if hint is None or not _is_complete(spark, folder, hint):
        return [
            int(version)
            for version in folders.partition_values(spark, folder, "version")
        ]
    return list(
        takewhile(
            lambda n: folders.exists(spark, _version_path(folder, n)), count(hint)
        )
    )


def _is_complete(spark: SparkSession, folder: str, version: int) -> bool:
    return folders.exists(
        spark, folders.join(_version_path(folder, version), _COMPLETION_MARKER)
    )


def _version_path(folder: str, version: int) -> str:
    return folders.join(folder, f"version={version}")
