"""Run this package's Python functions in Spark tasks without installing it on the executors."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from postpulse.sources import folders

Batches = Iterator[pa.RecordBatch]

_ARCHIVE_NAME = "postpulse-library.zip"
_LOCK = threading.Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function to the Arrow record batches of each partition."""
    ship_library(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def ship_library(spark: SparkSession) -> None:
    """Distribute the package to the executors via the shared work directory, once per application.

    If the package was itself imported from an archive, it is assumed to be distributed already.
    """
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _LOCK:
        if not package_dir.is_dir() or any(
            f.endswith(_ARCHIVE_NAME) for f in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        path = folders.join(folders.make_work_folder(spark, "library"), _ARCHIVE_NAME)
        folders.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(folders.qualify_path(spark, path))
