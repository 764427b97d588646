"""Utilities for Hadoop-compatible file systems and shared temporary work directories."""

import posixpath
import re
import tempfile
import uuid
from contextlib import closing
from itertools import accumulate

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from postpulse.execution import create_small_dataframe

# Fully qualified paths of the work directories created by this process.
_WORK_FOLDERS: set[str] = set()


def join(folder: str, *names: str) -> str:
    """Join path segments onto a directory path or URI."""
    return posixpath.join(folder, *names)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under a directory that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, join(escape_glob(folder), pattern)
    )
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so the name matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it doesn't exist and return its qualified path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def make_empty_folder(spark: SparkSession, path: str) -> str:
    """Like ``make_folder``, but raise ``FileExistsError`` if the directory is not empty."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path) and len(file_system.listStatus(hadoop_path)):
        raise FileExistsError(f"{path} is not empty")
    return make_folder(spark, path)


def partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the sorted ``column=value`` partition values, or ``[]`` if ``folder`` is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    children = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    name_parts = (child.getPath().getName().partition("=") for child in children)
    return sorted(value for name, _, value in name_parts if name == column)


def partition_overwrite_writer(df: DataFrame, *partition_cols: str) -> DataFrameWriter:
    """Return a writer that dynamically overwrites only the partitions present in ``df``."""
    writer = df.write.partitionBy(*partition_cols)
    return writer.option("partitionOverwriteMode", "dynamic").mode("overwrite")


def batch_writer(df: DataFrame, batch: str) -> DataFrameWriter:
    """Return a writer that overwrites the ``batch=<name>`` partition, making replays idempotent."""
    return partition_overwrite_writer(df.withColumn("batch", F.lit(batch)), "batch")


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all Parquet batches in a directory. A missing directory yields an empty DataFrame."""
    if not exists(spark, folder):
        return create_small_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(folder, recursiveFileLookup=True)


def make_work_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder below ``spark.checkpoint.dir``. It is removed when the application ends.

    Only a session that runs in a single process may do without that setting.
    """
    folder = join(_get_work_root(spark), f"{purpose}-{uuid.uuid4().hex}")
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _WORK_FOLDERS.add(qualify_path(spark, folder))
    return folder


def discard_working_data(spark: SparkSession, path: str) -> bool:
    """Delete a path inside one of this process's work directories. Return whether it was deleted.

    Any other path is not owned by this run and is left untouched.
    """
    ancestors = accumulate(qualify_path(spark, path).split("/")[:-1], "{}/{}".format)
    if _WORK_FOLDERS.isdisjoint(ancestors):
        return False
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.delete(hadoop_path, True)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a reused DataFrame to truncate its lineage. The copy survives executor loss."""
    return store_table(df, join(make_work_folder(df.sparkSession, purpose), "rows"))


def store_table(df: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _get_work_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    # PySpark has no file system API of its own, so this is the single entry point to Hadoop's.
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
