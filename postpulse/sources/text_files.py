"""Line-based readers for the jobs' raw text input files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.sources.folders import materialize


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a training file or a directory of part files as ``line_id, csv_line``.

    Line IDs are consecutive from 0 across files in path order. They don't depend on how Spark
    splits the files, which keeps header detection and the train/test split deterministic.
    """
    file_split = F.struct("_metadata.file_path", "_metadata.file_block_start").alias(
        "split"
    )
    monotonic_id = F.monotonically_increasing_id().alias("place")
    lines_df = materialize(
        spark.read.text(path).select(file_split, monotonic_id, "value"), "csv-lines"
    )

    # This stays small: one row per file split, which Spark already holds in memory to plan the scan.
    splits_df = lines_df.groupBy("split").agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )
    preceding_line_count = F.sum("size").over(Window.orderBy("split")) - F.col("size")
    offsets_df = splits_df.select(
        "split", (preceding_line_count - F.col("first")).alias("shift")
    )
    return lines_df.join(F.broadcast(offsets_df), "split").select(
        (F.col("place") + F.col("shift")).alias("line_id"),
        F.col("value").alias("csv_line"),
    )


def read_archive_lines(spark: SparkSession, batch_glob: str) -> DataFrame:
    """Read each ``json_line`` from the legacy archive batch directories matching a path or glob."""
    return spark.read.text(batch_glob, recursiveFileLookup=True).toDF("json_line")


def stream_message_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream files as they arrive in a directory, treating each line as one message."""
    return spark.readStream.text(input_dir, recursiveFileLookup=True).select(
        F.col("_metadata.file_modification_time").alias("appended_at"),
        F.col("value").cast("binary").alias("payload"),
    )
