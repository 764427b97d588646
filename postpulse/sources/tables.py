"""Input tables for the built-in queries, at ``<data_dir>/<name>.parquet`` (file or directory)."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.execution import collect_values
from postpulse.operators.index import ENTRY_SCHEMA
from postpulse.operators.report_files import FILE_SCHEMA
from postpulse.sources import folders

SCHEMAS = {
    "feed_messages": "message_id bigint, hour_folder string, received_at timestamp, payload string",
    "topic_records": "record_id bigint, appended_at timestamp, payload binary",
    "archive_lines": "line_id bigint, batch_at timestamp, json_line string",
    "labelled_lines": "line_id bigint, csv_line string",
    "polarity_lines": "line_id bigint, csv_line string",
    "scored_posts": (
        "post_id bigint, created_at timestamp, arrived_at timestamp, tweet string,"
        " prediction double"
    ),
    "bucket_index": ENTRY_SCHEMA,
    "report_files": FILE_SCHEMA,
    "holdout_scores": (
        "example_id bigint, model_name string, true_label int, prediction double, score double"
    ),
    "watch_terms": "watchlist string, keyword string",
    "stop_words": "word string",
}

# Stop words are embedded in the model, so they are serialized to every task.
MAX_STOP_WORDS = 100_000

_BATCH_BYTES_PER_CORE = 128 * 2**20
_MAX_REPARTITION_FACTOR = 8


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read an input table.

    Set ``spread`` before expensive per-row work to repartition a table that has too few partitions
    to use half the cores. Larger tables are never shuffled.
    """
    df = spark.read.schema(SCHEMAS[table_name]).parquet(
        _table_path(data_dir, table_name)
    )
    return _repartition_if_small(df, like=df) if spread else df


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream an input table in place, in size-limited micro-batches with no ordering guarantee."""
    max_batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    path = _table_path(data_dir, table_name)
    if not folders.is_folder(spark, path):
        # The braces make the path a glob, which is the only way to stream a single file.
        path = _table_path(data_dir, f"{{{table_name}}}")
    return _repartition_if_small(
        reader.parquet(path), like=read_table(spark, data_dir, table_name)
    )


def read_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the models' stop words as a sorted list."""
    stop_words_df = read_table(spark, data_dir, "stop_words").dropna()
    return sorted(collect_values(stop_words_df, MAX_STOP_WORDS, "stop words"))


def _table_path(data_dir: str, table_name: str) -> str:
    return folders.join(data_dir, f"{table_name}.parquet")


def _repartition_if_small(df: DataFrame, like: DataFrame) -> DataFrame:
    num_cores = like.sparkSession.sparkContext.defaultParallelism
    num_partitions = like.rdd.getNumPartitions()
    return (
        df.repartition(min(num_cores, _MAX_REPARTITION_FACTOR * num_partitions))
        if 0 < 2 * num_partitions < num_cores
        else df
    )
