"""Versioned storage for the bucket index."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.execution import create_small_dataframe
from postpulse.operators.index import ENTRY_SCHEMA, merge_index
from postpulse.operators.report_files import (
    INDEX_SUFFIX,
    explode_index_entries,
    parse_index_files,
    render_index_files,
)
from postpulse.operators.screening import require_all_accepted
from postpulse.settings import REPORT_NAME
from postpulse.sources.versions import current_version, write_version


@dataclass(frozen=True)
class IndexStore:
    """A report's index, stored as a single JSON object keyed by ``ts``."""

    path: str
    report: str = REPORT_NAME

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current entries, or return an empty DataFrame if no index exists yet."""
        version_dir = current_version(spark, self.path)
        if version_dir is None:
            return create_small_dataframe(spark, ENTRY_SCHEMA)
        index_file_df = spark.read.text(version_dir, wholetext=True).select(
            F.lit(self.report + INDEX_SUFFIX).alias("file_name"),
            F.col("value").alias("file_body"),
        )
        # Treating a corrupt index as empty would make the next merge drop all existing entries.
        return explode_index_entries(
            require_all_accepted(parse_index_files(index_file_df))
        ).drop("report")

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert entries by ``ts``. The old index stays readable until the new one is committed.

        The write is skipped if the stored index already contains all the entries.
        """
        spark = updates_df.sparkSession
        existing_df = self.read(spark)
        index_exists = current_version(spark, self.path) is not None
        if (
            index_exists
            and updates_df.select(existing_df.columns).subtract(existing_df).isEmpty()
        ):
            return
        index_file_df = self.render(merge_index(existing_df, updates_df))
        write_version(
            spark, self.path, index_file_df.select("file_body").coalesce(1).write.text
        )

    def render(self, entries_df: DataFrame) -> DataFrame:
        """Render this report's index file as a single row of ``file_name`` and ``file_body``."""
        report_df = create_small_dataframe(
            entries_df.sparkSession, "report string", [(self.report,)]
        )
        return render_index_files(
            entries_df.withColumn("report", F.lit(self.report)), report_df
        )
