"""A table partitioned into hourly buckets that are overwritten and read independently."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postpulse.execution import create_small_dataframe, preserve_write_parallelism
from postpulse.sources import folders

SCORED_POST_SCHEMA = "tweet string, prediction double"


@dataclass(frozen=True)
class BucketStore:
    """Parquet table with the given ``columns`` and one ``<path>/ts=<start>/`` per time bucket."""

    path: str
    columns: str = SCORED_POST_SCHEMA

    def replace(self, bucketed_df: DataFrame) -> None:
        """Overwrite the buckets present in the input, leaving all others unchanged.

        Rebalancing writes a low-volume hour as one file and splits a high-volume one across tasks.
        """
        projected_df = bucketed_df.select("ts", *StructType.fromDDL(self.columns).names)
        rebalanced_df = preserve_write_parallelism(projected_df).hint("rebalance", "ts")
        folders.partition_overwrite_writer(rebalanced_df, "ts").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, including the ``ts`` partition column."""
        return self._load(spark, [self.path])

    def read_bucket(self, spark: SparkSession, ts: int) -> DataFrame:
        """Read one bucket without listing other partitions. A missing bucket yields no rows."""
        return self.read_buckets(spark, [ts])

    def read_buckets(
        self, spark: SparkSession, bucket_starts: Iterable[int]
    ) -> DataFrame:
        """Read the given buckets without listing other partitions."""
        return self._load(
            spark, [folders.join(self.path, f"ts={ts:d}") for ts in bucket_starts]
        )

    def starts(self, spark: SparkSession) -> DataFrame:
        """Return the ``ts`` of each stored bucket, using only partition directory names."""
        ts_values = folders.partition_values(spark, self.path, "ts")
        return create_small_dataframe(
            spark, "ts bigint", [(int(ts),) for ts in ts_values]
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the store's schema."""
        return create_small_dataframe(spark, self._schema)

    @property
    def _schema(self) -> str:
        return f"{self.columns}, ts bigint"

    def _load(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        existing_paths = [path for path in paths if folders.exists(spark, path)]
        if not existing_paths:
            return self.empty(spark)
        return (
            spark.read.schema(self._schema)
            .option("basePath", self.path)
            .parquet(*existing_paths)
        )
