"""Message topics backed by Kafka or by a Parquet folder."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.sources import folders

KAFKA_PREFIX = "kafka://"
RECORD_SCHEMA = "appended_at timestamp, payload binary"


class Topic(Protocol):
    """A message source for the streaming jobs and a sink for the relay."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        """Append one named batch of messages."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic that stores each batch as a Parquet folder. Publishing a batch is idempotent.

    Requires a file system with atomic folder renames. ``options`` are passed to the file source;
    use ``maxBytesPerTrigger`` to limit the batch size of a catch-up run.
    """

    path: str
    schema: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""
        reader = spark.readStream.schema(self.schema).options(**self.options)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        """Append one named batch of messages, unless it already exists."""
        # Rewriting a replayed batch would change its file names, so readers would consume the
        # messages twice. A batch folder is committed by an atomic rename and is never partial.
        if not folders.exists(
            messages.sparkSession, folders.join(self.path, f"batch={batch_name}")
        ):
            folders.batch_writer(messages, batch_name).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return folders.read_batches(spark, self.path, self.schema)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires Spark's Kafka connector."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""
        options = self._options(subscribe=self.name, startingOffsets="earliest")
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        """Append messages without a key, so Kafka distributes them evenly across partitions."""
        records = messages.select(F.col("payload").alias("value"))
        records.write.format("kafka").options(**self._options(topic=self.name)).save()

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def open_topic(address: str) -> Topic:
    """Return a Kafka topic for ``kafka://<servers>/<name>``, or a folder topic otherwise."""
    if not address.startswith(KAFKA_PREFIX):
        return FolderTopic(address, RECORD_SCHEMA)
    servers, _, name = address.removeprefix(KAFKA_PREFIX).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {KAFKA_PREFIX}<servers>/<name>, not {address!r}")
    return KafkaTopic(servers, name)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka source's columns to the record schema that the jobs expect."""
    return records.select(
        F.col("timestamp").alias("appended_at"), F.col("value").alias("payload")
    )
