"""Quarantine invalid input records.

Valid and invalid rows are written in a single pass to the ``outcome=accepted`` and
``outcome=rejected`` partitions of one directory, so the input is decoded only once without caching.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.screening import is_rejected

ACCEPTED = "accepted"
REJECTED = "rejected"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutcomeCounts:
    """Counts of accepted and rejected rows."""

    accepted: int = 0
    rejected: int = 0

    def __str__(self) -> str:
        return f"{self.accepted} accepted, {self.rejected} set aside"


@dataclass(frozen=True)
class OutcomeSplit:
    """The accepted and rejected rows written by ``write_by_outcome``, with their counts."""

    accepted: DataFrame
    rejected: DataFrame
    tally: OutcomeCounts


def with_outcome(validated_df: DataFrame) -> DataFrame:
    """Add the partition column ``outcome``."""
    return validated_df.withColumn(
        "outcome", F.when(is_rejected(), REJECTED).otherwise(ACCEPTED)
    )


def log_outcome_counts(stored_df: DataFrame, name: str) -> OutcomeCounts:
    """Log and return row counts by ``outcome``. For Parquet, this needs only the file footers.

    An ``Observation`` could count rows during the write, but in Spark 4.1 it leaves the session
    unserializable, which breaks scoring with any newly fitted model.
    """
    counts = OutcomeCounts(**dict(stored_df.groupBy("outcome").count().collect()))
    log.info("%s: %s", name, counts)
    return counts


def write_by_outcome(
    validated_df: DataFrame,
    output_dir: str,
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> OutcomeSplit:
    """Write a new Parquet table partitioned by outcome, then read back and count both outcomes."""
    outcome_df = with_outcome(validated_df)
    partition_cols = ["outcome", *partition_by]
    outcome_df.sortWithinPartitions(*partition_cols, *order_by).write.partitionBy(
        partition_cols
    ).parquet(output_dir)
    stored_df = validated_df.sparkSession.read.schema(outcome_df.schema).parquet(
        output_dir
    )
    return OutcomeSplit(
        accepted=stored_df.filter(F.col("outcome") == ACCEPTED).drop(
            "outcome", "reason", "raw"
        ),
        rejected=stored_df.filter(F.col("outcome") == REJECTED).drop("outcome"),
        tally=log_outcome_counts(stored_df, output_dir),
    )
