"""Join helpers that handle data skew with salting and broadcasting."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.sources.folders import materialize

# Number of salt values to distribute each join key across.
NUM_SALTS = 1024

MAX_HOT_KEYS = 10_000

# A table with this many numeric values uses about 100 MB as a hash table.
MAX_BROADCAST_VALUES = 2_000_000


def salt(*columns: Column | str) -> Column:
    """Hash the columns to a salt in ``[0, NUM_SALTS)`` that is deterministic across retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_SALTS)).cast("short")


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    aggregates: Mapping[str, Column],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window, without moving a group to one partition.

    Groups are partially aggregated within each task first. Each result is then replicated for every
    salt in its group and joined back on key and salt. Rows with a null key are dropped, as are
    groups whose aggregates fail ``having``. The input is scanned twice.
    """
    salted = df.withColumn("salt", salt(salt_by))
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = salted.groupBy(key).agg(F.collect_set("salt").alias("salt"), *agg_exprs)
    if having is not None:
        groups = groups.filter(having)
    return salted.join(
        groups.withColumn("salt", F.explode("salt")), [key, "salt"]
    ).drop("salt")


def skew_aware_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    frequency_col: str,
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Left join to a materialized table that has one row per key and a key frequency column.

    Keys with at least ``1 / hot_keys`` of the total frequency use a broadcast join, so at most
    ``hot_keys`` keys are broadcast. Only rows with less frequent keys are shuffled.
    """
    total = table.agg(F.sum(frequency_col)).first()[0] or 1
    hot_lookup = F.broadcast(
        table.filter(F.col(frequency_col) * float(hot_keys) >= total)
    )
    cold_joined = df.join(hot_lookup, key, "left_anti").join(table, key, "left")
    return df.join(hot_lookup, key).unionByName(cold_joined)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a numeric table is small enough to broadcast. Triggers a count."""
    return df.count() * len(df.columns) <= MAX_BROADCAST_VALUES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a numeric lookup table if it is small enough.

    This avoids shuffling the full texts it is joined to. Larger tables fall back to a shuffle join
    with the same result.
    """
    return F.broadcast(df) if is_broadcastable(df) else df


def materialize_lookup_table(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize an expensive table to avoid recomputing it, then apply ``broadcast_if_small``."""
    return broadcast_if_small(materialize(df, purpose))
