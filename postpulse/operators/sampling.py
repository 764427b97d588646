"""Deterministic sampling and splits. A row's random value depends only on its key and the seed."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.chance import uniform
from postpulse.settings import SEED, TRAIN_SHARE

TRAIN = "train"
TEST = "test"

# Each sampling key bin is 0.1% wider than the previous one. This gives fewer than 37,000 bins, and
# a sample's boundary bin holds about 0.1% as many rows as the sample, regardless of table size.
_BIN_GROWTH = 1.001
_MIN_SAMPLING_KEY = 2.0**-53


def train_or_test(
    key: Column, train_fraction: float = TRAIN_SHARE, seed: int = SEED
) -> Column:
    """Assign ``train`` with probability ``train_fraction``, otherwise ``test``.

    The assignment is independent of any sampling.
    """
    if not 0 <= train_fraction <= 1:
        raise ValueError(
            f"the train share must lie between 0 and 1, not {train_fraction}"
        )
    return F.when(uniform("split", seed, key) < train_fraction, TRAIN).otherwise(TEST)


def with_subset(
    examples: DataFrame, train_fraction: float = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a ``subset`` column that assigns each example to train or test by its ``line_id``."""
    return examples.withColumn(
        "subset", train_or_test(F.col("line_id"), train_fraction, seed)
    )


def only(subset: str, examples: DataFrame) -> DataFrame:
    """Filter the examples to the given subset."""
    return examples.filter(F.col("subset") == subset)


def draw_samples(
    df: DataFrame, key: str, sizes: Sequence[int], seed: int = SEED
) -> dict[int, DataFrame]:
    """For each size, sample exactly that many rows without replacement, or all if there are fewer.

    Each row gets a uniform sampling key derived from its unique ``key``, and the rows with the
    lowest sampling keys are selected. A global sort and limit would pass the whole sample through
    one task. Instead, a single histogram of the sampling keys identifies the bins to include in
    full, and only the boundary bin is sorted.
    """
    if any(size < 0 for size in sizes):
        raise ValueError("a sample size cannot be negative")
    sampling_key = uniform("sample", seed, F.col(key))
    bin_id = F.floor(F.log(_BIN_GROWTH, sampling_key + _MIN_SAMPLING_KEY))
    histogram = df.groupBy(bin_id.alias("bin")).count().toArrow().sort_by("bin")
    bins = histogram["bin"].to_numpy()
    counts = histogram["count"].to_numpy()

    def draw_sample(size: int) -> DataFrame:
        if size >= counts.sum():
            return df
        position = np.searchsorted(counts.cumsum(), size)
        boundary_bin = int(bins[position])
        remaining = size - int(counts[:position].sum())
        boundary_rows = (
            df.filter(bin_id == boundary_bin)
            .orderBy(sampling_key, key)
            .limit(remaining)
        )
        return df.filter(bin_id < boundary_bin).unionByName(boundary_rows)

    return {size: draw_sample(size) for size in sizes}
