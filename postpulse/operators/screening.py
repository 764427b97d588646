"""Row validation helpers that decoders use to report invalid input.

A decoder never drops or fails on an invalid row. It returns *validated* rows with two extra
columns: ``reason`` holds the rejection reason and ``raw`` holds the original input bytes. Both are
null for accepted rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def validate_rows(df: DataFrame, input_column: str, reason: Column) -> DataFrame:
    """Mark rows with a non-null ``reason`` as rejected; only those keep their input, as ``raw``."""
    raw = F.when(is_rejected(), F.col(input_column).cast("binary"))
    return df.withColumn("reason", reason).withColumn("raw", raw).drop(input_column)


def is_rejected() -> Column:
    """Check whether a row failed validation."""
    return F.col("reason").isNotNull()


def accepted(validated: DataFrame) -> DataFrame:
    """Return the accepted rows without the validation columns."""
    return validated.filter(~is_rejected()).drop("reason", "raw")


def require_all_accepted(validated: DataFrame) -> DataFrame:
    """Like ``accepted``, but fail the job on any rejected row. Use for files the pipeline wrote."""
    assertion = F.assert_true(
        ~is_rejected(), F.concat(F.lit("a stored file is "), F.col("reason"))
    )
    return validated.filter(assertion.isNull()).drop("reason", "raw")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rejected rows with their rejection reason and raw input."""
    return validated.filter(is_rejected())


def filter_keeping_rejects(validated: DataFrame, condition: Column) -> DataFrame:
    """Filter accepted rows by ``condition``, keeping all rejected rows so they can be reported."""
    return validated.filter(is_rejected() | condition)
