"""Lossless CSV serialization of scored posts.

Spark's defaults are lossy: they trim fields, escape quotes with a backslash, normalize line breaks,
drop NUL characters, truncate timestamps to milliseconds and read empty strings as null.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postpulse.sources import folders

SCORED_CSV_SCHEMA = "tweet string, created_at timestamp, prediction double"

# The header also prevents a post's leading U+FEFF from being parsed as a byte order mark.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}


def write_scored_csv(
    scored_df: DataFrame, output_dir: str, batch: str, schema: str = SCORED_CSV_SCHEMA
) -> None:
    """Write the schema's columns as a batch. Nulls become empty fields and empty strings ``""``."""
    columns = StructType.fromDDL(schema).names
    folders.batch_writer(scored_df.select(*columns), batch).options(**_CSV_OPTIONS).csv(
        output_dir
    )


def read_scored_csv(
    spark: SparkSession, input_dir: str, schema: str = SCORED_CSV_SCHEMA
) -> DataFrame:
    """Recursively read all CSV files in a directory, failing on malformed records."""
    # Any field equal to nullValue is read as null, so use a sentinel that won't match any post.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.csv(
        input_dir, multiLine=True, recursiveFileLookup=True, mode="FAILFAST"
    )
