"""Join helpers for documents with null or duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.execution import quoted
from postpulse.operators.joins import materialize_lookup_table


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last.

    All rows with a null id are kept. If there are no duplicates, only the ids are shuffled.
    """
    counts = documents.groupBy("doc_id").count().dropna()
    duplicate_ids = materialize_lookup_table(
        counts.filter(F.col("count") > 1).select("doc_id"), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return documents
    row_struct = F.struct(*map(quoted, documents.columns))
    deduplicated = (
        documents.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(
            F.max_by(row_struct, F.struct("text", F.to_json(row_struct))).alias(
                "chosen"
            )
        )
    )
    return documents.join(duplicate_ids, "doc_id", "left_anti").unionByName(
        deduplicated.select("chosen.*")
    )


def row_key() -> Column:
    """Build a composite join key from the id and text hash to support null and duplicate ids."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def join_on_row_key(documents: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
    """Left join ``column`` from a lookup table unique on ``row_key``. Unmatched rows get null."""
    # Make the temporary column name longer than any existing one to avoid a collision.
    join_key = "row_key" + "_" * max(map(len, documents.columns))
    keyed = documents.drop(column).withColumn(join_key, row_key())
    return keyed.join(
        lookup.select(F.col("row_key").alias(join_key), column), join_key, "left"
    ).drop(join_key)
