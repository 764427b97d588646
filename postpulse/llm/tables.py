"""Corpus tables used by the predefined queries, stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.sources import folders

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

DOCUMENT_COLUMNS = [field.split()[0] for field in SCHEMAS["documents"].split(",")]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a Parquet file or directory using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        folders.join(data_dir, f"{name}.parquet")
    )
