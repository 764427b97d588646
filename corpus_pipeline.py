"""Corpus preprocessing pipeline: filter, strip boilerplate, deduplicate, decontaminate, tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages except the last return exactly the
``documents`` columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import bpe, quality
from postpulse.llm.boilerplate import drop_emptied_documents, remove_boilerplate
from postpulse.llm.decontamination import flag_contamination
from postpulse.llm.near_duplicates import drop_near_duplicates
from postpulse.llm.queries import BYTE_TOKENIZER
from postpulse.llm.tables import DOCUMENT_COLUMNS, read_table
from postpulse.llm.vocabulary import tokenizer_path
from postpulse.sources.folders import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, too repetitive or unlike the trusted set."""
    trusted_df = quality.filter_trusted_documents(
        docs, read_table(spark, sf_dir, "labels")
    )
    assessed_df = quality.assess_quality(
        docs, quality.fit_ratio_model(trusted_df, docs)
    )
    return assessed_df.filter("kept").select(DOCUMENT_COLUMNS)


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in five or more sources, keeping each only in its first document.

    Keeping that copy prevents a widely reprinted article from being removed entirely. Documents
    left empty are dropped, and ``n_chars`` is recomputed.
    """
    stripped_df = drop_emptied_documents(remove_boilerplate(docs, keep_first=True))
    return stripped_df.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (5-word shingles, 80% similarity), keeping each cluster's lowest id."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS)).select(DOCUMENT_COLUMNS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    flagged_df = flag_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter(~F.col("contaminated")).select(DOCUMENT_COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and flag whether decoding reproduces the original."""
    return bpe.encode_texts(docs, tokenizer_path(BYTE_TOKENIZER), decode=True).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_shared_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
