"""Predefined queries that run the corpus operators on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import bpe, quality, warc
from postpulse.llm.boilerplate import remove_boilerplate
from postpulse.llm.decontamination import flag_contamination
from postpulse.llm.language import identify_language, train_language_model
from postpulse.llm.minhash import MinHash
from postpulse.llm.near_duplicates import near_duplicate_groups
from postpulse.llm.tables import read_table
from postpulse.llm.token_counts import count_tokens
from postpulse.llm.token_shards import read_token_shards, write_token_shards
from postpulse.llm.vocabulary import tokenizer_path
from postpulse.sources.folders import make_work_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024
END_ID = 2


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate group, using 3-word shingles and 85% similarity."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(documents, MinHash(shingle_words=3, min_percent=85))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document."""
    cleaned = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed_lines")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and summarize each capture."""
    folder = make_work_folder(spark, "web-archive")
    warc.write_warc(read_table(spark, data_dir, "pages"), folder)
    return warc.describe_captures(warc.read_warc(spark, folder))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    documents = read_table(spark, data_dir, "documents")
    counts = count_tokens(documents, tokenizer_path(BYTE_TOKENIZER))
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with matched item ids and maximum similarity."""
    documents = read_table(spark, data_dir, "documents")
    flagged = flag_contamination(documents, read_table(spark, data_dir, "benchmark"))
    return flagged.select(
        "doc_id",
        "contaminated",
        F.col("matches.item_id").alias("item_ids"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the documents and predict the language of all."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(0)
    )
    model = train_language_model(documents.filter(fold != 0))
    return identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER)
    return bpe.encode_texts(documents, tokenizer_file, packed=True, decode=True).select(
        "doc_id",
        _n_tokens(),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, score against trusted documents and filter result."""
    documents = read_table(spark, data_dir, "documents")
    trusted = quality.filter_trusted_documents(
        documents, read_table(spark, data_dir, "labels")
    )
    assessed = quality.assess_quality(
        documents, quality.fit_ratio_model(trusted, documents)
    )
    return assessed.select(
        "doc_id", *quality.STATISTICS, "base_failed", "kept", "score"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token shards, read them back and summarize each document."""
    folder = make_work_folder(spark, "token-shards")
    documents = read_table(spark, data_dir, "documents")
    write_token_shards(documents, folder, tokenizer_path(WORD_TOKENIZER), END_ID)
    stored = read_token_shards(spark, folder, packed=True)
    return stored.select(
        "doc_id", "start", _n_tokens(), F.crc32("token_ids").alias("ids_crc32")
    )


def _n_tokens() -> Column:
    return F.expr("octet_length(token_ids) div 4").alias("n_tokens")
