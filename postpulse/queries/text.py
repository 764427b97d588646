"""Queries that clean and tokenize post text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import text
from postpulse.learning.corpus import Cleaner
from postpulse.learning.features import build_tokenizer_stage
from postpulse.queries.inputs import load_archived_posts
from postpulse.sources.tables import read_stop_words, read_table


def normalize_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each stored post with the rules shared by training and scoring."""
    return _apply_cleaners(spark, data_dir, sentence=text.normalize_text)


def normalize_post_text_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each stored post with the variant that tags mentions and hashtags."""
    return _apply_cleaners(spark, data_dir, sentence=text.normalize_text_tagged)


def mask_post_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the link, mention and hashtag rules separately to each stored post."""
    return _apply_cleaners(
        spark,
        data_dir,
        links_masked=text.mask_links,
        mentions_masked=text.mask_mentions,
        hashtags_marked=text.mark_hashtags,
    )


def strip_post_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the whitespace, entity, punctuation and digit rules separately to each stored post."""
    return _apply_cleaners(
        spark,
        data_dir,
        squeezed=text.squeeze_whitespace,
        decoded=text.decode_entities,
        no_punctuation=text.strip_punctuation,
        no_digits=text.strip_digits,
    )


def tokenize_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each archived sentence into lowercase words, with and without stop words."""
    tokenized_df = build_tokenizer_stage([], "words").transform(
        load_archived_posts(spark, data_dir)
    )
    result_df = build_tokenizer_stage(
        read_stop_words(spark, data_dir), "base_words"
    ).transform(tokenized_df)
    return result_df.select("line_id", "words", "base_words")


def _apply_cleaners(
    spark: SparkSession, data_dir: str, **cleaners: Cleaner
) -> DataFrame:
    columns = (
        cleaner(F.col("tweet")).alias(name) for name, cleaner in cleaners.items()
    )
    return read_table(spark, data_dir, "scored_posts", spread=True).select(
        "post_id", *columns
    )
