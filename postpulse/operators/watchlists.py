"""Hourly sentiment counts for a table of watchlist keywords and phrases.

Matching each post against each keyword would be O(posts * keywords). An Aho-Corasick automaton
takes about the same time per post regardless of the keyword count, and only counts are shuffled.
"""

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.execution import collect_values, create_small_dataframe
from postpulse.functions.sentiment import is_positive
from postpulse.operators.timeline import with_bucket

# Approximate total keyword size per automaton. Larger tables are sharded, with one pass per shard.
MAX_BROADCAST_BYTES = 4 * 2**20

_PAIRS_PER_BLOCK = 32
_MATCH_SCHEMA = "ts bigint, keyword string, is_positive boolean, posts bigint"


def count_watchlist_sentiment(
    posts: DataFrame,
    watchlist_terms: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Count positive and negative posts per watchlist, keyword and hour, including zero counts.

    Matching is literal and case-insensitive. Null, empty and duplicate keywords are dropped.
    """
    pairs = (
        watchlist_terms.select("watchlist", F.lower("keyword").alias("keyword"))
        .filter(F.col("keyword") != "")
        .distinct()
    )
    stats = pairs.agg(
        F.count("*").alias("pairs"),
        F.coalesce(F.sum(F.octet_length("keyword")), F.lit(0)).alias("bytes"),
    ).first()

    bucketed_posts = with_bucket(posts)
    texts = bucketed_posts.filter(
        "tweet IS NOT NULL AND prediction IS NOT NULL"
    ).select(
        "ts",
        F.lower("tweet").alias("text"),
        is_positive(F.col("prediction")).alias("is_positive"),
    )
    num_shards = stats.bytes // max_broadcast_bytes + 1
    keywords = pairs.select("keyword")
    shard_id = F.pmod(F.xxhash64("keyword"), F.lit(num_shards))
    shards = (keywords.filter(shard_id == i) for i in range(num_shards))
    shard_matches = (
        _count_keyword_matches(texts, collect_values(shard, stats.pairs, "keywords"))
        for shard in shards
    )
    matches = reduce(DataFrame.union, shard_matches)

    counts = matches.groupBy("keyword", "ts").agg(
        F.sum(F.when(F.col("is_positive"), F.col("posts"))).alias("positive"),
        F.sum(F.when(~F.col("is_positive"), F.col("posts"))).alias("negative"),
    )
    return (
        _build_report_keys(pairs, stats.pairs, bucketed_posts.select("ts").distinct())
        .join(counts, ["keyword", "ts"], "left")
        .select("watchlist", "keyword", "ts", "positive", "negative")
        .fillna(0, ["positive", "negative"])
    )


def _count_keyword_matches(texts: DataFrame, keywords: list[str]) -> DataFrame:
    """Scan each text once with an Aho-Corasick automaton and count matches per Arrow batch."""
    if not keywords:
        return create_small_dataframe(texts.sparkSession, _MATCH_SCHEMA)
    broadcast_keywords = texts.sparkSession.sparkContext.broadcast(keywords)

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for keyword in broadcast_keywords.value:
            automaton.add_word(keyword, keyword)
        automaton.make_automaton()
        for batch in batches:
            columns = (
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
            counts = Counter(
                (ts, keyword, positive)
                for ts, text, positive in zip(*columns)
                for keyword in {match for _, match in automaton.iter(text)}
            )
            if counts:
                yield pa.record_batch(
                    [pa.array(column) for column in (*zip(*counts), counts.values())],
                    names=["ts", "keyword", "is_positive", "posts"],
                )

    return texts.mapInArrow(count_matches, _MATCH_SCHEMA)


def _build_report_keys(pairs: DataFrame, num_pairs: int, hours: DataFrame) -> DataFrame:
    """Build the Cartesian product of (watchlist, keyword) pairs and hours.

    Pairs are hashed into blocks that serve as the join key, so neither side needs to be small.
    """
    num_blocks = num_pairs // _PAIRS_PER_BLOCK + 1
    pairs = pairs.withColumn(
        "block", F.pmod(F.hash("watchlist", "keyword"), num_blocks)
    )
    hours = hours.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    return hours.join(pairs, "block").drop("block")
