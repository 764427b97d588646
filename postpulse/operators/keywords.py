"""Keyword reports over scored posts with ``tweet``, ``created_at`` and ``prediction`` columns.

A post counts once per keyword in its raw text. Matching is a case-insensitive substring search, so
it includes matches inside words and URLs. Reposts are not deduplicated. These reports are designed
for a few keywords; for hundreds, see ``watchlists``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from postpulse.execution import evaluate_once
from postpulse.functions.sentiment import is_positive
from postpulse.functions.times import floor_to, range_labels, width_seconds
from postpulse.operators.posts import has_keyword
from postpulse.operators.timeline import explode_trailing_hours, with_bucket
from postpulse.settings import KEYWORDS

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB per hour and keyword.
_SKETCH_PRECISION = 14


def tag_keywords(posts: DataFrame, keywords: Sequence[str] = KEYWORDS) -> DataFrame:
    """Explode each post into one row per ``keyword`` found in its raw text."""
    matches = [
        F.when(F.col("lowered").contains(kw), kw)
        for kw in _normalize_keywords(keywords)
    ]
    tagged = (
        _with_lowercase_text(posts)
        .withColumn("keyword", F.explode(F.array(*matches)))
        .drop("lowered")
    )
    return tagged.filter(F.col("keyword").isNotNull())


def count_keywords(
    posts: DataFrame, group_cols: Sequence[str], keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Count ``positive`` and ``negative`` posts per group and keyword, including zero counts."""
    positive = is_positive(F.col("prediction"))

    def build_aggs(keyword: str) -> list[Column]:
        is_match = F.col("lowered").contains(keyword)
        return [
            F.count_if(positive & is_match).alias("positive"),
            F.count_if(~positive & is_match).alias("negative"),
        ]

    return _aggregate_per_keyword(
        _with_lowercase_text(posts).groupBy(*group_cols), keywords, build_aggs
    )


def total_posts() -> Column:
    """Return the sum of the ``positive`` and ``negative`` counts."""
    return F.col("positive") + F.col("negative")


def with_shares(counts: DataFrame) -> DataFrame:
    """Add each sentiment class's share of the row total, or null if the total is zero."""
    return counts.withColumns(
        {
            "positive_share": F.try_divide("positive", total_posts()),
            "negative_share": F.try_divide("negative", total_posts()),
        }
    )


def count_hourly_sentiment(
    posts: DataFrame, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Return sentiment counts per keyword for each UTC hour with at least one post."""
    return count_keywords(with_bucket(posts), ["ts"], keywords)


def count_sentiment_by_width(
    posts: DataFrame, widths: Sequence[str], keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Return sentiment counts at several bucket widths, with a ``date_range`` label per bucket.

    Posts are aggregated once at the finest granularity, then rolled up to the other widths.
    """
    lengths = {width: width_seconds(width) for width in widths}
    base_counts = count_keywords(
        with_bucket(posts, min(lengths, key=lengths.get)), ["ts"], keywords
    )
    width_structs = [
        F.struct(F.lit(width).alias("width"), F.lit(length).alias("length"))
        for width, length in lengths.items()
    ]
    date_range = range_labels(F.col("ts"), F.col("length"))["date_range"]
    rebucketed = base_counts.select("*", F.inline(F.array(*width_structs))).withColumn(
        "ts", floor_to(F.col("ts"), F.col("length"))
    )
    return _sum_counts(rebucketed, "width", "length", "ts", "keyword").select(
        "width", "ts", "keyword", date_range.alias("date_range"), "positive", "negative"
    )


def count_trailing_sentiment(
    posts: DataFrame, hours: int, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Sum each keyword's counts over a trailing window of clock hours, omitting empty windows.

    The hourly aggregates are exploded across windows, rather than the individual posts.
    """
    counts = count_hourly_sentiment(posts, keywords).filter(total_posts() > 0)
    exploded = explode_trailing_hours(counts, F.timestamp_seconds("ts"), hours)
    return _sum_counts(
        exploded.withColumn("ts", F.unix_seconds("spread_at")), "keyword", "ts"
    )


def estimate_distinct_texts(
    posts: DataFrame, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Count matching ``posts`` and estimate their ``distinct_texts`` per hour and keyword.

    Only fixed-size sketches are shuffled, so neither a busy hour nor a viral text causes skew.
    """
    hashed = with_bucket(posts).select(
        "ts", "tweet", F.xxhash64("tweet").alias("text_id")
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("text_id", _SKETCH_PRECISION))
    return (
        tag_keywords(hashed, keywords)
        .groupBy("ts", "keyword")
        .agg(
            F.count("*").alias("posts"),
            F.least(estimate, F.count("*")).alias("distinct_texts"),
        )
    )


def count_keyword_mismatches(
    posts: DataFrame, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Count mismatches per keyword between the cleaned and raw text of archived posts.

    Posts are filtered on cleaned text but counted on raw text. For example, ``M.A.G.A`` is
    ``sentence_only`` and a keyword inside a URL is ``tweet_only``. The latter is excluded from the
    report and counted as ``lost``, unless the post passes the filter on another keyword.
    """
    texts = evaluate_once(
        posts,
        tweet=F.lower("tweet"),
        sentence=F.lower("sentence"),
        selected=has_keyword(keywords),
    )

    def build_aggs(keyword: str) -> list[Column]:
        in_tweet = F.col("tweet").contains(keyword)
        in_sentence = F.col("sentence").contains(keyword)
        return [
            F.count_if(in_tweet & in_sentence).alias("in_both"),
            F.count_if(in_sentence & ~in_tweet).alias("sentence_only"),
            F.count_if(in_tweet & ~in_sentence).alias("tweet_only"),
            F.count_if(in_tweet & ~F.col("selected")).alias("lost"),
        ]

    return _aggregate_per_keyword(texts.groupBy(), keywords, build_aggs)


def _aggregate_per_keyword(
    grouped: GroupedData,
    keywords: Sequence[str],
    build_aggs: Callable[[str], list[Column]],
) -> DataFrame:
    """Aggregate all keywords into one row per group, then explode it into one row per keyword.

    Each task shuffles one row per group regardless of skew, and unmatched keywords get zero
    counts without a join.
    """
    structs = [
        F.struct(F.lit(kw).alias("keyword"), *build_aggs(kw))
        for kw in _normalize_keywords(keywords)
    ]
    return (
        grouped.agg(F.array(*structs).alias("rows"))
        .select("*", F.inline("rows"))
        .drop("rows")
    )


def _sum_counts(counts: DataFrame, *group_cols: str) -> DataFrame:
    return counts.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in ("positive", "negative"))
    )


def _with_lowercase_text(posts: DataFrame) -> DataFrame:
    return evaluate_once(posts, lowered=F.lower("tweet"))


def _normalize_keywords(keywords: Sequence[str]) -> list[str]:
    if not keywords or not all(keywords):
        raise ValueError(
            "a keyword report needs at least one keyword, and none may be empty"
        )
    return list(dict.fromkeys(keyword.lower() for keyword in keywords))
