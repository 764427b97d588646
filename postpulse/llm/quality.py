"""Quality filters using only DataFrame functions: text statistics and a likelihood ratio.

The ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
Unigrams and bigrams are hashed into buckets, and a text is scored by the likelihood of its buckets
in trusted text relative to the raw corpus. A fixed threshold replaces the paper's resampling.
"""

import json
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.execution import evaluate_once
from postpulse.llm.expressions import (
    WHITE_SPACE,
    count_characters,
    let,
    array_sum,
    split_on_whitespace,
)
from postpulse.operators.joins import materialize_lookup_table

NUM_FEATURES = 2**15

# Drop a text if its n-grams are, on average, less than half as likely in trusted text. A stricter
# threshold also rejects clean text in languages that are underrepresented in the trusted sample.
MIN_SCORE = math.log(1 / 2)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Matches alphanumeric runs and symbol runs. Case is preserved because it is a strong signal.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]++|[^\s\p{L}\p{M}\p{N}]++"

# Log ratios are stored as fixed-point integers so that their sum is exact.
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class LikelihoodRatioModel:
    """Log-likelihood ratio of trusted text to the raw corpus for each hash bucket."""

    log_ratios: tuple[int, ...]

    def score(self, text: Column) -> Column:
        """Return the mean log ratio of a text's n-grams, or 0 if it has none."""
        lookup = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<long>")

        def mean_log_ratio(hashes: Column) -> Column:
            def score_token(token_hash: Column, index: Column) -> Column:
                unigram, bigram = _ngram_indices(
                    token_hash, F.get(hashes, index + 1), len(self.log_ratios)
                )
                return lookup[unigram] + lookup[bigram]

            return array_sum(F.transform(hashes, score_token)) / F.greatest(
                2 * F.size(hashes), F.lit(1)
            )

        return let(_token_hashes(text), mean_log_ratio) / _FIXED_POINT_SCALE


def filter_trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep documents that ``labels`` (``doc_id, quality, toxic``) marks good and not as toxic."""
    is_trusted = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    trusted_ids = materialize_lookup_table(
        labels.filter(is_trusted).select("doc_id").distinct(), "trusted"
    )
    return documents.join(trusted_ids, "doc_id", "left_semi")


def fit_ratio_model(
    trusted: DataFrame, raw: DataFrame, num_buckets: int = NUM_FEATURES
) -> LikelihoodRatioModel:
    """Fit the model on n-gram counts of both tables, collecting at most ``num_buckets`` rows.

    The trusted multinomial uses add-one smoothing, and the raw one is smoothed in proportion to its
    mass. Unseen buckets are therefore neutral, as are all buckets when there is no trusted text.
    """
    texts = trusted.select("text", F.lit(1).alias("trusted")).union(
        raw.select("text", F.lit(0))
    )
    hashed = texts.select("trusted", _token_hashes(_text_or_empty()).alias("hashes"))
    # Use an outer explode: a plain one makes Spark recompute the array to filter on it.
    tokens = hashed.select(
        "*", F.posexplode_outer("hashes").alias("at", "token")
    ).filter("at >= 0")
    buckets = _ngram_indices(
        F.col("token"), F.get("hashes", F.col("at") + 1), num_buckets
    )
    ngrams = tokens.select("trusted", F.stack(F.lit(2), *buckets).alias("slot"))
    counts = ngrams.groupBy("slot").agg(
        F.sum("trusted").alias("seen"), F.sum(1 - F.col("trusted")).alias("raw")
    )
    global_window = Window.partitionBy()
    scale = F.try_divide(
        F.sum("seen").over(global_window), F.sum("raw").over(global_window)
    )
    log_ratio = F.log((F.col("seen") + 1) / (F.col("raw") * scale + 1))
    log_ratios = dict(
        counts.select(
            "slot", F.round(log_ratio * _FIXED_POINT_SCALE).cast("long")
        ).collect()
    )
    return LikelihoodRatioModel(
        tuple(log_ratios.get(bucket) or 0 for bucket in range(num_buckets))
    )


def assess_quality(
    documents: DataFrame, model: LikelihoodRatioModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add the ``with_text_statistics`` columns plus ``base_failed``, ``score`` and ``kept``.

    A text fails the base rules if it has fewer than ten words or over 20% of them are repeats. It
    is kept if it passes them and scores at least ``min_score``. Null text is treated as empty and
    fails. Rows are evaluated independently of their ids, and identical texts get identical results.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    assessed = with_text_statistics(documents).withColumn("base_failed", base_failed)
    assessed = evaluate_once(assessed, score=model.score(_text_or_empty()))
    return assessed.withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= min_score)
    )


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Add five count columns, all 0 for null or empty text.

    ``n_words``         whitespace-delimited words
    ``word_chars``      code points in those words
    ``n_symbols``       characters that appear in ``SYMBOLS``
    ``n_dup_lines``     non-blank lines that duplicate an earlier line
    ``n_repeat_words``  words within any five-word window that occurs more than once
    """
    text = _text_or_empty()
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""
    )

    def compute_statistics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_characters(text, SYMBOLS),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": let(_window_hashes(words), _count_repeated_words),
        }
        return F.array(
            F.struct(*(n.cast("long").alias(name) for name, n in counts.items()))
        )

    return documents.drop(*STATISTICS).select(
        "*", F.inline_outer(let(split_on_whitespace(text), compute_statistics))
    )


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _token_hashes(text: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0),
        lambda token: F.hash(token),
    )


def _ngram_indices(
    token_hash: Column, next_hash: Column, num_buckets: int
) -> tuple[Column, Column]:
    """Return a token's unigram and bigram buckets. The last token pairs with the end of text."""
    return F.pmod(token_hash, F.lit(num_buckets)), F.pmod(
        F.hash(token_hash, next_hash), F.lit(num_buckets)
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _window_hashes(words: Column) -> Column:
    """Return a 64-bit hash per window, or null if fewer than two. Each word is hashed only once."""

    def hash_windows(word_hashes: Column) -> Column:
        def hash_window(start: Column) -> Column:
            shifted = (
                F.shiftleft(word_hashes[start + n], n) for n in range(REPEAT_WINDOW)
            )
            return reduce(Column.bitwiseXOR, shifted)

        return F.transform(
            F.sequence(F.lit(0), F.size(word_hashes) - REPEAT_WINDOW), hash_window
        )

    windows = let(F.transform(words, lambda word: F.xxhash64(word)), hash_windows)
    return F.when(F.size(words) > REPEAT_WINDOW, windows)


def _count_repeated_words(windows: Column) -> Column:
    """Count the words in repeated windows, found by sorting in O(n log n) without a shuffle."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["hash"].isin(
                F.get(sorted_windows, index - 1)["hash"],
                F.get(sorted_windows, index + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

        return array_sum(F.transform(starts, count_new_words))

    indexed_windows = F.transform(
        windows, lambda x, i: F.struct(x.alias("hash"), i.alias("start"))
    )
    n_repeated = let(
        let(F.sort_array(indexed_windows), find_repeated_starts), count_covered_words
    )
    return F.when(_count_duplicates(windows) > 0, n_repeated).otherwise(0)
