"""Benchmark contamination detection using sliding-window SimHash and exact verification.

Text is tokenized into lowercase alphanumeric words, so matching ignores case, punctuation and line
breaks. Benchmark items are grouped by length, and a window of each group's length slides over every
document with a stride of one word. A window is a candidate if its fingerprint is within a Hamming
radius of an item's prefix or suffix. Each candidate is then verified by comparing the weighted
shingles of the item with those of the aligned document span.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm import batches as arrow
from postpulse.llm.batches import Arrays, sanitize_text
from postpulse.llm.expressions import split_on_whitespace
from postpulse.llm.shingles import Words, rolling_hashes, split_words
from postpulse.llm.simhash import HammingIndex, SlidingFingerprints
from postpulse.sources.folders import materialize

# Approximate size of each broadcast benchmark block. Its index uses about 100 MB per task.
BLOCK_BYTES = 2**23

# Index overhead per passage, expressed in equivalent bytes of text.
_PASSAGE_OVERHEAD = 256

_FEATURE_WORDS = 2
_SLICE_BYTES = 2**21
_WINDOWS_PER_BATCH = 2**16

_MATCH_FIELDS = {
    "item_id": "long",
    "first_word": "long",
    "n_words": "long",
    "similarity": "double",
}
_MATCHES_DDL = f"array<struct<{', '.join(map(': '.join, _MATCH_FIELDS.items()))}>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        {name: dtype.replace("long", "int64") for name, dtype in _MATCH_FIELDS.items()}
    )
)
_ASCII_NON_ALNUM_TO_SPACE = bytes(
    n if n > 127 or chr(n).isalnum() else ord(" ") for n in range(256)
)


@dataclass(frozen=True)
class ContaminationRules:
    """Matching thresholds for contamination detection.

    Similarity is the weighted Jaccard index of ``shingle_words``-word shingles. Each shingle is
    weighted by its byte length times its count, which downweights runs of short function words.
    Items shorter than one shingle never match. Lines that have at least ``min_line_words`` words
    and are unique to one item are also matched separately, since a question often leaks without its
    answer. The same applies to an item's first and last lines concatenated, which is what remains
    after shared lines are removed.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11
    min_line_words: int = 8

    def __post_init__(self) -> None:
        if self.shingle_words < _FEATURE_WORDS or self.radius < 0:
            raise ValueError(
                f"shingles need two words or more, and the radius no sign: {self}"
            )


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``matches`` array with the best match per benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. If it exceeds ``block_bytes``, it is
    processed in blocks, with one pass over the documents per block. Documents are not shuffled.
    Null or empty text in either table never matches. Rows are evaluated independently, regardless
    of id. An item that occurs more than once is reported once, and ties go to the earliest match.
    """
    spark = documents.sparkSession
    passages = materialize(_extract_passages(benchmark, rules), "benchmark")
    total_bytes = (
        passages.agg(F.sum(F.octet_length("text") + _PASSAGE_OVERHEAD)).first()[0] or 0
    )
    num_blocks = total_bytes // block_bytes + 1

    result = documents.withColumn("matches", F.array().cast(_MATCHES_DDL))
    for block in range(num_blocks):
        block_passages = passages.filter(
            F.pmod(F.xxhash64("item_id"), F.lit(num_blocks)) == block
        )
        search = partial(
            _search_passages,
            spark.sparkContext.broadcast(block_passages.toArrow()),
            rules,
        )
        block_matches = arrow.map_column(spark, sanitize_text(), search, _MATCHES_DDL)
        result = materialize(result, "searched") if block else result
        result = result.withColumn(
            "matches", F.sort_array(F.concat("matches", block_matches))
        )
    return result.withColumn("contaminated", F.size("matches") > 0)


def _extract_passages(benchmark: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Return ``item_id, text`` for each item and its long lines, except shared template lines."""
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    )
    lines = F.split("text", "\n")
    first_and_last = F.when(
        F.size(lines) > 2, F.concat_ws(" ", lines[0], F.element_at(lines, -1))
    )
    unique_lines = (
        items.withColumn("item", F.xxhash64("text"))
        .withColumn("text", F.explode(F.array_append(lines, first_and_last)))
        .filter(
            F.array_size(split_on_whitespace(F.col("text"))) >= rules.min_line_words
        )
        .groupBy("text")
        .agg(
            F.min("item_id").alias("item_id"),
            (F.min("item") == F.max("item")).alias("is_own"),
        )
        .filter("is_own")
    )
    return items.union(unique_lines.select("item_id", "text")).distinct()


class PassageIndex:
    """SimHash index over one block of benchmark passages."""

    def __init__(self, passages: pa.Table, rules: ContaminationRules) -> None:
        self._rules = rules
        self._item_ids = passages["item_id"].to_pylist()
        self._words = _split_normalized_words(passages["text"].combine_chunks())
        self._bounds = self._words.offsets.tolist()

        # The (passage, offset) and fingerprint of each indexed window, keyed by window width.
        self._windows = defaultdict(list)
        fingerprints = defaultdict(list)
        for passage, (start, stop) in enumerate(zip(self._bounds, self._bounds[1:])):
            if stop - start < rules.shingle_words:
                continue
            features = rolling_hashes(self._words.hashes[start:stop], _FEATURE_WORDS)
            for width in _window_widths(stop - start, rules):
                sliding = SlidingFingerprints(features, width).of_width(
                    width - _FEATURE_WORDS + 1
                )
                for offset in {0, len(sliding) - 1}:
                    self._windows[width].append((passage, offset))
                    fingerprints[width].append(sliding[offset])
        self._indexes = {
            width: HammingIndex(np.array(values), rules.radius)
            for width, values in fingerprints.items()
        }

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the best verified match per text and item, by passage length, then similarity."""
        words = _split_normalized_words(texts)
        best: list[dict] = [{} for _ in range(len(texts))]
        for row, start, passage in sorted(set(self._candidates(words))):
            length = self._bounds[passage + 1] - self._bounds[passage]
            item_id = self._item_ids[passage]
            best_score, _ = best[row].get(item_id, ((0, 0), None))
            if (length, 1) <= best_score:
                continue
            text_start, text_stop = words.offsets[row : row + 2].tolist()
            start, stop = max(start, text_start), min(start + length, text_stop)
            span_weights = self._weights(words, start, stop)
            passage_weights = self._weights(
                self._words, *self._bounds[passage : passage + 2]
            )
            similarity = (span_weights & passage_weights).total() / (
                span_weights | passage_weights
            ).total()
            if (
                similarity >= self._rules.min_similarity
                and (length, similarity) > best_score
            ):
                match = (item_id, start - text_start, stop - start, similarity)
                best[row][item_id] = (length, similarity), match
        return pa.array(
            [[match for _, match in row.values()] for row in best], _MATCHES_ARROW_TYPE
        )

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, starting word offset, passage index) for each candidate match."""
        features = rolling_hashes(words.hashes, _FEATURE_WORDS)
        max_width = max(self._indexes, default=0)
        step = max(_WINDOWS_PER_BATCH, max_width)
        for batch_start in range(0, len(features), step):
            sliding = SlidingFingerprints(
                features[batch_start : batch_start + step + max_width], max_width
            )
            for width, index in self._indexes.items():
                for pos, entry in index.search(
                    sliding.of_width(width - _FEATURE_WORDS + 1)[:step]
                ):
                    passage, offset = self._windows[width][entry]
                    row = (
                        int(
                            np.searchsorted(
                                words.offsets, batch_start + pos, side="right"
                            )
                        )
                        - 1
                    )
                    if batch_start + pos + width <= words.offsets[row + 1]:
                        yield row, batch_start + pos - offset, passage

    def _weights(self, words: Words, start: int, stop: int) -> Counter:
        width = self._rules.shingle_words
        weights = Counter()
        offsets = arrow.sizes_to_offsets(words.sizes[start:stop])
        shingles = rolling_hashes(words.hashes[start:stop], width)
        for shingle, size in zip(
            shingles.tolist(), (offsets[width:] - offsets[:-width]).tolist()
        ):
            weights[shingle] += size
        return weights


def _window_widths(length: int, rules: ContaminationRules) -> set[int]:
    """Return the largest geometrically spaced widths that fit a passage and its shortest match."""
    widths = [rules.shingle_words]
    while (next_width := widths[-1] + widths[-1] // 4 + 1) <= length:
        widths.append(next_width)
    partial_widths = [
        width for width in widths if width <= length * rules.min_similarity
    ]
    return {widths[-1], max(partial_widths, default=widths[0])}


def _split_normalized_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase alphanumeric words. Each Chinese or Japanese character is a word."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7f]+", " "
    )
    texts = pc.replace_substring_regex(
        texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    content, offsets = arrow.flatten_bytes(texts)
    normalized = np.frombuffer(
        content.tobytes().translate(_ASCII_NON_ALNUM_TO_SPACE), np.uint8
    )
    return split_words(arrow.strings_from_buffer(normalized, offsets))


def _search_passages(
    passages: Broadcast, rules: ContaminationRules, arrays: Arrays
) -> Arrays:
    index = PassageIndex(passages.value, rules)
    return map(index.matches, arrow.split_text_arrays(arrays, _SLICE_BYTES))
