"""Language identification using multinomial naive Bayes over hashed character n-grams."""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm import batches as arrow
from postpulse.llm.batches import Arrays, sanitize_text
from postpulse.shipping import Batches, map_batches
from postpulse.sources.folders import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
HASH_BITS = 16

# With 2^16 hash buckets, this caps the broadcast matrix at 128 MB.
MAX_LANGUAGES = 512

# The index after the last hash bucket stores the language's document count.
_DOCUMENT_COUNT_INDEX = 2**HASH_BITS

_CHARACTERS_PER_BATCH = 2**16
_SLICE_BYTES = 2**22
_LANGUAGES_PER_FLUSH = 64

# 2^32 divided by the golden ratio: an odd multiplier whose bits are well mixed.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)


@dataclass(frozen=True)
class LanguageModel:
    """Log priors and n-gram log probabilities, with one row per language in alphabetical order."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(examples: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train a model from the n-gram counts of each full ``text``, labelled by ``lang``.

    Rows with a null language or no letters are ignored, and duplicate rows are all counted. Tasks
    pre-aggregate by language and hash bucket, so a dominant language does not become a hot key.
    """
    labelled = examples.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    partial_sums = map_batches(
        labelled, _count_ngrams, "lang string, slot long, n long"
    )
    totals = materialize(
        partial_sums.groupBy("lang", "slot").agg(F.sum("n").alias("n")), "ngrams"
    )
    is_doc_count = F.col("slot") == _DOCUMENT_COUNT_INDEX
    doc_counts = dict(
        totals.filter(is_doc_count)
        .select("lang", "n")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"expected at most {MAX_LANGUAGES} languages")

    languages = sorted(doc_counts)
    ngram_totals = totals.filter(~is_doc_count).toArrow()
    counts = np.full((len(languages), 2**HASH_BITS), smoothing)
    language_indices = pc.index_in(
        ngram_totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_indices, ngram_totals["slot"].to_numpy()] += ngram_totals[
        "n"
    ].to_numpy()

    # N-grams made up of only digits, punctuation and whitespace carry no language signal.
    counts[:, _blank_ngram_indices()] = smoothing
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    log_probabilities[:, _blank_ngram_indices()] = 0
    priors = np.array([doc_counts[name] for name in languages]) / max(
        sum(doc_counts.values()), 1
    )
    return LanguageModel(tuple(languages), np.log(priors), log_probabilities)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, using only the full text.

    The prediction is ``und`` with a score of 0 if the text is null or has no letters, or if the
    model has no languages. Ties are broken alphabetically. No shuffle is required.
    """
    spark = documents.sparkSession
    predict = partial(_predict, spark.sparkContext.broadcast(model))
    prediction = arrow.map_column(
        spark, sanitize_text(), predict, "struct<lang: string, score: double>"
    )
    return documents.withColumn("lang_pred", prediction).withColumns(
        {"lang_pred": F.col("lang_pred.lang"), "score": F.col("lang_pred.score")}
    )


def _count_ngrams(batches: Batches) -> Batches:
    counts: dict[str, np.ndarray] = defaultdict(
        partial(np.zeros, _DOCUMENT_COUNT_INDEX + 1, np.int64)
    )
    for batch in arrow.split_batches(batches, _SLICE_BYTES):
        valid_rows = batch.filter(_has_letter(batch["text"]))
        for language in valid_rows["lang"].unique().to_pylist():
            texts = valid_rows["text"].filter(pc.equal(valid_rows["lang"], language))
            counts[language][_DOCUMENT_COUNT_INDEX] += len(texts)
            for _, _, ngram_indices in _iter_ngram_indices(texts):
                counts[language] += np.bincount(
                    ngram_indices.ravel(), minlength=_DOCUMENT_COUNT_INDEX + 1
                )
            if len(counts) >= _LANGUAGES_PER_FLUSH:
                yield from _flush_counts(counts)
    yield from _flush_counts(counts)


def _flush_counts(counts: dict[str, np.ndarray]) -> Batches:
    while counts:
        language, language_counts = counts.popitem()
        indices = np.flatnonzero(language_counts)
        labels = pa.repeat(language, len(indices))
        yield pa.record_batch(
            {"lang": labels, "slot": indices, "n": language_counts[indices]}
        )


def _predict(shared: Broadcast, arrays: Arrays) -> Arrays:
    model: LanguageModel = shared.value
    labels = pa.array([*model.languages, UNDETERMINED])
    for texts in arrow.split_text_arrays(arrays, _SLICE_BYTES):
        predictions = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        has_letter = _has_letter(texts)
        if model.languages:
            log_joint = (
                _log_likelihoods(model, texts.filter(has_letter)) + model.log_priors
            )
            predictions[has_letter] = log_joint.argmax(axis=1)
            scores[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        yield pa.StructArray.from_arrays(
            [labels.take(predictions), pa.array(scores)], ["lang", "score"]
        )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _log_likelihoods(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Sum n-gram log probabilities per text and language (a sparse matrix product via lookups)."""
    totals = np.zeros((len(model.languages), len(texts)))
    for text_indices, starts, ngram_indices in _iter_ngram_indices(texts):
        for total, log_probabilities in zip(totals, model.log_probabilities):
            by_position = log_probabilities.take(ngram_indices).sum(axis=0)
            np.add.at(
                total,
                text_indices,
                np.add.reduceat(by_position, starts, dtype=np.float64),
            )
    return totals.T


def _iter_ngram_indices(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield n-gram hash bucket indices in bounded batches that may cross text boundaries.

    Each batch is a tuple of the indices of the texts it overlaps, the starting column of each text,
    and a matrix with one row per n-gram length and one column per character.
    """
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    padded = [padding + text for text in pc.utf8_lower(texts).to_pylist()]
    stream = "".join(padded) + padding
    offsets = arrow.sizes_to_offsets([len(text) for text in padded])
    for batch_start in range(0, offsets[-1], _CHARACTERS_PER_BATCH):
        size = min(_CHARACTERS_PER_BATCH, offsets[-1] - batch_start)
        encoded = stream[batch_start : batch_start + size + len(padding)].encode(
            "utf-32-le"
        )
        characters = _build_letter_lookup().take(np.frombuffer(encoded, np.uint32))
        first, last = (
            np.searchsorted(
                offsets, [batch_start, batch_start + size - 1], side="right"
            )
            - 1
        )
        text_indices = np.arange(first, last + 1)
        yield text_indices, np.maximum(
            offsets[text_indices] - batch_start, 0
        ), _hash_ngrams(characters, size)


def _hash_ngrams(characters: np.ndarray, count: int) -> np.ndarray:
    indices = np.empty((MAX_NGRAM_LENGTH, count), np.intp)
    state = np.zeros(count, np.uint32)
    for offset, row in enumerate(indices):
        state ^= state >> np.uint32(15)
        state += characters[offset : offset + count]
        state *= _HASH_MULTIPLIER
        row[:] = state >> np.uint32(32 - HASH_BITS)
    return indices


def _blank_ngram_indices() -> np.ndarray:
    return _hash_ngrams(np.full(MAX_NGRAM_LENGTH, ord(" "), np.uint32), 1).ravel()


@cache
def _build_letter_lookup() -> np.ndarray:
    """Build a code point table that keeps letters and combining marks and maps others to space."""
    code_points = range(sys.maxunicode + 1)
    mapped = (
        n if unicodedata.category(chr(n))[0] in "LM" else ord(" ") for n in code_points
    )
    return np.fromiter(mapped, np.uint32, len(code_points))
