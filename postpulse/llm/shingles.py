"""Vectorized word and shingle hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from postpulse.llm.batches import sizes_to_offsets

# 2^64 divided by the golden ratio: an odd multiplier whose bits are well mixed.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Flattened word hashes and sizes for a batch. Text i spans ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts at spaces and U+0009 to U+000D. Each distinct word is hashed once."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    codes = encoded.indices.to_numpy()
    sizes = pc.binary_length(encoded.dictionary).to_numpy()[codes]
    is_word = sizes > 0
    offsets = sizes_to_offsets(is_word)[
        sizes_to_offsets(word_lists.value_lengths().to_numpy())
    ]
    return Words(hashes[codes[is_word]], sizes[is_word], offsets)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each window of ``width`` words, indexed by start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        window_hashes += hashes[offset : offset + n_windows]
        window_hashes *= HASH_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)
    return window_hashes


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text after ASCII lowercasing.

    A text with fewer than ``width`` words yields a single shingle of all its words, and a text
    with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    window_hashes = rolling_hashes(words.hashes, width)
    shingles = []
    for start, stop in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if stop - start >= width:
            sorted_hashes = np.sort(window_hashes[start : stop - width + 1])
            shingles.append(
                sorted_hashes[
                    np.concatenate(([True], sorted_hashes[1:] != sorted_hashes[:-1]))
                ]
            )
        else:
            shingles.append(
                rolling_hashes(words.hashes[start:stop], max(stop - start, 1))
            )
    return shingles
