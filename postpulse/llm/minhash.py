"""MinHash signatures, LSH banding, and similarity checks within a bounded set of documents."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
from xxhash import xxh3_64_intdigest

from postpulse.llm.batches import sizes_to_offsets, slice_by_size
from postpulse.llm.shingles import HASH_MULTIPLIER

# Number of shingles hashed per batch, sized to fit in the CPU cache.
_SHINGLES_PER_BATCH = 2**16


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate thresholds and the MinHash signature scheme derived from them.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``min_percent``. The number of bands is chosen so that such a pair shares
    no band with probability below ``miss_chance``. The same bound applies to the false negative
    rate of the signature prefilter.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_rows: int = 5
    miss_chance: float = 1e-7

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.band_rows) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                f"sizes must be positive and the percentage at most 100: {self}"
            )

    @cached_property
    def bands(self) -> int:
        """The number of LSH bands."""
        mismatch_prob = 1 - (self.min_percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_chance, mismatch_prob)) if mismatch_prob else 1
        )

    @cached_property
    def min_agreement(self) -> int:
        """The minimum number of matching signature values required for an exact comparison."""
        num_hashes = self.bands * self.band_rows
        match_prob = self.min_percent / 100
        binomial_pmf = np.ones(1)
        for _ in range(num_hashes):
            binomial_pmf = np.convolve(binomial_pmf, [1 - match_prob, match_prob])
        return sum(
            tail <= self.miss_chance for tail in accumulate(binomial_pmf.tolist())
        )

    @cached_property
    def _hash_functions(self) -> np.ndarray:
        """Coefficients (a, b) of the universal hash family a * x + b modulo 2^64, with odd a."""
        seeds = range(self.bands * self.band_rows)
        pairs = [
            (xxh3_64_intdigest(b"a", n) | 1, xxh3_64_intdigest(b"b", n)) for n in seeds
        ]
        return np.array(pairs, np.uint64)

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature per set. Empty sets get an all-zero signature."""
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        minima = np.zeros((len(self._hash_functions), len(sets)), np.uint64)
        for span in slice_by_size(sizes, _SHINGLES_PER_BATCH):
            non_empty = span.start + np.flatnonzero(sizes[span])
            shingles, starts = (
                np.concatenate(sets[span]),
                sizes_to_offsets(sizes[non_empty])[:-1],
            )
            hashed = np.empty_like(shingles)
            for row, (multiplier, increment) in zip(minima, self._hash_functions):
                np.multiply(shingles, multiplier, out=hashed)
                hashed += increment
                row[non_empty] = np.minimum.reduceat(hashed, starts)
        # Keep the middle bits, since the high bits of a minimum hash are mostly zero.
        return (minima.T >> np.uint64(12)).astype(np.uint32, order="C")

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return a 64-bit key per signature and band, seeded to avoid collisions across bands."""
        banded = signatures.reshape(len(signatures), self.bands, self.band_rows)
        keys = np.arange(self.bands, dtype=np.uint64) << np.uint64(32)
        for row in range(self.band_rows):
            keys = (keys + banded[:, :, row]) * HASH_MULTIPLIER
        return keys.view(np.int64)

    def merge_labels(self, labels: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
        """Assign directly or transitively linked documents the minimum of their labels.

        Pairs that already share a label are skipped. The rest are prefiltered by signature and
        verified on their full shingle sets in descending order of signature agreement, so a cluster
        of near duplicates needs about one exact comparison per document.
        """
        labels = labels.copy()
        signatures = self.signatures(sets)
        encoded_sets = _EncodedShingleSets(sets)
        for index in range(1, len(sets)):
            candidates = np.flatnonzero(labels[:index] != labels[index])
            agreement = np.count_nonzero(
                signatures[candidates] == signatures[index], axis=1
            )
            num_passing = np.count_nonzero(agreement >= self.min_agreement)
            candidates = candidates[np.argsort(-agreement)[:num_passing]]
            batch_size = 1
            while len(candidates):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                batch_size = batch_size * 8
                intersection_sizes, union_sizes = encoded_sets.overlaps(index, batch)
                matched_labels = labels[
                    batch[100 * intersection_sizes >= self.min_percent * union_sizes]
                ]
                if len(matched_labels):
                    labels_to_merge = np.append(matched_labels, labels[index])
                    labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
                    candidates = candidates[labels[candidates] != labels[index]]
        return labels


class _EncodedShingleSets:
    """Non-empty shingle sets, dictionary-encoded so a membership test is one array lookup."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self._sizes = np.array([len(shingles) for shingles in sets], np.int64)
        self._codes = np.split(codes, sizes_to_offsets(self._sizes)[1:-1])
        self._marks = np.zeros(len(distinct), bool)

    def overlaps(
        self, index: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of the set at ``index`` with each candidate."""
        self._marks[self._codes[index]] = True
        is_shared = self._marks[
            np.concatenate([self._codes[candidate] for candidate in candidates])
        ]
        self._marks[self._codes[index]] = False
        intersection_sizes = np.add.reduceat(
            is_shared, sizes_to_offsets(self._sizes[candidates])[:-1], dtype=np.int64
        )
        return (
            intersection_sizes,
            self._sizes[candidates] + self._sizes[index] - intersection_sizes,
        )
