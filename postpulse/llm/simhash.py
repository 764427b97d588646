"""Sliding-window SimHash fingerprints and Hamming radius search.

The index follows Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

import numpy as np

_BLOCKS = 4
_BLOCK_VALUES = 2**16


class SlidingFingerprints:
    """Computes 64-bit SimHashes of sliding windows of up to ``max_width`` feature hashes."""

    def __init__(self, features: np.ndarray, max_width: int) -> None:
        self._lane = np.min_scalar_type(max_width)
        bits = np.unpackbits(features.view(np.uint8)).astype(self._lane, copy=False)
        # Pack several bit counters per machine word. Carries cancel when subtracting prefix sums.
        packed = bits.reshape(-1, 64).view(np.uint64)
        self._sums = np.zeros((len(features) + 1, packed.shape[1]), np.uint64)
        np.cumsum(packed, axis=0, out=self._sums[1:])

    def of_width(self, width: int) -> np.ndarray:
        """Return the bitwise majority of each window's features, indexed by start position."""
        counts = (self._sums[width:] - self._sums[:-width]).view(self._lane)
        return np.packbits(counts > width // 2).view(np.uint64)


class HammingIndex:
    """Finds all indexed fingerprints within Hamming distance ``radius`` of a query.

    Any match differs in at most ``radius // 4`` bits in at least one of its four 16-bit blocks.
    Each block has an inverted index that lists a fingerprint under all values within that distance.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES).astype(np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        self._tables = [
            _build_posting_lists(block[:, None] ^ flip_masks)
            for block in _split_fingerprints(fingerprints)
        ]

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all (query index, fingerprint index) pairs within the radius."""
        matches = set()
        for block, (heads, postings, has_next) in zip(
            _split_fingerprints(queries), self._tables
        ):
            cursors = heads.take(block)
            query_indices = np.flatnonzero(cursors >= 0)
            cursors = cursors.take(query_indices).astype(np.intp)
            # Advance all queries in lockstep so that memory doesn't grow with posting list length.
            while len(query_indices):
                candidates = postings.take(cursors)
                distances = np.bitwise_count(
                    queries.take(query_indices) ^ self._fingerprints.take(candidates)
                )
                if distances.min() <= self._radius:
                    is_match = distances <= self._radius
                    matches.update(
                        zip(
                            query_indices[is_match].tolist(),
                            candidates[is_match].tolist(),
                        )
                    )
                active = np.flatnonzero(has_next.take(cursors))
                query_indices = query_indices.take(active)
                cursors = cursors.take(active) + 1
        return matches


def _build_posting_lists(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build flattened posting lists that map each key to its row indices.

    Returns each key's start offset (-1 if empty), the postings, and a has-next flag per posting.
    """
    order = np.argsort(keys, axis=None, kind="stable")
    sorted_keys = keys.ravel()[order]
    heads = np.full(_BLOCK_VALUES, -1, np.int32)
    has_next = np.append(sorted_keys[1:] == sorted_keys[:-1], False)
    starts = np.flatnonzero(~np.roll(has_next, 1))
    heads[sorted_keys[starts]] = starts
    return heads, (order // keys.shape[1]).astype(np.int32), has_next


def _split_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
