"""Tokenizer loading and exact encoding, with a cache to avoid re-encoding repeated segments."""

import json
import os
import re
import sys
from collections.abc import Callable
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from postpulse.llm.batches import strings_from_buffer, flatten_bytes, sizes_to_offsets

# Number of bytes of text to encode at a time.
SLICE_BYTES = 2**22

# Per-worker segment cache limits. A full cache typically uses 20 MB.
_CACHE_MAX_ENTRIES = 2**19
_CACHE_MAX_KEY_BYTES = 48

# Pre-tokenizer regex for word-level BPE, whose pre-tokens never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in ``folder``, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(
    spark: SparkSession, path: str, byte_level: bool = False
) -> Broadcast:
    """Read a ``tokenizers`` JSON file on the driver and broadcast it to the executors.

    The broadcast size depends on the vocabulary, not the corpus.
    """
    return spark.sparkContext.broadcast(read_tokenizer_definition(path, byte_level))


def read_tokenizer_definition(path: str, byte_level: bool = False) -> str:
    """Read and validate a tokenizer file, and return its JSON text.

    Rejects tokenizers whose pre-tokens could span a word and its trailing whitespace, because
    segment-based encoding would not be exact for them.
    """
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    is_supported = _is_byte_level(config) or (not byte_level and _is_word_level(config))
    if not is_supported or not _is_plain_bpe(config):
        supported_types = "byte-level" if byte_level else "byte-level or word-level"
        raise ValueError(f"{path} is not a plain {supported_types} BPE tokenizer")
    return definition


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, leaving parallelism to Spark."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def max_token_id(definition: str) -> int:
    """Return the largest token id in the tokenizer's vocabulary."""
    return max(load_tokenizer(definition).get_vocab().values())


def ids_type(packed: bool) -> str:
    """Return the Spark type for token ids: an array, or binary (little-endian uint32) if packed."""
    return "binary" if packed else "array<int>"


def ids_column(id_lists: pa.ListArray, packed: bool) -> pa.Array:
    """Convert lists of token ids to the representation given by ``ids_type``."""
    if not packed:
        return id_lists
    ids, offsets = flatten_ids(id_lists)
    return strings_from_buffer(
        ids.astype("<i4", copy=False).view(np.uint8), 4 * offsets
    ).cast(pa.binary())


def flatten_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list or packed column into token ids and row offsets. Null ids become -1."""
    if pa.types.is_list(column.type):
        sizes = column.value_lengths().fill_null(0).to_numpy()
        return column.flatten().fill_null(-1).to_numpy(), sizes_to_offsets(sizes)
    buffer, offsets = flatten_bytes(column)
    if (offsets % 4).any():
        raise ValueError("packed token ids take four bytes each")
    return buffer.view("<i4"), offsets // 4


class SegmentCache:
    """Applies a function to text segments and keeps the results in an LRU cache.

    Texts are split before whitespace that follows non-whitespace, and before a period or comma
    that follows a-z. No pre-token crosses these boundaries, so tokenizing a text is equivalent to
    concatenating the tokens of its segments.
    """

    def __init__(self, compute: Callable[[list[str]], list], kind: pa.DataType) -> None:
        self._compute, self._kind = compute, kind
        # Ordered most recently used first. Arrow arrays use a sixth of the memory of a dict.
        self._keys = pa.array([], pa.large_string())
        self._results = pa.array([], kind)

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the result for each segment and the segment offsets of each text."""
        segments, offsets = _split_segments(texts)
        dict_encoded = segments.dictionary_encode()
        return (
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices),
            offsets,
        )

    def _look_up(self, unique_segments: pa.Array) -> pa.Array:
        match_indices = pc.index_in(self._keys, unique_segments)
        hits = match_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(unique_segments)), hits)
        computed = pa.array(
            self._compute(unique_segments.take(misses).to_pylist()), self._kind
        )
        results = pa.concat_arrays(
            [self._results.filter(match_indices.is_valid()), computed]
        )
        results = results.take(pc.inverse_permutation(np.concatenate((hits, misses))))

        is_cacheable = pc.less_equal(
            pc.binary_length(unique_segments), _CACHE_MAX_KEY_BYTES
        )
        is_unused = match_indices.is_null()
        self._keys, self._results = (
            pa.concat_arrays([new.filter(is_cacheable), old.filter(is_unused)])[
                :_CACHE_MAX_ENTRIES
            ]
            for new, old in ((unique_segments, self._keys), (results, self._results))
        )
        return results


class Encoder:
    """Encodes text to the same ids as the ``tokenizers`` library, without adding special tokens."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = load_tokenizer(definition)
        self._memo = SegmentCache(self._packed_ids, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        packed, segment_offsets = self._memo(texts)
        buffer, byte_offsets = flatten_bytes(packed)
        return pa.ListArray.from_arrays(
            byte_offsets[segment_offsets] // 4, buffer.view(np.int32)
        )

    def _packed_ids(self, segments: list[str]) -> list[bytes]:
        packed = []
        for start in range(0, len(segments), 512):
            batch = segments[start : start + 512]
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            buffer = np.array(encoding.ids, np.int32).tobytes()
            token_counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            offsets = (4 * sizes_to_offsets(token_counts)).tolist()
            packed += [buffer[begin:end] for begin, end in zip(offsets, offsets[1:])]
        return packed


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return this Python worker's encoder, whose cache is reused across tasks."""
    return Encoder(definition)


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    buffer, offsets = flatten_bytes(texts)
    candidates = 2 + np.flatnonzero(buffer[2:] <= ord("."))
    current, prev, prev2 = (buffer[candidates - lag] for lag in range(3))
    is_space = np.isin(current, list(b" \n"))
    is_punctuation = np.isin(current, list(b".,"))
    follows_letter = (prev >= ord("a")) & (prev <= ord("z"))
    is_boundary = np.zeros(len(buffer) + 1, bool)
    is_boundary[candidates] = (
        is_space & ~_build_whitespace_suffix_lookup()[prev2, prev]
        | is_punctuation & follows_letter
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return strings_from_buffer(buffer, boundaries), np.searchsorted(boundaries, offsets)


@cache
def _build_whitespace_suffix_lookup() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end UTF-8 text with trailing whitespace."""
    table = np.zeros((256, 256), bool)
    for character in filter(str.isspace, map(chr, range(sys.maxunicode + 1))):
        *prefix, last_byte = character.encode()
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table


def _is_plain_bpe(config: dict) -> bool:
    model = config["model"]
    has_boundary_sensitive_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search(r"[\s.,]", token["content"])
        for token in config["added_tokens"]
    )
    return model["type"] == "BPE" and not (
        model.get("dropout")
        or model.get("ignore_merges")
        or has_boundary_sensitive_tokens
    )


def _is_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("end_of_word_suffix")
        and not config["model"].get("continuing_subword_prefix")
    )


def _is_word_level(config: dict) -> bool:
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
    }
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [None])
    return pre_tokenizers[0] == word_split | {"invert": True} and all(
        step in ({"type": "NFC"}, {"type": "Lowercase"}, collapse_whitespace)
        for step in normalizer.get("normalizers", [normalizer])
    )
