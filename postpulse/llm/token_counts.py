"""Exact token counting that skips BPE merges for pre-tokens known to encode to a single token."""

from functools import lru_cache, partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postpulse.llm.batches import (
    Arrays,
    map_column,
    sizes_to_offsets,
    split_text_arrays,
    sanitize_text,
)
from postpulse.llm.vocabulary import (
    SLICE_BYTES,
    SegmentCache,
    load_tokenizer,
    broadcast_tokenizer,
)


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` using a byte-level BPE tokenizer, without a shuffle.

    No special tokens are added, but one that appears in the text counts as a single token. Null
    text is treated as empty. Each row is counted independently, regardless of its id.
    """
    spark = documents.sparkSession
    definition = broadcast_tokenizer(spark, tokenizer_file, byte_level=True)
    whole_tokens = spark.sparkContext.broadcast(
        find_single_token_strings(load_tokenizer(definition.value))
    )
    n_tokens = map_column(
        spark, sanitize_text(), partial(_count, definition, whole_tokens), "long"
    )
    n_bytes = F.octet_length(sanitize_text()).cast("long")
    return documents.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode to exactly one token.

    Vocabulary membership isn't enough: an earlier merge can make a string's own entry unreachable.
    Each string is therefore tokenized once here, before any text is read.
    """
    tokenize = tokenizer.model.tokenize
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    return frozenset(token for token in vocab if len(tokenize(token)) == 1)


class TokenCounter:
    """Counts tokens, running BPE merges only on pre-tokens not known to be a single token."""

    def __init__(self, definition: str, whole_tokens: frozenset[str]) -> None:
        self._tokenizer = tokenizer = load_tokenizer(definition)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._special = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._whole_tokens = whole_tokens
        self._memo = SegmentCache(
            lambda segments: list(map(self._count_stretch, segments)), pa.int64()
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        counts, offsets = self._memo(texts)
        prefix_sums = sizes_to_offsets(counts.to_numpy())[offsets]
        return pa.array(prefix_sums[1:] - prefix_sums[:-1])

    def _count_stretch(self, segment: str) -> int:
        if any(special_token in segment for special_token in self._special):
            return len(self._tokenizer.encode(segment, add_special_tokens=False))
        return sum(
            1 if pre_token in self._whole_tokens else len(self._merge(pre_token))
            for pre_token, _ in self._split(segment)
        )


_worker_counter = lru_cache(maxsize=1)(TokenCounter)


def _count(definition: Broadcast, whole_tokens: Broadcast, arrays: Arrays) -> Arrays:
    counter = _worker_counter(definition.value, whole_tokens.value)
    return map(counter.count, split_text_arrays(arrays, SLICE_BYTES))
