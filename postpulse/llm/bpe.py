"""Byte-level BPE encoding and decoding, with a divide-and-conquer merge for long texts.

A long text is recursively bisected at arbitrary character boundaries, and the leaves are encoded
in separate tasks. Adjacent encodings are then merged bottom-up. A split only affects nearby tokens,
so a window around each boundary is re-encoded and widened until it matches on both sides.

The result is exact for two reasons: pre-token boundaries depend on only a few characters, and
within a pre-token, a token sequence is the correct encoding if every adjacent pair is. See Berglund
and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

import json
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postpulse.execution import quoted
from postpulse.llm import batches as arrow
from postpulse.llm.batches import Arrays, sanitize_text
from postpulse.llm.joins import row_key, join_on_row_key
from postpulse.llm.vocabulary import (
    SLICE_BYTES,
    flatten_ids,
    ids_column,
    ids_type,
    read_tokenizer_definition,
    broadcast_tokenizer,
    worker_encoder,
)
from postpulse.shipping import Batches, map_batches

LEAF_BYTES = 2**14

# A pre-token boundary depends on at most four characters on either side.
_PATTERN_CONTEXT_BYTES = 16

_LEAVES_PER_BATCH = 2**7
_TOKENS_PER_BATCH = 2**18


def encode_texts(
    documents: DataFrame,
    tokenizer_file: str,
    leaf_bytes: int = LEAF_BYTES,
    packed: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Add ``token_ids``, matching the ``tokenizers`` library's output without added special tokens.

    The ids are an array or, if ``packed``, binary little-endian unsigned 32-bit integers. Texts of
    up to ``leaf_bytes`` form a single leaf and are encoded in their input partition; only longer
    ones are shuffled. Null text is treated as empty. Every row gets the ids of its own text, even
    if its ``doc_id`` is null or duplicated.

    ``decode`` also adds the column from ``decode_tokens``, without a second Python worker per task.
    """
    spark = documents.sparkSession
    definition = broadcast_tokenizer(spark, tokenizer_file, byte_level=True)
    decoder = spark.sparkContext.broadcast(ByteDecoder(definition.value))
    is_long = F.coalesce(F.octet_length("text") > leaf_bytes, F.lit(False))
    outputs = {"token_ids": ids_type(packed)} | (
        {"decoded": "string"} if decode else {}
    )

    def build_output_columns(
        encode: Callable[[Arrays], Arrays], source: Column
    ) -> Column:
        def compute(arrays: Arrays) -> Arrays:
            for ids in encode(arrays):
                texts = [decoder.value.decode(ids)] if decode else []
                yield pa.StructArray.from_arrays(
                    [ids_column(ids, packed), *texts], list(outputs)
                )

        return_type = f"struct<{', '.join(map(': '.join, outputs.items()))}>"
        return F.inline_outer(
            F.array(arrow.map_column(spark, source, compute, return_type))
        )

    short_df, long_df = (
        documents.drop(*outputs).filter(cond) for cond in (~is_long, is_long)
    )
    leaf_df = join_on_row_key(
        long_df, _encode_leaves(long_df, definition, leaf_bytes), "token_ids"
    )
    encoded = build_output_columns(partial(_encode, definition), sanitize_text())
    merged = build_output_columns(
        partial(_merge_leaf_encodings, definition, decoder), F.col("token_ids")
    )
    return short_df.select("*", encoded).union(
        leaf_df.select(*map(quoted, long_df.columns), merged)
    )


def decode_tokens(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``token_ids`` (array or packed) into a ``decoded`` column, including special tokens.

    As in the ``tokenizers`` library, unknown ids are skipped and invalid UTF-8 is replaced with
    U+FFFD. Null ids are also skipped, and a null array decodes to an empty string.
    """
    spark = encoded_df.sparkSession
    decoder = ByteDecoder(read_tokenizer_definition(tokenizer_file, byte_level=True))
    decode = partial(_decode, spark.sparkContext.broadcast(decoder))
    ids = F.col("token_ids").cast(
        ids_type(dict(encoded_df.dtypes)["token_ids"] == "binary")
    )
    return encoded_df.withColumn(
        "decoded", arrow.map_column(spark, ids, decode, "string")
    )


class ByteDecoder:
    """Maps the token ids of a byte-level vocabulary to their bytes."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        # Printable Latin-1 bytes map to themselves; the rest map to code points from U+0100 up.
        remapped = [
            byte
            for byte in range(256)
            if not chr(byte).isprintable() or byte == ord(" ")
        ]
        to_latin1 = {256 + index: byte for index, byte in enumerate(remapped)}
        vocabulary = config["model"]["vocab"].items()
        special = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        bytes_by_id = special | {
            token_id: token.translate(to_latin1).encode("latin-1")
            for token, token_id in vocabulary
            if token_id not in special
        }
        # All unknown ids map to a trailing empty entry.
        entries = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)
        ]
        self._entries = pa.array(entries, pa.large_binary())
        self.longest_special = max(map(len, special.values()), default=0)

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of the given tokens and the offset of each token."""
        unknown_id = len(self._entries) - 1
        return arrow.flatten_bytes(
            self._entries.take(np.minimum(ids.view(np.uint32), unknown_id))
        )

    def decode(self, column: pa.Array) -> pa.Array:
        """Decode a column of token ids into one string per row."""
        ids, offsets = flatten_ids(column)
        texts = []
        for span in arrow.slice_by_size(np.diff(offsets), _TOKENS_PER_BATCH):
            bounds = offsets[span.start : span.stop + 1]
            data, byte_offsets = self.spell(ids[bounds[0] : bounds[-1]])
            raw, ends = data.tobytes(), byte_offsets[bounds - bounds[0]].tolist()
            texts += [
                raw[start:end].decode(errors="replace")
                for start, end in zip(ends, ends[1:])
            ]
        return pa.array(texts, pa.string())


class EncodingMerger:
    """Merges the encodings of consecutive text chunks into the encoding of the full text."""

    def __init__(self, tokenizer: Tokenizer, spelling: ByteDecoder) -> None:
        self._tokenizer = tokenizer
        self._spelling = spelling
        # A split does not affect the pre-tokenization of tokens at least this many bytes away.
        self._reach = _PATTERN_CONTEXT_BYTES + self._spelling.longest_special

    def join_tree(self, leaves: list[np.ndarray]) -> np.ndarray:
        """Recursively merge each half of the leaves, then merge the two results."""
        if len(leaves) == 1:
            return leaves[0]
        middle = len(leaves) // 2
        return self.join(
            self.join_tree(leaves[:middle]), self.join_tree(leaves[middle:])
        )

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge two encodings by re-encoding a boundary window, doubling it until it aligns."""
        width = self._reach
        while True:
            start = max(len(left) - width, 0)
            stop = min(width, len(right))
            window = np.concatenate((left[start:], right[:stop]))
            reencoded = self._mend(
                window, len(left) - start, start == 0, stop == len(right)
            )
            if reencoded is not None:
                return np.concatenate((left[:start], reencoded, right[stop:]))
            width *= 2

    def _mend(
        self, old: np.ndarray, split: int, is_start: bool, is_end: bool
    ) -> np.ndarray | None:
        """Re-encode a window across the boundary before ``old[split]``; None if it's too narrow."""
        data, old_offsets = self._spelling.spell(old)
        # The window may start or end mid-character; those partial UTF-8 sequences are dropped.
        skipped_bytes = int(np.argmax(data & 0xC0 != 0x80)) if len(data) else 0
        text = data.tobytes().decode(errors="ignore")
        new = np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
        )
        new_offsets = self._spelling.spell(new)[1] + skipped_bytes

        _, old_idx, new_idx = np.intersect1d(
            old_offsets[:-1], new_offsets[:-1], True, True
        )
        is_match = old[old_idx] == new[new_idx]

        def find_anchor(low: int, high: int) -> tuple[int, int] | None:
            """Find a token at the same offset in both encodings, far enough from both bounds."""
            starts = old_offsets[old_idx]
            ends = old_offsets[old_idx + 1]
            in_bounds = (starts >= low + self._reach) & (ends <= high - self._reach)
            matches = np.flatnonzero(is_match & in_bounds)
            return (old_idx[matches[0]], new_idx[matches[0]]) if len(matches) else None

        left = (0, 0) if is_start else find_anchor(skipped_bytes, old_offsets[split])
        right = (
            (len(old), len(new))
            if is_end
            else find_anchor(old_offsets[split], new_offsets[-1])
        )
        if left is None or right is None:
            return None
        return np.concatenate(
            (old[: left[0]], new[left[1] : right[1]], old[right[0] :])
        )


def _encode_leaves(
    documents: DataFrame, definition: Broadcast, leaf_bytes: int
) -> DataFrame:
    """Encode each text's leaves and collect their ``token_ids`` in order per ``row_key``."""
    texts = documents.select(row_key().alias("row_key"), sanitize_text().alias("text"))
    schema = f"row_key {texts.schema['row_key'].dataType.simpleString()}, place int, text string"
    encode = partial(_encode, definition)
    ids = arrow.map_column(documents.sparkSession, F.col("text"), encode, "array<int>")
    return (
        map_batches(texts, partial(_split_into_leaves, leaf_bytes), schema)
        .repartition("row_key", "place")
        .dropDuplicates(["row_key", "place"])
        .select("row_key", F.struct("place", ids.alias("ids")).alias("leaf"))
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list("leaf"))["ids"].alias("token_ids"))
    )


def _bisect_text(text: str, leaf_bytes: int) -> list[str]:
    if len(text) == 1 or (len(text) <= leaf_bytes and len(text.encode()) <= leaf_bytes):
        return [text]
    middle = len(text) // 2
    return _bisect_text(text[:middle], leaf_bytes) + _bisect_text(
        text[middle:], leaf_bytes
    )


def _split_into_leaves(leaf_bytes: int, batches: Batches) -> Batches:
    for batch in arrow.split_batches(batches, SLICE_BYTES):
        trees = [_bisect_text(text, leaf_bytes) for text in batch["text"].to_pylist()]
        leaves = pa.array(trees, pa.list_(pa.string()))
        yield pa.record_batch(
            {
                "row_key": batch["row_key"].take(leaves.value_parent_indices()),
                "place": pa.array(
                    [i for tree in trees for i in range(len(tree))], pa.int32()
                ),
                "text": leaves.flatten(),
            }
        )


def _encode(definition: Broadcast, arrays: Arrays) -> Arrays:
    return map(
        worker_encoder(definition.value).encode,
        arrow.split_text_arrays(arrays, SLICE_BYTES),
    )


def _merge_leaf_encodings(
    definition: Broadcast, spelling: Broadcast, arrays: Arrays
) -> Arrays:
    merger = EncodingMerger(worker_encoder(definition.value).tokenizer, spelling.value)
    for trees in arrays:
        for span in arrow.slice_by_size(
            trees.value_lengths().to_numpy(), _LEAVES_PER_BATCH
        ):
            leaves = ([leaf.values.to_numpy() for leaf in tree] for tree in trees[span])
            yield pa.array(map(merger.join_tree, leaves), pa.list_(pa.int32()))


def _decode(spelling: Broadcast, arrays: Arrays) -> Arrays:
    return map(spelling.value.decode, arrays)
