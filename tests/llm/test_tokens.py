"""Tests for token counting, encoding and decoding, checked against the tokenizers library."""

import hashlib
import json
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postpulse.llm import queries
from postpulse.llm.bpe import ByteDecoder, EncodingMerger, decode_tokens, encode_texts
from postpulse.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from postpulse.llm.vocabulary import Encoder, load_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, read_table_rows

# Fragments whose tokenization depends on the surrounding text.
EDGE_CASE_FRAGMENTS = [
    *" \n\t'sa0!.,é漢🙂  \u0085́\x1cΣ",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
edge_case_text_strategy = st.lists(
    st.tuples(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3),
        st.sampled_from([1, 1, 1, 2, 3, 150]),
    ),
    max_size=50,
).map(lambda runs: "".join(fragment * count for fragment, count in runs))

LONG_TEXTS = [
    generate_text(1, 150_000),
    "a" * 70_001,
    " " * 40_000 + "x",
    "漢字" * 9_000,
    "0" * 33_333,
]


@pytest.fixture(scope="module")
def definition(byte_file):
    return Path(byte_file).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def encoders(definition, word_file):
    return Encoder(definition), Encoder(Path(word_file).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def counter(definition):
    return TokenCounter(
        definition, find_single_token_strings(load_tokenizer(definition))
    )


@pytest.fixture(scope="module")
def joiner(definition):
    return EncodingMerger(load_tokenizer(definition), ByteDecoder(definition))


def make_edge_case_documents(spark, *conflicting_columns):
    texts = [
        *EDGE_CASE_TEXTS,
        *LONG_TEXTS,
        LONG_TEXTS[1],
        LONG_TEXTS[1],
        LONG_TEXTS[3],
        LONG_TEXTS[4],
    ]
    ids = [*range(len(texts) - 4), 90, 90, 90, None]
    return with_conflicting_columns(
        documents(spark, texts, ids), *conflicting_columns
    ), list(zip(ids, texts))


@settings(deadline=None, max_examples=200)
@given(texts=st.lists(edge_case_text_strategy, min_size=1, max_size=4))
def test_encoders_and_counter_match_tokenizers_library(
    encoders, counter, byte_ids, word_ids, texts
):
    array = pa.array(["skipped", *texts])[1:]
    assert encoders[0].encode(array).to_pylist() == list(map(byte_ids, texts))
    assert encoders[1].encode(array).to_pylist() == list(map(word_ids, texts))
    assert counter.count(array).to_pylist() == [len(byte_ids(text)) for text in texts]


@settings(deadline=None, max_examples=400)
@given(
    text=edge_case_text_strategy, cuts=st.lists(st.floats(0, 1), min_size=1, max_size=6)
)
def test_merging_arbitrary_splits_matches_full_text_encoding(
    joiner, byte_ids, text, cuts
):
    offsets = [0, *sorted(round(fraction * len(text)) for fraction in cuts), len(text)]
    leaves = [
        np.array(byte_ids(text[start:end]), np.int32)
        for start, end in zip(offsets, offsets[1:])
    ]
    assert joiner.join_tree(leaves).tolist() == byte_ids(text)


def test_vocab_entry_unreachable_by_merges_is_not_counted_as_one_token(definition):
    config = json.loads(definition) | {"added_tokens": []}
    config["model"]["vocab"] = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    config["model"]["merges"] = [["a", "b"], ["b", "c"], ["a", "bc"]]
    tokenizer_json = json.dumps(config)
    single_token_strings = find_single_token_strings(load_tokenizer(tokenizer_json))
    assert single_token_strings == {"a", "b", "c", "ab", "bc"}
    assert TokenCounter(tokenizer_json, single_token_strings).count(
        pa.array(["abc", "bc"])
    ).to_pylist() == [2, 1]


def test_counts_tokens_in_edge_case_rows(spark, byte_file, byte_ids):
    docs_df, id_text_pairs = make_edge_case_documents(spark, "n_tokens", "n_bytes")
    counts_df = count_tokens(docs_df, byte_file).select("doc_id", "n_bytes", "n_tokens")
    assert collect_multiset(counts_df) == Counter(
        (doc_id, len((text or "").encode()), len(byte_ids(text)))
        for doc_id, text in id_text_pairs
    )


@pytest.mark.parametrize("leaf_bytes", [600, 2**14])
def test_edge_case_rows_round_trip(spark, byte_file, byte_ids, leaf_bytes):
    docs_df, id_text_pairs = make_edge_case_documents(
        spark, "token_ids", "decoded", "ids", "leaves"
    )
    decoded_df = encode_texts(docs_df, byte_file, leaf_bytes, decode=True)
    assert collect_multiset(
        decoded_df.selectExpr("doc_id", "string(token_ids)", "decoded", "row_key")
    ) == Counter(
        (doc_id, str(byte_ids(text)), text or "", "junk")
        for doc_id, text in id_text_pairs
    )


def test_packed_ids_decode_in_a_separate_step(spark, byte_file, byte_ids):
    encoded_df = encode_texts(
        documents(spark, EDGE_CASE_TEXTS), byte_file, leaf_bytes=40, packed=True
    )
    assert collect_multiset(
        decode_tokens(encoded_df, byte_file).select("token_ids", "decoded")
    ) == Counter(
        (np.array(byte_ids(text), "<u4").tobytes(), text or "")
        for text in EDGE_CASE_TEXTS
    )


def test_decoding_arbitrary_ids_matches_tokenizers_library(spark, byte_file):
    id_lists = np.random.default_rng(1).integers(0, 400, (50, 12)).tolist() + [
        [50256, 60000, 5],
        [],
    ]
    table = pa.table({"token_ids": [*id_lists, None, [None, -3, 64]]})
    decoded = decode_tokens(spark.createDataFrame(table), byte_file).toArrow()[
        "decoded"
    ]
    expected = Tokenizer.from_file(byte_file).decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert decoded.to_pylist() == [*expected, "", "a"]


def test_empty_tables(spark, byte_file):
    empty_df = documents(spark, [])
    assert not collect_multiset(count_tokens(empty_df, byte_file))
    assert not collect_multiset(
        decode_tokens(encode_texts(empty_df, byte_file), byte_file)
    )


def test_rejects_non_byte_level_tokenizer(spark, word_file):
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(documents(spark, []), word_file)


def test_queries_match_tokenizers_library(spark, medium_dir, byte_ids):
    def sha256(content):
        return hashlib.sha256(content).hexdigest()

    rows = read_table_rows(medium_dir, "documents")
    rows = [
        (row["doc_id"], row["text"].encode(), byte_ids(row["text"])) for row in rows
    ]
    assert collect_multiset(queries.token_counts(spark, medium_dir)) == Counter(
        (doc_id, len(text), len(ids), len(ids) > 1024) for doc_id, text, ids in rows
    )
    assert collect_multiset(queries.encoding_round_trip(spark, medium_dir)) == Counter(
        (doc_id, len(ids), sha256(np.array(ids, "<u4")), sha256(text))
        for doc_id, text, ids in rows
    )
