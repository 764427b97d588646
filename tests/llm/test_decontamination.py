"""Tests for benchmark decontamination, checked against a brute-force sliding-window search."""

import re
from collections import Counter

import numpy as np
import pytest

from postpulse.llm import queries
from postpulse.llm.decontamination import ContaminationRules, flag_contamination
from postpulse.llm.simhash import HammingIndex, SlidingFingerprints
from postpulse.llm.tables import SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, make_df, records, read_table_rows


def plain(text):
    return re.findall(r"[^\W_]+", text.lower())


def compute_weights(words):
    weights = Counter()
    for start in range(len(words) - 4):
        weights[tuple(words[start : start + 5])] += len(
            "".join(words[start : start + 5]).encode()
        )
    return weights


def compute_max_similarity(text, item):
    words = plain(text)
    size = len(plain(item))
    item_weights = compute_weights(plain(item))
    if not item_weights.keys() & compute_weights(words).keys():
        return 0
    windows = (
        compute_weights(words[max(start, 0) : start + size])
        for start in range(1 - size, len(words))
    )
    return max(
        (window & item_weights).total() / (window | item_weights).total()
        for window in windows
    )


def benchmark(spark, items):
    return make_df(spark, SCHEMAS["benchmark"], enumerate(items))


def collect_match_similarities(flagged_df):
    return {
        (row["doc_id"], match["item_id"]): match["similarity"]
        for row in records(flagged_df.select("doc_id", "matches"))
        for match in row["matches"]
    }


@pytest.mark.parametrize("block_bytes", [2**20, 4000])
def test_copies_edits_and_fragments_match_brute_force(spark, block_bytes):
    items = [
        generate_text(size, size)
        for size in (5, 6, 9, 14, 23, 37, 50, 59, 90, 140, 300)
    ]
    texts = []
    for seed, item in enumerate(items):
        words, prefix, suffix = (
            item.split(),
            generate_text(1000 + seed, 30),
            generate_text(2000 + seed, 30),
        )
        uppercased = ",\n".join(words).upper()
        texts += [
            item,
            f"{item} {suffix}",
            f"{prefix} {item}",
            f"{prefix} “{uppercased}” {suffix}",
        ]
        texts += [
            f"{prefix} {replace_random_words(item, seed, n_edits)} {suffix}"
            for n_edits in (1, 2, 4)
        ]
        texts += [
            " ".join(words[: len(words) * 9 // 10]),
            " ".join(words[len(words) // 2 :]),
        ]
    scores = {
        (doc_id, item_id): compute_max_similarity(text, item)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    expected = {pair: score for pair, score in scores.items() if score >= 0.8}
    docs_df, items = documents(spark, texts), benchmark(spark, items)
    flagged_df = flag_contamination(docs_df, items, block_bytes=block_bytes)
    assert collect_match_similarities(flagged_df) == pytest.approx(expected)
    assert sum(score < 1 for score in expected.values()) > 10


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, medium_dir
):
    def normalize_texts(rows, key):
        return {row[key]: f" {' '.join(plain(row['text']))} " for row in rows}

    items = normalize_texts(read_table_rows(medium_dir, "benchmark"), "item_id")
    texts = normalize_texts(read_table_rows(medium_dir, "documents"), "doc_id")
    expected = {
        doc_id: [item_id for item_id, item in sorted(items.items()) if item in text]
        for doc_id, text in texts.items()
    }
    actual = index_by_id(queries.benchmark_leaks(spark, medium_dir))
    assert {doc_id: row["item_ids"] for doc_id, row in actual.items()} == expected
    assert all(
        row["contaminated"] == bool(expected[doc_id]) for doc_id, row in actual.items()
    )
    assert sum(map(bool, expected.values())) > 10


def test_single_long_line_is_flagged_unless_it_is_a_template(spark):
    template = generate_text(1, 20)
    question = generate_text(2, 25)
    answer = generate_text(3, 6)
    benchmark_df = benchmark(
        spark,
        [f"{template}\n{question}\n{answer}", f"{template}\n{generate_text(4, 30)}"],
    )
    docs_df = documents(
        spark,
        [f"{generate_text(5, 50)} {part}" for part in (template, question, answer)],
    )
    assert collect_match_similarities(flag_contamination(docs_df, benchmark_df)) == {
        (1, 0): 1
    }
    assert (
        collect_match_similarities(
            flag_contamination(
                docs_df, benchmark_df, ContaminationRules(min_line_words=26)
            )
        )
        == {}
    )


def test_item_matches_without_its_inner_lines(spark):
    first = generate_text(1, 5)
    inner = generate_text(2, 30)
    last = generate_text(3, 4)
    docs_df = documents(
        spark,
        [f"{generate_text(4, 20)} {first}\n{last} {generate_text(5, 20)}", first, last],
    )
    benchmark_df = benchmark(spark, [f"{first}\n{inner}\n{last}"])
    assert collect_match_similarities(flag_contamination(docs_df, benchmark_df)) == {
        (0, 0): 1
    }


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    item = generate_text(1, 20)
    long_text = generate_text(2, 300_000)
    halves = [" ".join(item.split()[:10]), " ".join(item.split()[10:])]
    texts = [*EDGE_CASE_TEXTS, *halves, f"{long_text} {item} {item}", item, item, item]
    ids = [*range(len(texts) - 4), 50, 60, 60, None]
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "Two words"),
        (None, "かなだけで空白"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids), "matches", "contaminated"
    )
    flagged_df = flag_contamination(
        docs_df.coalesce(1), make_df(spark, SCHEMAS["benchmark"], items)
    )
    assert flagged_df.count() == len(texts)
    assert collect_multiset(
        flagged_df.filter("contaminated").selectExpr("doc_id", "inline(matches)")
    ) == {
        (12, None, 3, 7, 1.0): 1,
        (50, 1, 300_000, 20, 1.0): 1,
        (60, 1, 0, 20, 1.0): 2,
        (None, 1, 0, 20, 1.0): 1,
    }


def test_empty_tables(spark):
    texts = [generate_text(1, 30)]
    assert not records(
        flag_contamination(documents(spark, []), benchmark(spark, texts))
    )
    flagged_df = flag_contamination(documents(spark, texts), benchmark(spark, []))
    assert collect_multiset(flagged_df.select("contaminated")) == {(False,): 1}


@pytest.mark.parametrize("radius", [0, 3, 4, 11, 14])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    flip_masks = np.packbits(rng.random((6000, 64)) < (radius + 0.5) / 64).view(
        np.uint64
    )
    probes = np.tile(fingerprints, 20) ^ flip_masks
    expected_pairs = np.argwhere(
        np.bitwise_count(probes[:, None] ^ fingerprints) <= radius
    )
    assert HammingIndex(fingerprints, radius).search(probes) == set(
        map(tuple, expected_pairs.tolist())
    )
    assert 1000 < len(expected_pairs) < 5000


@pytest.mark.parametrize("width", [1, 8, 255, 256, 700])
def test_sliding_fingerprints_match_majority_bits_of_each_window(width):
    features = np.random.default_rng(width).integers(0, 2**64, 1500, np.uint64)
    features[200:600] = 2**64 - 1
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    majority_bits = [
        2 * bits[start : start + width].sum(axis=0) > width
        for start in range(1501 - width)
    ]
    expected = np.packbits(majority_bits).view(np.uint64)
    assert (
        SlidingFingerprints(features, width).of_width(width).tolist()
        == expected.tolist()
    )
