"""Tests for quality rules, checked against a pure-Python reference and held-out labels."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postpulse.llm import queries
from postpulse.llm.quality import (
    assess_quality,
    fit_ratio_model,
    filter_trusted_documents,
)
from postpulse.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, records, read_table_rows

BASE_RULE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def evaluate_base_rules(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_query_matches_python_reference(spark, medium_dir):
    quality_df = queries.quality_verdicts(spark, medium_dir)
    rows = read_table_rows(medium_dir, "documents")
    assert collect_multiset(
        quality_df.select("doc_id", *BASE_RULE_COLUMNS, F.expr("base_failed AND kept"))
    ) == Counter(
        (row["doc_id"], *evaluate_base_rules(row["text"]), False) for row in rows
    )


def test_model_classifies_held_out_documents_accurately(spark, medium_dir):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = fit_ratio_model(
        filter_trusted_documents(docs_df, labels_df.filter("doc_id % 2 = 0")), docs_df
    )
    quality_df = assess_quality(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), model
    )
    confusion_matrix = collect_multiset(
        quality_df.filter("NOT base_failed").select("quality", "kept")
    )
    assert confusion_matrix[1, True] > 100 and confusion_matrix[0, False] > 5
    assert (
        confusion_matrix[1, False] + confusion_matrix[0, True]
        <= 0.02 * confusion_matrix.total()
    )


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    def count_ngrams(*texts):
        token_lists = [re.findall(r"\w+|[^\w\s]+", text) for text in texts]
        return Counter(
            ngram
            for tokens in token_lists
            for ngram in [*tokens, *zip(tokens, [*tokens[1:], None])]
        )

    trusted_texts = ["a calm, clear day", "a clear night"]
    raw_texts = [*trusted_texts, "WIN!!! a prize!!! WIN!!!", "day | night | day"]
    model = fit_ratio_model(
        documents(spark, trusted_texts), documents(spark, raw_texts)
    )
    trusted_counts = count_ngrams(*trusted_texts)
    raw_counts = count_ngrams(*raw_texts)
    scale = trusted_counts.total() / raw_counts.total()
    for row in records(
        assess_quality(documents(spark, [*raw_texts, "unheard"]), model)
    ):
        doc_ngrams = list(count_ngrams(row["text"]).elements())
        log_ratios = [
            math.log((trusted_counts[ngram] + 1) / (raw_counts[ngram] * scale + 1))
            for ngram in doc_ngrams
        ]
        assert row["score"] == pytest.approx(
            sum(log_ratios) / len(doc_ngrams), abs=1e-5
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    five_gram = "a b c d e"
    long_text = generate_text(1, 100_000)
    boundary_texts = [
        f"{five_gram} {generate_text(2, n_words)} {five_gram}" for n_words in (39, 40)
    ] + [generate_text(3, 9), generate_text(3, 10)]
    repetition_texts = [
        five_gram,
        "x x x x x x",
        "ab c d e f a bc d e f",
        f"{long_text}\n{long_text}",
    ]
    texts = [*EDGE_CASE_TEXTS, *boundary_texts, *repetition_texts]
    docs_df = documents(spark, texts * 2, ids=[None, 1] * len(texts))
    docs_df = with_conflicting_columns(
        docs_df, "score", "KEPT", "n_words", "trusted", "slot"
    )
    quality_df = assess_quality(docs_df, fit_ratio_model(docs_df, docs_df))
    assert collect_multiset(
        quality_df.select("text", *BASE_RULE_COLUMNS, "kept")
    ) == Counter(
        (text, *evaluate_base_rules(text), not evaluate_base_rules(text)[-1])
        for text in texts * 2
    )


def test_only_base_rules_apply_without_trusted_documents(spark):
    docs_df = documents(spark, [generate_text(1, 30), "short"])
    empty_df = documents(spark, [])
    actual = index_by_id(assess_quality(docs_df, fit_ratio_model(empty_df, docs_df)))
    assert [(actual[doc_id]["score"], actual[doc_id]["kept"]) for doc_id in (0, 1)] == [
        (0, True),
        (0, False),
    ]
    assert not records(assess_quality(empty_df, fit_ratio_model(empty_df, empty_df)))
