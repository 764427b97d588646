"""Test tokenization, feature hashing, categorical indexing, word embeddings and hyperparameter tuning."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import functions as F

from postpulse.learning import embeddings, indexing, inspection, tuning
from postpulse.learning.features import (
    build_hashing_stage,
    build_tokenizer_stage,
    with_term_frequencies,
)
from postpulse.learning.linear import (
    PRODUCTION,
    fit_compact_hashing_stage,
    linear_svm,
    score,
)
from postpulse.queries.examples import hash_term_counts
from tests import plain_python
from tests.support import collect_multiset, make_df, records


def make_terms_df(spark, *texts):
    return make_df(
        spark, "line_id int, terms array<string>", enumerate(map(str.split, texts))
    )


@pytest.fixture(scope="module")
def labelled_terms(spark, small_dir):
    examples = plain_python.examples(small_dir)
    terms = plain_python.example_terms(small_dir)
    rows = [
        (line_id, label, terms[line_id]) for line_id, (label, _) in examples.items()
    ]
    return make_df(
        spark, "line_id bigint, label int, terms array<string>", rows
    ).coalesce(2)


def test_stop_words_are_matched_literally(spark):
    stop_words = ["don't", "back\\", "${java.version}", "a'),('b", "--", "é"]
    text = "\u00a0 ".join([*stop_words, "É", "Dont", "ΟΔΟΣ", "a"])
    sentences_df = make_df(spark, "sentence string", [(text,), ("",), (None,)])
    terms = [
        row["terms"]
        for row in records(build_tokenizer_stage(stop_words).transform(sentences_df))
    ]
    assert terms == [["dont", "οδος", "a"], [], []]


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_hash_slot_depends_only_on_term(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    terms = plain_python.example_terms(data_dir)
    vocabulary = sorted(set().union(*terms.values()))
    single_term_df = build_hashing_stage().transform(
        make_df(spark, "terms array<string>", zip(zip(vocabulary)))
    )
    slot_by_term = {
        row.terms[0]: row.features.indices[0] for row in single_term_df.collect()
    }

    rows = records(hash_term_counts(spark, data_dir))

    assert sorted(row["line_id"] for row in rows) == sorted(terms)
    for row in rows:
        row_terms = terms[row["line_id"]]
        slot_counts = Counter(map(slot_by_term.get, row_terms))
        assert list(zip(row["slots"], row["counts"])) == sorted(slot_counts.items())
        assert (row["total"], row["distinct_terms"]) == (
            len(row_terms),
            len(set(row_terms)),
        )


def test_compact_hashing_keeps_all_terms_and_merges_collisions(labelled_terms):
    hashed_rows = (
        fit_compact_hashing_stage(labelled_terms, 50)
        .transform(labelled_terms)
        .collect()
    )
    assert {row.features.size for row in hashed_rows} == {50}
    assert all(row.features.values.sum() == len(row.terms) for row in hashed_rows)


@pytest.mark.parametrize("hot_keys", [0, 3, 100])
def test_category_indexing_assigns_extra_index_to_unseen_values(spark, hot_keys):
    texts = ("all gap gap gap wide", "all all wide wide", "all wide wide wide", "all")
    train_df = make_terms_df(spark, *texts)
    categories = indexing.fit_categories(
        with_term_frequencies(train_df), max_categories=3
    )
    test_df = with_term_frequencies(
        make_terms_df(spark, "all all gap gap gap wide wide wide", "gap new new")
    )

    assert set(
        collect_multiset(
            indexing.apply_categories(test_df.drop("terms"), categories, hot_keys)
        )
    ) == {
        (0, "all", 2, 1),
        (0, "gap", 3, 1),
        (0, "wide", 3, 3),
        (1, "all", 0, 2),
        (1, "gap", 1, 2),
        (1, "new", 2, 2),
    }


def test_svm_uses_spark_default_tolerance_unless_overridden(spark):
    assert linear_svm().getTol() == LinearSVC().getTol()
    assert linear_svm(tolerance=0.01).getTol() == 0.01


def test_embedding_is_sum_of_known_vectors_divided_by_total_term_count(spark):
    corpus_df = make_terms_df(spark, *["up down up"] * 5, "rare")
    vectors = embeddings.fit_word_vectors(corpus_df, dimensions=4, min_occurrences=5)
    vector_by_term = {
        row["term"]: np.array(row["embedding"]) for row in records(vectors.table())
    }

    row = vectors.count_known(
        vectors.embed(make_terms_df(spark, "up rare down up"))
    ).first()

    assert set(vector_by_term) == {"up", "down"} and row.known_terms == 3
    assert row.features.toArray() == pytest.approx(
        (2 * vector_by_term["up"] + vector_by_term["down"]) / 4
    )


def test_embeddings_are_zero_without_frequent_terms(spark):
    corpus_df = make_terms_df(spark, "just once", "")
    vectors = embeddings.fit_word_vectors(corpus_df, dimensions=3)
    rows = vectors.count_known(vectors.embed(corpus_df)).collect()
    assert vectors.table().isEmpty()
    assert [(row.known_terms, list(row.features)) for row in rows] == [
        (0, [0, 0, 0])
    ] * 2


def test_single_frequent_term_gets_nonzero_vector(spark):
    (row,) = records(
        embeddings.fit_word_vectors(make_terms_df(spark, "only " * 100)).table()
    )
    assert row["occurrences"] == 100 and any(row["embedding"])


def test_rejects_word_vectors_too_large_for_one_task(spark):
    with pytest.raises(ValueError, match="too many"):
        embeddings.fit_word_vectors(
            make_terms_df(spark, "a b"), dimensions=2**28, min_occurrences=1
        )


def test_exported_weights_reproduce_probabilities(labelled_terms):
    hashed_df = build_hashing_stage(200).transform(labelled_terms)
    classifier = PRODUCTION.estimator().fit(hashed_df)
    intercept, *slots = records(
        inspection.explain_coefficients(classifier, hashed_df).orderBy("slot")
    )
    weight_by_term = {term: slot["weight"] for slot in slots for term in slot["terms"]}

    for row in records(score(classifier, hashed_df).drop("features")):
        log_odds = intercept["weight"] + sum(map(weight_by_term.get, row["terms"]))
        assert row["probability"] == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_tuning_matches_spark_cross_validator(labelled_terms):
    hashing = build_hashing_stage()
    logistic = PRODUCTION.estimator().setRegParam(0.1)
    expected = CrossValidator(
        estimator=Pipeline(stages=[hashing, logistic]),
        estimatorParamMaps=[
            {hashing.numFeatures: num_features} for num_features in (10, 500)
        ],
        evaluator=BinaryClassificationEvaluator(numBins=0),
        numFolds=2,
        foldCol="fold",
        parallelism=2,
    ).fit(tuning.with_fold(labelled_terms, "line_id", folds=2))

    result = tuning.cross_validate(labelled_terms, "line_id", [10, 500], [0.1], folds=2)

    rows = records(result.candidates.orderBy(F.col("num_features")))
    assert [row["mean_auc"] for row in rows] == pytest.approx(expected.avgMetrics)
    best_models = (result.winner, expected.bestModel)
    weights = [model.stages[-1].coefficients.toArray() for model in best_models]
    assert weights[0] == pytest.approx(weights[1])
