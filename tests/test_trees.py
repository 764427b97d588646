"""Tests for decision trees and random forests trained on sparse features."""

import random
from statistics import fmean

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from postpulse.learning import trees
from postpulse.learning.features import build_hashing_stage, sparse_entries
from tests.support import make_df


def make_examples_df(spark, labelled_terms, categories=None):
    rows = [
        (line_id, label, terms) for line_id, (label, terms) in enumerate(labelled_terms)
    ]
    df = make_df(spark, "line_id int, label_index int, terms array<string>", rows)
    hashed_df = build_hashing_stage(64).transform(df)
    return hashed_df.withColumn(
        "traits", trees.traits(sparse_entries(F.col("features")), categories)
    )


def accuracy(forest, examples):
    rows = forest.transform(examples).collect()
    return fmean(row.predicted_index == row.label_index for row in rows)


@pytest.fixture(scope="module")
def noisy(spark):
    """Return examples of three classes, sampled from one vocabulary with per-class weights."""
    rng = random.Random(11)
    vocabulary = [f"word{i}" for i in range(12)]
    weights = [[rng.random() ** 2 for _ in vocabulary] for _ in range(3)]
    labels = rng.choices(range(3), [5, 2, 3], k=6000)
    documents = [
        rng.choices(vocabulary, weights[label], k=rng.randint(0, 9)) for label in labels
    ]
    return make_examples_df(spark, zip(labels, documents))


def test_tree_predictions_match_mllib_decision_tree(noisy):
    mllib_model = DecisionTreeClassifier(labelCol="label_index", maxDepth=4).fit(noisy)

    rows = mllib_model.transform(
        trees.fit_tree(noisy, classes=3, max_depth=4).transform(noisy)
    ).collect()

    assert [row.predicted_index for row in rows] == [row.prediction for row in rows]
    assert all(sum(row.probabilities) == pytest.approx(1) for row in rows)


def test_forest_has_diverse_trees_and_is_independent_of_partitioning(noisy):
    def fit(examples):
        return trees.fit_forest(
            examples, "line_id", 3, trees=5, slot_share=0.4, max_depth=3
        )

    forest = fit(noisy)

    assert fit(noisy.repartition(3)) == forest
    assert len({tree[1].trait for tree in forest.trees}) > 1
    assert all(
        sum(tree[1].counts) == pytest.approx(6000, rel=0.06) for tree in forest.trees
    )
    assert max(max(tree) for tree in forest.trees) < 2**4
    assert accuracy(forest, noisy) > 0.6


def test_single_categorical_split_separates_non_adjacent_values(spark):
    documents = [(count in (1, 3), ["word"] * count) for count in range(4)]
    labelled_terms = [(int(is_odd), terms) for is_odd, terms in documents]
    categories = {build_hashing_stage(64).indexOf("word"): [0, 1, 2, 3]}
    ordinal_df = make_examples_df(spark, labelled_terms)
    categorical_df = make_examples_df(spark, labelled_terms, categories)

    assert (
        accuracy(trees.fit_tree(ordinal_df, classes=2, max_depth=1), ordinal_df) == 0.75
    )
    stump = trees.fit_tree(categorical_df, classes=2, max_depth=1)
    assert accuracy(stump, categorical_df) == 1
    assert (
        accuracy(stump, make_examples_df(spark, [(0, ["word"] * 9)], categories)) == 1
    )


def test_single_class_produces_single_leaf(spark):
    examples = make_examples_df(spark, [(1, ["a"]), (1, ["b"]), (1, [])])
    assert trees.fit_tree(examples, classes=2).trees == [{1: trees.Node((0, 3))}]


def test_fit_tree_rejects_empty_training_set(spark):
    with pytest.raises(ValueError, match="no examples"):
        trees.fit_tree(make_examples_df(spark, []), classes=2)
