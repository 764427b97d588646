"""Test the training queries for one row per example, consistent scores and predictive performance."""

import logging
import math
from collections import Counter, defaultdict
from functools import partial
from operator import itemgetter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.commands import get_named_queries
from postpulse.learning.corpus import Corpus
from postpulse.learning.linear import linear_svm
from postpulse.operators.examples import POLARITY_LAYOUT
from postpulse.plans import experiments
from postpulse.queries import examples, models
from tests import plain_python
from tests.support import (
    assert_proportion_close,
    map_concurrently,
    make_df,
    records,
    read_table_rows,
    write_tables,
)

CLEANERS = {
    "squeezed": plain_python.squeezed,
    "sentence": plain_python.sentence,
    "tagged": plain_python.tagged,
}
THREE_CLASS_CORPUS = {"table": "polarity_lines", "layout": POLARITY_LAYOUT}


@pytest.fixture(scope="module")
def results(spark, medium_dir):
    """Run every query in ``models`` and return the rows, keyed by query."""
    queries = [
        query
        for query in get_named_queries().values()
        if query.__module__ == models.__name__
    ]
    return map_concurrently(
        spark, lambda query: records(query(spark, medium_dir)), queries
    )


def assert_one_row_per_example(rows, data_dir, **corpus_options):
    expected = plain_python.examples(data_dir, **corpus_options)
    actual = sorted((row["line_id"], row["label"]) for row in rows)
    assert actual == sorted(
        (line_id, label) for line_id, (label, _) in expected.items()
    )


def assert_determined_by_terms(rows, column, terms):
    values_by_terms = defaultdict(set)
    for row in rows:
        values_by_terms[tuple(sorted(terms[row["line_id"]]))].add(str(row[column]))
    assert max(map(len, values_by_terms.values())) == 1


def assert_predictions_match_threshold(rows, column, threshold):
    assert all(row["prediction"] == float(row[column] > threshold) for row in rows)


def accuracy(rows, column="prediction"):
    return fmean(row[column] == row["label"] for row in rows)


def held_out(rows):
    return [row for row in rows if row["subset"] == "test"]


def test_production_classifier(spark, medium_dir, caplog):
    caplog.set_level(logging.INFO, "postpulse")
    rows = records(models.train_sentiment_model(spark, medium_dir))

    assert_one_row_per_example(rows, medium_dir)
    assert_determined_by_terms(
        rows, "probability", plain_python.example_terms(medium_dir)
    )
    assert_predictions_match_threshold(rows, "probability", 0.5)
    assert_proportion_close((row["subset"] == "train" for row in rows), 0.6)
    assert accuracy(held_out(rows)) >= 0.68
    rejected_count = len(read_table_rows(medium_dir, "labelled_lines")) - len(rows)
    assert f"{len(rows)} accepted, {rejected_count} set aside" in caplog.text
    assert f"test accuracy {accuracy(held_out(rows))}" in caplog.text


def test_decision_tree_beats_majority_class_baseline(results, medium_dir):
    rows = results[models.train_polarity_tree]

    assert_one_row_per_example(rows, medium_dir, **THREE_CLASS_CORPUS)
    terms = plain_python.example_terms(medium_dir, **THREE_CLASS_CORPUS)
    assert_determined_by_terms(rows, "prediction", terms)
    assert {row["prediction"] for row in rows} <= {0, 2, 4}
    for label in (0, 2, 4):
        assert_proportion_close(
            (row["subset"] == "train" for row in rows if row["label"] == label), 0.6
        )
    test_rows = held_out(rows)
    assert (
        accuracy(test_rows)
        >= max(Counter(row["label"] for row in test_rows).values()) / len(test_rows)
        + 0.05
    )


def test_random_forest_holdout_auc_beats_chance(results, medium_dir):
    rows = results[models.train_sentiment_forest]

    assert_one_row_per_example(rows, medium_dir)
    assert_determined_by_terms(
        rows, "probability", plain_python.example_terms(medium_dir)
    )
    assert_proportion_close((row["subset"] == "train" for row in rows), 0.7)
    assert all(row["predicted_label"] == (row["probability"] > 0.5) for row in rows)
    scores = [
        [r["probability"] for r in held_out(rows) if r["label"] == label]
        for label in (1, 0)
    ]
    assert plain_python.compute_roc_auc(*scores) > 0.55


@pytest.mark.parametrize(
    "query, cleaner, column, threshold, least_accuracy",
    [
        (models.train_embedding_svm, "squeezed", "margin", 0, 0.62),
        (models.train_embedding_logistic, "tagged", "probability", 0.5, 0.62),
        (models.train_wide_logistic, "tagged", "probability", 0.5, 0.75),
    ],
)
def test_model_variants_reach_minimum_accuracy(
    results, medium_dir, query, cleaner, column, threshold, least_accuracy
):
    rows = results[query]

    assert_one_row_per_example(rows, medium_dir)
    assert_determined_by_terms(
        rows, column, plain_python.example_terms(medium_dir, CLEANERS[cleaner])
    )
    assert_predictions_match_threshold(rows, column, threshold)
    assert accuracy(rows) >= least_accuracy
    if column == "probability":
        assert fmean(row[column] - row["label"] for row in rows) == pytest.approx(
            0, abs=0.02
        )


def test_tuning_prefers_larger_num_features(results):
    rows = results[models.tune_sentiment_model]

    aucs = {(row["num_features"], row["reg_param"]): row["mean_auc"] for row in rows}
    assert sorted(aucs) == [
        (num_features, reg) for num_features in (10, 100, 1000) for reg in (0.01, 0.1)
    ]
    assert min(aucs[1000, 0.1], aucs[1000, 0.01]) > max(aucs[10, 0.1], aucs[10, 0.01])
    (best_candidate,) = (row for row in rows if row["best"])
    assert best_candidate["mean_auc"] == max(aucs.values())
    assert best_candidate["test_accuracy"] >= 0.63
    assert sum(row["test_accuracy"] is not None for row in rows) == 1


def test_cleaners_are_compared_on_the_same_split(results, medium_dir):
    rows = results[models.compare_text_cleaners]

    assert sorted(row["cleaner"] for row in rows) == sorted(CLEANERS)
    assert len({row["test_examples"] for row in rows}) == 1
    for row in rows:
        terms = plain_python.example_terms(medium_dir, CLEANERS[row["cleaner"]])
        assert row["examples"] == len(terms)
        assert row["distinct_terms"] == len(set().union(*terms.values()))
        assert_proportion_close(
            (n < row["test_examples"] for n in range(len(terms))), 0.4
        )
        assert 0.65 < row["test_accuracy"] < 0.9


def test_loss_starts_at_label_entropy_and_decreases(results, medium_dir):
    rows = sorted(results[models.training_loss_history], key=itemgetter("iteration"))

    positive_rate = fmean(
        label for label, _ in plain_python.examples(medium_dir).values()
    )
    entropy = -positive_rate * math.log(positive_rate) - (1 - positive_rate) * math.log(
        1 - positive_rate
    )
    assert [row["iteration"] for row in rows] == list(range(len(rows))) and len(
        rows
    ) <= 11
    assert rows[0]["loss"] == pytest.approx(entropy) and rows[0]["improvement"] is None
    assert all(
        curr["improvement"] == prev["loss"] - curr["loss"] >= 0
        for prev, curr in zip(rows, rows[1:])
    )
    assert 0 < rows[-1]["loss"] <= entropy - 0.05
    plateau_rows = [row for row in rows[1:] if row["improvement"] < 0.001]
    assert [row for row in rows if row["converged"]] == plateau_rows[:1]


def test_exported_weights_work_as_standalone_classifier(results, medium_dir):
    slots = {row["slot"]: row for row in results[models.model_weights]}
    terms = plain_python.example_terms(medium_dir)

    assert sorted(slots) == list(range(-1, 6000))
    intercept = slots.pop(-1)
    assert intercept["terms"] == []
    assert all(row["terms"] == sorted(row["terms"]) for row in slots.values())
    assert all(row["weight"] == 0 for row in slots.values() if not row["terms"])
    term_weights = [
        (term, row["weight"]) for row in slots.values() for term in row["terms"]
    ]
    assert sorted(term for term, _ in term_weights) == sorted(
        set().union(*terms.values())
    )
    weight_by_term = dict(term_weights)
    is_correct = [
        (intercept["weight"] + sum(map(weight_by_term.get, terms[line_id])) > 0)
        == label
        for line_id, (label, _) in plain_python.examples(medium_dir).items()
    ]
    assert fmean(is_correct) >= 0.7


def test_probability_grid_is_linear_in_log_odds(results):
    rows = sorted(results[models.probability_grid], key=itemgetter("x", "y"))

    steps = [step / 100 for step in range(100)]
    assert [(row["x"], row["y"]) for row in rows] == [
        (x, y) for x in steps for y in steps
    ]
    probability = np.array([row["probability"] for row in rows]).reshape(100, 100)
    log_odds = np.log(probability / (1 - probability))
    x_diffs = np.diff(log_odds, axis=0)
    y_diffs = np.diff(log_odds, axis=1)
    assert np.allclose(x_diffs, x_diffs.mean()) and np.allclose(y_diffs, y_diffs.mean())
    assert probability[0, 99] < 0.5 < probability[99, 0]


def test_reload_after_overwrite_returns_new_model(results, medium_dir):
    rows = results[models.replace_and_reload_model]

    assert_one_row_per_example(rows, medium_dir)
    assert all(row["loaded_probability"] == row["new_probability"] for row in rows)
    assert (
        fmean(
            abs(row["old_probability"] - row["new_probability"]) > 1e-6 for row in rows
        )
        > 0.5
    )
    for column in ("old_probability", "new_probability"):
        assert fmean((row[column] > 0.5) == row["label"] for row in rows) >= 0.7


def test_validation_on_polarity_corpus(results, medium_dir):
    rows = {row["label"]: row for row in results[models.validate_model_on_polarity]}

    labels = [
        label
        for label, _ in plain_python.examples(medium_dir, **THREE_CLASS_CORPUS).values()
    ]
    assert {label: row["examples"] for label, row in rows.items()} == Counter(labels)
    assert all(
        row["positive"] + row["negative"] == row["examples"] for row in rows.values()
    )
    assert rows[0]["success_rate"] == rows[0]["negative"] / rows[0]["examples"]
    assert rows[2]["success_rate"] is None
    assert 0.65 < (rows[0]["success_rate"] + rows[4]["success_rate"]) / 2 < 0.9


def test_change_impact_accounts_for_all_flipped_predictions(results, medium_dir):
    rows = results[models.model_change_impact]

    flags_by_hour = defaultdict(list)
    for post in read_table_rows(medium_dir, "scored_posts"):
        if None not in post.values():
            flags_by_hour[plain_python.floor_to_epoch_hour(post["created_at"])].append(
                post["prediction"] != 0
            )
    expected = {
        hour: (len(is_positive), sum(is_positive))
        for hour, is_positive in flags_by_hour.items()
    }
    assert {row["ts"]: (row["posts"], row["old_positive"]) for row in rows} == expected
    for row in rows:
        assert (
            row["new_positive"]
            == row["old_positive"] + row["to_positive"] - row["to_negative"]
        )
    flipped_count = sum(row["to_positive"] + row["to_negative"] for row in rows)
    assert 0.15 < flipped_count / sum(row["posts"] for row in rows) < 0.48


@pytest.mark.parametrize("settings", [{}, {"partitions": 64}])
def test_words_with_same_polarity_get_similar_vectors(spark, large_dir, settings):
    rows = records(examples.learn_word_vectors(spark, large_dir, **settings))

    terms = plain_python.example_terms(large_dir)
    occurrences = Counter(term for line_terms in terms.values() for term in line_terms)
    frequent_terms = {
        term: count for term, count in occurrences.items() if count >= 100
    }
    assert {row["term"]: row["occurrences"] for row in rows} == frequent_terms

    labels_by_term = defaultdict(list)
    for line_id, (label, _) in plain_python.examples(large_dir).items():
        for term in set(terms[line_id]):
            labels_by_term[term].append(label)
    positive_rates = np.array([fmean(labels_by_term[row["term"]]) for row in rows])
    polarity = (positive_rates >= 0.7).astype(int) - (positive_rates <= 0.3)
    vectors = np.array([row["embedding"] for row in rows])
    assert vectors.shape[1] == 100 and np.isfinite(vectors).all()
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    agreement = np.outer(polarity, polarity) * (1 - np.eye(len(rows)))
    cosine_similarity = vectors @ vectors.T
    assert (
        cosine_similarity[agreement > 0].mean()
        - cosine_similarity[agreement < 0].mean()
        >= 0.05
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_embedding_is_zero_iff_all_terms_are_out_of_vocabulary(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = records(examples.embed_examples(spark, data_dir))

    terms = plain_python.example_terms(data_dir)
    occurrences = Counter(term for line_terms in terms.values() for term in line_terms)
    assert_one_row_per_example(rows, data_dir)
    assert_determined_by_terms(rows, "embedding", terms)
    for row in rows:
        assert row["total_terms"] == len(terms[row["line_id"]])
        assert row["known_terms"] == sum(
            occurrences[t] >= 100 for t in terms[row["line_id"]]
        )
        assert len(row["embedding"]) == 100
        assert any(row["embedding"]) == (row["known_terms"] > 0)


def assert_same_fit_in_bounded_tasks(spark, tmp_path, monkeypatch, experiment, column):
    original_cached = experiments.cached
    partition_sizes = []

    def spy_cached(df):
        partition_counts = df.groupBy(F.spark_partition_id()).count().collect()
        partition_sizes.append([row["count"] for row in partition_counts])
        return original_cached(df)

    monkeypatch.setattr(experiments, "cached", spy_cached)
    # The posts are synthetic test data.
    posts = [
        *["1,1,web,good fine day", "1,0,web,bad sad night"] * 2,
        "1,0,web,good fine day",
    ]
    lines = enumerate(["row,label,origin,text", *posts * 120])
    corpus = Corpus(
        make_df(spark, "line_id bigint, csv_line string", lines).coalesce(1)
    )

    baseline_rows = records(
        experiment(corpus, str(tmp_path / "whole")).orderBy("line_id")
    )
    monkeypatch.setattr(experiments, "EXAMPLES_PER_TASK", 250, raising=False)
    repartitioned_rows = records(
        experiment(corpus, str(tmp_path / "dealt")).orderBy("line_id")
    )

    assert partition_sizes == [[600], [200, 200, 200]]
    assert repartitioned_rows == [
        row | {column: pytest.approx(row[column], abs=1e-6)} for row in baseline_rows
    ]


@pytest.mark.parametrize(
    "experiment", [experiments.embedding_logistic, experiments.wide_logistic]
)
def test_logistic_training_limits_partition_size(
    spark, tmp_path, monkeypatch, experiment
):
    assert_same_fit_in_bounded_tasks(
        spark, tmp_path, monkeypatch, experiment, "probability"
    )


def test_svm_training_limits_partition_size(spark, tmp_path, monkeypatch):
    # Every iteration uses the same partitions, so a few iterations are enough to check their size.
    monkeypatch.setattr(
        experiments, "linear_svm", partial(linear_svm, max_iterations=3)
    )
    experiment = experiments.embedding_svm
    assert_same_fit_in_bounded_tasks(spark, tmp_path, monkeypatch, experiment, "margin")


def test_edge_case_examples_all_get_finite_scores(spark, awkward_dir):
    queries = [
        models.train_sentiment_model,
        models.train_sentiment_forest,
        models.train_embedding_svm,
        models.train_embedding_logistic,
        models.train_wide_logistic,
        models.replace_and_reload_model,
    ]

    outputs = map_concurrently(
        spark, lambda query: records(query(spark, awkward_dir)), queries
    )

    for query, rows in outputs.items():
        assert_one_row_per_example(rows, awkward_dir)
        values = [
            value
            for row in rows
            for value in row.values()
            if not isinstance(value, str)
        ]
        assert all(
            value is not None and math.isfinite(value) for value in values
        ), query.__name__


@pytest.mark.parametrize(
    "query", [models.train_embedding_svm, models.train_wide_logistic]
)
def test_single_class_corpus_without_terms_predicts_that_class(spark, tmp_path, query):
    data_dir = write_tables(
        tmp_path, labelled_lines=list(enumerate(["h", "1,0,w,", "1,0,w,!"]))
    )
    assert [row["prediction"] for row in records(query(spark, data_dir))] == [0.0, 0.0]


def test_training_without_valid_examples_raises_with_line_counts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, labelled_lines=list(enumerate(["h", "1,pos,w,text"]))
    )
    with pytest.raises(ValueError, match="no examples.*0 accepted, 2 set aside"):
        models.train_sentiment_model(spark, data_dir)
    assert examples.learn_word_vectors(spark, data_dir).isEmpty()
