"""Experiments with alternatives to the production classifier.

Each experiment writes its examples and rejected lines to a new ``folder`` and logs its metrics.
Experiments that train a single model return every example with its prediction.
"""

import logging
import math
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.execution import (
    cached,
    repartition_by_row_count,
    run_concurrently,
    create_small_dataframe,
)
from postpulse.functions.text import (
    normalize_text,
    normalize_text_tagged,
    squeeze_whitespace,
)
from postpulse.learning import trees
from postpulse.learning.corpus import Cleaner, Corpus, store_examples
from postpulse.learning.embeddings import PARTITIONS, fit_word_vectors
from postpulse.learning.features import (
    NUM_FEATURES,
    build_hashing_stage,
    sparse_entries,
)
from postpulse.learning.indexing import fit_categories, fit_label_index, restore_labels
from postpulse.learning.linear import (
    LIGHTLY_REGULARIZED,
    PRODUCTION,
    SVM_TOLERANCE,
    WIDE_NUM_FEATURES,
    fit_compact_hashing_stage,
    linear_svm,
    score,
    score_by_margin,
)
from postpulse.learning.tuning import cross_validate
from postpulse.operators.metrics import accuracy, recall_by_class
from postpulse.operators.sampling import TEST, TRAIN, only, with_subset
from postpulse.plans.training import log_accuracy
from postpulse.sources import folders

TREE_NUM_FEATURES = 10_000
FOREST_NUM_TREES = 10
FOREST_TRAIN_SHARE = 0.7
PREVIEW_ROWS = 5

# Each task rereads its cached features every iteration. This many embeddings take about 87 MB.
EXAMPLES_PER_TASK = 100_000

CLEANERS = {
    "squeezed": squeeze_whitespace,
    "sentence": normalize_text,
    "tagged": normalize_text_tagged,
}

_COMPARISON_SCHEMA = (
    "cleaner string, distinct_terms bigint, examples bigint, test_examples bigint,"
    " test_accuracy double"
)

log = logging.getLogger(__name__)


def run_decision_tree(
    corpus: Corpus, folder: str, slots: int = TREE_NUM_FEATURES
) -> DataFrame:
    """Train and evaluate a multiclass decision tree on hashed term counts."""
    labels = F.lit(list(corpus.layout.labels))
    featurized = _with_feature_values(corpus, slots)
    encoded = featurized.withColumn("traits", trees.traits(F.col("values")))
    examples = with_subset(store_examples(encoded.drop("values"), folder))
    indexed = examples.withColumn(
        "label_index", F.array_position(labels, F.col("label")) - 1
    )

    tree = trees.fit_tree(only(TRAIN, indexed), classes=len(corpus.layout.labels))
    scored = tree.transform(examples).select(
        "line_id",
        "label",
        "subset",
        labels[F.col("predicted_index")].alias("prediction"),
    )
    for row in sorted(recall_by_class(only(TEST, scored)).collect()):
        log.info(
            "class %d: test success rate %s of %d", row.label, row.recall, row.examples
        )
    return scored


def run_random_forest(
    corpus: Corpus,
    folder: str,
    num_trees: int = FOREST_NUM_TREES,
    slots: int = NUM_FEATURES,
) -> DataFrame:
    """Train and evaluate a random forest on hashed term counts.

    The label and categorical feature indexes are fitted on all examples, before the split.
    """
    examples = store_examples(_with_feature_values(corpus, slots), folder)
    label_index = fit_label_index(examples)
    categorical = (
        fit_categories(examples).filter("categorical").select("feature", "categories")
    )
    # Safe to collect: at most one row per feature, regardless of the number of examples.
    tree_features = trees.traits(
        F.col("values"), categories=dict(categorical.collect())
    )
    indexed = (
        label_index.transform(examples)
        .withColumn("traits", tree_features)
        .drop("values")
    )
    indexed = with_subset(folders.materialize(indexed, "traits"), FOREST_TRAIN_SHARE)

    forest = trees.fit_forest(
        only(TRAIN, indexed),
        key="line_id",
        classes=len(label_index.labels),
        trees=num_trees,
        slot_share=1 / math.sqrt(slots),
    )
    predicted = restore_labels(
        forest.transform(indexed), label_index, "predicted_index", "name"
    )
    positive_index = F.array_position(F.lit(label_index.labels), "1").cast("int") - 1
    scored = predicted.select(
        "line_id",
        "label",
        "subset",
        F.coalesce(F.get("probabilities", positive_index), F.lit(0.0)).alias(
            "probability"
        ),
        F.col("name").cast("int").alias("prediction"),
    )
    scored = folders.materialize(scored, "predictions")
    for row in only(TEST, scored).take(PREVIEW_ROWS):
        log.info(
            "line %d: label %d, predicted %d", row.line_id, row.label, row.prediction
        )
    log_accuracy(only(TEST, scored), "test")
    return scored


def embedding_svm(
    corpus: Corpus,
    folder: str,
    partitions: int = PARTITIONS,
    tolerance: float = SVM_TOLERANCE,
) -> DataFrame:
    """Train a linear SVM on the mean word vectors of whitespace-normalized text."""
    examples = _embed_corpus(corpus, squeeze_whitespace, folder, partitions)
    # Declare the label binary. If the estimator inferred the number of classes, it would reject
    # a corpus that contains only label 0.
    examples = examples.withMetadata("label", {"ml_attr": {"type": "binary"}})
    _, scored = _fit_and_score(
        linear_svm(tolerance=tolerance), examples, score_by_margin
    )
    return scored


def embedding_logistic(
    corpus: Corpus, folder: str, partitions: int = PARTITIONS
) -> DataFrame:
    """Train logistic regression on the mean word vectors of tagged text."""
    examples = _embed_corpus(corpus, normalize_text_tagged, folder, partitions)
    classifier, scored = _fit_and_score(
        LIGHTLY_REGULARIZED.estimator(), examples, score
    )
    log.info("intercept %s, weights %s", classifier.intercept, classifier.coefficients)
    return scored


def wide_logistic(
    corpus: Corpus, folder: str, slots: int = WIDE_NUM_FEATURES
) -> DataFrame:
    """Train lightly regularized logistic regression on tagged text with a very large hash space."""
    tokenized = store_examples(corpus.terms(normalize_text_tagged), folder)
    hashing_stage = fit_compact_hashing_stage(tokenized, slots)
    examples = hashing_stage.transform(
        repartition_by_row_count(tokenized, EXAMPLES_PER_TASK)
    )
    _, scored = _fit_and_score(LIGHTLY_REGULARIZED.estimator(), examples, score)
    return scored


def tune_hyperparameters(corpus: Corpus, folder: str) -> DataFrame:
    """Cross-validate on the training set and add ``test_accuracy`` to the best candidate's row."""
    examples = with_subset(store_examples(corpus.terms(), folder))
    cv_result = cross_validate(only(TRAIN, examples), key="line_id")
    test_accuracy = log_accuracy(score(cv_result.winner, only(TEST, examples)), "test")
    accuracy_if_best = F.when(F.col("best"), F.lit(test_accuracy).cast("double"))
    return cv_result.candidates.withColumn("test_accuracy", accuracy_if_best)


def compare_cleaners(
    corpus: Corpus, folder: str, cleaners: Mapping[str, Cleaner] = CLEANERS
) -> DataFrame:
    """Compare text cleaners by vocabulary size and the production classifier's test accuracy."""

    def evaluate_cleaner(name: str) -> tuple:
        hashed = build_hashing_stage().transform(corpus.terms(cleaners[name]))
        examples = with_subset(store_examples(hashed, folders.join(folder, name)))
        classifier = PRODUCTION.estimator().fit(only(TRAIN, examples))
        test_metrics = accuracy(score(classifier, only(TEST, examples))).first()
        vocab_size = examples.select(F.explode("terms")).distinct().count()
        return (
            name,
            vocab_size,
            examples.count(),
            test_metrics.judged,
            test_metrics.accuracy,
        )

    spark = corpus.lines.sparkSession
    results = run_concurrently(
        spark, *(partial(evaluate_cleaner, name) for name in cleaners)
    )
    return create_small_dataframe(spark, _COMPARISON_SCHEMA, results)


def _fit_and_score(
    estimator: Estimator,
    examples: DataFrame,
    scorer: Callable[[Model, DataFrame], DataFrame],
) -> tuple[Model, DataFrame]:
    """Fit and score on the same examples, caching them to compute expensive features only once."""
    with cached(examples.select("line_id", "label", "features")) as train_df:
        classifier = estimator.fit(train_df)
        scored = folders.materialize(
            scorer(classifier, train_df).drop("features"), "predictions"
        )
    log_accuracy(scored, "training")
    return classifier, scored


def _with_feature_values(corpus: Corpus, slots: int) -> DataFrame:
    hashed = corpus.features(slots)
    return hashed.withColumn("values", sparse_entries(F.col("features"))).drop(
        "features"
    )


def _embed_corpus(
    corpus: Corpus, cleaner: Cleaner, folder: str, partitions: int
) -> DataFrame:
    examples = store_examples(corpus.terms(cleaner), folder)
    vectors = fit_word_vectors(examples, partitions=partitions)
    # Repartition before embedding to reduce shuffle size: terms are much smaller than embeddings.
    return vectors.embed(repartition_by_row_count(examples, EXAMPLES_PER_TASK))
