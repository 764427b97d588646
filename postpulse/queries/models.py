"""Queries that train, compare and inspect classifiers."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.execution import run_concurrently
from postpulse.learning import inspection
from postpulse.learning.corpus import store_examples
from postpulse.learning.features import build_hashing_stage, build_tokenizer_stage
from postpulse.learning.linear import LIGHTLY_REGULARIZED, PRODUCTION, score
from postpulse.plans import experiments, training, validation
from postpulse.queries.inputs import (
    examples_folder,
    load_labelled_corpus,
    load_polarity_corpus,
    train_and_save_model,
)
from postpulse.sources import folders
from postpulse.sources.model_store import load_model, save_model
from postpulse.sources.tables import read_table


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the production classifier, and return its score per example."""
    job = training.TrainingJob(
        examples_folder(spark), folders.make_work_folder(spark, "model")
    )
    return job.fit_and_test(load_labelled_corpus(spark, data_dir))


def train_polarity_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a decision tree on the three-class corpus, and return its prediction per example."""
    return experiments.run_decision_tree(
        load_polarity_corpus(spark, data_dir), examples_folder(spark)
    )


def train_sentiment_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ten-tree random forest, and return its probability and label per example."""
    scored = experiments.run_random_forest(
        load_labelled_corpus(spark, data_dir), examples_folder(spark)
    )
    return scored.withColumnRenamed("prediction", "predicted_label")


def train_embedding_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a support vector machine on mean word vectors, and return its margin per example."""
    return experiments.embedding_svm(
        load_labelled_corpus(spark, data_dir), examples_folder(spark)
    )


def train_embedding_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression on mean word vectors, and return its probability per example."""
    return experiments.embedding_logistic(
        load_labelled_corpus(spark, data_dir), examples_folder(spark)
    )


def train_wide_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the wide, lightly regularised variant, and return its probability per example."""
    return experiments.wide_logistic(
        load_labelled_corpus(spark, data_dir), examples_folder(spark)
    )


def tune_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate six hyperparameter combinations and evaluate the best on the holdout set."""
    return experiments.tune_hyperparameters(
        load_labelled_corpus(spark, data_dir), examples_folder(spark)
    )


def compare_text_cleaners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three text cleaners by vocabulary and holdout accuracy."""
    return experiments.compare_cleaners(
        load_labelled_corpus(spark, data_dir), examples_folder(spark)
    )


def training_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production classifier's loss per iteration, for tuning the iteration limit."""
    examples = store_examples(
        load_labelled_corpus(spark, data_dir).features(), examples_folder(spark)
    )
    return inspection.loss_history(spark, PRODUCTION.estimator().fit(examples))


def model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficient and terms for each hashed feature index, plus the intercept."""
    hashed = build_hashing_stage().transform(
        load_labelled_corpus(spark, data_dir).terms()
    )
    examples = store_examples(hashed, examples_folder(spark))
    return inspection.explain_coefficients(
        PRODUCTION.estimator().fit(examples), examples
    )


def probability_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision surface of a classifier trained on two features.

    The features are each example's ratio of positive terms (``x``) and of negative terms (``y``).
    """
    examples = store_examples(
        load_labelled_corpus(spark, data_dir).features(), examples_folder(spark)
    )
    polarity_ratios = inspection.with_polarity_ratios(
        examples, PRODUCTION.estimator().fit(examples)
    )
    return inspection.decision_grid(spark, PRODUCTION.estimator().fit(polarity_ratios))


def replace_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a saved model, and score each example with the old, new and reloaded models."""
    corpus = load_labelled_corpus(spark, data_dir)
    hashed = build_hashing_stage().transform(
        build_tokenizer_stage(corpus.stop_words).transform(corpus.sentences())
    )
    examples = store_examples(hashed.drop("terms"), examples_folder(spark))
    old_model, new_model = run_concurrently(
        spark,
        lambda: PRODUCTION.estimator().fit(examples),
        lambda: LIGHTLY_REGULARIZED.estimator().fit(examples),
    )

    model_folder = folders.make_work_folder(spark, "model")
    for name, classifier in (("old", old_model), ("new", new_model)):
        save_model(
            spark, training.build_sentence_model(corpus, classifier), model_folder
        )
        examples = score(classifier, examples).drop("prediction")
        examples = examples.withColumnRenamed("probability", f"{name}_probability")
    scored = score(load_model(spark, model_folder), examples.drop("features"))
    return scored.drop("sentence", "prediction").withColumnRenamed(
        "probability", "loaded_probability"
    )


def validate_model_on_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the production classifier on each class of the unseen polarity corpus."""
    sentences = load_polarity_corpus(spark, data_dir).sentences()
    model_folder, examples = run_concurrently(
        spark,
        lambda: train_and_save_model(spark, data_dir),
        lambda: store_examples(sentences, examples_folder(spark), allow_empty=True),
    )
    return validation.validate_on_polarity(load_model(spark, model_folder), examples)


def model_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored predictions per hour that a retrained model would change."""
    scored_posts = read_table(spark, data_dir, "scored_posts", spread=True)
    return validation.count_prediction_changes(
        load_model(spark, train_and_save_model(spark, data_dir)), scored_posts
    )
