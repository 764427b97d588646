"""Train the production classifier."""

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.learning.corpus import Corpus, store_examples
from postpulse.learning.features import (
    NUM_FEATURES,
    build_hashing_stage,
    build_tokenizer_stage,
)
from postpulse.learning.linear import PRODUCTION, LogisticSettings, score
from postpulse.operators.metrics import accuracy
from postpulse.operators.sampling import TEST, TRAIN, only, with_subset
from postpulse.operators.screening import filter_keeping_rejects
from postpulse.settings import SEED, TRAIN_SHARE
from postpulse.sources.model_store import save_model

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingJob:
    """Job that fits the classifier on a random training split of a corpus and saves the model.

    ``examples_folder`` must be new; this run's examples and rejected lines are written there.
    """

    examples_folder: str
    model_folder: str
    settings: LogisticSettings = PRODUCTION
    slots: int = NUM_FEATURES
    train_share: float = TRAIN_SHARE
    seed: int = SEED

    def fit_and_test(self, corpus: Corpus) -> DataFrame:
        """Fit and save the model, log its test accuracy, and return all examples scored."""
        examples = store_examples(self._examples(corpus), self.examples_folder)
        scored = score(self._fit_and_save(corpus, examples), examples).drop("features")
        log_accuracy(only(TEST, scored), "test")
        return scored

    def fit(self, corpus: Corpus) -> None:
        """Fit and save the same model as ``fit_and_test``, without preprocessing the test set."""
        train_df = filter_keeping_rejects(
            self._examples(corpus), F.col("subset") == TRAIN
        )
        self._fit_and_save(corpus, store_examples(train_df, self.examples_folder))

    def _examples(self, corpus: Corpus) -> DataFrame:
        return with_subset(corpus.features(self.slots), self.train_share, self.seed)

    def _fit_and_save(
        self, corpus: Corpus, examples: DataFrame
    ) -> LogisticRegressionModel:
        classifier = self.settings.estimator().fit(only(TRAIN, examples))
        save_model(
            examples.sparkSession,
            build_sentence_model(corpus, classifier),
            self.model_folder,
        )
        return classifier


def build_sentence_model(
    corpus: Corpus, classifier: LogisticRegressionModel
) -> PipelineModel:
    """Prepend tokenizer and hashing stages to a classifier fitted on the corpus's features."""
    hashing_stage = build_hashing_stage(classifier.numFeatures)
    return PipelineModel(
        [build_tokenizer_stage(corpus.stop_words), hashing_stage, classifier]
    )


def log_accuracy(scored: DataFrame, subset_name: str) -> float | None:
    """Log the accuracy and error rate of scored examples, and return the accuracy."""
    result = accuracy(scored).first()
    log.info(
        "%s accuracy %s, error %s, on %d examples",
        subset_name,
        result.accuracy,
        result.error_rate,
        result.judged,
    )
    return result.accuracy
