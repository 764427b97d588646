"""Inputs shared by multiple queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from postpulse.learning.corpus import Corpus
from postpulse.operators.examples import LABELLED_LAYOUT, POLARITY_LAYOUT
from postpulse.operators.posts import decode_archive_lines
from postpulse.operators.screening import accepted
from postpulse.operators.timeline import with_bucket
from postpulse.plans.training import TrainingJob
from postpulse.sources import folders
from postpulse.sources.tables import read_stop_words, read_table

# Reference time for time-dependent queries, fixed so that results are reproducible.
AS_OF = datetime(2025, 11, 3, 23, 50, tzinfo=UTC)


def load_archived_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the archive lines and return the valid posts."""
    return accepted(
        decode_archive_lines(read_table(spark, data_dir, "archive_lines", spread=True))
    )


def load_bucketed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scored posts that have a timestamp, adding their UTC hour bucket as ``ts``."""
    return with_bucket(read_table(spark, data_dir, "scored_posts"))


def load_labelled_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    """Load the two-class training corpus."""
    lines = read_table(spark, data_dir, "labelled_lines", spread=True)
    return Corpus(lines, read_stop_words(spark, data_dir), LABELLED_LAYOUT)


def load_polarity_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    """Load the three-class training corpus."""
    lines = read_table(spark, data_dir, "polarity_lines", spread=True)
    return Corpus(lines, read_stop_words(spark, data_dir), POLARITY_LAYOUT)


def train_and_save_model(spark: SparkSession, data_dir: str) -> str:
    """Train and save the production classifier, and return the model folder."""
    job = TrainingJob(examples_folder(spark), folders.make_work_folder(spark, "model"))
    job.fit(load_labelled_corpus(spark, data_dir))
    return job.model_folder


def examples_folder(spark: SparkSession) -> str:
    """Return a path for storing a single run's training examples."""
    return folders.join(folders.make_work_folder(spark, "training"), "examples")
