"""Load, sample, split and featurize training examples."""

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.learning import features, indexing
from postpulse.learning.corpus import Corpus, store_examples
from postpulse.learning.embeddings import PARTITIONS, fit_word_vectors
from postpulse.operators.examples import (
    LABELLED_LAYOUT,
    POLARITY_LAYOUT,
    CsvLayout,
    parse_examples,
)
from postpulse.operators.sampling import draw_samples, train_or_test
from postpulse.operators.screening import accepted
from postpulse.queries.inputs import examples_folder, load_labelled_corpus
from postpulse.sources import folders
from postpulse.sources.rejects import write_by_outcome
from postpulse.sources.tables import read_table

# Sample sizes for a quick experiment and a full training run.
SAMPLE_SIZES = (5000, 500_000)


def load_labelled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the two-class CSV into a table of examples, and return the status of every line."""
    return _load(
        read_table(spark, data_dir, "labelled_lines", spread=True), LABELLED_LAYOUT
    )


def load_polarity_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three-class CSV into a table of examples, and return the status of every line."""
    return _load(
        read_table(spark, data_dir, "polarity_lines", spread=True), POLARITY_LAYOUT
    )


def sample_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic uniform sample of the examples for each size in ``SAMPLE_SIZES``."""
    samples = draw_samples(_read_raw_examples(spark, data_dir), "line_id", SAMPLE_SIZES)
    sample_dfs = (
        df.select(F.lit(size).alias("sample_size"), "*") for size, df in samples.items()
    )
    return reduce(DataFrame.unionByName, sample_dfs)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each example to train or test in deterministic 60/40 and 70/30 splits."""
    return _read_raw_examples(spark, data_dir).select(
        "line_id",
        "label",
        train_or_test(F.col("line_id"), 0.6).alias("subset_60"),
        train_or_test(F.col("line_id"), 0.7).alias("subset_70"),
    )


def hash_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's sparse vector of hashed term counts, as used by the classifier."""
    examples = accepted(load_labelled_corpus(spark, data_dir).terms())
    hashed = features.build_hashing_stage().transform(examples)
    return hashed.select(
        "line_id",
        features.sparse_indices(F.col("features")).alias("slots"),
        features.sparse_values(F.col("features")).alias("counts"),
        F.size("terms").alias("total"),
        F.size(F.array_distinct("terms")).alias("distinct_terms"),
    )


def index_and_restore_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the three-class labels by frequency, then map the indices back to labels."""
    lines = read_table(spark, data_dir, "polarity_lines", spread=True)
    labels = accepted(parse_examples(lines, POLARITY_LAYOUT)).select("line_id", "label")
    labels = folders.materialize(labels, "labels")
    indexer = indexing.fit_label_index(labels)
    indexed = indexer.transform(labels).withColumn(
        "label_index", F.col("label_index").cast("int")
    )
    return indexing.restore_labels(indexed, indexer, "label_index", "restored_label")


def index_categorical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect categorical terms, write the indexed examples, and return the category mapping."""
    folder = folders.make_work_folder(spark, "categories")
    term_counts = features.with_term_frequencies(
        load_labelled_corpus(spark, data_dir).terms()
    ).drop("terms")
    examples = store_examples(
        term_counts, folders.join(folder, "examples"), allow_empty=True
    )
    categories = indexing.fit_categories(examples)
    categories = folders.store_table(categories, folders.join(folder, "categories"))
    indexing.apply_categories(examples, categories).write.parquet(
        folders.join(folder, "indexed")
    )
    return categories.withColumnRenamed("feature", "term").drop("examples")


def learn_word_vectors(
    spark: SparkSession, data_dir: str, partitions: int = PARTITIONS
) -> DataFrame:
    """Learn a 100-dimensional word vector for each frequent term in the training corpus."""
    return fit_word_vectors(
        _materialize_terms(spark, data_dir), partitions=partitions
    ).table()


def embed_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each example as the mean of its word vectors."""
    examples = _materialize_terms(spark, data_dir)
    vectors = fit_word_vectors(examples)
    return vectors.embed(vectors.count_known(examples)).select(
        "line_id",
        "label",
        F.size("terms").alias("total_terms"),
        "known_terms",
        vector_to_array(F.col("features")).alias("embedding"),
    )


def _materialize_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = load_labelled_corpus(spark, data_dir).terms()
    return store_examples(terms, examples_folder(spark), allow_empty=True)


def _read_raw_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted(
        parse_examples(read_table(spark, data_dir, "labelled_lines", spread=True))
    )


def _load(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    outcomes = write_by_outcome(
        Corpus(lines, layout=layout).sentences(), examples_folder(lines.sparkSession)
    )
    all_lines = outcomes.accepted.unionByName(
        outcomes.rejected, allowMissingColumns=True
    )
    status = F.coalesce("reason", F.lit("ok"))
    return all_lines.select("line_id", status.alias("status"), "label", "sentence")
