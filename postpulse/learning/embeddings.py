"""Skip-gram word vectors and mean-pooled post embeddings."""

from dataclasses import dataclass

from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.joins import skew_aware_join
from postpulse.settings import SEED
from postpulse.sources.folders import materialize

DIMENSIONS = 100
MIN_OCCURRENCES = 100
WINDOW_SIZE = 5
PARTITIONS = 8

# Every task holds all vectors in memory, so check before training that they fit in 1 GB of floats.
MAX_VECTOR_VALUES = 2**28

_UNLIMITED_LENGTH = 2**31 - 1


@dataclass(frozen=True)
class WordVectors:
    """Word vectors for each vocabulary ``term``. ``model`` is None if the vocabulary is empty."""

    vocabulary: DataFrame
    model: Word2VecModel | None
    dimensions: int

    def table(self) -> DataFrame:
        """Return each vocabulary ``term`` with its ``occurrences`` and ``embedding``."""
        if self.model is None:
            return self.vocabulary.withColumn(
                "embedding", F.array().cast("array<double>")
            )
        vectors_df = self.model.getVectors().select(
            F.col("word").alias("term"),
            vector_to_array(F.col("vector")).alias("embedding"),
        )
        return self.vocabulary.join(vectors_df, "term")

    def embed(self, df: DataFrame) -> DataFrame:
        """Add ``features``: the mean vector of ``terms``; out-of-vocabulary terms count as zero."""
        if self.model is None:
            zeros = F.array_repeat(F.lit(0.0), self.dimensions)
            return df.withColumn("features", array_to_vector(zeros))
        # Sort terms so the floating-point sum is bitwise identical regardless of word order.
        sorted_terms_df = df.withColumn("sorted_terms", F.sort_array("terms"))
        embedded_df = self.model.transform(
            sorted_terms_df, {self.model.inputCol: "sorted_terms"}
        )
        return embedded_df.drop("sorted_terms")

    def count_known(self, df: DataFrame, key: str = "line_id") -> DataFrame:
        """Add ``known_terms``: each row's count of in-vocabulary ``terms``, duplicates included."""
        terms_df = df.select(key, F.explode("terms").alias("term"))
        joined_df = skew_aware_join(terms_df, self.vocabulary, "term", "occurrences")
        counts_df = joined_df.groupBy(key).agg(
            F.count("occurrences").cast("int").alias("known_terms")
        )
        return df.join(counts_df, key, "left").fillna(0, "known_terms")


def fit_word_vectors(
    examples_df: DataFrame,
    dimensions: int = DIMENSIONS,
    min_occurrences: int = MIN_OCCURRENCES,
    seed: int = SEED,
    partitions: int = PARTITIONS,
) -> WordVectors:
    """Train word vectors for the frequent ``terms`` in the examples. Labels are ignored.

    Each partition is trained separately and the resulting vectors are averaged. ``partitions``
    therefore affects the model, like the seed, and is not derived from cluster or data size.
    Increase it for a large corpus.
    """
    terms_df = examples_df.select("terms")
    counts_df = (
        terms_df.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    frequent_df = counts_df.filter(F.col("count") >= min_occurrences).toDF(
        "term", "occurrences"
    )
    vocab_df = materialize(frequent_df, "vocabulary")
    vocab_size = vocab_df.count()
    if vocab_size == 0:
        return WordVectors(vocab_df, None, dimensions)
    if vocab_size * dimensions > MAX_VECTOR_VALUES:
        raise ValueError(
            f"{vocab_size} word vectors are too many for a task; raise min_occurrences"
        )

    word2vec = Word2Vec(
        inputCol="terms",
        outputCol="features",
        vectorSize=dimensions,
        minCount=min_occurrences,
        windowSize=WINDOW_SIZE,
        maxSentenceLength=_UNLIMITED_LENGTH,
        numPartitions=partitions,
        seed=seed,
    )
    return WordVectors(vocab_df, word2vec.fit(terms_df), dimensions)
