"""Linear classifiers and scoring helpers."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.learning.features import build_hashing_stage

WIDE_NUM_FEATURES = 262_144

# Spark's default convergence tolerance for its optimizers.
SVM_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LogisticSettings:
    """Hyperparameters for binomial elastic-net logistic regression on standardized features."""

    max_iterations: int
    regularization: float
    l1_share: float

    def estimator(self) -> LogisticRegression:
        """Create an estimator that predicts ``label`` from ``features``."""
        return LogisticRegression(
            family="binomial",
            maxIter=self.max_iterations,
            regParam=self.regularization,
            elasticNetParam=self.l1_share,
        )


PRODUCTION = LogisticSettings(max_iterations=10, regularization=0.05, l1_share=0.025)
LIGHTLY_REGULARIZED = LogisticSettings(
    max_iterations=100, regularization=0.001, l1_share=0.0001
)


def linear_svm(
    max_iterations: int = 1000,
    regularization: float = 0.001,
    tolerance: float = SVM_TOLERANCE,
) -> LinearSVC:
    """Create a linear SVM with hinge loss and an L2 penalty, on standardized features."""
    return LinearSVC(maxIter=max_iterations, regParam=regularization, tol=tolerance)


def fit_compact_hashing_stage(
    df: DataFrame, num_buckets: int = WIDE_NUM_FEATURES
) -> Transformer:
    """Fit a stage that hashes ``terms`` into a wide space, keeping used buckets as ``features``.

    Empty buckets would get a weight of 0, so dropping them does not change the classifier. It saves
    work: each iteration transfers and updates every weight, and most buckets are usually empty.
    """
    if df.filter(F.size("terms") > 0).isEmpty():
        # A classifier needs at least one feature, even if it is always zero.
        return build_hashing_stage(1)
    buckets_expr = (
        f"transform(terms, term -> string(pmod(hash(term), {num_buckets:d})))"
    )
    hasher = SQLTransformer(
        statement=f"SELECT *, {buckets_expr} AS slot_names FROM __THIS__"
    )
    vectorizer = CountVectorizer(
        inputCol="slot_names", outputCol="features", vocabSize=num_buckets
    )
    return Pipeline(stages=[hasher, vectorizer]).fit(df)


def score(model: Transformer, rows: DataFrame) -> DataFrame:
    """Add a logistic model's ``probability`` of label 1 and its ``prediction``, 0.0 or 1.0."""
    probability = _positive_class_value("probability").alias("probability")
    return model.transform(rows).select(*rows.columns, probability, "prediction")


def score_by_margin(model: Transformer, rows: DataFrame) -> DataFrame:
    """Add a linear model's decision value, ``margin``, and its ``prediction``, 0.0 or 1.0."""
    margin = _positive_class_value("rawPrediction").alias("margin")
    return model.transform(rows).select(*rows.columns, margin, "prediction")


def _positive_class_value(dense_vector_col: str) -> Column:
    return F.unwrap_udt(dense_vector_col)["values"][1]
