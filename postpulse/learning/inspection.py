"""Model inspection utilities for fitted logistic regression classifiers."""

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.execution import create_small_dataframe
from postpulse.learning.features import (
    build_hashing_stage,
    sparse_indices,
    sparse_values,
    total_count,
)
from postpulse.learning.linear import score

INTERCEPT_INDEX = -1
GRID_STEPS = 100

# Training is considered converged once the loss improves by less than this.
LOSS_TOLERANCE = 0.001

_HISTORY_SCHEMA = "iteration int, loss double, improvement double, converged boolean"


def loss_history(
    spark: SparkSession,
    classifier: LogisticRegressionModel,
    tolerance: float = LOSS_TOLERANCE,
) -> DataFrame:
    """Return the loss per iteration; ``converged`` flags the first improvement below ``tolerance``.

    Requires a freshly fitted classifier, as the training summary is not saved with the model.
    """
    losses = classifier.summary.objectiveHistory
    improvements = [before - after for before, after in zip(losses, losses[1:])]
    converged_at = next(
        (i for i, delta in enumerate(improvements, 1) if delta < tolerance), None
    )
    history = enumerate(zip(losses, [None, *improvements]))
    rows = [
        (i, loss, improvement, i == converged_at) for i, (loss, improvement) in history
    ]
    return create_small_dataframe(spark, _HISTORY_SCHEMA, rows)


def coefficients(spark: SparkSession, classifier: LogisticRegressionModel) -> DataFrame:
    """Return the ``weight`` per ``slot`` on the raw feature scale; slot -1 is the intercept."""
    weights = [classifier.intercept, *classifier.coefficients.toArray()]
    return create_small_dataframe(
        spark, "slot int, weight double", enumerate(weights, INTERCEPT_INDEX)
    )


def explain_coefficients(
    classifier: LogisticRegressionModel, examples: DataFrame
) -> DataFrame:
    """Return the classifier's ``coefficients`` with the ``terms`` that hash to each slot."""
    vocabulary = examples.select(F.explode("terms").alias("term")).distinct()
    single_term_df = vocabulary.withColumn("terms", F.array("term"))
    terms_df = (
        build_hashing_stage(classifier.numFeatures)
        .transform(single_term_df)
        .groupBy(sparse_indices(F.col("features"))[0].alias("slot"))
        .agg(F.sort_array(F.collect_list("term")).alias("terms"))
    )
    coefs = coefficients(examples.sparkSession, classifier)
    return coefs.join(terms_df, "slot", "left").withColumn(
        "terms", F.coalesce("terms", F.array())
    )


def with_polarity_ratios(
    examples: DataFrame, classifier: LogisticRegressionModel
) -> DataFrame:
    """Replace hashed ``features`` with two values: the fractions of positive and negative terms.

    A term's polarity is the sign of the classifier's coefficient for its hash bucket.
    """
    signs = np.sign(classifier.coefficients.toArray())
    scaler = ElementwiseProduct(
        scalingVec=signs, inputCol="features", outputCol="signed"
    )
    num_terms = F.greatest(total_count(sparse_values(F.col("features"))), F.lit(1))

    def polarity_ratio(sign: int) -> Column:
        signed_counts = F.filter(
            sparse_values(F.col("signed")), lambda count: sign * count > 0
        )
        return sign * total_count(signed_counts) / num_terms

    ratios = array_to_vector(F.array(polarity_ratio(1), polarity_ratio(-1)))
    return scaler.transform(examples).withColumn("features", ratios).drop("signed")


def decision_grid(
    spark: SparkSession, classifier: LogisticRegressionModel, steps: int = GRID_STEPS
) -> DataFrame:
    """Evaluate a two-feature classifier's ``probability`` on an (``x``, ``y``) grid over [0, 1)."""
    if classifier.numFeatures != 2:
        raise ValueError(f"a grid shows two features, not {classifier.numFeatures}")
    points = spark.range(steps).select((F.col("id") / steps).alias("x"))
    points = points.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(steps - 1)))
    )
    points = points.select("x", (F.col("step") / steps).alias("y"))
    scored = score(
        classifier, points.withColumn("features", array_to_vector(F.array("x", "y")))
    )
    return scored.drop("features")
