"""Validate a new model on other datasets before deployment."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.sentiment import is_positive
from postpulse.functions.text import normalize_text
from postpulse.learning.linear import score
from postpulse.operators.timeline import with_bucket

# Labels on the three-class polarity scale. The neutral class has no binary equivalent.
NEGATIVE_POLARITY = 0
POSITIVE_POLARITY = 4


def validate_on_polarity(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return a binary model's prediction counts and recall for each three-class ``label``."""
    predicted_positive = is_positive(F.col("prediction"))
    counts = (
        score(model, examples)
        .groupBy("label")
        .agg(
            F.count("*").alias("examples"),
            F.count_if(predicted_positive).alias("positive"),
            F.count_if(~predicted_positive).alias("negative"),
        )
    )
    label = F.col("label")
    correct_count = F.when(label == NEGATIVE_POLARITY, F.col("negative"))
    correct_count = correct_count.when(label == POSITIVE_POLARITY, F.col("positive"))
    return counts.withColumn("success_rate", correct_count / F.col("examples"))


def count_prediction_changes(
    model: PipelineModel, scored_posts: DataFrame
) -> DataFrame:
    """Count the stored predictions that a new model would change, by hour and direction."""
    stored_posts = with_bucket(scored_posts).filter(
        "tweet IS NOT NULL AND prediction IS NOT NULL"
    )
    baseline = stored_posts.select(
        "ts",
        is_positive(F.col("prediction")).alias("was_positive"),
        normalize_text(F.col("tweet")).alias("sentence"),
    )
    old_positive = F.col("was_positive")
    new_positive = is_positive(F.col("prediction"))
    return (
        score(model, baseline)
        .groupBy("ts")
        .agg(
            F.count("*").alias("posts"),
            F.count_if(old_positive).alias("old_positive"),
            F.count_if(new_positive).alias("new_positive"),
            F.count_if(~old_positive & new_positive).alias("to_positive"),
            F.count_if(old_positive & ~new_positive).alias("to_negative"),
        )
    )
