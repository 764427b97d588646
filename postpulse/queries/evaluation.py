"""Evaluate models from their logged holdout predictions."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import metrics
from postpulse.sources.tables import read_table

_PER_MODEL_KWARGS = {"by": ["model_name"], "label": "true_label"}
_PREDICTION_COLUMNS = ("example_id", "true_label", "prediction", "score")


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and error rate."""
    return metrics.accuracy(_read_holdout_scores(spark, data_dir), **_PER_MODEL_KWARGS)


def class_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class recall."""
    return metrics.recall_by_class(
        _read_holdout_scores(spark, data_dir), **_PER_MODEL_KWARGS
    )


def misclassified_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout examples that each model misclassified."""
    misclassified = metrics.filter_by_correctness(
        _read_holdout_scores(spark, data_dir), correct=False, label="true_label"
    )
    return misclassified.select("model_name", *_PREDICTION_COLUMNS)


def preview_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's first five predictions with their true labels."""
    preview = metrics.get_first_predictions(
        _read_holdout_scores(spark, data_dir), "example_id", by=["model_name"]
    )
    return preview.select("model_name", "row_no", *_PREDICTION_COLUMNS)


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each model's ROC curve."""
    return metrics.exact_roc_area(
        _read_holdout_scores(spark, data_dir), **_PER_MODEL_KWARGS
    )


def approx_area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the area under each model's ROC curve in a single pass."""
    return metrics.estimate_roc_area(
        _read_holdout_scores(spark, data_dir), **_PER_MODEL_KWARGS
    )


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")
