"""Model persistence shared by the training and scoring jobs."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from postpulse.sources.versions import current_version, write_version


def save_model(spark: SparkSession, model: PipelineModel, model_dir: str) -> None:
    """Save the feature extraction and classifier pipeline, superseding the previous version.

    The ML writer's ``overwrite`` deletes the directory first, so a concurrent refresh could find
    no model. Here the new version becomes current only once it is fully written.
    """
    write_version(spark, model_dir, model.save)


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the current model version, falling back to an unversioned pipeline in ``model_dir``."""
    return PipelineModel.load(current_version(spark, model_dir) or model_dir)
