"""Cross-validated grid search over the number of features and the regularization strength.

``CrossValidator`` would rehash the text and sort the scores for every fit. Here the text is hashed
once per feature count, the fits run concurrently, and a single query ranks all their scores.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.execution import run_concurrently
from postpulse.functions.chance import uniform
from postpulse.learning.features import build_hashing_stage
from postpulse.learning.linear import PRODUCTION, score_by_margin
from postpulse.operators.metrics import exact_roc_area
from postpulse.settings import SEED
from postpulse.sources.folders import materialize

NUM_FEATURES_GRID = (10, 100, 1000)
REGULARIZATION_GRID = (0.1, 0.01)
NUM_FOLDS = 3


@dataclass(frozen=True)
class TuningResult:
    """Each candidate's ``mean_auc`` and ``best`` flag, plus the refitted best model."""

    candidates: DataFrame
    winner: PipelineModel


def cross_validate(
    examples: DataFrame,
    key: str,
    num_features_grid: Sequence[int] = NUM_FEATURES_GRID,
    regularization_grid: Sequence[float] = REGULARIZATION_GRID,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> TuningResult:
    """Run a grid search on examples with ``terms`` and refit the best model on the full dataset."""
    spark = examples.sparkSession

    def hash_terms(num_features: int) -> DataFrame:
        df = build_hashing_stage(num_features).transform(
            with_fold(examples, key, folds, seed)
        )
        return materialize(df.select("fold", "label", "features"), "folds")

    hashed_dfs = run_concurrently(
        spark, *(partial(hash_terms, n) for n in num_features_grid)
    )
    hashed = dict(zip(num_features_grid, hashed_dfs))

    def score_fold(num_features: int, reg_param: float, fold: int) -> DataFrame:
        classifier = _fit(hashed[num_features].filter(F.col("fold") != fold), reg_param)
        scored = score_by_margin(
            classifier, hashed[num_features].filter(F.col("fold") == fold)
        )
        params = {
            "num_features": F.lit(num_features),
            "reg_param": F.lit(float(reg_param)),
        }
        return scored.select(
            "fold", "label", F.col("margin").alias("score")
        ).withColumns(params)

    trials = product(num_features_grid, regularization_grid, range(folds))
    scores = run_concurrently(spark, *(partial(score_fold, *trial) for trial in trials))
    auc_df = exact_roc_area(
        reduce(DataFrame.union, scores), ["num_features", "reg_param", "fold"]
    )
    mean_auc_df = auc_df.groupBy("num_features", "reg_param").agg(
        F.avg("auc").alias("mean_auc")
    )
    mean_auc_df = materialize(mean_auc_df, "candidates")

    ranked_df = mean_auc_df.orderBy(F.desc("mean_auc"), "num_features", "reg_param")
    num_features, reg_param, _ = ranked_df.first()
    is_best = (F.col("num_features") == num_features) & (
        F.col("reg_param") == reg_param
    )
    model = PipelineModel(
        [build_hashing_stage(num_features), _fit(hashed[num_features], reg_param)]
    )
    return TuningResult(mean_auc_df.withColumn("best", is_best), model)


def with_fold(
    examples: DataFrame, key: str, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a ``fold`` derived deterministically from the key, so all candidates share the folds."""
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    return examples.withColumn(
        "fold", (uniform("fold", seed, F.col(key)) * folds).cast("int")
    )


def _fit(examples: DataFrame, reg_param: float) -> LogisticRegressionModel:
    return replace(PRODUCTION, regularization=reg_param).estimator().fit(examples)
