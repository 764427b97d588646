"""Evaluation metrics for model predictions.

Each metric takes grouping columns in ``by``, so any number of models can be evaluated in one pass.
A row is evaluated (counted as ``judged``) only if it has both a label and a ``prediction``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of quantiles used to summarise each class, with a relative rank error of 1 / _ROC_ACCURACY.
# The AUC error is therefore at most 1 / _ROC_QUANTILES + 2 / _ROC_ACCURACY = 0.003.
_ROC_QUANTILES = 500
_ROC_ACCURACY = 2000

# The exact AUC is computed over 2^10 score ranges.
_RANGE_BITS = 10


def accuracy(
    scored: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    nominal_size: int | None = None,
) -> DataFrame:
    """Compute ``accuracy`` and ``error_rate`` over the evaluated rows; null if there are none.

    ``nominal_size`` overrides the denominator. Use it only to compare with metrics that were
    computed against a planned test set size.
    """
    denominator = F.col("judged") if nominal_size is None else F.lit(nominal_size)
    is_correct = _is_correct(label)
    counts = scored.groupBy(*by).agg(
        F.count(is_correct).alias("judged"),
        F.count_if(is_correct.isNull()).alias("skipped"),
        F.count_if(is_correct).alias("correct"),
    )
    return counts.withColumns(
        {
            "accuracy": F.try_divide("correct", denominator),
            "error_rate": F.try_divide(F.col("judged") - F.col("correct"), denominator),
        }
    )


def recall_by_class(
    scored: DataFrame, by: Sequence[str] = (), label: str = "label"
) -> DataFrame:
    """Compute ``recall`` for each true class present in the evaluated rows."""
    is_correct = _is_correct(label)
    return (
        scored.filter(is_correct.isNotNull())
        .groupBy(*by, label)
        .agg(F.count("*").alias("examples"), F.count_if(is_correct).alias("correct"))
        .withColumn("recall", F.col("correct") / F.col("examples"))
    )


def filter_by_correctness(
    scored: DataFrame, correct: bool, label: str = "label"
) -> DataFrame:
    """Return the correctly classified rows, or the misclassified ones if ``correct`` is false."""
    return scored.filter(_is_correct(label) == correct)


def get_first_predictions(
    scored: DataFrame, order_by: str, by: Sequence[str] = (), limit: int = 5
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered by ``row_no``.

    Spark applies the limit inside each task first, so only a few rows per group are shuffled.
    """
    row_no = F.row_number().over(Window.partitionBy(*by).orderBy(order_by))
    return scored.withColumn("row_no", row_no).filter(F.col("row_no") <= limit)


def exact_roc_area(
    scored: DataFrame, by: Sequence[str] = (), label: str = "label"
) -> DataFrame:
    """Compute the exact ROC AUC of ``score`` as ``auc``; null unless both classes are present.

    The AUC is the fraction of positive-negative pairs that are concordant (ranked correctly), with
    ties counting as 0.5. Label 0 is negative and all other labels are positive.

    A single cumulative sum per model would sort all of that model's scores in one task. Instead,
    rows are aggregated by score and binned into ranges by approximate quantiles. Pairs are counted
    within each range, then across range totals. The result is exact for any range boundaries.
    """
    pos_score, neg_score = _class_scores(label)
    score_counts = scored.groupBy(
        *by, F.coalesce(pos_score, neg_score).alias("score")
    ).agg(F.count(pos_score).alias("positives"), F.count(neg_score).alias("negatives"))
    binned = score_counts.withColumn("range", _score_quantile_bin(scored))
    range_counts = _count_wins(
        _with_tie_credit(binned), [*by, "range"], order_by="score"
    )
    return _with_auc(_count_wins(range_counts, by, order_by="range"))


def estimate_roc_area(
    scored: DataFrame, by: Sequence[str] = (), label: str = "label"
) -> DataFrame:
    """Approximate ``exact_roc_area`` to within 0.003 in one pass, shuffling only quantile sketches.

    The estimate is the exact AUC over evenly spaced quantiles of each class's scores. Unlike
    fixed-width bins, quantiles preserve ties and are independent of the scale of the scores.
    """
    pos_score, neg_score = _class_scores(label)
    probabilities = _array_literal(
        [(i + 0.5) / _ROC_QUANTILES for i in range(_ROC_QUANTILES)]
    )
    class_quantiles = scored.groupBy(*by).agg(
        F.count(pos_score).alias("positives"),
        F.count(neg_score).alias("negatives"),
        F.percentile_approx(pos_score, probabilities, _ROC_ACCURACY).alias("highs"),
        F.percentile_approx(neg_score, probabilities, _ROC_ACCURACY).alias("lows"),
    )

    def add_concordant_pairs(acc: Column, pos_quantile: Column) -> Column:
        num_lower = F.array_size(
            F.filter("lows", lambda neg_quantile: neg_quantile < pos_quantile)
        )
        num_tied = F.array_size("lows") - F.array_size(
            F.array_remove("lows", pos_quantile)
        )
        return acc + num_lower + num_tied / 2

    auc = F.aggregate("highs", F.lit(0.0), add_concordant_pairs) / _ROC_QUANTILES**2
    return class_quantiles.select(*by, "positives", "negatives", auc.alias("auc"))


def _is_correct(label: str) -> Column:
    return F.col("prediction") == F.col(label)


def _class_scores(label: str) -> tuple[Column, Column]:
    """Split ``score`` into (positive, negative) columns, each null for NaN or the other class."""
    is_valid = ~F.isnan("score")
    return (
        F.when(is_valid & (F.col(label) != 0), F.col("score")),
        F.when(is_valid & (F.col(label) == 0), F.col("score")),
    )


def _score_quantile_bin(scored: DataFrame) -> Column:
    """Return the number of global quantiles below each ``score``, using binary search."""
    probabilities = [i / 2**_RANGE_BITS for i in range(1, 2**_RANGE_BITS)]
    score = F.when(~F.isnan("score"), F.col("score").cast("double"))
    quantiles = F.percentile_approx(
        score, _array_literal(probabilities), 2**_RANGE_BITS
    )
    boundaries = _array_literal(scored.agg(quantiles).first()[0] or [0.0])

    def advance(bin_index: Column, step: Column) -> Column:
        is_above = F.get(boundaries, bin_index + step - 1) < F.col("score")
        return F.when(is_above, bin_index + step).otherwise(bin_index)

    return F.aggregate(
        F.lit([2**bit for bit in reversed(range(_RANGE_BITS))]), F.lit(0), advance
    )


def _array_literal(values: list[float]) -> Column:
    """Build an array literal from a single SQL expression to avoid one JVM call per element."""
    return F.expr(
        "array({})".format(", ".join(f"double('{value!r}')" for value in values))
    )


def _with_tie_credit(score_counts: DataFrame) -> DataFrame:
    return score_counts.withColumn(
        "wins", F.col("positives") * 0.5 * F.col("negatives")
    )


def _count_wins(bin_counts: DataFrame, by: Sequence[str], order_by: str) -> DataFrame:
    """Aggregate class counts and concordant pairs (``wins``) across ordered bins.

    Each bin contributes its own ``wins`` plus its positives times the negatives in all lower bins.
    """
    window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    negatives_below = (F.sum("negatives").over(window) - F.col("negatives")).cast(
        "double"
    )
    return (
        bin_counts.withColumn(
            "wins", F.col("wins") + F.col("positives") * negatives_below
        )
        .groupBy(*by)
        .agg(*(F.sum(name).alias(name) for name in ("positives", "negatives", "wins")))
    )


def _with_auc(totals: DataFrame) -> DataFrame:
    num_pairs = F.col("positives").cast("double") * F.col("negatives")
    return totals.withColumn("auc", F.try_divide("wins", num_pairs)).drop("wins")
