"""Test model evaluation metrics."""

import math
import random

import pytest

from postpulse.operators import metrics
from postpulse.queries import evaluation, evaluation_sql
from tests import plain_python
from tests.support import collect_multiset, make_df, records, run_sql, session_options

SCORE_DISTRIBUTIONS = {
    "smooth": lambda rng, label: rng.gauss(label, 1),
    "tied": lambda rng, label: float(rng.randint(0, 2 + label)),
    "mostly_one_value": lambda rng, label: (
        0.5 if rng.random() < 0.7 else rng.gauss(label, 1)
    ),
    "far_apart": lambda rng, label: 10 ** rng.gauss(20 * label, 40),
    "crowded": lambda rng, label: 1 + rng.gauss(label, 1) * 1e-13,
    "infinite": lambda rng, label: rng.choice([-math.inf, -0.0, 0.0, math.inf][label:]),
    "reversed": lambda rng, label: rng.random() - label,
}


@pytest.mark.parametrize(
    "measure, tolerance",
    [(metrics.exact_roc_area, 1e-12), (metrics.estimate_roc_area, 0.003)],
)
def test_roc_auc_matches_fraction_of_concordant_pairs(spark, measure, tolerance):
    rng = random.Random(3)
    scores = {
        name: [
            [sample(rng, label) for _ in range(size)]
            for label, size in enumerate((2100, 700))
        ]
        for name, sample in SCORE_DISTRIBUTIONS.items()
    }
    rows = [
        (name, label, s)
        for name in scores
        for label in (0, 1)
        for s in scores[name][label]
    ]
    scored_df = make_df(spark, "model string, label int, score double", rows)

    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        auc_by_model = {
            row["model"]: row["auc"] for row in records(measure(scored_df, ["model"]))
        }

    expected = {
        name: plain_python.compute_roc_auc(pos, neg)
        for name, (neg, pos) in scores.items()
    }
    assert auc_by_model == pytest.approx(expected, abs=tolerance)


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_approx_roc_auc_is_within_tolerance_with_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = run_sql(evaluation_sql.ROC_AREA, data_dir).sort_by("model_name").to_pylist()

    estimates = records(
        evaluation.approx_area_under_roc(spark, data_dir).orderBy("model_name")
    )

    assert estimates == [pytest.approx(row, abs=0.003) for row in exact]


@pytest.fixture
def predictions(spark):
    rows = [(4, 4.0), (4, 4.0), (0, 0.0), (0, 2.0), (None, 1.0), (1, None)]
    return make_df(spark, "label int, prediction double", rows)


def test_filter_by_correctness_excludes_nulls(predictions):
    assert collect_multiset(
        metrics.filter_by_correctness(predictions, correct=True)
    ) == {(4, 4.0): 2, (0, 0.0): 1}
    assert collect_multiset(
        metrics.filter_by_correctness(predictions, correct=False)
    ) == {(0, 2.0): 1}


def test_accuracy_divides_by_actual_count_unless_nominal_size_is_set(predictions):
    assert collect_multiset(metrics.accuracy(predictions)) == {(4, 2, 3, 0.75, 0.25): 1}
    assert metrics.accuracy(predictions, nominal_size=5).first().accuracy == 0.6
