"""Tests for the physical plans of the corpus operators."""

import re

import pytest

from postpulse.llm import queries
from postpulse.llm.secret_scan import SecretFilter, build_dictionary, scan_secrets
from postpulse.llm.tables import read_table


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def scanned(spark, data_dir):
    docs_df = read_table(spark, data_dir, "documents")
    return scan_secrets(
        docs_df, SecretFilter(build_dictionary(docs_df), "features.length / 100")
    )


@pytest.mark.parametrize(
    "query", [queries.texts_without_boilerplate, queries.quality_verdicts, scanned]
)
def test_no_python_runs_on_executors(spark, small_dir, query):
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD", get_physical_plan(query(spark, small_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.token_counts,
        queries.benchmark_leaks,
        queries.languages,
        queries.quality_verdicts,
    ],
)
def test_plan_has_no_exchange_and_at_most_one_arrow_eval(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") <= 1
