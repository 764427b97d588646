"""Tests for sampling and train/test splits."""

from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from postpulse.functions.chance import uniform
from postpulse.operators.sampling import draw_samples, train_or_test
from postpulse.queries.examples import sample_examples, split_train_test
from tests import plain_python
from tests.support import assert_proportion_close, collect_multiset, records


@pytest.mark.parametrize("partitions", [1, 7])
def test_sample_selects_rows_with_lowest_random_keys(spark, partitions):
    df = spark.range(300_000, numPartitions=partitions)
    ranked_ids = (
        df.orderBy(uniform("sample", 5, F.col("id"))).toArrow()["id"].to_pylist()
    )

    samples = draw_samples(df, "id", [0, 1, 777, 778, 299_999, 300_000, 10**9], seed=5)

    for size, sample in samples.items():
        assert sorted(sample.toArrow()["id"].to_pylist()) == sorted(ranked_ids[:size])


def test_sample_of_empty_input_is_empty(spark):
    assert draw_samples(spark.range(0), "id", [5])[5].isEmpty()


def test_split_is_independent_of_sample_with_same_seed(spark):
    sample = draw_samples(spark.range(50_000), "id", [5000], seed=3)[5000]
    subset_counts = collect_multiset(
        sample.select(train_or_test(F.col("id"), 0.6, seed=3))
    )
    assert_proportion_close(
        (subset == ("train",) for subset in subset_counts.elements()), 0.6
    )


def test_rejects_invalid_sample_size_and_train_fraction(spark):
    with pytest.raises(ValueError, match="negative"):
        draw_samples(spark.range(1), "id", [-1])
    with pytest.raises(ValueError, match="between 0 and 1"):
        train_or_test(F.col("id"), 60)


def test_sampled_examples_match_source_and_are_unbiased(spark, large_dir):
    examples = plain_python.examples(large_dir)
    rows = records(sample_examples(spark, large_dir))

    assert all((row["label"], row["tweet"]) == examples[row["line_id"]] for row in rows)
    full_sample_ids = [row["line_id"] for row in rows if row["sample_size"] == 500_000]
    assert sorted(full_sample_ids) == sorted(examples)
    sampled_ids = [row["line_id"] for row in rows if row["sample_size"] == 5000]
    assert len(set(sampled_ids)) == len(sampled_ids) == 5000
    median_id = median(examples)
    positive_rate = fmean(label for label, _ in examples.values())
    assert_proportion_close((line_id < median_id for line_id in sampled_ids), 0.5)
    assert_proportion_close(
        (examples[line_id][0] for line_id in sampled_ids), positive_rate
    )


def test_split_ratios_are_consistent_across_labels_and_file_position(spark, medium_dir):
    rows = records(split_train_test(spark, medium_dir).orderBy("line_id"))

    assert [row["line_id"] for row in rows] == sorted(plain_python.examples(medium_dir))
    rows_by_label = [[row for row in rows if row["label"] == label] for label in (0, 1)]
    for group in (rows, rows[: len(rows) // 2], rows[len(rows) // 2 :], *rows_by_label):
        assert_proportion_close((row["subset_60"] == "train" for row in group), 0.6)
        assert_proportion_close((row["subset_70"] == "train" for row in group), 0.7)
