"""DuckDB reference SQL for the queries in ``evaluation`` that have exact results."""

ACCURACY = """
    WITH counts AS (
        SELECT model_name,
               count(*) FILTER (true_label NOT NULL AND prediction NOT NULL) AS judged,
               count(*) FILTER (true_label IS NULL OR prediction IS NULL) AS skipped,
               count(*) FILTER (true_label = prediction) AS correct
        FROM holdout_scores GROUP BY ALL
    )
    SELECT *, correct / nullif(judged, 0) AS accuracy,
              (judged - correct) / nullif(judged, 0) AS error_rate
    FROM counts
"""

RECALL_BY_CLASS = """
    SELECT model_name, true_label, count(*) AS examples,
           count(*) FILTER (true_label = prediction) AS correct, correct / examples AS recall
    FROM holdout_scores WHERE true_label NOT NULL AND prediction NOT NULL
    GROUP BY model_name, true_label
"""

WRONG_PREDICTIONS = """
    SELECT model_name, example_id, true_label, prediction, score
    FROM holdout_scores WHERE true_label <> prediction
"""

FIRST_PREDICTIONS = """
    SELECT model_name,
           (row_number() OVER (PARTITION BY model_name ORDER BY example_id))::INTEGER AS row_no,
           example_id, true_label, prediction, score
    FROM holdout_scores QUALIFY row_no <= 5
"""

# Rank-sum (Mann-Whitney U) form of AUC: sum the positives' ranks, averaging ties, and subtract
# the rank sum they would have if ranked alone.
ROC_AREA = """
    WITH ranked AS (
        SELECT model_name, true_label <> 0 AS is_positive,
               rank() OVER (PARTITION BY model_name ORDER BY score)
                   + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mean_rank
        FROM holdout_scores WHERE true_label NOT NULL AND NOT isnan(score)
    )
    SELECT model_name,
           count(*) FILTER (is_positive) AS positives,
           count(*) FILTER (NOT is_positive) AS negatives,
           (sum(mean_rank) FILTER (is_positive) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM (SELECT DISTINCT model_name FROM holdout_scores) LEFT JOIN ranked USING (model_name)
    GROUP BY model_name
"""
