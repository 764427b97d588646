"""DuckDB reference SQL for the queries in ``examples`` that have exact results."""

from postpulse.queries.inputs_sql import LABELLED_LINES, POLARITY_LINES, sentence, words

_LINE_STATUS = f"SELECT line_id, status, label, {sentence('tweet')} AS sentence"

LABELLED_LINE_STATUSES = f"{_LINE_STATUS} FROM {LABELLED_LINES}"

POLARITY_LINE_STATUSES = f"{_LINE_STATUS} FROM {POLARITY_LINES}"

INDEXED_LABELS = f"""
    WITH examples AS (
        SELECT line_id, label, count(*) OVER (PARTITION BY label) AS frequency
        FROM {POLARITY_LINES} WHERE status = 'ok'
    )
    SELECT line_id, label,
           (dense_rank() OVER (ORDER BY frequency DESC, label) - 1)::INTEGER AS label_index,
           label::VARCHAR AS restored_label
    FROM examples
"""

TERM_CATEGORIES = f"""
    WITH examples AS (SELECT * FROM {LABELLED_LINES} WHERE status = 'ok'),
    occurrences AS (SELECT line_id, unnest({words(sentence("tweet"))}) AS term FROM examples),
    counts AS (
        SELECT line_id, term, count(*)::INTEGER AS value FROM occurrences
        WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY ALL
    ),
    seen AS (
        SELECT term, value FROM counts
        UNION
        SELECT term, 0 FROM counts GROUP BY term HAVING count(*) < (SELECT count(*) FROM examples)
    )
    SELECT term, count(*)::INTEGER AS distinct_values, count(*) <= 4 AS categorical,
           CASE WHEN count(*) <= 4 THEN list(value ORDER BY value) END AS categories
    FROM seen GROUP BY term
"""
