"""DuckDB reference SQL for the queries in ``buckets``."""

from postpulse.queries.inputs_sql import LOOK_BACK_LIMIT, STORED_POSTS, label, utc
from postpulse.settings import REPORT_NAME

NEW_INDEX = f"""
    SELECT ts, '{REPORT_NAME}.txt-' || ts AS file_name,
           {label("ts")} || ' - ' || {label("ts + 3600")} AS date_range,
           {label("ts")} AS drange_low, {label("ts + 3600")} AS drange_top
    FROM (SELECT DISTINCT ts FROM {STORED_POSTS})
"""

UNINDEXED_BUCKETS = f"""
    SELECT ts, count(*) AS posts FROM {STORED_POSTS}
    WHERE ts NOT IN (SELECT ts FROM bucket_index) GROUP BY ALL
"""

AVAILABLE_BUCKETS = f"""
    SELECT ts, date_range, (row_number() OVER (ORDER BY ts))::INTEGER AS list_no,
           ts = max(ts) OVER () AS is_latest
    FROM (SELECT DISTINCT * FROM bucket_index) WHERE ts IN (SELECT ts FROM {STORED_POSTS})
"""

MERGED_INDEX = f"""
    WITH fresh AS ({NEW_INDEX})
    SELECT * FROM fresh
    UNION
    SELECT * FROM bucket_index WHERE ts NOT IN (SELECT ts FROM fresh)
"""

STORE_AFTER_TWO_WRITES = f"""
    WITH recent AS (SELECT * FROM {STORED_POSTS} WHERE ts >= {LOOK_BACK_LIMIT})
    SELECT ts, post_id, tweet, prediction, 2 AS write_no FROM recent
    UNION ALL
    SELECT ts, post_id, tweet, prediction, 1 FROM {STORED_POSTS}
    WHERE {utc("arrived_at")} < TIMESTAMP '2025-11-03 21:30' AND ts NOT IN (SELECT ts FROM recent)
"""

POSTS_OF_CHOSEN_HOUR = f"""
    SELECT post_id, tweet,
           CASE WHEN prediction = 0 THEN 'Negative' WHEN prediction <> 0 THEN 'Positive'
           END AS sentiment
    FROM {STORED_POSTS} WHERE ts = epoch(TIMESTAMP '2025-11-03 22:00')
"""

EXPORTED_TRIPLES = f"""
    SELECT '{REPORT_NAME}.txt-' || ts AS file_name, ts, tweet, prediction FROM {STORED_POSTS}
"""

EXPORTED_CSV_ROWS = (
    f"SELECT tweet, {utc('created_at')} AS created_at, prediction FROM scored_posts"
)
