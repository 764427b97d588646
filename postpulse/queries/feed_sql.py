"""DuckDB SQL equivalents of the queries in ``feed``."""

from postpulse.queries.inputs_sql import FEED_MESSAGES, TOPIC_MESSAGES, TOPIC_POSTS, utc
from postpulse.settings import TOPIC

MESSAGE_AUDIT = f"""
    WITH kinds AS (
        SELECT *, CASE WHEN document IS NULL THEN 'malformed'
                       WHEN is_delete THEN 'delete'
                       WHEN tweet IS NULL THEN 'no_text'
                       WHEN post_time IS NULL THEN 'bad_time' END AS kind
        FROM {FEED_MESSAGES}
    )
    SELECT hour_folder, count(*) AS messages,
           count(*) FILTER (kind = 'malformed') AS malformed,
           count(*) FILTER (kind = 'delete') AS deletes,
           count(*) FILTER (kind = 'no_text') AS no_text,
           count(*) FILTER (kind = 'bad_time') AS bad_time,
           count(*) FILTER (is_post) AS posts,
           count(*) FILTER (is_post AND contains(lower(tweet), '{TOPIC}')) AS on_topic
    FROM kinds GROUP BY ALL
"""

POST_TIMES = f"""
    SELECT message_id, raw_time, post_time, date_trunc('minute', post_time) AS post_minute,
           strftime(post_time, '%Y-%m-%dT%H:%M:00+00:00') AS iso_minute
    FROM {FEED_MESSAGES} WHERE raw_time NOT NULL
"""

RELAYED_MESSAGES = f"""
    SELECT message_id, payload FROM {FEED_MESSAGES}
    WHERE NOT is_delete AND contains(lower(tweet), '{TOPIC}')
"""

INGESTED_POSTS = f"""
    SELECT record_id, tweet, sentence, strftime(created_at, '%Y-%m-%dT%H:%M:%S+00:00') AS created_at
    FROM {TOPIC_POSTS}
"""

POSTS_BY_RUN = f"""
    SELECT record_id, if({utc("appended_at")} < TIMESTAMP '2025-11-03 22:30', 1, 2) AS run,
           tweet, sentence, created_at
    FROM {TOPIC_POSTS}
"""

POSTS_AFTER_COMPACTION = f"""
    SELECT record_id, created_at::DATE AS post_date, created_at, tweet, sentence,
           greatest({utc("appended_at")}, created_at) < TIMESTAMP '2025-11-03' AS compacted
    FROM {TOPIC_POSTS}
"""

TRAFFIC_BY_MINUTE = f"""
    SELECT date_trunc('minute', {utc("appended_at")}) AS batch_start, count(*) AS records,
           count(*) FILTER (is_post) AS posts, count(*) FILTER (NOT is_post) AS rejected
    FROM {TOPIC_MESSAGES} GROUP BY ALL
"""
