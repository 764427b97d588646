"""DuckDB reference SQL for the queries in ``archive``."""

from postpulse.queries.inputs_sql import (
    ARCHIVED_POSTS,
    KEYWORD_ROWS,
    LOOK_BACK_LIMIT,
    TOPIC_POSTS,
    has_keyword,
)

IMPORTED_POSTS = f"""
    SELECT created_at::DATE AS post_date, created_at, tweet, sentence FROM {ARCHIVED_POSTS}
"""

ACCUMULATED_POSTS = f"""
    SELECT tweet, sentence, created_at FROM {ARCHIVED_POSTS}
    UNION ALL
    SELECT tweet, sentence, created_at FROM {TOPIC_POSTS}
"""

DAILY_MENTIONS = f"""
    SELECT needle, created_at::DATE AS post_date, count(*) AS posts
    FROM {ARCHIVED_POSTS}
    JOIN (VALUES ('vorquil''s'), ('100%'), ('a_b')) needles(needle)
      ON contains(lower(tweet), needle)
    GROUP BY ALL
"""

DUE_POSTS = f"""
    SELECT line_id, ts, tweet, sentence FROM {ARCHIVED_POSTS}
    WHERE ts >= {LOOK_BACK_LIMIT} AND {has_keyword("sentence")}
"""

POSTS_BY_LOCAL_HOUR = f"""
    WITH zoned AS (
        SELECT epoch(created_at)::BIGINT AS instant,
               unnest(['America/Chicago', 'Asia/Kolkata']) AS zone_name
        FROM {ARCHIVED_POSTS}
    ),
    bucketed AS (
        SELECT zone_name, timezone(zone_name, to_timestamp(instant)) AS clock,
               instant - 60 * minute(clock) - second(clock) AS ts
        FROM zoned
    )
    SELECT zone_name, ts,
           strftime(timezone(zone_name, to_timestamp(ts)), '%d-%b-%Y %I:%M%p') AS drange_low,
           strftime(timezone(zone_name, to_timestamp(ts + 3600)), '%d-%b-%Y %I:%M%p') AS drange_top,
           count(*) AS posts
    FROM bucketed GROUP BY ALL
"""

MATCH_GAP = f"""
    WITH matches AS (
        SELECT keyword, contains(lower(tweet), keyword) AS in_tweet,
               contains(lower(sentence), keyword) AS in_sentence,
               {has_keyword("sentence")} AS selected
        FROM {KEYWORD_ROWS} LEFT JOIN {ARCHIVED_POSTS}
          ON contains(lower(tweet), keyword) OR contains(lower(sentence), keyword)
    )
    SELECT keyword,
           count(*) FILTER (in_tweet AND in_sentence) AS in_both,
           count(*) FILTER (in_sentence AND NOT in_tweet) AS sentence_only,
           count(*) FILTER (in_tweet AND NOT in_sentence) AS tweet_only,
           count(*) FILTER (in_tweet AND NOT in_sentence AND NOT selected) AS lost
    FROM matches GROUP BY ALL
"""

LATENESS_AUDIT = f"""
    WITH seen AS (
        SELECT ts, epoch(batch_at) <= ts + 3 * 3600 AS in_time,
               make_timestamp(ceil(epoch(batch_at) / 600)::BIGINT * 600 * 1000000) AS refreshed_at
        FROM {ARCHIVED_POSTS} WHERE {has_keyword("sentence")}
    )
    SELECT ts, count(*) AS posts,
           count(*) FILTER (in_time) AS published,
           count(*) FILTER (NOT in_time) AS missed,
           min(refreshed_at) FILTER (in_time) AS first_written_at,
           max(refreshed_at) FILTER (in_time) AS last_changed_at
    FROM seen GROUP BY ALL
"""
