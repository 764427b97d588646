"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``reports``."""

from postpulse.queries.inputs_sql import KEYWORD_ROWS, STORED_POSTS, bucket, label, utc

COUNTS = """
    count(*) FILTER (contains(lower(tweet), keyword) AND prediction <> 0) AS positive,
    count(*) FILTER (contains(lower(tweet), keyword) AND prediction = 0) AS negative
"""

HOURLY_SENTIMENT = f"""
    SELECT *, positive / nullif(positive + negative, 0) AS positive_share,
              negative / nullif(positive + negative, 0) AS negative_share
    FROM (SELECT ts, keyword, {COUNTS} FROM {STORED_POSTS}, {KEYWORD_ROWS} GROUP BY ALL)
"""

SENTIMENT_BY_WIDTH = f"""
    WITH bucketed AS (
        SELECT *, {bucket("created_at", "length")} AS ts
        FROM scored_posts, (VALUES ('10m', 600), ('1h', 3600), ('12h', 43200)) widths(width, length)
        WHERE created_at NOT NULL
    )
    SELECT width, ts, keyword, {label("ts")} || ' - ' || {label("ts + length")} AS date_range,
           {COUNTS}
    FROM bucketed, {KEYWORD_ROWS} GROUP BY ALL
"""

TRAILING_SENTIMENT = f"""
    SELECT keyword, ts + 3600 * shift AS ts, {COUNTS}
    FROM {STORED_POSTS}, {KEYWORD_ROWS}, range(3) shifts(shift)
    WHERE contains(lower(tweet), keyword) AND prediction NOT NULL
    GROUP BY ALL
"""

WATCHLIST_SENTIMENT = f"""
    WITH pairs AS (
        SELECT DISTINCT watchlist, lower(keyword) AS keyword FROM watch_terms WHERE keyword <> ''
    )
    SELECT watchlist, keyword, ts, {COUNTS} FROM {STORED_POSTS}, pairs GROUP BY ALL
"""

TAGGED_POSTS = f"""
    SELECT post_id, keyword, {utc("created_at")} AS created_at, prediction
    FROM scored_posts JOIN {KEYWORD_ROWS} ON contains(lower(tweet), keyword)
"""

SPREAD_POSTS = f"""
    SELECT post_id, shift_hours,
           {utc("created_at")} + to_hours(shift_hours) AS spread_at, prediction
    FROM (SELECT *, unnest([0, 1, 2]) AS shift_hours FROM scored_posts WHERE created_at NOT NULL)
"""
