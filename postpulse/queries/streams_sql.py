"""DuckDB SQL equivalents of the queries in ``streams`` that do not require a model."""

from postpulse.queries.inputs_sql import KEYWORD_ROWS, STORED_POSTS
from postpulse.queries.reports_sql import COUNTS

_DEADLINE = "(ts + 3 * 3600) * 1000000"

ON_TIME_KEYWORD_COUNTS = f"""
    SELECT ts, keyword, {COUNTS}
    FROM {STORED_POSTS} JOIN {KEYWORD_ROWS} ON contains(lower(tweet), keyword)
    WHERE epoch_us(arrived_at) <= {_DEADLINE} AND prediction NOT NULL
    GROUP BY ALL
"""

CLOSED_HOUR_TOTALS = f"""
    SELECT ts, count(*) AS posts,
           count(*) FILTER (prediction <> 0) AS positive,
           count(*) FILTER (prediction = 0) AS negative
    FROM {STORED_POSTS}
    WHERE epoch_us(arrived_at) <= {_DEADLINE}
      AND (SELECT epoch_us(max(arrived_at)) FROM scored_posts) > {_DEADLINE}
    GROUP BY ALL
"""
