"""DuckDB SQL equivalents of the queries in ``published``."""

from postpulse.queries.inputs_sql import KEYWORD_ROWS, json_of_type, json_string, label
from postpulse.queries.reports_sql import COUNTS

_BUCKET_NAME_PATTERN = r"'(?s)^(.+)\.txt-(0|[1-9][0-9]{0,9})$'"

_PUBLISHED_FILES_CTES = f"""
    WITH bucket_arrays AS (
        SELECT file_name, regexp_extract(file_name, {_BUCKET_NAME_PATTERN}, 1) AS report,
               try_cast(regexp_extract(file_name, {_BUCKET_NAME_PATTERN}, 2) AS BIGINT) AS ts,
               json_extract({json_of_type("file_body", "ARRAY")}, '$[*]') AS triples
        FROM report_files WHERE regexp_matches(file_name, {_BUCKET_NAME_PATTERN})
    ),
    readable_buckets AS (
        SELECT * FROM bucket_arrays
        WHERE len(triples) = len([t FOR t IN triples IF json_array_length(t) = 3
            AND json_type(t, '$[0]') IN ('BIGINT', 'UBIGINT')
            AND json_type(t, '$[1]') IN ('VARCHAR', 'NULL')
            AND json_type(t, '$[2]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')])
    ),
    bucket_posts AS (
        SELECT file_name, report, ts, element_no::INTEGER AS element_no,
               triple ->> 1 AS tweet, try_cast(triple ->> 2 AS DOUBLE) AS prediction
        FROM (SELECT *, unnest(triples) AS triple, unnest(range(len(triples))) AS element_no
              FROM readable_buckets)
    ),
    index_objects AS (
        SELECT file_name[:-12] AS report, {json_of_type("file_body", "OBJECT")} AS document
        FROM report_files WHERE file_name LIKE '_%-index.json'
    ),
    members AS (
        SELECT report, member.key,
               CASE WHEN json_type(member.value, '$.ts') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(member.value ->> 'ts' AS BIGINT) END AS ts,
               {json_string("member.value", "file")} AS file_name,
               {json_string("member.value", "date_range")} AS date_range,
               {json_string("member.value", "drange_low")} AS drange_low,
               {json_string("member.value", "drange_top")} AS drange_top
        FROM index_objects, json_each(document) AS member
        QUALIFY row_number() OVER (PARTITION BY report, member.key ORDER BY member.id DESC) = 1
    ),
    entries AS (
        SELECT * EXCLUDE (key) FROM members
        QUALIFY bool_and(key IS NOT DISTINCT FROM ts::VARCHAR
            AND (file_name || date_range || drange_low || drange_top) NOT NULL
        ) OVER (PARTITION BY report)
    )
"""

IMPORTED_TRIPLES = f"{_PUBLISHED_FILES_CTES} SELECT report, ts, element_no, tweet, prediction FROM bucket_posts"

IMPORTED_ENTRIES = f"{_PUBLISHED_FILES_CTES} SELECT * FROM entries"

LATEST_HOUR_SENTIMENT = f"""{_PUBLISHED_FILES_CTES},
    chosen AS (
        SELECT * FROM entries WHERE file_name IN (SELECT file_name FROM readable_buckets)
        QUALIFY ts = max(ts) OVER (PARTITION BY report)
    ),
    counts AS (
        SELECT chosen.report, keyword, chosen.ts, date_range, {COUNTS}
        FROM chosen LEFT JOIN bucket_posts USING (file_name), {KEYWORD_ROWS} GROUP BY ALL
    )
    SELECT *, positive / nullif(positive + negative, 0) AS positive_share FROM counts
"""

SENTIMENT_OF_ALL_HOURS = f"""{_PUBLISHED_FILES_CTES},
    available AS (
        SELECT * FROM entries WHERE file_name IN (SELECT file_name FROM readable_buckets)
    ),
    counts AS (
        SELECT available.report, available.ts, date_range, keyword, {COUNTS}
        FROM available LEFT JOIN bucket_posts USING (file_name), {KEYWORD_ROWS} GROUP BY ALL
    )
    SELECT *, positive / nullif(positive + negative, 0) AS positive_share,
           negative / nullif(positive + negative, 0) AS negative_share,
           ts = max(ts) OVER (PARTITION BY report) AS is_latest
    FROM counts
"""

POSTS_OF_LISTED_HOUR = f"""{_PUBLISHED_FILES_CTES}
    SELECT entries.report, date_range, element_no, tweet,
           CASE WHEN prediction = 0 THEN 'Negative' WHEN prediction <> 0 THEN 'Positive' END
               AS sentiment
    FROM entries JOIN bucket_posts USING (file_name)
    WHERE entries.ts = epoch(TIMESTAMP '2025-11-03 21:00')
"""

FILE_STATUSES = f"""{_PUBLISHED_FILES_CTES}
    SELECT file_name,
           CASE WHEN file_name NOT IN (SELECT file_name FROM report_files) THEN 'missing'
                WHEN triples IS NULL THEN 'unreadable'
                WHEN file_name NOT IN (SELECT file_name FROM entries) THEN 'unlisted'
                ELSE 'ok' END AS status,
           len(triples) AS posts
    FROM (SELECT file_name FROM entries UNION SELECT file_name FROM bucket_arrays)
    LEFT JOIN readable_buckets USING (file_name)
"""

REPAIRED_ENTRIES = f"""{_PUBLISHED_FILES_CTES}
    SELECT report, ts, readable_buckets.file_name,
           coalesce(date_range, {label("ts")} || ' - ' || {label("ts + 3600")}) AS date_range,
           coalesce(drange_low, {label("ts")}) AS drange_low,
           coalesce(drange_top, {label("ts + 3600")}) AS drange_top
    FROM readable_buckets LEFT JOIN entries USING (report, ts)
"""
