"""Shared DuckDB SQL expressions and subqueries for parsing and validating input.

The statements expect a view named after each input table. Timestamps are returned as naive UTC.
"""

from postpulse.settings import KEYWORDS

WHITESPACE_CHARS = r"\t-\r\x{1c}-\x{1f}\x{85}\p{Z}"

KEYWORD_ROWS = f"(SELECT unnest({list(KEYWORDS)}) AS keyword)"

# The refresh time minus the look-back window, in epoch seconds.
LOOK_BACK_LIMIT = "epoch(TIMESTAMP '2025-11-03 23:50' - INTERVAL 3 HOUR)"


def utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def bucket(timestamp: str, width_seconds: str = "3600") -> str:
    """Return SQL for the start of a timestamp's bucket, in epoch seconds."""
    return f"(floor(epoch({timestamp}) / {width_seconds}) * {width_seconds})::BIGINT"


def label(ts: str) -> str:
    """Return SQL that formats epoch seconds as a UTC display label."""
    return f"strftime(make_timestamp(({ts}) * 1000000), '%d-%b-%Y %I:%M%p')"


def regexp_replace_all(text: str, pattern: str, replacement: str) -> str:
    """Return SQL that replaces every match of ``pattern`` in ``text``."""
    return f"regexp_replace({text}, '{pattern}', '{replacement}', 'g')"


def squeezed(text: str) -> str:
    """Return SQL that collapses and trims whitespace."""
    return f"trim({regexp_replace_all(text, f'[{WHITESPACE_CHARS}]+', ' ')}, ' ')"


def links_masked(text: str) -> str:
    """Return SQL that replaces URLs with ``LINK``."""
    return regexp_replace_all(
        text, f"[^{WHITESPACE_CHARS}]*https?://[^{WHITESPACE_CHARS}]*", "LINK"
    )


def mentions_masked(text: str) -> str:
    """Return SQL that replaces @mentions with ``SCREENNAME``."""
    return regexp_replace_all(text, f"@[^{WHITESPACE_CHARS}]*", "SCREENNAME")


def sentence(text: str) -> str:
    """Return SQL that cleans text for training and scoring."""
    masked = f"replace({mentions_masked(links_masked(text))}, '#', 'HASHTAG ')"
    without_entities = regexp_replace_all(masked, "&(quot|amp|gt|lt);", " ")
    return squeezed(regexp_replace_all(without_entities, r"[[:punct:]\p{Nd}]", ""))


def words(text: str) -> str:
    """Return SQL that splits text into lowercase tokens."""
    return f"regexp_extract_all(lower({text}), '[^{WHITESPACE_CHARS}]+')"


def has_keyword(text: str) -> str:
    """Return SQL that checks whether text contains any tracked keyword."""
    return f"regexp_matches(lower({text}), '{'|'.join(KEYWORDS)}')"


def json_of_type(text: str, expected_type: str) -> str:
    """Return SQL that parses text as JSON, yielding null if it is invalid or of another type."""
    parsed = f"(CASE WHEN json_valid({text}) THEN {text} END)::JSON"
    return f"CASE WHEN json_type({parsed}) = '{expected_type}' THEN {parsed} END"


def json_string(document: str, key: str) -> str:
    """Return SQL that extracts a JSON field, yielding null if it is missing or not a string."""
    return f"CASE WHEN json_type({document}, '$.{key}') = 'VARCHAR' THEN {document} ->> '{key}' END"


def messages(table: str, payload: str) -> str:
    """Return a subquery that parses each message's JSON, text, timestamp and type flags."""
    return rf"""(
        WITH documents AS (SELECT *, {json_of_type(payload, "OBJECT")} AS document FROM {table}),
        fields AS (
            SELECT *, json_exists(document, '$.delete') AS is_delete,
                   {json_string("document", "text")} AS tweet,
                   {json_string("document", "created_at")} AS raw_time
            FROM documents
        ),
        timed AS (
            SELECT *, CASE WHEN regexp_full_match(raw_time, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) '
                           || '[A-Z][a-z][a-z] \d\d \d\d:\d\d:\d\d [+-]\d\d[0-5]\d \d\d\d\d')
                      THEN {utc("try_strptime(raw_time[5:], '%b %d %H:%M:%S %z %Y')")}
                      END AS post_time
            FROM fields
        )
        SELECT *, (NOT is_delete AND tweet NOT NULL AND post_time NOT NULL) IS TRUE AS is_post
        FROM timed
    )"""


FEED_MESSAGES = messages("feed_messages", "payload")
TOPIC_MESSAGES = messages("topic_records", "try(decode(payload))")

TOPIC_POSTS = f"""(
    SELECT record_id, appended_at, tweet, {sentence("tweet")} AS sentence,
           date_trunc('minute', post_time) AS created_at
    FROM {TOPIC_MESSAGES} WHERE is_post
)"""

ARCHIVED_POSTS = rf"""(
    WITH documents AS (
        SELECT *, {json_of_type("json_line", "OBJECT")} AS document FROM archive_lines
    ),
    fields AS (
        SELECT line_id, batch_at,
               {json_string("document", "tweet")} AS tweet,
               {json_string("document", "sentence")} AS sentence,
               {json_string("document", "created_at")} AS raw_time,
               try_strptime(raw_time, '%Y-%m-%dT%H:%M:%S+00:00') AS created_at
        FROM documents
    )
    SELECT *, {bucket("created_at")} AS ts FROM fields
    WHERE tweet NOT NULL AND sentence NOT NULL
      AND strftime(created_at, '%Y-%m-%dT%H:%M:%S+00:00') = raw_time
)"""

STORED_POSTS = f"""(
    SELECT *, {bucket("created_at")} AS ts FROM scored_posts WHERE created_at NOT NULL
)"""


def csv_lines(
    table: str, label_field: int, text_field: int, labels: str, is_header: str
) -> str:
    """Return a subquery for a training CSV's status, label and tweet; fields are 1-indexed."""
    field_pattern = '"(?:[^"]|"")*"|[^",][^,]*|'
    return f"""(
        WITH split AS (
            SELECT *, {is_header} AS is_header,
                      [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
                       FOR f IN regexp_extract_all(csv_line || ',', '({field_pattern}),', 1)] AS fields
            FROM {table}
        )
        SELECT line_id,
               CASE WHEN is_header THEN 'header'
                    WHEN NOT regexp_full_match(csv_line || ',', '(?:(?:{field_pattern}),)*') THEN 'broken'
                    WHEN len(fields) < {text_field} THEN 'short'
                    WHEN fields[{label_field}] NOT IN ({labels}) THEN 'bad_label'
                    ELSE 'ok' END AS status,
               CASE WHEN status = 'ok' THEN fields[{label_field}]::INTEGER END AS label,
               CASE WHEN status = 'ok' THEN fields[{text_field}] END AS tweet
        FROM split
    )"""


_IS_FIRST_LINE = "csv_line = (SELECT arg_min(csv_line, line_id) FROM labelled_lines)"
LABELLED_LINES = csv_lines("labelled_lines", 2, 4, "'0', '1'", _IS_FIRST_LINE)
POLARITY_LINES = csv_lines("polarity_lines", 1, 6, "'0', '2', '4'", "false")
