"""Operators on archived posts, which have ``tweet``, ``sentence`` and ``created_at`` columns."""

import math
import threading
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.execution import evaluate_once
from postpulse.functions.json_values import as_string, decode_object
from postpulse.functions.text import contains_any
from postpulse.functions.times import (
    HOUR,
    bucket_start,
    parse_archive_time,
    width_seconds,
)
from postpulse.operators.screening import validate_rows
from postpulse.settings import KEYWORDS, LOOK_BACK

POST_COLUMNS = ("tweet", "sentence", "created_at")
VIEW_NAME = "tweets"

# Threads in a session share the temp view, so hold this lock until the query has been resolved.
_VIEW_LOCK = threading.Lock()


def decode_archive_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each row's ``json_line`` as a post; other columns pass through.

    The rejection reasons are ``malformed``, ``no_text`` and ``bad_time``.
    """
    decoded = evaluate_once(
        lines, post=decode_object(F.col("json_line"), *POST_COLUMNS)
    )
    posts = evaluate_once(
        decoded,
        tweet=as_string(F.col("post.tweet")),
        sentence=as_string(F.col("post.sentence")),
        created_at=parse_archive_time(as_string(F.col("post.created_at"))),
    )
    reason = (
        F.when(F.col("post").isNull(), "malformed")
        .when(F.col("tweet").isNull() | F.col("sentence").isNull(), "no_text")
        .when(F.col("created_at").isNull(), "bad_time")
    )
    return validate_rows(posts, "json_line", reason).drop("post")


def has_keyword(keywords: Sequence[str] = KEYWORDS) -> Column:
    """Check whether a post's cleaned text contains a keyword, making it eligible for scoring."""
    return contains_any(F.col("sentence"), keywords)


def earliest_open_hour(as_of: datetime, look_back: timedelta = LOOK_BACK) -> int:
    """Return the ``ts`` of the earliest hour that starts within the look-back window."""
    return math.ceil(look_back_start(as_of, look_back).timestamp() / HOUR) * HOUR


def look_back_start(as_of: datetime, look_back: timedelta = LOOK_BACK) -> datetime:
    """Return the start of the look-back window in UTC. Buckets that start earlier are closed."""
    if as_of.tzinfo is None:
        raise ValueError("the clock time needs a time zone")
    return as_of.astimezone(UTC) - look_back


def is_due(
    as_of: datetime,
    look_back: timedelta | None = LOOK_BACK,
    keywords: Sequence[str] = KEYWORDS,
    width: str = "1h",
    zone: str = "UTC",
) -> Column:
    """Check whether a post must be scored by a refresh at ``as_of``.

    Buckets are included or excluded in full, because a refresh overwrites whole buckets and a
    partial one would lose data. Posts dated after ``as_of`` are included. A ``look_back`` of
    ``None`` disables the time filter.
    """
    if look_back is None:
        return has_keyword(keywords)
    if look_back.total_seconds() < width_seconds(width):
        raise ValueError(
            f"a look-back of {look_back} would freeze {width} buckets before they end"
        )
    start = look_back_start(as_of, look_back)
    time = F.col("created_at")
    # The first predicate is implied by the second, but only the first can be pushed down.
    is_open = (time >= start) & (
        bucket_start(time, width, zone) >= math.ceil(start.timestamp())
    )
    return is_open & has_keyword(keywords)


def query_posts(
    posts: DataFrame, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run SQL against the posts, registered as the temp view ``tweets``.

    ``:name`` parameters are bound, never interpolated into the statement.
    """
    with _VIEW_LOCK:
        posts.select(*POST_COLUMNS).createOrReplaceTempView(VIEW_NAME)
        return posts.sparkSession.sql(statement, args=dict(parameters or {}))
