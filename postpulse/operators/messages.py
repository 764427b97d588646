"""Parse raw feed messages into posts.

Each message has a JSON ``payload``, as a string or UTF-8 bytes. Other columns pass through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.execution import evaluate_once
from postpulse.functions.json_values import as_string, decode_object
from postpulse.functions.text import contains_any, normalize_text
from postpulse.functions.times import floor_minute, format_archive_time, parse_post_time
from postpulse.operators.screening import (
    is_rejected,
    filter_keeping_rejects,
    validate_rows,
)
from postpulse.settings import TOPIC

MESSAGE_KEYS = ("text", "created_at", "delete")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Validate messages and extract the raw ``tweet`` and ``created_at``, truncated to the minute.

    The rejection reason is the first that applies: ``malformed`` (not a single JSON object),
    ``delete`` (the key is present, even if null), ``no_text`` or ``bad_time``. Only top-level keys
    are checked.
    """
    parsed = evaluate_once(
        _parse_messages(messages), created_at=parse_post_time(F.col("raw_time"))
    )
    reason = (
        F.when(F.col("is_malformed"), "malformed")
        .when(F.col("is_delete"), "delete")
        .when(F.col("tweet").isNull(), "no_text")
        .when(F.col("created_at").isNull(), "bad_time")
    )
    return (
        validate_rows(parsed, "payload", reason)
        .withColumn("created_at", floor_minute(F.col("created_at")))
        .drop("is_malformed", "is_delete", "raw_time")
    )


def decode_posts(messages: DataFrame) -> DataFrame:
    """Run ``validate_messages`` and add the cleaned ``sentence`` to prepare posts for archiving."""
    return evaluate_once(
        validate_messages(messages), sentence=normalize_text(F.col("tweet"))
    )


def is_on_topic(topic: str = TOPIC) -> Column:
    """Return whether a post's raw text mentions the topic."""
    return contains_any(F.col("tweet"), [topic])


def validate_for_relay(messages: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Accept on-topic posts with their payloads unchanged, and reject malformed messages.

    Notices and off-topic posts are expected traffic, so they are filtered out rather than rejected.
    Timestamps are validated downstream during ingestion.
    """
    parsed = _parse_messages(messages).withColumn("input", F.col("payload"))
    validated = validate_rows(
        parsed, "input", F.when(F.col("is_malformed"), "malformed")
    )
    should_relay = ~F.col("is_delete") & is_on_topic(topic)
    return filter_keeping_rejects(validated, should_relay).select(
        *messages.columns, "reason", "raw"
    )


def parse_message_times(messages: DataFrame) -> DataFrame:
    """Return each raw timestamp with its parsed, truncated and archive forms (null if invalid)."""
    timestamped = _parse_messages(messages).filter(F.col("raw_time").isNotNull())
    minute = floor_minute(F.col("post_time"))
    return evaluate_once(
        timestamped, post_time=parse_post_time(F.col("raw_time"))
    ).select(
        *messages.drop("payload").columns,
        "raw_time",
        "post_time",
        minute.alias("post_minute"),
        format_archive_time(minute).alias("iso_minute"),
    )


def audit_messages(messages: DataFrame, by: str, topic: str = TOPIC) -> DataFrame:
    """Count each group's messages by outcome: valid posts, notices and each type of error."""
    reason = F.col("reason")
    return (
        validate_messages(messages)
        .groupBy(by)
        .agg(
            F.count("*").alias("messages"),
            F.count_if(reason == "malformed").alias("malformed"),
            F.count_if(reason == "delete").alias("deletes"),
            F.count_if(reason == "no_text").alias("no_text"),
            F.count_if(reason == "bad_time").alias("bad_time"),
            F.count_if(~is_rejected()).alias("posts"),
            F.count_if(~is_rejected() & is_on_topic(topic)).alias("on_topic"),
        )
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    json_text = F.try_validate_utf8(F.col("payload").cast("string"))
    decoded = evaluate_once(messages, message=decode_object(json_text, *MESSAGE_KEYS))
    return evaluate_once(
        decoded,
        is_malformed=F.col("message").isNull(),
        is_delete=F.col("message.delete").isNotNull(),
        tweet=as_string(F.col("message.text")),
        raw_time=as_string(F.col("message.created_at")),
    ).drop("message")
