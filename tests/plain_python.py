"""Unoptimized pure-Python reference implementations of input validation and text cleaning."""

import json
import string
import unicodedata
from datetime import UTC, datetime
from itertools import groupby

from postpulse.operators.examples import LABELLED_LAYOUT
from postpulse.settings import KEYWORDS
from tests.support import read_table_rows

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def is_space(character):
    is_separator = unicodedata.category(character).startswith("Z")
    return is_separator or character in "\t\n\v\f\r\x1c\x1d\x1e\x1f\x85"


def tokens(text):
    return [
        "".join(chars)
        for is_whitespace, chars in groupby(text, is_space)
        if not is_whitespace
    ]


def squeezed(text):
    return " ".join(tokens(text))


def remove_chars_and_digits(text, chars):
    return "".join(
        c for c in text if c not in chars and unicodedata.category(c) != "Nd"
    )


def sentence(text):
    cleaned_tokens = []
    for token in tokens(text):
        if "http://" in token or "https://" in token:
            cleaned_tokens.append("LINK")
            continue
        prefix, at_sign, _ = token.partition("@")
        normalized = "HASHTAG ".join(prefix.split("#")) + (
            "SCREENNAME" if at_sign else ""
        )
        for entity in ("quot", "amp", "gt", "lt"):
            normalized = " ".join(normalized.split(f"&{entity};"))
        cleaned_tokens += tokens(
            remove_chars_and_digits(normalized, string.punctuation)
        )
    return " ".join(cleaned_tokens)


def tagged(text):
    stripped_tokens = tokens(
        remove_chars_and_digits(text, set(string.punctuation) - {"@", "#"})
    )
    tagged_tokens = (
        "<SCREENNAME/>" if "@" in token else "<HASHTAG/> ".join(token.split("#"))
        for token in stripped_tokens
    )
    return " ".join(tagged_tokens).strip(" ")


def terms(cleaned_text, stop_words):
    return [word for word in tokens(cleaned_text.lower()) if word not in stop_words]


def find_keywords(text):
    return [keyword for keyword in KEYWORDS if keyword in text.lower()]


def floor_to_epoch_hour(time):
    return int(time.timestamp() // 3600) * 3600


def parse_csv_line(line):
    """Split a CSV line into fields, or return None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "closed" and character != '"':
            return None
        else:
            fields[-1] += character
            state = "quoted" if state in ("quoted", "closed") else "plain"
    return None if state == "quoted" else fields


def parse_json_object(payload):
    """Parse a payload as a single JSON object, or return None if it is not one."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        text = payload.decode() if isinstance(payload, bytes) else payload
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def parse_time_strict(text, layout):
    try:
        parsed = datetime.strptime(text, layout)
    except (TypeError, ValueError):
        return None
    formatted = parsed.strftime(layout.replace("%Y", f"{parsed.year:04d}"))
    return parsed if formatted == text.replace("-0000", "+0000") else None


def validate_message(payload):
    """Return a message's rejection reason, text and UTC timestamp truncated to the minute."""
    message = parse_json_object(payload)
    if message is None:
        return "malformed", None, None
    if "delete" in message:
        return "delete", None, None
    if not isinstance(message.get("text"), str):
        return "no_text", None, None
    weekday, _, timestamp_text = str(message.get("created_at")).partition(" ")
    created_at = parse_time_strict(timestamp_text, "%b %d %H:%M:%S %z %Y")
    if created_at is None or weekday not in WEEKDAYS:
        return "bad_time", None, None
    return None, message["text"], created_at.astimezone(UTC).replace(second=0)


def valid_posts(data_dir, table):
    validated_rows = (
        (row, *validate_message(row["payload"]))
        for row in read_table_rows(data_dir, table)
    )
    return [
        {**row, "tweet": text, "sentence": sentence(text), "created_at": created_at}
        for row, reason, text, created_at in validated_rows
        if reason is None
    ]


def archived_posts(data_dir):
    posts = []
    for row in read_table_rows(data_dir, "archive_lines"):
        post = parse_json_object(row["json_line"]) or {}
        created_at = parse_time_strict(
            post.get("created_at"), "%Y-%m-%dT%H:%M:%S+00:00"
        )
        if (
            created_at
            and isinstance(post.get("tweet"), str)
            and isinstance(post.get("sentence"), str)
        ):
            posts.append({**row, **post, "created_at": created_at.replace(tzinfo=UTC)})
    return posts


def examples(data_dir, table="labelled_lines", layout=LABELLED_LAYOUT):
    """Return the label and raw text of each valid example, keyed by line ID."""
    lines = {
        row["line_id"]: row["csv_line"] for row in read_table_rows(data_dir, table)
    }
    header = lines[min(lines)] if layout.has_header else None
    fields_by_line = {
        line_id: parse_csv_line(line) or []
        for line_id, line in lines.items()
        if line != header
    }
    return {
        line_id: (int(fields[layout.label_field]), fields[layout.text_field])
        for line_id, fields in fields_by_line.items()
        if len(fields) > layout.text_field
        and fields[layout.label_field] in map(str, layout.labels)
    }


def stop_words(data_dir):
    return {row["word"] for row in read_table_rows(data_dir, "stop_words")}


def example_terms(data_dir, cleaner=sentence, **corpus_options):
    """Return the terms of each example, keyed by line ID."""
    stop_word_set = stop_words(data_dir)
    examples_by_line = examples(data_dir, **corpus_options)
    return {
        line_id: terms(cleaner(text), stop_word_set)
        for line_id, (_, text) in examples_by_line.items()
    }


def compute_roc_auc(positive_scores, negative_scores):
    """Compute ROC AUC by comparing every positive-negative pair, counting ties as half."""
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    return u_statistic / (len(positive_scores) * len(negative_scores))
