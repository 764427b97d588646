"""Test the decoders against pure-Python references, using synthetic and often deliberately corrupt input."""

import json
import random
from itertools import product

from postpulse.operators.examples import CsvLayout, parse_examples
from postpulse.operators.messages import decode_posts
from postpulse.operators.posts import decode_archive_lines, query_posts
from postpulse.operators.report_files import (
    FILE_SCHEMA,
    parse_bucket_files,
    parse_index_files,
)
from tests import awkward_tables, plain_python
from tests.awkward_tables import archive_line, entry, index_body, message
from tests.support import at, collect_multiset, make_df, records

# Suffixes that would close the JSON envelope wrapping the input, or open a new one.
JSON_INJECTION_PAYLOADS = [
    '],"x":[1',
    '],"closed":true} junk',
    '],"end":[]}} junk',
    '],"end":[]},"x":{"y":[',
    ']},"parts":{"values":[{}',
    "],null:[",
    ",{}",
    ",null",
]


def generate_corrupted_copies(text, count):
    """Yield copies of ``text`` with one or two short substrings replaced by random JSON fragments."""
    rng = random.Random(7)
    fragments = [
        *'{}[]",:\\ 0-e\t',
        "",
        "",
        "null",
        "NaN",
        '"delete":1,',
        '"text":"again",',
        "/**/",
    ]
    for _ in range(count):
        corrupted = text
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(corrupted) + 1)
            corrupted = (
                corrupted[:pos]
                + rng.choice(fragments)
                + corrupted[pos + rng.randint(0, 2) :]
            )
        yield corrupted


def test_message_validation_matches_strict_parser(spark):
    valid_message = message(
        'say "é" \\ now', id=-1.5e3, user={"text": [1, None], "delete": True}
    )
    payloads = [
        payload for _, _, payload in awkward_tables.build_tables()["topic_records"]
    ]
    payloads += [
        corrupted.encode()
        for corrupted in generate_corrupted_copies(valid_message, 20_000)
    ]

    rows = records(decode_posts(make_df(spark, "payload binary", zip(payloads))))

    for payload, row in zip(payloads, rows, strict=True):
        reason, tweet, created_at = plain_python.validate_message(payload)
        assert row["reason"] == reason, payload
        if reason is None:
            assert (row["tweet"], row["created_at"], row["raw"]) == (
                tweet,
                created_at,
                None,
            )
        else:
            assert row["raw"] == payload


def test_decoders_reject_json_injection(spark):
    def get_reasons(decode, schema, valid_json, *file_name):
        df = make_df(
            spark,
            schema,
            [
                (*file_name, valid_json + suffix)
                for suffix in ["", *JSON_INJECTION_PAYLOADS]
            ],
        )
        return [row["reason"] for row in records(decode(df))]

    line = archive_line("a", "a", "2025-11-03T22:05:00+00:00")
    index = index_body(entry("a", 1))
    malformed, unreadable = (
        [None] + [reason] * len(JSON_INJECTION_PAYLOADS)
        for reason in ("malformed", "unreadable")
    )
    assert get_reasons(decode_posts, "payload string", message("a")) == malformed
    assert get_reasons(decode_archive_lines, "json_line string", line) == malformed
    assert (
        get_reasons(parse_bucket_files, FILE_SCHEMA, '[[1,"a",0]]', "a.txt-1")
        == unreadable
    )
    assert (
        get_reasons(parse_index_files, FILE_SCHEMA, index, "a-index.json") == unreadable
    )


def test_duplicate_keys_at_any_depth_are_well_formed(spark):
    duplicate_keys = '{"a":1,"a":2}'
    post = message("null_")[1:]
    expected_reasons = {
        f'{{"delete":{duplicate_keys}}}': "delete",
        f'{{"text":{duplicate_keys}}}': "no_text",
        f'{{"text":"a","created_at":[{duplicate_keys}]}}': "bad_time",
        f'{{"text":{duplicate_keys},{post}': None,
    }
    decoded = records(
        decode_posts(make_df(spark, "payload string", zip(expected_reasons)))
    )
    assert [row["reason"] for row in decoded] == list(expected_reasons.values())
    assert decoded[-1]["tweet"] == "null_"

    line = (
        f'{{"tweet":{duplicate_keys},'
        + archive_line("a", "a", "2025-11-03T22:05:00+00:00")[1:]
    )
    (post,) = records(
        decode_archive_lines(make_df(spark, "json_line string", [(line,)]))
    )
    assert (post["reason"], post["tweet"]) == (None, "a")


def test_only_last_value_of_duplicate_index_key_is_validated(spark):
    valid_member = index_body(entry("a", 1))[1:-1]
    invalid_values = ["5", "{}", "null", '"text"', "[1]", '{"ts":{"a":1,"a":2}}']
    bodies = [f'{{"1":{value},{valid_member}}}' for value in invalid_values]
    bodies += [f'{{{valid_member},"1":{value}}}' for value in invalid_values]
    files_df = make_df(spark, FILE_SCHEMA, product(["a-index.json"], bodies))
    reasons = [row["reason"] for row in records(parse_index_files(files_df))]
    assert reasons == [None] * len(invalid_values) + ["unreadable"] * len(
        invalid_values
    )


def test_parses_numbers_of_any_magnitude(spark):
    body = f'[[{10**50},"a",{10**50}],[-0,null,-1e999],[1,"_",1E-2]]'
    (parsed,) = records(
        parse_bucket_files(make_df(spark, FILE_SCHEMA, [("a.txt-1", body)]))
    )
    posts = [tuple(post.values()) for post in parsed["posts"]]
    assert posts == [("a", 1e50), (None, float("-inf")), ("_", 0.01)]


def test_bucket_file_parsing_is_all_or_nothing(spark):
    def get_expected_posts(body):
        triples = (plain_python.parse_json_object(f'{{"body": {body}}}') or {}).get(
            "body"
        )
        allowed_types = set(product([int], [str, type(None)], [int, float, type(None)]))
        if not isinstance(triples, list):
            return None
        if not all(
            isinstance(t, list) and tuple(map(type, t)) in allowed_types
            for t in triples
        ):
            return None
        return [
            {"tweet": tweet, "prediction": prediction}
            for _, tweet, prediction in triples
        ]

    valid_body = json.dumps([[3600, "é", 1.5], [3600, None, 0], [3600, "", None]])
    bodies = list(generate_corrupted_copies(valid_body, 10_000))
    files_df = make_df(
        spark, "file_name string, file_body string", product(["a.txt-1"], bodies)
    )

    parsed = records(parse_bucket_files(files_df))

    assert [row["posts"] for row in parsed] == list(map(get_expected_posts, bodies))


def test_csv_parsing_matches_state_machine_for_all_short_lines(spark):
    lines = [
        "".join(line) for length in range(8) for line in product('1,"a', repeat=length)
    ]
    lines.append('1,"' + 'long ""field"", ' * 20_000 + '"' + ",more" * 20_000)
    layout = CsvLayout(label_field=0, text_field=1, labels=(1,), has_header=False)

    def get_expected_result(line):
        fields = plain_python.parse_csv_line(line)
        if fields is None or len(fields) < 2:
            return "broken" if fields is None else "short", None
        return (None, fields[1]) if fields[0] == "1" else ("bad_label", None)

    parsed_df = parse_examples(
        make_df(spark, "line_id int, csv_line string", enumerate(lines)), layout
    )

    assert [(row["reason"], row["tweet"]) for row in records(parsed_df)] == list(
        map(get_expected_result, lines)
    )


def test_query_parameters_prevent_sql_injection(spark):
    payloads = [
        "' OR ''='",
        "back\\slash\\",
        "100%",
        ":needle",
        "x'; DROP VIEW tweets; --",
    ]
    rows = [(tweet, "", at("2025-11-03")) for tweet in [*payloads, "100 and more"]]
    posts_df = make_df(
        spark, "tweet string, sentence string, created_at timestamp", rows
    )
    statement = "SELECT tweet FROM tweets WHERE contains(tweet, :needle)"

    for payload in payloads:
        assert collect_multiset(
            query_posts(posts_df, statement, {"needle": payload})
        ) == {(payload,): 1}
