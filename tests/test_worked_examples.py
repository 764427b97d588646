"""Test report queries on small synthetic datasets against hand-computed results."""

import json
from collections import Counter

import pytest

from postpulse.operators import published as published_files
from postpulse.queries import archive, buckets, evaluation, examples, published, reports
from tests.awkward_tables import archive_line, entry, index_body
from tests.support import at, collect_multiset, to_epoch_seconds, write_tables


def time(hh_mm):
    return at(f"2025-11-03 {hh_mm}")


def ts(hh_mm):
    return to_epoch_seconds(f"2025-11-03 {hh_mm}")


def line(line_id, batch_time, created_time, tweet, sentence):
    return (
        line_id,
        time(batch_time),
        archive_line(tweet, sentence, f"2025-11-03T{created_time}:00+00:00"),
    )


def triples(*posts):
    return json.dumps([[0, *post] for post in posts])


SCORED_POSTS = [
    *[(1, time("10:05"), time("10:06"), "DRAIN the swamp, swamp", 0.0)] * 2,
    (2, time("10:15"), time("10:16"), "a magazine, not M.A.G.A", 4.0),
    (3, time("12:00"), time("12:01"), "@swampy", 1.0),
    (4, time("12:01"), time("12:02"), "swamp", None),
    (5, time("15:30"), time("15:31"), None, 1.0),
    (6, None, time("15:32"), "impeach", 0.0),
]

ARCHIVE_LINES = [
    line(1, "10:06", "10:05", "#MAGA swamp", "HASHTAG MAGA swamp"),
    line(2, "13:00", "10:59", "M.A.G.A @swamp", "MAGA SCREENNAME"),
    line(3, "13:01", "10:30", "swamp", "swamp"),
    line(4, "10:10", "10:08", "http://swamp.example", "LINK"),
    line(5, "23:00", "11:00", "impeach", "impeach"),
    (6, time("10:00"), '{"tweet": "swamp"'),
]

# Bucket files for the latest 70 hours of the "long" report are truncated or missing.
LONG_HISTORY = [entry("long", hour) for hour in range(1, 1101)]
REPORT_FILES = {
    "desk-index.json": index_body(
        entry("desk", 1, file="x"), entry("desk", 2), entry("desk", 1)
    ),
    "desk.txt-1": triples(
        ("Swamp", 0), ("Swamp", 0), ("swamp maga", 2), (None, 1), ("maga", None)
    ),
    "desk.txt-3": triples(("unlisted swamp", 1)),
    "quiet-index.json": index_body(entry("quiet", 5)),
    "quiet.txt-5": "[]",
    "cut-index.json": index_body(entry("cut", 1))[:-1],
    "cut.txt-1": triples(("swamp", 1)),
    "empty-index.json": "{}",
    "long-index.json": index_body(*LONG_HISTORY),
    **{
        f"long.txt-{hour}": triples(*[("drain", 1)] * (hour % 7))
        for hour in range(1, 1031)
    },
    **{f"long.txt-{hour}": "[[0," for hour in range(1031, 1090)},
}

HOLDOUT_SCORES = [
    (9, "tree", 4, 4.0, None),
    *[(2, "tree", 0, 0.0, None)] * 2,
    (7, "tree", 0, 2.0, None),
    (1, "tree", None, 0.0, None),
    (5, "tree", 4, None, None),
    (3, "svm", 1, 0.0, -0.5),
]

POLARITY_LINES = list(
    enumerate(f"{label},id,date,query,user,text" for label in "4024420433")
)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        scored_posts=SCORED_POSTS,
        archive_lines=ARCHIVE_LINES,
        bucket_index=[
            (ts(hh_mm), "f", "r", "l", "t") for hh_mm in ("12:00", "12:00", "20:00")
        ],
        report_files=list(REPORT_FILES.items()),
        holdout_scores=HOLDOUT_SCORES,
        polarity_lines=POLARITY_LINES,
        watch_terms=[
            ("a", "The Swamp"),
            ("a", "the swamp"),
            ("b", "m.a"),
            ("b", ""),
            ("b", None),
        ],
    )
    return lambda query: query(spark, data_dir)


def assert_rows(result_df, *expected_rows):
    assert collect_multiset(result_df) == Counter(expected_rows)


def test_keyword_match_gap(run):
    unmentioned_rows = [
        (keyword, 0, 0, 0, 0) for keyword in ("dictator", "drain", "yelmox")
    ]
    mentioned_rows = [
        ("maga", 1, 1, 0, 0),
        ("impeach", 1, 0, 0, 0),
        ("swamp", 2, 0, 2, 1),
    ]
    assert_rows(run(archive.keyword_match_gap), *mentioned_rows, *unmentioned_rows)


def test_audit_late_posts(run):
    assert_rows(
        run(archive.audit_late_posts),
        (ts("10:00"), 3, 2, 1, time("10:10"), time("13:00")),
        (ts("11:00"), 1, 0, 1, None, None),
    )


def test_trailing_keyword_sentiment(run):
    assert_rows(
        run(reports.trailing_keyword_sentiment),
        *[("drain", ts(hh_mm), 0, 2) for hh_mm in ("10:00", "11:00", "12:00")],
        *[("maga", ts(hh_mm), 1, 0) for hh_mm in ("10:00", "11:00", "12:00")],
        *[("swamp", ts(hh_mm), 0, 2) for hh_mm in ("10:00", "11:00")],
        ("swamp", ts("12:00"), 1, 2),
        *[("swamp", ts(hh_mm), 1, 0) for hh_mm in ("13:00", "14:00")],
    )


def test_keyword_sentiment_by_bucket_width(run):
    result_df = run(reports.keyword_sentiment_by_width)
    assert collect_multiset(result_df.select("width")) == {
        ("10m",): 4 * 6,
        ("1h",): 3 * 6,
        ("12h",): 2 * 6,
    }
    assert_rows(
        result_df.filter("keyword = 'swamp' AND positive + negative > 0").drop(
            "keyword"
        ),
        ("10m", ts("10:00"), "03-Nov-2025 10:00AM - 03-Nov-2025 10:10AM", 0, 2),
        ("10m", ts("12:00"), "03-Nov-2025 12:00PM - 03-Nov-2025 12:10PM", 1, 0),
        ("1h", ts("10:00"), "03-Nov-2025 10:00AM - 03-Nov-2025 11:00AM", 0, 2),
        ("1h", ts("12:00"), "03-Nov-2025 12:00PM - 03-Nov-2025 01:00PM", 1, 0),
        ("12h", ts("00:00"), "03-Nov-2025 12:00AM - 03-Nov-2025 12:00PM", 0, 2),
        ("12h", ts("12:00"), "03-Nov-2025 12:00PM - 04-Nov-2025 12:00AM", 1, 0),
    )


def test_watchlist_sentiment(run):
    assert_rows(
        run(reports.watchlist_sentiment),
        ("a", "the swamp", ts("10:00"), 0, 2),
        ("b", "m.a", ts("10:00"), 1, 0),
        *[("a", "the swamp", ts(hh_mm), 0, 0) for hh_mm in ("12:00", "15:00")],
        *[("b", "m.a", ts(hh_mm), 0, 0) for hh_mm in ("12:00", "15:00")],
    )


def test_tag_post_keywords(run):
    assert_rows(
        run(reports.tag_post_keywords),
        *[(1, "drain", time("10:05"), 0.0), (1, "swamp", time("10:05"), 0.0)] * 2,
        (2, "maga", time("10:15"), 4.0),
        (3, "swamp", time("12:00"), 1.0),
        (4, "swamp", time("12:01"), None),
        (6, "impeach", None, 0.0),
    )


def test_find_unindexed_buckets(run):
    assert_rows(run(buckets.find_unindexed_buckets), (ts("10:00"), 3), (ts("15:00"), 1))


def test_latest_hour_falls_back_to_latest_valid_bucket(run):
    result_df = run(published.report_latest_hour)
    assert collect_multiset(result_df.select("report", "ts", "date_range")) == {
        (report, hour, f"old date_range {hour}"): 6
        for report, hour in (("desk", 1), ("quiet", 5), ("long", 1030))
    }
    assert_rows(
        result_df.filter("positive_share IS NOT NULL").drop("ts", "date_range"),
        ("desk", "swamp", 1, 2, 1 / 3),
        ("desk", "maga", 1, 0, 1.0),
        ("long", "drain", 1, 0, 1.0),
    )


def test_latest_hour_skips_parsing_old_and_unindexed_files(run, monkeypatch):
    original_parse = published_files.parse_bucket_files
    parse_counts = Counter()

    def parse_spy(files, **kwargs):
        parse_counts.update(
            file_name for (file_name,) in collect_multiset(files.select("file_name"))
        )
        return original_parse(files, **kwargs)

    monkeypatch.setattr(published_files, "parse_bucket_files", parse_spy)
    run(published.report_latest_hour)
    assert set(parse_counts.values()) == {1} and "long.txt-1030" in parse_counts
    assert not {"desk.txt-3", "cut.txt-1", "long.txt-1"} & parse_counts.keys()


def test_import_index_files(run):
    index_entries = [
        entry("desk", 1),
        entry("desk", 2),
        entry("quiet", 5),
        *LONG_HISTORY,
    ]
    expected_rows = [
        (item["file"].partition(".")[0], *item.values()) for item in index_entries
    ]
    assert_rows(run(published.import_index_files), *expected_rows)


def test_class_recall(run):
    assert_rows(
        run(evaluation.class_recall),
        ("tree", 0, 3, 2, 2 / 3),
        ("tree", 4, 1, 1, 1.0),
        ("svm", 1, 1, 0, 0.0),
    )


def test_preview_predictions(run):
    assert_rows(
        run(evaluation.preview_predictions),
        ("tree", 1, 1, None, 0.0, None),
        ("tree", 2, 2, 0, 0.0, None),
        ("tree", 3, 2, 0, 0.0, None),
        ("tree", 4, 5, 4, None, None),
        ("tree", 5, 7, 0, 2.0, None),
        ("svm", 1, 3, 1, 0.0, -0.5),
    )


def test_index_and_restore_labels(run):
    # Label 4 is the most frequent, 0 and 2 are tied, and 3 is not a valid label.
    label_to_index = {"4": 0, "0": 1, "2": 2}
    expected_rows = [
        (i, int(label), label_to_index[label], label)
        for i, label in enumerate("40244204")
    ]
    assert_rows(run(examples.index_and_restore_labels), *expected_rows)
