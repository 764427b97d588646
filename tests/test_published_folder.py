"""Test reading hourly buckets from a published folder on disk. All posts and corrupt files are synthetic."""

import pytest

from postpulse.operators.published import published_posts, published_sentiment
from postpulse.queries.published import list_published_posts, report_published_hours
from postpulse.sources.report_folder import PublishedFiles
from tests.awkward_tables import entry, index_body
from tests.support import assert_same_rows, at, collect_multiset, read_table_rows

FILES = {
    "desk-index.json": index_body(
        *(entry("desk", 3600 * hour) for hour in range(1, 6))
    ),
    "desk.txt-3600": "[]",
    "desk.txt-7200/part-00000.json": '[[0, "a Swamp", 0], [0, null, 1]]',
    "desk.txt-7200/part-00001.json": "[]",
    "desk.txt-7200/part-00002.json": '[[0, "swamp", 4], [0, "swamp", null]]',
    "desk.txt-10800/part-00000.json": '[[0, "swamp", 1]]',
    "desk.txt-10800/part-00001.json": '[[0, "swa',
    "desk.txt-14400": "",
    "desk.txt-21600": '[[0, "unlisted swamp", 1]]',
    "other-index.json": index_body(entry("other", 3600), entry("other", 7200)),
    "other.txt-3600": '[[0, "swamp", 1], [0, "swamp", 1]]',
    "other.txt-7200": '[[0, "dry", 0]]',
}


def write_folder(folder, files):
    for name, body in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(body.encode())
    return str(folder)


@pytest.fixture
def site(tmp_path):
    return write_folder(tmp_path, FILES)


def test_reports_only_hours_with_all_part_files_readable(spark, empty_dir, site):
    report_df = report_published_hours(spark, empty_dir, site).filter(
        "keyword = 'swamp'"
    )
    assert collect_multiset(report_df.drop("date_range", "keyword")) == {
        ("desk", 3600, 0, 0, None, None, False): 1,
        ("desk", 7200, 1, 1, 0.5, 0.5, True): 1,
        ("other", 3600, 2, 0, 1.0, 0.0, False): 1,
        ("other", 7200, 0, 0, None, None, True): 1,
    }


def test_latest_hour_posts_are_numbered_across_part_files(spark, empty_dir, site):
    posts_df = list_published_posts(spark, empty_dir, hour=None, folder=site)
    assert collect_multiset(posts_df.drop("date_range")) == {
        ("desk", 0, "a Swamp", "Negative"): 1,
        ("desk", 1, None, "Positive"): 1,
        ("desk", 2, "swamp", "Positive"): 1,
        ("desk", 3, "swamp", None): 1,
        ("other", 0, "dry", "Negative"): 1,
    }


def test_no_fallback_when_requested_hour_is_unreadable(spark, empty_dir, site):
    assert list_published_posts(
        spark, empty_dir, at("1970-01-01 03:00"), site
    ).isEmpty()


@pytest.mark.parametrize("reader", [published_sentiment, published_posts])
def test_reads_only_files_for_requested_report_and_hour(
    spark, site, monkeypatch, reader
):
    opened_files = set()
    original_read = PublishedFiles._read

    def spy_read(files, selected_df):
        opened_files.update(row.file_name for row in selected_df.collect())
        return original_read(files, selected_df)

    monkeypatch.setattr(PublishedFiles, "_read", spy_read)
    result_df = reader(
        PublishedFiles.in_folder(spark, site),
        report="desk",
        hour=at("1970-01-01 02:00"),
    )

    assert set(collect_multiset(result_df.select("report", "ts"))) == {("desk", 7200)}
    assert opened_files == {"desk-index.json", "desk.txt-7200"}


@pytest.mark.parametrize("query", [report_published_hours, list_published_posts])
def test_folder_and_table_sources_return_same_rows(spark, tmp_path, medium_dir, query):
    files = {
        row["file_name"]: row["file_body"]
        for row in read_table_rows(medium_dir, "report_files")
    }
    folder_result = query(
        spark, medium_dir, folder=write_folder(tmp_path, files)
    ).toArrow()
    assert len(folder_result) > 0
    assert_same_rows(folder_result, query(spark, medium_dir).toArrow())
