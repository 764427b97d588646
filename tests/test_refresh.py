"""Tests for the periodic refresh job and report store readers. All posts are synthetic."""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from postpulse.operators.index import build_index
from postpulse.operators.posts import decode_archive_lines
from postpulse.plans import reporting
from postpulse.plans.refresh import RefreshJob
from postpulse.sources.archive import Archive
from postpulse.sources.index_store import IndexStore
from postpulse.sources.report_store import ReportStore
from tests.awkward_tables import archive_line
from tests.support import (
    at,
    collect_multiset,
    get_file_mtimes,
    to_epoch_seconds,
    make_df,
)


class Deployment:
    """Test harness wrapping an archive and a report store. All times fall on one fixed date."""

    def __init__(self, spark, folder, model_folder, **store_settings):
        self.spark = spark
        self.archive = Archive(str(folder / "archive"))
        self.store = ReportStore(str(folder / "store"), **store_settings)
        self.job = RefreshJob(model_folder, self.store, keywords=["swamp"])

    def add(self, batch, *posts):
        lines = [
            (archive_line(text, text, f"2025-11-03T{time}:00+00:00"),)
            for time, text in posts
        ]
        self.archive.add(
            decode_archive_lines(make_df(self.spark, "json_line string", lines)), batch
        )

    def refresh(self, time_of_day):
        return self.job.from_archive(
            self.spark, self.archive, at(f"2025-11-03 {time_of_day}")
        )

    def posts(self):
        return collect_multiset(self.store.buckets.read(self.spark))

    def hours(self):
        return sorted(
            row.ts
            for row in reporting.get_available_hours(self.spark, self.store).collect()
        )


def hour(hour_of_day):
    return to_epoch_seconds(f"2025-11-03 {hour_of_day:02d}:00")


@pytest.fixture
def deployment(spark, tmp_path, model_folder):
    return Deployment(spark, tmp_path, model_folder)


def test_late_post_is_counted_only_while_its_hour_is_open(deployment):
    deployment.add(
        "first", ("09:50", "good swamp"), ("10:05", "bad swamp"), ("10:06", "other")
    )
    deployment.refresh("12:00")
    deployment.add("late", ("09:55", "bad swamp"), ("10:07", "good SWAMP"))
    for _ in range(2):
        deployment.refresh("12:10")

        assert deployment.posts() == {
            ("good swamp", 1.0, hour(9)): 1,
            ("bad swamp", 0.0, hour(10)): 1,
            ("good SWAMP", 1.0, hour(10)): 1,
        }
        assert deployment.hours() == [hour(9), hour(10)]


def test_refresh_without_matching_posts_writes_nothing(deployment):
    deployment.add("first", ("09:50", "good swamp"), ("19:00", "no keyword"))
    deployment.refresh("10:00")
    mtimes_before = get_file_mtimes(deployment.store.path)

    deployment.refresh("20:00")

    assert get_file_mtimes(deployment.store.path) == mtimes_before


def test_rerun_recovers_from_failure_between_bucket_and_index_writes(
    deployment, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    deployment.add("first", ("09:50", "good swamp"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(IndexStore, "merge", raise_interrupted)
        deployment.refresh("10:00")
    assert deployment.hours() == []

    deployment.refresh("10:10")

    assert deployment.posts() == {("good swamp", 1.0, hour(9)): 1}
    assert deployment.hours() == [hour(9)]


def test_refresh_scans_archive_once(spark, deployment, monkeypatch):
    rows_scanned = spark.sparkContext.accumulator(0)
    original_read = Archive.read
    count_udf = F.udf(
        lambda: rows_scanned.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        Archive, "read", lambda *args: original_read(*args).filter(count_udf())
    )
    deployment.add(
        "first", ("09:50", "good swamp"), ("10:05", "bad swamp"), ("10:06", "other")
    )
    deployment.refresh("12:00")
    assert rows_scanned.value == 3 and deployment.hours() == [hour(9), hour(10)]


def test_exports_only_overwritten_hours(deployment, tmp_path):
    deployment.job = replace(deployment.job, export_folder=str(tmp_path / "site"))
    deployment.add("first", ("09:50", "good swamp"))
    deployment.refresh("10:00")
    mtimes_before = get_file_mtimes(tmp_path / "site")
    deployment.add("second", ("14:10", "bad swamp"))
    deployment.refresh("14:20")

    changed_files = get_file_mtimes(tmp_path / "site").items() - mtimes_before.items()
    assert [path.parent.name for path, _ in changed_files] == [
        f"tweet_sentiments.txt-{hour(14)}"
    ]
    index_json = (tmp_path / "site" / "tweet_sentiments-index.json").read_text()
    assert len(mtimes_before) == 1 and all(
        f'"{hour(h)}"' in index_json for h in (9, 14)
    )


def test_published_index_is_rewritten_only_for_new_hours(deployment, tmp_path):
    deployment.job = replace(deployment.job, export_folder=str(tmp_path / "site"))
    index_path = tmp_path / "site" / "tweet_sentiments-index.json"
    deployment.add("first", ("09:50", "good swamp"))
    assert deployment.refresh("10:00") == reporting.ExportResult([hour(9)], index=True)
    index_mtime = index_path.stat().st_mtime_ns
    version_mtimes = get_file_mtimes(deployment.store.index.path)

    deployment.add("late", ("09:55", "bad swamp"))
    assert deployment.refresh("10:10") == reporting.ExportResult([hour(9)], index=False)

    (part_file,) = get_file_mtimes(tmp_path / "site")
    assert len(json.loads(part_file.read_text())) == 2
    assert index_path.stat().st_mtime_ns == index_mtime
    assert get_file_mtimes(deployment.store.index.path) == version_mtimes


def test_empty_archive_publishes_nothing(deployment, tmp_path):
    deployment.job = replace(
        deployment.job, look_back=None, export_folder=str(tmp_path / "site")
    )
    assert deployment.refresh("10:00") == reporting.ExportResult([], index=False)
    assert list((tmp_path / "site").iterdir()) == []


@pytest.mark.parametrize("step", ["publish_parts", "publish_files"])
def test_interrupted_export_is_backfilled_after_its_hour_closes(
    deployment, tmp_path, monkeypatch, step
):
    def raise_interrupted(*_):
        raise InterruptedError

    deployment.job = replace(deployment.job, export_folder=str(tmp_path / "site"))
    deployment.add("first", ("09:50", "good swamp"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(reporting, step, raise_interrupted)
        deployment.refresh("10:00")
    index_path = tmp_path / "site" / "tweet_sentiments-index.json"
    assert not index_path.exists()

    deployment.refresh("20:00")

    (index_entry,) = json.loads(index_path.read_text()).values()
    (part_file,) = get_file_mtimes(tmp_path / "site" / index_entry["file"])
    assert json.loads(part_file.read_text()) == [[hour(9), "good swamp", 1]]


@pytest.mark.parametrize(
    "zone, width, start, top",
    [
        ("America/Chicago", "12h", "2025-11-02 05:00", "02-Nov-2025 12:00PM"),
        ("America/Chicago", "12h", "2025-03-09 06:00", "09-Mar-2025 12:00PM"),
        ("America/Chicago", "1h", "2025-11-02 06:00", "02-Nov-2025 01:00AM"),
        ("Australia/Lord_Howe", "1h", "2025-04-05 14:00", "06-Apr-2025 02:00AM"),
    ],
)
def test_range_label_ends_at_next_bucket_start(spark, zone, width, start, top):
    index_df = build_index(
        make_df(spark, "ts bigint", [(to_epoch_seconds(start),)]),
        width=width,
        zone=zone,
    )
    assert index_df.first().drange_top == top


@pytest.mark.parametrize(
    "settings, start, label",
    [
        (
            {"zone": "Asia/Kolkata"},
            "09:30",
            "03-Nov-2025 03:00PM - 03-Nov-2025 04:00PM",
        ),
        ({"width": "10m"}, "10:10", "03-Nov-2025 10:10AM - 03-Nov-2025 10:20AM"),
    ],
)
def test_buckets_use_store_time_zone_and_width(
    spark, tmp_path, model_folder, settings, start, label
):
    deployment = Deployment(spark, tmp_path, model_folder, **settings)
    # The first post is inside the lookback window, but its bucket starts before the window.
    deployment.add("first", ("09:08", "bad swamp"), ("10:15", "good swamp"))
    deployment.refresh("12:05")

    ts = to_epoch_seconds(f"2025-11-03 {start}")
    assert deployment.posts() == {("good swamp", 1.0, ts): 1}
    assert collect_multiset(
        deployment.store.index.read(spark).select("ts", "date_range")
    ) == {(ts, label): 1}


def test_readers_return_latest_hour_as_of_given_time(spark, deployment):
    assert reporting.build_hour_report(spark, deployment.store).isEmpty()
    deployment.add("first", *[("09:50", "good swamp")] * 3)
    deployment.add("second", ("09:51", "bad swamp"), ("23:00", "bad swamp"))
    deployment.refresh("10:00")

    report = reporting.build_hour_report(
        spark, deployment.store, at("2025-11-03 10:00"), ["swamp", "x"]
    )

    label = "03-Nov-2025 09:00AM - 03-Nov-2025 10:00AM"
    assert collect_multiset(report) == {
        (hour(9), label, "swamp", 3, 1, 0.75, 0.25): 1,
        (hour(9), label, "x", 0, 0, None, None): 1,
    }
    latest_posts = reporting.get_hour_posts(spark, deployment.store)
    assert collect_multiset(latest_posts) == {(hour(23), "bad swamp", "Negative"): 1}
