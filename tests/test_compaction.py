"""Tests for compacting the archive's past date partitions. All posts are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from postpulse.operators.messages import decode_posts
from postpulse.sources import folders
from postpulse.sources.archive import Archive
from postpulse.sources.archive_days import ArchiveDay
from postpulse.sources.rejects import OutcomeCounts
from tests.awkward_tables import message
from tests.support import collect_multiset, get_file_mtimes, make_df

CUTOFF_DATE = date(2025, 11, 3)


def add(spark, archive, batch, days=(1, 2, 3)):
    """Add a malformed message and one post per given November day, with the batch name as text."""
    posts = [message(batch, f"Mon Nov {day:02d} 12:00:00 +0000 2025") for day in days]
    archive.add(
        decode_posts(make_df(spark, "payload string", zip([*posts, "{cut"]))), batch
    )


def get_partition_files(archive, day):
    return get_file_mtimes(
        Path(archive.path, "outcome=accepted", f"post_date=2025-11-{day:02d}")
    )


@pytest.fixture
def archive(spark):
    """Create an archive with two batches in a work folder owned by this run."""
    archive = Archive(folders.make_work_folder(spark, "archive"))
    for batch in ("first", "second"):
        add(spark, archive, batch)
    return archive


def test_compacts_past_partitions_to_one_file_and_is_idempotent(spark, archive):
    posts = collect_multiset(archive.read(spark))

    assert archive.compact(spark, CUTOFF_DATE) == []
    files = get_file_mtimes(archive.path)
    assert archive.compact(spark, CUTOFF_DATE) == []

    assert [len(get_partition_files(archive, day)) for day in (1, 2, 3)] == [1, 1, 2]
    assert (
        collect_multiset(archive.read(spark)) == posts
        and get_file_mtimes(archive.path) == files
    )


def test_recompacts_only_partitions_with_late_posts(spark, archive):
    archive.compact(spark, CUTOFF_DATE)
    unaffected_files = get_partition_files(archive, 1)
    add(spark, archive, "late", days=[2])
    origin_counts = collect_multiset(
        archive.read_with_origin(spark).select("tweet", "compacted")
    )
    assert origin_counts["late", False] == 1 and origin_counts["first", True] == 2
    posts = collect_multiset(archive.read(spark))

    archive.compact(spark, CUTOFF_DATE)

    assert (
        get_partition_files(archive, 1) == unaffected_files
        and len(get_partition_files(archive, 2)) == 1
    )
    assert collect_multiset(archive.read(spark)) == posts


def test_replaying_batch_after_compaction_creates_no_duplicates(spark, archive):
    archive.compact(spark, CUTOFF_DATE)
    add(spark, archive, "late")
    archive.compact(spark, CUTOFF_DATE)
    posts = collect_multiset(archive.read(spark))

    add(spark, archive, "first")

    assert collect_multiset(archive.read(spark)) == posts


@pytest.mark.parametrize(
    "owner, step, calls_before_stop",
    [
        (ArchiveDay, "commit", 0),
        (ArchiveDay, "commit", 1),
        (folders, "touch", 0),
        (folders, "discard_working_data", 1),
    ],
)
def test_interrupted_compaction_does_not_lose_or_duplicate_posts(
    spark, archive, monkeypatch, owner, step, calls_before_stop
):
    posts = collect_multiset(archive.read(spark))
    original_step = getattr(owner, step)
    calls = []

    def interrupt_step(*args):
        if len(calls) == calls_before_stop:
            raise InterruptedError
        calls.append(args)
        return original_step(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, interrupt_step)
        archive.compact(spark, CUTOFF_DATE)
    assert collect_multiset(archive.read(spark)) == posts

    archive.compact(spark, CUTOFF_DATE)

    assert collect_multiset(archive.read(spark)) == posts
    assert [len(get_partition_files(archive, day)) for day in (1, 2)] == [1, 1]


def test_preserves_batch_written_during_compaction(spark, archive, monkeypatch):
    original_commit = ArchiveDay.commit

    def add_batch_then_commit(*args):
        add(spark, archive, "meanwhile", days=[1])
        original_commit(*args)

    monkeypatch.setattr(ArchiveDay, "commit", add_batch_then_commit)
    archive.compact(spark, CUTOFF_DATE)

    text_counts = collect_multiset(archive.read(spark).select("tweet"))
    assert text_counts == {("first",): 3, ("second",): 3, ("meanwhile",): 1}


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_does_not_delete_files_in_user_supplied_folder(spark, tmp_path, file_format):
    archive = Archive(str(tmp_path), file_format)
    for batch in ("first", "second"):
        add(spark, archive, batch)
    posts = collect_multiset(archive.read(spark))
    files = get_file_mtimes(tmp_path)

    paths_to_expire = archive.compact(spark, CUTOFF_DATE)

    assert [Path(path).name for path in paths_to_expire] == [
        "batch=first",
        "batch=second",
    ] * 2
    assert files.items() < get_file_mtimes(tmp_path).items()
    assert collect_multiset(archive.read(spark)) == posts
    assert archive.report(spark) == OutcomeCounts(accepted=6, rejected=2)


def test_does_not_delete_paths_outside_work_folder(spark):
    work_dir = Path(folders.make_work_folder(spark, "work"))
    sibling_dir = work_dir.with_name(work_dir.name + "-neighbour")
    sibling_dir.mkdir()
    for path in (sibling_dir, work_dir / ".." / sibling_dir.name):
        assert not folders.discard_working_data(spark, str(path))
    assert sibling_dir.exists()


def test_compacted_batch_names_are_reserved(spark, tmp_path):
    with pytest.raises(ValueError, match="reserved"):
        add(spark, Archive(str(tmp_path)), "compacted-by-hand")
