"""Tests for stores and file formats. All posts and corrupt files are synthetic."""

import csv
import json
from collections import Counter
from datetime import date
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from postpulse.execution import collect_values, with_session_options
from postpulse.learning.features import build_tokenizer_stage
from postpulse.operators.examples import parse_examples
from postpulse.operators.index import build_index
from postpulse.operators.messages import decode_posts
from postpulse.operators.report_files import (
    FILE_SCHEMA,
    parse_exported_triples,
    render_bucket_files,
)
from postpulse.operators.sampling import with_subset
from postpulse.plans.importing import import_published_posts, get_posts_for_hour
from postpulse.sources import folders, report_folder
from postpulse.sources.archive import Archive
from postpulse.sources.buckets import BucketStore
from postpulse.sources.index_store import IndexStore
from postpulse.sources.model_store import load_model, save_model
from postpulse.sources.rejects import OutcomeCounts
from postpulse.sources.scored_csv import (
    SCORED_CSV_SCHEMA,
    read_scored_csv,
    write_scored_csv,
)
from postpulse.sources.tables import SCHEMAS, read_table
from postpulse.sources.text_files import read_csv_lines
from tests.awkward_tables import message
from tests.support import (
    at,
    collect_multiset,
    get_file_mtimes,
    make_df,
    session_options,
)

SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def make_bucketed_posts_df(spark, *posts):
    return make_df(spark, "tweet string, prediction double, ts bigint", posts)


def decode_payloads(spark, *payloads):
    return decode_posts(make_df(spark, "payload string", zip(payloads)))


def build_index_entries(spark, *hours, zone="UTC"):
    return build_index(make_df(spark, "ts bigint", zip(hours)), zone=zone)


@pytest.fixture
def hot_hour(spark):
    """Return a skewed DataFrame of 60,000 posts, two thirds of them in hour 0."""
    ts = F.when(F.col("id") % 3 > 0, 0).otherwise(3600 * (1 + F.col("id") % 20))
    tweet = F.sha1(F.col("id").cast("string"))
    df = spark.range(60_000, numPartitions=8)
    return df.select(
        tweet.alias("tweet"), F.lit(1.0).alias("prediction"), ts.alias("ts")
    )


def test_replace_overwrites_only_buckets_present_in_input(spark, tmp_path):
    store = BucketStore(str(tmp_path / "store"))
    assert store.read(spark).isEmpty()
    store.replace(
        make_bucketed_posts_df(spark, ("a", 0.0, 0), ("b", 0.0, 3600), ("b", 0.0, 3600))
    )
    mtimes_before = get_file_mtimes(tmp_path / "store" / "ts=0")

    updates_df = make_bucketed_posts_df(spark, ("new b", 1.0, 3600), (None, None, 7200))
    for df in (updates_df, updates_df, make_bucketed_posts_df(spark)):
        store.replace(df)

    assert collect_multiset(store.read(spark)) == {
        ("a", 0.0, 0): 1,
        **collect_multiset(updates_df),
    }
    assert get_file_mtimes(tmp_path / "store" / "ts=0") == mtimes_before
    assert collect_multiset(store.read_bucket(spark, 3600)) == {("new b", 1.0, 3600): 1}
    assert store.read_bucket(spark, 10800).isEmpty()
    assert collect_multiset(store.starts(spark)) == {(0,): 1, (3600,): 1, (7200,): 1}


def test_skewed_bucket_is_written_by_multiple_tasks(spark, tmp_path, hot_hour):
    store = BucketStore(str(tmp_path))
    with session_options(spark, SMALL_PARTITION_CONF):
        store.replace(hot_hour)
    assert len(get_file_mtimes(tmp_path / "ts=0")) >= 4
    assert collect_multiset(store.read(spark)) == collect_multiset(hot_hour)


def test_skewed_hour_is_exported_as_multiple_bounded_arrays(spark, tmp_path, hot_hour):
    duplicate_posts = hot_hour.withColumn("tweet", F.lit("viral"))
    report_folder.publish_parts(
        render_bucket_files(duplicate_posts, "desk"), str(tmp_path)
    )

    files = get_file_mtimes(tmp_path / "desk.txt-0")
    arrays = [json.loads(path.read_text()) for path in files]
    assert max(map(len, arrays)) <= 10_000
    assert [triple for array in arrays for triple in array] == [
        [0, "viral", 1]
    ] * 40_000

    smaller_export = render_bucket_files(
        make_bucketed_posts_df(spark, ("only", 0.0, 0)), "desk"
    )
    report_folder.publish_parts(smaller_export, str(tmp_path))
    triples = parse_exported_triples(
        report_folder.read_published_files(spark, str(tmp_path))
    )
    assert collect_multiset(triples.filter("ts = 0")) == {
        ("desk.txt-0", 0, "only", 0.0): 1
    }


def test_export_overwrites_only_matching_hour(spark, tmp_path):
    for posts in ([("a", 0.0, 0), ("b", 0.0, 3600)], [(None, None, 3600)]):
        files_df = render_bucket_files(make_bucketed_posts_df(spark, *posts), "r")
        report_folder.publish_parts(files_df, str(tmp_path))

    triples = parse_exported_triples(
        report_folder.read_published_files(spark, str(tmp_path))
    )
    assert collect_multiset(triples) == {
        ("r.txt-0", 0, "a", 0.0): 1,
        ("r.txt-3600", 3600, None, None): 1,
    }


def test_imported_posts_are_read_by_hour_and_malformed_files_are_quarantined(
    spark, tmp_path
):
    files = {
        "a.txt-0": '[[0, "first", 0]]',
        "a.txt-3600": '[[0, "second", 1], [0, null, null]]',
        "b.txt-3600": "[]",
        "c.txt-3600": '[[0, "whole", 1], [0, "cut',
    }

    result = import_published_posts(
        make_df(spark, FILE_SCHEMA, files.items()), str(tmp_path / "t")
    )

    assert result.tally == OutcomeCounts(accepted=3, rejected=1)
    assert collect_multiset(result.rejected.select("raw")) == {
        (files["c.txt-3600"].encode(),): 1
    }
    hour_posts = get_posts_for_hour(result.accepted, 3600).select(
        "report", "element_no", "tweet"
    )
    assert collect_multiset(hour_posts) == {("a", 0, "second"): 1, ("a", 1, None): 1}


def test_reading_plain_files_preserves_names_and_full_contents(spark, tmp_path):
    files = {"night desk+1.txt-0": "[\n]", "100%-index.json": "{}", "_a:b.txt-0": ""}
    for name, body in files.items():
        (tmp_path / name).write_text(body)
    files_df = report_folder.read_published_files(spark, str(tmp_path))
    assert collect_multiset(files_df) == collect_multiset(
        make_df(spark, FILE_SCHEMA, files.items())
    )


def test_publish_files_prevents_path_traversal(spark, tmp_path):
    names = [
        "../up-index.json",
        "/a/b-index.json",
        "a%2Fb-index.json",
        "%25 %41\0-index.json",
    ]
    files_df = make_df(spark, FILE_SCHEMA, product(names, ["{}"]))
    report_folder.publish_files(files_df, str(tmp_path / "site"))
    assert collect_multiset(
        report_folder.read_published_files(spark, str(tmp_path / "site"))
    ) == collect_multiset(files_df)
    assert [path.name for path in tmp_path.iterdir()] == ["site"]


def test_multipart_csv_line_ids_are_independent_of_split_size(spark, tmp_path):
    lines = [
        "row,label,origin,text",
        *(f"{n},{n % 2},web,text {n}" for n in range(900)),
    ]
    (tmp_path / "part-0.csv").write_text("\n".join(lines[:100]))
    (tmp_path / "part-1.csv").write_text("\n".join(lines[100:]))

    subsets = []
    for split_bytes in ("1k", "128m"):
        with session_options(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            lines_df = read_csv_lines(spark, str(tmp_path))
            assert collect_multiset(lines_df) == Counter(enumerate(lines))
            assert collect_multiset(parse_examples(lines_df).select("reason")) == {
                ("header",): 1,
                (None,): 900,
            }
            subsets.append(collect_multiset(with_subset(lines_df)))
    assert subsets[0] == subsets[1]


def test_archive_batch_file_count_is_independent_of_input_partitions(spark, tmp_path):
    payloads = [message("a", f"Sat Nov 0{day} 12:00:00 +0000 2025") for day in (1, 2)]
    for num_partitions in (1, 16):
        archive = Archive(str(tmp_path / f"{num_partitions}-tasks"))
        archive.add(
            decode_payloads(spark, *[*payloads, "{cut"] * 50).repartition(
                num_partitions
            ),
            "only",
        )
        assert len(get_file_mtimes(archive.path)) == 3


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_archive_keeps_duplicate_posts_and_is_idempotent_per_batch(
    spark, tmp_path, file_format
):
    archive = Archive(str(tmp_path / "archive"), file_format)
    assert archive.read(spark).isEmpty() and archive.report(spark) == OutcomeCounts()
    older_payload = message("", "Sat Nov 01 23:59:59 +0000 2025")
    posts = decode_payloads(spark, message("a!"), message("a!"), older_payload, "{cut")

    archive.add(posts, "first")
    archive.add(posts, "first")
    archive.add(decode_payloads(spark), "empty")
    archive.add(posts.select(*reversed(posts.columns)), "second")

    assert archive.report(spark) == OutcomeCounts(accepted=6, rejected=2)
    assert archive.report(spark, "second") == OutcomeCounts(accepted=3, rejected=1)
    assert (
        archive.report(spark, "empty") == archive.report(spark, "*") == OutcomeCounts()
    )
    recent_row = ("a!", "a", at("2025-11-03 22:05"), date(2025, 11, 3))
    assert collect_multiset(archive.read(spark)) == {
        recent_row: 4,
        ("", "", at("2025-11-01 23:59"), date(2025, 11, 1)): 2,
    }
    assert collect_multiset(archive.read(spark, since=date(2025, 11, 2))) == {
        recent_row: 4
    }
    assert collect_multiset(archive.read_rejected(spark).drop("batch")) == {
        ("malformed", b"{cut"): 2
    }


def test_json_archive_matches_legacy_line_format(spark, tmp_path):
    Archive(str(tmp_path), "json").add(decode_payloads(spark, message("#é")), "only")
    (path,) = get_file_mtimes(tmp_path)
    expected = {
        "tweet": "#é",
        "sentence": "HASHTAG é",
        "created_at": "2025-11-03T22:05:00+00:00",
    }
    assert json.loads(path.read_bytes()) == expected


def test_index_merge_upserts_entries_into_single_json_object(spark, tmp_path):
    index = IndexStore(str(tmp_path / "index"))
    assert index.read(spark).isEmpty()
    index.merge(build_index_entries(spark, 0, 3600, zone="Asia/Kolkata"))
    previous_snapshot = index.read(spark)
    index.merge(build_index_entries(spark, 3600, 7200))

    (path,) = get_file_mtimes(tmp_path / "index" / "version=2")
    entries = json.loads(path.read_text(), object_pairs_hook=list)
    assert [key for key, _ in entries] == ["0", "3600", "7200"]
    assert dict(entries[0][1])["drange_low"] == "01-Jan-1970 05:30AM"
    assert entries[1][1] == [
        ("ts", 3600),
        ("file", "tweet_sentiments.txt-3600"),
        ("date_range", "01-Jan-1970 01:00AM - 01-Jan-1970 02:00AM"),
        ("drange_low", "01-Jan-1970 01:00AM"),
        ("drange_top", "01-Jan-1970 02:00AM"),
    ]
    assert previous_snapshot.count() == 2


def test_index_merge_skips_noop_writes_and_avoids_listing_versions(
    spark, tmp_path, monkeypatch
):
    index = IndexStore(str(tmp_path))
    index.merge(build_index_entries(spark, 0, 3600))
    monkeypatch.delattr(folders, "partition_values")
    index.merge(build_index_entries(spark, 3600))
    index.merge(build_index_entries(spark, 7200))
    assert sorted(path.name for path in tmp_path.glob("version=*")) == [
        "version=1",
        "version=2",
    ]
    assert index.read(spark).count() == 3


def test_partially_written_index_version_is_ignored(spark, tmp_path):
    index = IndexStore(str(tmp_path))
    index.merge(build_index_entries(spark, 0))
    (tmp_path / "version=2").mkdir()
    (tmp_path / "version=2" / "part-0.txt").write_text('{"0": {"ts"')

    assert collect_multiset(index.read(spark)) == collect_multiset(
        build_index_entries(spark, 0)
    )
    index.merge(build_index_entries(spark, 3600))
    assert collect_multiset(index.read(spark)) == collect_multiset(
        build_index_entries(spark, 0, 3600)
    )


def test_corrupt_index_raises_instead_of_reading_as_empty(spark, tmp_path):
    (tmp_path / "version=1").mkdir()
    (tmp_path / "version=1" / "part-0.txt").write_text('{"0": {"ts"')
    (tmp_path / "version=1" / "_COMPLETE").touch()
    with pytest.raises(SparkRuntimeException, match="unreadable"):
        IndexStore(str(tmp_path)).merge(build_index_entries(spark, 0))


def test_csv_round_trips_through_spark_and_stdlib_readers(spark, tmp_path):
    fragments = [
        "",
        " ",
        '"',
        ",",
        "\r",
        "\n",
        "\\",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "null",
        "\u2028",
    ]
    created_at = at("2025-11-02 04:10:00.123456")
    posts = [
        ("".join(parts), created_at, 0.1 + 0.2)
        for parts in product(fragments, repeat=3)
    ]
    posts += [(None, None, None), ("x" * 100_000, at("1969-12-31 23:59"), -1e-300)]

    write_scored_csv(
        make_df(spark, SCORED_CSV_SCHEMA, posts), str(tmp_path / "csv"), batch="all"
    )

    assert collect_multiset(read_scored_csv(spark, str(tmp_path / "csv"))) == Counter(
        posts
    )
    text_counts = Counter()
    for path in get_file_mtimes(tmp_path):
        with path.open(newline="", encoding="utf-8") as csv_file:
            text_counts.update(
                row["tweet"] for row in csv.DictReader(csv_file, strict=True)
            )
    assert text_counts == Counter(tweet or "" for tweet, _, _ in posts)


def test_saved_model_supersedes_previous_versions_without_deleting_them(
    spark, tmp_path
):
    def load_and_tokenize():
        sentence_df = make_df(spark, "sentence string", [("a b c",)])
        return load_model(spark, model_dir).transform(sentence_df).first().terms

    model_dir = str(tmp_path / "model")
    PipelineModel([build_tokenizer_stage(["a"])]).save(model_dir)
    assert load_and_tokenize() == ["b", "c"]
    mtimes_before = get_file_mtimes(model_dir)

    for stop_word in "bc":
        save_model(
            spark, PipelineModel([build_tokenizer_stage([stop_word])]), model_dir
        )
    (tmp_path / "model" / "version=3").mkdir()

    assert load_and_tokenize() == ["a", "b"]
    assert mtimes_before.items() <= get_file_mtimes(model_dir).items()


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (folders.make_work_folder(spark, "test") for _ in range(2))
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_work_folder_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.make_work_folder(
            SimpleNamespace(conf={}, sparkContext=mock_context), "test"
        )


def test_with_session_options_does_not_modify_shared_session(spark):
    original_conf = spark.conf.getAll
    isolated_df = with_session_options(
        spark.range(3), {"spark.sql.shuffle.partitions": "2"}
    )
    assert isolated_df.sparkSession.conf.getAll == original_conf | {
        "spark.sql.shuffle.partitions": "2"
    }
    assert spark.conf.getAll == original_conf and isolated_df.count() == 3


def test_read_table_supports_directory_of_part_files(spark, tmp_path):
    stop_words = make_df(spark, SCHEMAS["stop_words"], zip("abc"))
    stop_words.write.parquet(str(tmp_path / "stop_words.parquet"))
    assert collect_multiset(
        read_table(spark, str(tmp_path), "stop_words", spread=True)
    ) == collect_multiset(stop_words)


def test_collect_values_enforces_row_limit(spark):
    assert sorted(collect_values(spark.range(3), 3, "rows")) == [0, 1, 2]
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_values(spark.range(3), 2, "rows")
