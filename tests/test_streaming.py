"""Tests for streaming jobs across restarts and crashes. All posts are synthetic."""

from contextlib import contextmanager
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from postpulse.queries import streams_sql
from postpulse.sources import folders
from postpulse.sources.archive import Archive
from postpulse.sources.rejects import OutcomeCounts
from postpulse.sources.scored_csv import read_scored_csv
from postpulse.sources.tables import SCHEMAS, read_table, stream_table
from postpulse.sources.topics import (
    RECORD_SCHEMA,
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from postpulse.streaming import hourly, ingest, scoring
from postpulse.streaming.replay import replay
from postpulse.streaming.runner import (
    StreamRun,
    get_batch_outcome_counts,
    make_catch_up_run,
    await_termination,
)
from tests.awkward_tables import message
from tests.support import (
    assert_same_rows,
    at,
    collect_multiset,
    to_epoch_seconds,
    make_df,
    run_sql,
)

SCORED_SCHEMA = (
    "created_at timestamp, arrived_at timestamp, tweet string, prediction double"
)


def to_test_timestamp(time_of_day):
    return time_of_day and at(f"2025-11-03 {time_of_day}")


def hour(hour_of_day):
    return to_epoch_seconds(f"2025-11-03 {hour_of_day:02d}:00")


class StreamingJobHarness:
    """Test harness holding the input topic and working directories for one streaming job."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.topic = FolderTopic(str(folder / "topic"), schema)
        self.output = str(folder / "output")
        self.rejects = str(folder / "rejects")
        self.run = make_catch_up_run(str(folder))
        self.batches = 0

    def send(self, *rows):
        self.batches += 1
        self.topic.publish(
            make_df(self.spark, self.topic.schema, rows), f"sent-{self.batches}"
        )

    def send_messages(self, *payloads):
        self.send(
            *((to_test_timestamp("22:06"), payload.encode()) for payload in payloads)
        )

    def send_posts(self, *times):
        self.send(
            *(
                (to_test_timestamp(created), to_test_timestamp(arrived), "swamp", 1.0)
                for created, arrived in times
            )
        )

    def stream(self):
        return self.topic.stream(self.spark)

    def start_closed_hours(self, posts, **options):
        return hourly.start_closed_hours(
            posts, self.output, self.rejects, self.run, **options
        )

    def reasons(self):
        return collect_multiset(
            folders.read_batches(self.spark, self.rejects, "reason string")
        )


@pytest.fixture
def messages_job(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path, RECORD_SCHEMA)


@pytest.fixture
def posts_job(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path, SCORED_SCHEMA)


@contextmanager
def crash_after_writing():
    """Make streaming queries fail after writing a micro-batch but before the checkpoint commit."""
    original_start = StreamRun.start

    def start_and_crash(run, stream, write_batch, *args, **kwargs):
        def write_and_crash(batch_df, batch_name):
            write_batch(batch_df, batch_name)
            raise InterruptedError("crash")

        return original_start(run, stream, write_and_crash, *args, **kwargs)

    expect_crash = pytest.raises(StreamingQueryException, match="crash")
    with pytest.MonkeyPatch.context() as patch, expect_crash:
        patch.setattr(StreamRun, "start", start_and_crash)
        yield


def run_with_crash_and_restart(job, start_queries):
    """Send four messages and crash the job, then send the same messages again and restart it."""
    payloads = [
        message("good vorquil swamp"),
        message("bad swamp"),
        '{"delete": 1}',
        "{cut",
    ]
    job.send_messages(*payloads)
    with crash_after_writing():
        await_termination(*start_queries())
    job.send_messages(*payloads)
    await_termination(*start_queries())


def test_relay_publishes_each_message_exactly_once(spark, messages_job):
    job = messages_job
    sink = open_topic(messages_job.output)
    run_with_crash_and_restart(
        job, lambda: [ingest.start_relay(job.stream(), sink, job.rejects, job.run)]
    )

    assert collect_multiset(sink.read(spark)) == {
        (to_test_timestamp("22:06"), message("good vorquil swamp").encode()): 2
    }
    assert job.reasons() == {("malformed",): 2}


def test_ingest_archives_each_post_exactly_once(spark, messages_job):
    job = messages_job
    archive = Archive(messages_job.output, "json")
    run_with_crash_and_restart(
        job, lambda: [ingest.start_ingest(job.stream(), archive, job.run)]
    )

    assert archive.report(spark) == OutcomeCounts(accepted=4, rejected=4)


def test_traffic_monitor_counts_each_record_exactly_once(spark, messages_job):
    job = messages_job
    run_with_crash_and_restart(
        job, lambda: [ingest.start_traffic_monitor(job.stream(), job.output, job.run)]
    )

    assert collect_multiset(ingest.read_traffic(spark, job.output)) == {
        (to_test_timestamp("22:06"), 8, 4, 4): 1
    }


def test_scoring_writes_each_post_exactly_once(spark, messages_job, model_folder):
    job = messages_job
    args = (model_folder, job.output, job.rejects, job.run)
    run_with_crash_and_restart(
        job, lambda: [scoring.start_csv_scoring(job.stream(), *args)]
    )

    assert collect_multiset(read_scored_csv(spark, job.output)) == {
        ("good vorquil swamp", to_test_timestamp("22:05"), 1.0): 2,
        ("bad swamp", to_test_timestamp("22:05"), 0.0): 2,
    }
    assert job.reasons() == {("malformed",): 2, ("delete",): 2}


def test_live_sentiment_counts_each_post_exactly_once(
    spark, messages_job, model_folder
):
    job = messages_job
    args = (model_folder, job.output, job.rejects, job.run)
    run_with_crash_and_restart(
        job, lambda: scoring.start_live_sentiment(job.stream(), *args)
    )

    assert collect_multiset(hourly.read_keyword_counts(spark, job.output)) == {
        (hour(22), "swamp", 2, 2): 1
    }
    assert job.reasons() == {("malformed",): 2, ("delete",): 2}


def test_new_checkpoint_does_not_overwrite_earlier_batches(
    spark, tmp_path, messages_job
):
    archive = Archive(messages_job.output)
    messages_job.send_messages(message("a"))
    for name in ("first", "second"):
        run = make_catch_up_run(str(tmp_path / name))
        await_termination(ingest.start_ingest(messages_job.stream(), archive, run))
    assert archive.read(spark).count() == 2


def test_stream_table_reads_partitioned_table_in_place(spark, tmp_path, awkward_dir):
    feed = read_table(spark, awkward_dir, "feed_messages")
    feed.write.partitionBy("hour_folder").parquet(
        str(tmp_path / "feed_messages.parquet")
    )
    sink = FolderTopic(str(tmp_path / "copy"), SCHEMAS["feed_messages"])

    stream = stream_table(spark, str(tmp_path), "feed_messages")
    await_termination(make_catch_up_run(str(tmp_path)).start(stream, sink.publish))

    assert collect_multiset(sink.read(spark)) == collect_multiset(feed)


def test_running_ingest_reports_outcome_counts_per_batch(tmp_path, messages_job):
    run = StreamRun(str(tmp_path / "checkpoint"), interval=timedelta(milliseconds=100))
    messages_job.send_messages(message("a"))
    query = ingest.start_ingest(
        messages_job.stream(), Archive(messages_job.output), run
    )
    try:
        query.processAllAvailable()
        messages_job.send_messages("{cut")
        query.processAllAvailable()
    finally:
        query.stop()
    assert get_batch_outcome_counts(query) == {
        0: OutcomeCounts(accepted=1),
        1: OutcomeCounts(rejected=1),
    }


def test_keyword_counts_update_and_closed_hours_are_evicted_from_state(
    spark, posts_job
):
    job = posts_job

    def process_batch(*times):
        job.send_posts(*times)
        query = hourly.start_keyword_counts(job.stream(), job.output, job.run)
        await_termination(query)
        counts_df = hourly.read_keyword_counts(spark, job.output).select(
            "ts", "positive"
        )
        return (
            dict(counts_df.collect()),
            query.lastProgress.stateOperators[0].numRowsTotal,
        )

    # The future-dated post must not close the 01:00 window.
    assert process_batch(("01:10", "01:11"), ("23:00", "01:12")) == (
        {hour(1): 1, hour(23): 1},
        2,
    )
    process_batch(("01:20", "04:00"))
    process_batch(("01:30", "04:00"))
    process_batch(("01:40", "04:00"), ("01:50", "04:00:00.000001"), (None, "09:00"))
    assert process_batch(("23:30", "09:01")) == ({hour(1): 4, hour(23): 2}, 1)


def test_hour_is_emitted_once_when_watermark_passes_its_deadline(spark, posts_job):
    job = posts_job

    def process_batch(*times):
        job.send_posts(*times)
        await_termination(*job.start_closed_hours(job.stream(), disorder=timedelta(0)))
        return collect_multiset(
            hourly.read_closed_hours(spark, job.output).select("ts", "posts")
        )

    assert process_batch(("01:10", "01:11"), ("06:00", "01:12")) == {}
    assert process_batch(("01:20", "04:00")) == {}
    with crash_after_writing():
        process_batch(("01:30", "04:00"), ("01:40", "04:00:00.000001"))
    with crash_after_writing():
        process_batch()
    assert process_batch() == {(hour(1), 3): 1}
    assert process_batch((None, "09:00:01")) == {(hour(1), 3): 1, (hour(6), 1): 1}
    assert job.reasons() == {("late",): 1, ("undated",): 1}


def test_out_of_order_post_is_counted_or_logged_as_late(spark, posts_job, caplog):
    job = posts_job

    def process_batch(*times):
        job.send_posts(*times)
        await_termination(*job.start_closed_hours(job.stream()))
        return collect_multiset(
            hourly.read_closed_hours(spark, job.output).select("ts", "posts")
        )

    assert process_batch(("10:10", "10:11"), ("12:58", "13:00:05")) == {}
    assert process_batch(("10:20", "12:59:58")) == {}
    assert process_batch(("13:15", "13:15:01")) == {(hour(10), 2): 1}
    assert "too late" not in caplog.text
    assert process_batch(("10:30", "12:59:59")) == {(hour(10), 2): 1}
    assert "posts of 1 closed hours came too late" in caplog.text


@pytest.mark.parametrize("batches", [1, 6])
def test_closed_hours_are_independent_of_batch_boundaries(
    spark, small_dir, posts_job, batches
):
    job = posts_job
    replay(
        read_table(spark, small_dir, "scored_posts"),
        "arrived_at",
        job.topic.path,
        lambda posts: job.start_closed_hours(posts, disorder=timedelta(0)),
        batches,
    )
    closed_hours = hourly.read_closed_hours(spark, job.output).toArrow()
    assert_same_rows(closed_hours, run_sql(streams_sql.CLOSED_HOUR_TOTALS, small_dir))


def test_parses_kafka_urls_and_converts_records_to_topic_schema(spark):
    assert open_topic("kafka://a.example:1,b.example:1/posts") == KafkaTopic(
        "a.example:1,b.example:1", "posts"
    )
    with pytest.raises(ValueError, match="expected kafka://"):
        open_topic("kafka://a.example:1")
    kafka_df = make_df(
        spark,
        "value binary, timestamp timestamp",
        [(b"{}", to_test_timestamp("22:06"))],
    )
    assert (
        from_kafka_records(kafka_df).dtypes == make_df(spark, RECORD_SCHEMA, []).dtypes
    )
