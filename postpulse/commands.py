"""CLI commands. Each command's keyword-only parameters define its command-line options."""

import importlib
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from postpulse import queries
from postpulse.execution import collect_values, create_small_dataframe
from postpulse.learning.corpus import Corpus
from postpulse.operators.keywords import with_shares
from postpulse.operators.posts import decode_archive_lines, query_posts
from postpulse.operators.published import (
    count_latest_hour_sentiment,
    mark_latest,
    published_posts,
    published_sentiment,
    reconcile_files,
    repair_indexes,
)
from postpulse.plans import reporting
from postpulse.plans.refresh import RefreshJob, publish_posts
from postpulse.plans.training import TrainingJob
from postpulse.settings import MAX_OUT_OF_ORDERNESS, KEYWORDS, LOOK_BACK, TOPIC
from postpulse.sources import text_files
from postpulse.sources.archive import Archive
from postpulse.sources.report_folder import (
    PublishedFiles,
    publish_files,
    read_published_files,
)
from postpulse.sources.report_store import ReportStore
from postpulse.sources.tables import MAX_STOP_WORDS
from postpulse.sources.topics import open_topic
from postpulse.streaming.ingest import start_ingest, start_relay
from postpulse.streaming.runner import StreamRun, await_termination
from postpulse.streaming.scoring import start_csv_scoring, start_live_sentiment

LINES_PREFIX = "lines:"


def relay(
    spark: SparkSession,
    *,
    source: str,
    sink: str,
    rejects: str,
    checkpoint: str,
    topic: str = TOPIC,
    catch_up: bool = False,
) -> None:
    """Forward feed posts that match the topic keyword to the sink topic."""
    run = StreamRun(checkpoint, catch_up)
    await_termination(
        start_relay(
            _read_message_stream(spark, source), open_topic(sink), rejects, run, topic
        )
    )


def ingest(
    spark: SparkSession,
    *,
    source: str,
    archive: str,
    checkpoint: str,
    archive_format: str = "parquet",
    catch_up: bool = False,
) -> None:
    """Ingest posts from a topic into the archive."""
    messages_df = _read_message_stream(spark, source).select("payload")
    run = StreamRun(checkpoint, catch_up)
    await_termination(start_ingest(messages_df, Archive(archive, archive_format), run))


def import_archive(
    spark: SparkSession,
    *,
    batches: str,
    archive: str,
    name: str,
    archive_format: str = "parquet",
) -> None:
    """Import batch directories from a legacy JSON Lines archive."""
    target_archive = Archive(archive, archive_format)
    target_archive.add(
        decode_archive_lines(text_files.read_archive_lines(spark, batches)), name
    )
    target_archive.report(spark, name)


def compact_archive(
    spark: SparkSession, *, archive: str, before: date, archive_format: str = "parquet"
) -> DataFrame:
    """Compact small batches from past days and list the directories to expire."""
    obsolete_dirs = Archive(archive, archive_format).compact(spark, before)
    return create_small_dataframe(spark, "folder_to_expire string", zip(obsolete_dirs))


def train(
    spark: SparkSession,
    *,
    csv: str,
    examples: str,
    model: str,
    stop_words: str | None = None,
    sample_size: int | None = None,
) -> None:
    """Train, evaluate and save the sentiment classifier."""
    if stop_words is None:
        stop_word_list = StopWordsRemover.loadDefaultStopWords("english")
    else:
        stop_word_list = collect_values(
            spark.read.text(stop_words), MAX_STOP_WORDS, "stop words"
        )
    corpus = Corpus(
        text_files.read_csv_lines(spark, csv), stop_word_list, sample_size=sample_size
    )
    TrainingJob(examples, model).fit_and_test(corpus)


def refresh(
    spark: SparkSession,
    *,
    archive: str,
    model: str,
    store: str,
    archive_format: str = "parquet",
    as_of: datetime | None = None,
    look_back: timedelta = LOOK_BACK,
    all_history: bool = False,
    keywords: Sequence[str] = KEYWORDS,
    zone: str = "UTC",
    width: str = "1h",
    export_to: str | None = None,
) -> None:
    """Score recent archived posts that match a keyword and overwrite their buckets in the store."""
    report_store = ReportStore(store, zone=zone, width=width)
    job = RefreshJob(
        model, report_store, None if all_history else look_back, keywords, export_to
    )
    job.from_archive(
        spark, Archive(archive, archive_format), as_of or datetime.now(UTC)
    )


def backfill(
    spark: SparkSession,
    *,
    archive: str,
    model: str,
    store: str,
    archive_format: str = "parquet",
    zone: str = "UTC",
    width: str = "1h",
) -> None:
    """Score the entire archive and rebuild every bucket in the store."""
    posts_df = Archive(archive, archive_format).read(spark)
    publish_posts(posts_df, model, ReportStore(store, zone=zone, width=width))


def score_stream(
    spark: SparkSession,
    *,
    source: str,
    model: str,
    destination: str,
    rejects: str,
    checkpoint: str,
    catch_up: bool = False,
) -> None:
    """Score posts as they arrive and append them to a CSV directory."""
    run = StreamRun(checkpoint, catch_up)
    await_termination(
        start_csv_scoring(
            _read_message_stream(spark, source), model, destination, rejects, run
        )
    )


def count_stream(
    spark: SparkSession,
    *,
    source: str,
    model: str,
    destination: str,
    rejects: str,
    checkpoint: str,
    keywords: Sequence[str] = KEYWORDS,
    look_back: timedelta = LOOK_BACK,
    disorder: timedelta = MAX_OUT_OF_ORDERNESS,
    catch_up: bool = False,
) -> None:
    """Continuously update hourly keyword counts directly from a topic."""
    messages_df = _read_message_stream(spark, source)
    run = StreamRun(checkpoint, catch_up)
    options = (keywords, look_back, disorder)
    await_termination(
        *start_live_sentiment(messages_df, model, destination, rejects, run, *options)
    )


def hours(spark: SparkSession, *, store: str) -> DataFrame:
    """List the hours available in the store."""
    return reporting.get_available_hours(spark, ReportStore(store))


def report(
    spark: SparkSession,
    *,
    store: str,
    as_of: datetime | None = None,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Count positive and negative posts per keyword for the latest hour."""
    return reporting.build_hour_report(spark, ReportStore(store), as_of, keywords)


def posts(
    spark: SparkSession, *, store: str, as_of: datetime | None = None
) -> DataFrame:
    """List the latest hour's posts, labelled Positive or Negative."""
    return reporting.get_hour_posts(spark, ReportStore(store), as_of)


def export(spark: SparkSession, *, store: str, destination: str) -> None:
    """Publish the store as JSON bucket files and an index."""
    reporting.export_report(spark, ReportStore(store), destination)


def report_published(
    spark: SparkSession,
    *,
    published: str,
    report: str | None = None,
    as_of: datetime | None = None,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Count positive and negative posts for each published report's latest hour."""
    files = PublishedFiles.in_folder(spark, published)
    return with_shares(count_latest_hour_sentiment(files, keywords, report, as_of))


def hours_published(
    spark: SparkSession,
    *,
    published: str,
    report: str | None = None,
    hour: datetime | None = None,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Count positive and negative posts for every published hour, or for a given hour."""
    files = PublishedFiles.in_folder(spark, published)
    counts_df = with_shares(published_sentiment(files, keywords, report, hour))
    return mark_latest(counts_df) if hour is None else counts_df


def posts_published(
    spark: SparkSession,
    *,
    published: str,
    report: str | None = None,
    hour: datetime | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """List posts for each published report's latest hour, or for a given hour."""
    return published_posts(
        PublishedFiles.in_folder(spark, published), report, hour, as_of
    )


def check_published(spark: SparkSession, *, published: str) -> DataFrame:
    """Show which published bucket files are valid, missing, unreadable or not indexed."""
    return reconcile_files(read_published_files(spark, published))


def repair_published(spark: SparkSession, *, published: str, destination: str) -> None:
    """Rebuild each published report's index to list exactly its readable bucket files."""
    publish_files(repair_indexes(read_published_files(spark, published)), destination)


def sql(
    spark: SparkSession,
    *,
    archive: str,
    statement: str,
    parameters: Sequence[tuple[str, str]] = (),
    archive_format: str = "parquet",
) -> DataFrame:
    """Run SQL on the archived posts, exposed as the "tweets" view."""
    return query_posts(
        Archive(archive, archive_format).read(spark), statement, dict(parameters)
    )


def query(spark: SparkSession, *, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query on a directory of tables."""
    named_queries = get_named_queries()
    if name not in named_queries:
        raise ValueError(
            f"unknown query {name!r}; choose from {', '.join(sorted(named_queries))}"
        )
    return named_queries[name](spark, data_dir)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined queries, keyed by name."""
    modules = (
        importlib.import_module(f"{queries.__name__}.{area}") for area in queries.AREAS
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _read_message_stream(spark: SparkSession, source: str) -> DataFrame:
    if source.startswith(LINES_PREFIX):
        return text_files.stream_message_lines(spark, source.removeprefix(LINES_PREFIX))
    return open_topic(source).stream(spark)
