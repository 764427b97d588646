"""Streaming jobs that score incoming posts with the saved model."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postpulse.learning.linear import score
from postpulse.operators.messages import decode_posts, validate_messages
from postpulse.operators.posts import has_keyword
from postpulse.operators.screening import accepted, rejected
from postpulse.settings import MAX_OUT_OF_ORDERNESS, KEYWORDS, LOOK_BACK
from postpulse.sources.model_store import load_model
from postpulse.sources.scored_csv import SCORED_CSV_SCHEMA, write_scored_csv
from postpulse.streaming.hourly import start_keyword_counts
from postpulse.streaming.runner import (
    StreamRun,
    observe_outcomes,
    make_quarantine_writer,
    start_quarantine_stream,
)


def start_csv_scoring(
    records: DataFrame,
    model_folder: str,
    csv_folder: str,
    rejects_folder: str,
    run: StreamRun,
    schema: str = SCORED_CSV_SCHEMA,
) -> StreamingQuery:
    """Score every valid post and append it, exactly once, to a folder of CSV batches."""
    model = load_model(records.sparkSession, model_folder)

    def write_batch(posts: DataFrame, batch_name: str) -> None:
        write_scored_csv(score(model, posts), csv_folder, batch_name, schema)

    return run.start(
        observe_outcomes(decode_posts(records)),
        make_quarantine_writer(write_batch, rejects_folder),
    )


def start_live_sentiment(
    records: DataFrame,
    model_folder: str,
    counts_folder: str,
    rejects_folder: str,
    run: StreamRun,
    keywords: Sequence[str] = KEYWORDS,
    open_duration: timedelta = LOOK_BACK,
    watermark_delay: timedelta = MAX_OUT_OF_ORDERNESS,
) -> list[StreamingQuery]:
    """Decode, filter, score and count in one stream, replacing ingest and periodic refresh."""
    arrivals = records.withColumnRenamed("appended_at", "arrived_at")
    matching_posts = accepted(decode_posts(arrivals)).filter(has_keyword(keywords))
    scored = score(load_model(records.sparkSession, model_folder), matching_posts)
    invalid = rejected(validate_messages(records))
    return [
        start_keyword_counts(
            scored,
            counts_folder,
            run.part("counts"),
            keywords,
            open_duration,
            arrivals,
            watermark_delay,
        ),
        start_quarantine_stream(invalid, rejects_folder, run.part("rejects")),
    ]
