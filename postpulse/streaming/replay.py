"""Replay recorded traffic through a streaming job in arrival order."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.sources.topics import FolderTopic
from postpulse.streaming.runner import await_termination

REPLAY_BATCHES = 3


def replay(
    records: DataFrame,
    arrival_col: str,
    topic_folder: str,
    start_job: Callable[[DataFrame], Sequence[StreamingQuery]],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Publish recorded rows to a new topic, one arrival-time interval per batch.

    After each batch, ``start_job`` receives the topic's stream and must start a catch-up run.
    The job therefore stops and resumes from its checkpoint between batches. Rows within a
    batch keep their partitioning, with no sort or shuffle.
    """
    topic = FolderTopic(topic_folder, records.schema.toDDL())
    for index, batch_df in enumerate(
        _split_by_arrival_time(records, arrival_col, num_batches)
    ):
        topic.publish(batch_df, f"period-{index:04d}")
        await_termination(*start_job(topic.stream(records.sparkSession)))


def _split_by_arrival_time(
    records: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    arrival = F.col(arrival_col)
    min_ts, max_ts = records.agg(
        F.unix_micros(F.min(arrival)), F.unix_micros(F.max(arrival))
    ).first()
    if min_ts is None:
        return []
    bounds_micros = sorted(
        {
            min_ts + (max_ts + 1 - min_ts) * i // num_batches
            for i in range(num_batches + 1)
        }
    )
    bounds = [F.timestamp_micros(F.lit(micros)) for micros in bounds_micros]
    return [
        records.filter((arrival >= start) & (arrival < end))
        for start, end in pairwise(bounds)
    ]
