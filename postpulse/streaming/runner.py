"""Helpers to start, monitor and await streaming queries."""

import logging
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.execution import cached
from postpulse.operators.screening import accepted, is_rejected, rejected
from postpulse.settings import BATCH_INTERVAL
from postpulse.sources import folders
from postpulse.sources.rejects import ACCEPTED, REJECTED, OutcomeCounts

BatchWriter = Callable[[DataFrame, str], object]

_OUTCOMES_OBSERVATION = "outcomes"
_POLL_SECONDS = 10

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and trigger settings of a streaming query.

    With ``catch_up`` it processes the available data and stops; otherwise it runs until stopped.
    """

    checkpoint: str
    catch_up: bool = False
    interval: timedelta = BATCH_INTERVAL

    def part(self, name: str) -> "StreamRun":
        """Return a copy with its own checkpoint subfolder, for one query of a multi-query job."""
        return replace(self, checkpoint=folders.join(self.checkpoint, name))

    def start(
        self, stream: DataFrame, write_fn: BatchWriter, mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its name to ``write_fn``.

        A batch that is replayed after a crash keeps its name, which allows idempotent writes.
        The name includes the checkpoint's query id, so batch names from a fresh checkpoint
        never collide with those from an earlier one.
        """
        query_id: Future[str] = Future()

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            write_fn(batch_df, f"{query_id.result()}-{batch_id:08d}")

        writer = stream.writeStream.foreachBatch(write_batch).outputMode(mode)
        if self.catch_up:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.interval.total_seconds()} seconds"
            )
        query = writer.start(checkpointLocation=self.checkpoint)
        query_id.set_result(query.id)
        return query


def make_catch_up_run(job_folder: str) -> StreamRun:
    """Create an ``availableNow`` run with its checkpoint inside the job's folder."""
    return StreamRun(folders.join(job_folder, "checkpoint"), catch_up=True)


def observe_outcomes(validated_df: DataFrame) -> DataFrame:
    """Report each batch's accepted and rejected row counts in the query's progress metrics."""
    return validated_df.observe(
        _OUTCOMES_OBSERVATION,
        F.count_if(~is_rejected()).alias(ACCEPTED),
        F.count_if(is_rejected()).alias(REJECTED),
    )


def get_batch_outcome_counts(query: StreamingQuery) -> dict[int, OutcomeCounts]:
    """Return the ``observe_outcomes`` counts of recent batches, keyed by batch id."""
    reports = (
        (progress.batchId, progress.observedMetrics)
        for progress in query.recentProgress
    )
    return {
        n: OutcomeCounts(**metrics[_OUTCOMES_OBSERVATION].asDict())
        for n, metrics in reports
        if _OUTCOMES_OBSERVATION in metrics
    }


def get_watermark_drop_counts(query: StreamingQuery) -> dict[int, int]:
    """Return how many pre-aggregated rows the watermark dropped in each recent non-empty batch."""
    return {
        progress.batchId: sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        )
        for progress in query.recentProgress
        if progress.numInputRows
    }


def make_append_writer(folder: str) -> BatchWriter:
    """Create a writer that appends each batch to a Parquet folder."""
    return lambda batch_df, batch_name: folders.batch_writer(
        batch_df, batch_name
    ).parquet(folder)


def make_quarantine_writer(
    write_accepted: BatchWriter, rejects_folder: str
) -> BatchWriter:
    """Create a writer that quarantines rejected rows and passes the rest to ``write_accepted``."""

    def write_batch(validated_df: DataFrame, batch_name: str) -> None:
        with cached(validated_df):
            write_accepted(accepted(validated_df), batch_name)
            folders.batch_writer(rejected(validated_df), batch_name).parquet(
                rejects_folder
            )

    return write_batch


def start_quarantine_stream(
    rejected_df: DataFrame, folder: str, run: StreamRun
) -> StreamingQuery:
    """Store and count rejected rows in a separate query, since an aggregation can't emit them."""
    return run.start(observe_outcomes(rejected_df), make_append_writer(folder))


def await_termination(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, logging each batch's outcomes and watermark drops.

    If one query fails, the others are stopped and its error is raised.
    """
    last_logged = dict.fromkeys(queries, -1)
    running = list(queries)
    try:
        while running:
            for query in tuple(running):
                if query.awaitTermination(_POLL_SECONDS):
                    running.remove(query)
                last_logged[query] = _log_batches(query, after=last_logged[query])
    finally:
        for query in queries:
            query.stop()


def _log_batches(query: StreamingQuery, after: int) -> int:
    """Log batches with an id greater than ``after`` and return the highest id seen."""
    drop_counts = get_watermark_drop_counts(query)
    outcome_counts = get_batch_outcome_counts(query)
    for batch_id in sorted(n for n in drop_counts if n > after):
        if batch_id in outcome_counts:
            log.info(
                "stream %s, batch %d: %s", query.id, batch_id, outcome_counts[batch_id]
            )
        if drop_counts[batch_id]:
            message = "stream %s, batch %d: posts of %d closed hours came too late to be counted"
            log.warning(message, query.id, batch_id, drop_counts[batch_id])
    return max([after, *drop_counts])
