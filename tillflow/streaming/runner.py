"""Run streaming queries with exactly-once semantics."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillflow.sources.batches import Progress

# An idempotent writer: commits each batch with its progress and skips batches already committed.
BatchHandler = Callable[[DataFrame, Progress], None]


def start(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler``, resuming from ``checkpoint``.

    If ``every`` is a trigger interval, such as "5 seconds", the query runs until stopped. Otherwise
    it processes the available data and terminates. On restart, Spark replays the unfinished batch
    with the same rows, and ``handler`` receives the same progress for it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Affects only the query's cloned session. Batches are cached too briefly to be worth
        # compressing.
        batch_df.sparkSession.conf.set(
            "spark.sql.inMemoryColumnarStorage.compressed", "false"
        )
        # The query id is stored in the checkpoint, so batch 0 of a new checkpoint is not mistaken
        # for a replay.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, Progress(query_id or checkpoint, batch_id))

    return start_query(
        stream_df.writeStream.foreachBatch(process_batch), checkpoint, every
    )


def start_query(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query for any sink, with the same checkpoint and trigger setup as :func:`start`."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def process_available(
    stream_df: DataFrame, handler: BatchHandler, checkpoint: str
) -> None:
    """Process all currently available data, blocking until it is written."""
    finish(start(stream_df, handler, checkpoint))


def finish(
    *jobs: StreamingQuery,
    look: Callable[[], None] = lambda: None,
    every: timedelta = timedelta(seconds=2),
) -> None:
    """Wait for all queries to terminate, stopping the rest if one fails.

    ``look`` is called after each polling interval and on termination.
    """
    active = list(jobs)
    try:
        while active:
            timeout_seconds = every.total_seconds() / len(active)
            try:
                active = [
                    query
                    for query in active
                    if not query.awaitTermination(timeout_seconds)
                ]
            finally:
                look()
    finally:
        for query in active:
            query.stop()
