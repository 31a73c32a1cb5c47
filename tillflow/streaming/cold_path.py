"""Cold path: archive topic messages as Parquet partitioned by sale hour, with unrounded amounts."""

from collections.abc import Callable
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators import envelope, new_fields
from tillflow.operators.landing import LandingZone
from tillflow.sources.table import Table
from tillflow.sources.topic import Topic
from tillflow.streaming import runner
from tillflow.streaming.delivery import deliver, observe_message_metrics

ROWS_PER_FILE = 1_000
TRIGGER_INTERVAL = "60 seconds"


def run(
    topic: Topic,
    landing: LandingZone,
    quarantine: Table,
    checkpoint: str,
    *,
    rows_per_file: int = ROWS_PER_FILE,
    every: str | None = TRIGGER_INTERVAL,
    keep_new_fields: bool = False,
    wait: Callable[..., None] = runner.finish,
) -> None:
    """Archive well-formed messages from ``topic`` to ``landing`` exactly once.

    Each batch is read and decoded once. Sales are written by Spark's file sink, and malformed
    messages go to ``quarantine``. A batch replayed after a restart is written only to the sinks
    that have not committed it.

    Args:
        rows_per_file: Maximum rows per file. Increase it for a busy topic, or use 0 for no limit.
        every: Trigger interval, which sets how often files are closed. None processes the backlog
            and then stops.
        keep_new_fields: Add a column for each new field that a message declares. A file sink has a
            fixed schema, so the query restarts automatically when it encounters an unknown field.
        wait: Callback that receives the running query and blocks until it terminates.
    """
    decoded_df = envelope.decode_cold(
        topic.stream(landing.spark), keep_text=keep_new_fields
    )
    while True:
        messages_df = observe_message_metrics(decoded_df)
        fields = []
        if keep_new_fields:
            new_fields_df = new_fields.find_new_fields(decoded_df)
            runner.process_available(
                new_fields_df, landing.note_fields, f"{checkpoint}/fields"
            )
            fields = landing.fields()
            messages_df = new_fields.with_new_fields(messages_df, fields)
        write_batch = partial(
            deliver, [landing.sink(fields, rows_per_file)], quarantine, None
        )
        query = runner.start(messages_df, write_batch, f"{checkpoint}/sales", every)
        try:
            wait(query)
            return
        except StreamingQueryException as error:
            # Strip the trailing query plan: it contains the unknown-field message on any failure.
            cause = str(error).partition("=== Streaming Query ===")[0]
            if not (keep_new_fields and new_fields.UNKNOWN_FIELD_MESSAGE in cause):
                raise
        finally:
            query.stop()


def start_sales_stream(
    topic: Topic,
    handler: runner.BatchHandler,
    quarantine: Table,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that routes sales to ``handler`` and malformed messages to ``quarantine``."""
    decoded_df = envelope.decode_cold(topic.stream(quarantine.spark))
    return runner.start(
        decoded_df, partial(deliver, [handler], quarantine, None), checkpoint, every
    )
