"""The hot path: stream topic messages into the typed hot table and any downstream sinks."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.times import current_second
from tillflow.operators import envelope
from tillflow.operators.dedup import drop_recent_duplicates
from tillflow.sources.table import Table
from tillflow.sources.topic import Topic
from tillflow.streaming import runner
from tillflow.streaming.delivery import deliver, observe_message_metrics

BATCH_EVERY = "2 seconds"


def start(
    topic: Topic,
    hot: Table,
    quarantine: Table,
    checkpoint: str,
    *,
    followers: Sequence[runner.BatchHandler] = (),
    every: str | None = BATCH_EVERY,
    broken_limit: int | None = None,
    lenient: bool = False,
    dedup_within: str | None = None,
) -> StreamingQuery:
    """Consume ``topic`` into the ``hot`` table, adding an insert timestamp to each sale.

    Each table commits the batch's progress with its rows. If the query stops between two writes,
    the replayed batch is written only to the tables that have not committed it.

    Args:
        quarantine: Table for rejected messages, with their raw text and first validation error.
        followers: Additional handlers for each batch's sales, such as rollup ``add`` methods.
        every: Trigger interval. None processes the available data and then stops.
        broken_limit: Fail if a batch has more than this many messages that are not JSON objects.
        lenient: Use default values for invalid fields instead of rejecting the message.
        dedup_within: Deduplicate messages by id when read within this interval, e.g. "1 hour".
    """
    decode = envelope.decode_lenient if lenient else envelope.decode_hot
    decoded_df = observe_message_metrics(decode(topic.stream(hot.spark)))
    if dedup_within:
        decoded_df = drop_recent_duplicates(decoded_df, dedup_within)
    timestamped_df = decoded_df.withColumn("insert_time", current_second())
    write_batch = partial(deliver, [hot.append, *followers], quarantine, broken_limit)
    return runner.start(timestamped_df, write_batch, checkpoint, every)
