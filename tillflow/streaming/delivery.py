"""Write a micro-batch of decoded messages to all of its sink tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from tillflow.functions.times import to_epoch_millis
from tillflow.operators import envelope
from tillflow.session import cached, run_concurrently
from tillflow.sources.batches import Progress
from tillflow.sources.table import Table
from tillflow.streaming.runner import BatchHandler

# Key for the ``refused`` and ``oldest_ms`` observed metrics in a query's progress reports.
OBSERVATION_NAME = "messages"


class TooManyMalformedMessages(RuntimeError):
    """A batch exceeded the limit on unparseable messages. None of its rows were written."""


def observe_message_metrics(decoded_df: DataFrame) -> DataFrame:
    """Attach per-batch metrics to a decoded stream, reported under :data:`OBSERVATION_NAME`."""
    return decoded_df.observe(
        OBSERVATION_NAME,
        count("reason").alias("refused"),
        to_epoch_millis(F.min("broker_time")).alias("oldest_ms"),
    )


def deliver(
    handlers: Sequence[BatchHandler],
    quarantine: Table,
    broken_limit: int | None,
    batch: DataFrame,
    progress: Progress,
) -> None:
    """Pass the batch's valid sales to every handler and append rejected messages to ``quarantine``.

    The batch is fully decoded and cached before any write. This enforces ``broken_limit`` up front
    and updates Spark's state and metrics for a replayed batch even if every table skips it.
    """
    with cached(batch):
        rejected_df = envelope.refused(batch)
        errors_df = rejected_df.selectExpr("reason = 'unparseable' AS is_broken")
        # Each task decodes all its rows and returns its most severe error, avoiding a shuffle.
        worst_error = errors_df.orderBy(desc("is_broken")).first()
        check_limit = (
            broken_limit is not None
            and worst_error is not None
            and worst_error.is_broken
        )
        if (
            check_limit
            and (malformed_count := errors_df.filter("is_broken").count())
            > broken_limit
        ):
            raise TooManyMalformedMessages(
                f"{malformed_count} broken messages; {broken_limit} are tolerated"
            )
        sales_df = envelope.accepted(batch)
        writes = [partial(handler, sales_df, progress) for handler in handlers]
        if worst_error is not None:
            writes.append(partial(quarantine.append, rejected_df, progress))
        run_concurrently(quarantine.spark, *writes)
