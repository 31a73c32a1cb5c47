"""Deduplication of sales that the topic delivers more than once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, current_timestamp, lit, when

from tillflow.functions.text import has_transaction_id
from tillflow.operators.upserts import KeyedTable, first_per
from tillflow.schemas import COLD_SALE, MESSAGE_POSITION
from tillflow.sources.batches import Progress
from tillflow.sources.layouts import Layout
from tillflow.sources.table import Table

DEDUPLICATED_MESSAGES_LAYOUT = Layout(
    f"{MESSAGE_POSITION}, broker_time timestamp_ntz, {COLD_SALE}, sale_key string"
)

_ARRIVAL_ORDER_COLUMNS = ("broker_time", "topic_partition", "topic_offset")


class DeduplicatedMessages:
    """A table that stores the earliest message for each sale.

    The table itself is the deduplication state, so duplicates are detected however late they
    arrive, and an earlier message read out of order still replaces the stored one.
    """

    def __init__(self, spark: SparkSession, location: str):
        table = Table(spark, location, DEDUPLICATED_MESSAGES_LAYOUT)
        self.stored = KeyedTable(
            table, ["sale_key"], _ARRIVAL_ORDER_COLUMNS, pick=first_per
        )

    def add(self, sales: DataFrame, progress: Progress | None = None) -> None:
        """Upsert decoded messages. Those without an id cannot be deduplicated and are all kept."""
        self.stored.add(_with_dedup_key(sales, has_transaction_id()), progress)

    def read(self) -> DataFrame:
        return self.stored.read().drop("sale_key")


def drop_recent_duplicates(decoded: DataFrame, watermark_delay: str) -> DataFrame:
    """Deduplicate a stream of decoded messages by transaction id within ``watermark_delay``.

    A cheap way to handle producer retries: Spark's state holds only recent ids and no table is
    read. The watermark uses processing time rather than event time, so no message is dropped as
    late: first deliveries and rejected messages pass through regardless of age.
    """
    return (
        _with_dedup_key(decoded, has_transaction_id() & col("reason").isNull())
        .withColumn("received", current_timestamp())
        .withWatermark("received", watermark_delay)
        .dropDuplicatesWithinWatermark(["sale_key"])
        .drop("sale_key", "received")
    )


def _with_dedup_key(messages: DataFrame, has_id: Column) -> DataFrame:
    """Add a key that is shared by duplicates of a sale and unique for messages without an id."""
    id_key = concat(lit("id:"), "transaction_id")
    position_key = concat_ws(":", *_ARRIVAL_ORDER_COLUMNS)
    return messages.withColumn("sale_key", when(has_id, id_key).otherwise(position_key))
