"""Ingestion plans that encode sale requests as topic messages and decode them to typed sales."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow.operators import envelope, requests
from tillflow.sources import exports, layouts
from tillflow.sources.scratch import new_scratch_path
from tillflow.sources.table import Table
from tillflow.streaming import runner


def request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate sale requests, publish the valid ones, and read those messages back."""
    base_dir = new_scratch_path(spark, "intake")
    outbox = Table(spark, f"{base_dir}/outbox", layouts.OUTBOX)
    rejects_table = Table(spark, f"{base_dir}/refusals", requests.REJECTED_REQUESTS)
    process_batch = partial(requests.admit, topic=outbox, refusals=rejects_table)
    runner.process_available(
        exports.stream(spark, data_dir, "pos_requests"),
        process_batch,
        f"{base_dir}/checkpoint",
    )
    return envelope.unwrap_messages(
        outbox.read(), col("topic_offset").alias("request_id")
    )


def request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level validation errors of rejected sale requests."""
    return requests.explode_validation_errors(
        requests.validate(exports.requests(spark, data_dir))
    )


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages rejected by the hot path and return the first error for each."""
    quarantine = Table(spark, new_scratch_path(spark, "quarantine"), layouts.QUARANTINE)
    quarantine.append(
        envelope.refused(envelope.decode_hot(exports.messages(spark, data_dir)))
    )
    return quarantine.read().select(
        "topic_partition", "topic_offset", "reason", "field"
    )


def message_decode_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages leniently, filling invalid fields with defaults instead of rejecting them."""
    decoded_df = envelope.decode_lenient(exports.messages(spark, data_dir))
    return envelope.accepted(decoded_df).drop("broker_time")


def envelope_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the historical sales as messages keyed by region, and read those messages back."""
    base_dir = new_scratch_path(spark, "replay")
    outbox = Table(spark, f"{base_dir}/outbox", layouts.OUTBOX)
    incomplete_table = Table(
        spark, f"{base_dir}/incomplete", envelope.INCOMPLETE_SALES_LAYOUT
    )
    envelope.replay_sales(exports.history(spark, data_dir), outbox, incomplete_table)
    return envelope.unwrap_messages(
        outbox.read(), "message_key", *envelope.schema_summary_columns()
    )
