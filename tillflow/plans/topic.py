"""Health metrics for the topic and its consumers."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import service_levels, topic_health
from tillflow.sources import exports


def broken_message_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed messages by partition and hour, with the offset a consumer would stop at."""
    return topic_health.check_error_budget(exports.messages(spark, data_dir))


def envelope_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schemas declared by the messages and when each was first and last seen."""
    return topic_health.schema_drift(exports.messages(spark, data_dir))


def ingest_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return topic throughput by minute, with the peak per-second rate and a running total."""
    return topic_health.throughput(exports.read(spark, data_dir, "pos_messages"))


def topic_partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew and offset gaps in the topic."""
    return topic_health.partition_balance(exports.read(spark, data_dir, "pos_messages"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each consumer group's hourly lag against the 10,000-message limit."""
    return service_levels.consumer_lag(exports.read(spark, data_dir, "offset_samples"))


def stored_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages lost or duplicated by an earlier hot path run, by partition."""
    tables = ("run_messages", "run_hot_rows", "run_quarantine")
    return topic_health.audit_delivery(
        *(exports.read(spark, data_dir, name) for name in tables)
    )
