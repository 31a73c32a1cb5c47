"""Plans that run each streaming job until the export is consumed and return its output."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillflow.functions.times import floor_time, time_span_aggregates, to_epoch_millis
from tillflow.operators import landing, topic_health
from tillflow.operators.dedup import DeduplicatedMessages
from tillflow.operators.federation import HOT_WINDOW
from tillflow.operators.panels import minute_totals
from tillflow.operators.rollups import HOURLY, PRODUCT_DAILY, Rollup
from tillflow.operators.totals import total_columns, totals
from tillflow.sources import exports
from tillflow.sources.exports import DEFAULT_NOW
from tillflow.sources.scratch import new_scratch_path
from tillflow.streaming import cold_path, hot_path, live, runner
from tillflow.streaming.delays import DelayAlerts
from tillflow.warehouse import Warehouse

_SUMMED = ("timestamp", "quantity", "total_amount")


def hot_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into the hot table, quarantining malformed messages; return the hot rows."""
    return _ingest(spark, data_dir).hot.read().drop("insert_time", "event_date")


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hot path, then audit exactly-once delivery for each topic partition."""
    warehouse = _ingest(spark, data_dir)
    messages_df = exports.read(spark, data_dir, "pos_messages")
    return topic_health.audit_delivery(
        messages_df, warehouse.hot.read(), warehouse.quarantine.read()
    )


def landing_sink_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic partitioned by event hour; return the totals for each partition."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "landing"))
    warehouse.run_cold_path(exports.topic(data_dir), every=None)
    landed_df = warehouse.landing.read()
    hourly_df = landed_df.groupBy(*landing.HOUR_PARTITION_COLUMNS).agg(
        *total_columns(landed_df), *time_span_aggregates()
    )
    return hourly_df.select(landing.hour_partition_path().alias("folder"), "*").drop(
        *landing.HOUR_PARTITION_COLUMNS
    )


def cold_path_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and load the topic with producer-added fields; aggregate by hour and promo code."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "new-fields"))
    warehouse.run_cold_path(exports.topic(data_dir), every=None, keep_new_fields=True)
    warehouse.historical.load(warehouse.landing)

    fields = warehouse.landing.fields()
    promo_fields = [
        f.stored for f in fields if (f.field, f.type) == ("promo_code", "string")
    ]
    promo_code = col(promo_fields[0].name) if promo_fields else lit(None).cast("string")
    sales_df = warehouse.historical.read(promo_fields).withColumn(
        "hour", floor_time("timestamp", "hour")
    )
    return totals(sales_df, "hour", promo_code.alias("promo_code"))


def dual_path_end_to_end(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Run the topic through the hot and cold paths, then report across both without overlap."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "dual-path"))
    report_df = warehouse.catch_up(exports.topic(data_dir), cutoff=now - HOT_WINDOW)
    return report_df.withColumnsRenamed(
        {"revenue_realtime": "hot_revenue", "revenue_historical": "cold_revenue"}
    )


def dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic, storing and returning the first message for each sale."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "dedup"))
    dedup_sink = DeduplicatedMessages(spark, warehouse.path("first_deliveries"))
    topic = exports.topic(data_dir)
    checkpoint = warehouse.path("checkpoint")
    runner.finish(
        cold_path.start_sales_stream(
            topic, dedup_sink.add, warehouse.not_landed, checkpoint
        )
    )
    deduped_df = dedup_sink.read().withColumn(
        "timestamp_ms", to_epoch_millis(col("timestamp"))
    )
    return deduped_df.drop("broker_time", "timestamp")


def change_apply_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, merge the CDC stream into it, and return the corrected sales."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "corrected"))
    warehouse.historical.table.append(exports.history(spark, data_dir))
    changes_df = exports.stream(spark, data_dir, "pos_changes")
    runner.process_available(
        changes_df, warehouse.corrected.add, warehouse.path("checkpoint")
    )
    return warehouse.corrected.read()


def hourly_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate hot table inserts by hour, region and category."""
    rollup = Rollup(spark, new_scratch_path(spark, "hourly"), HOURLY)
    _process_insert_stream(spark, data_dir, rollup.add, *HOURLY.dimensions, *_SUMMED)
    return rollup.read()


def product_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate hot table inserts by date, category and product."""
    rollup = Rollup(spark, new_scratch_path(spark, "product"), PRODUCT_DAILY)
    _process_insert_stream(
        spark, data_dir, rollup.add, *PRODUCT_DAILY.dimensions, "product_name", *_SUMMED
    )
    return rollup.read()


def live_minute_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain revenue by minute and region, quarantining sales over ten minutes late."""
    minute_revenue = live.MinuteRevenue(spark, new_scratch_path(spark, "minutes"))
    _process_insert_stream(spark, data_dir, minute_revenue.add, "*")
    return minute_revenue.read()


def live_top_products_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each day's top ten product names by revenue."""
    leaderboard = live.Leaderboard(spark, new_scratch_path(spark, "leaderboard"))
    _process_insert_stream(
        spark, data_dir, leaderboard.add, "timestamp", "product_name", "total_amount"
    )
    return leaderboard.read()


def freshness_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an alert for each minute and region where ingestion lag exceeds 30 seconds."""
    alerts = live.FreshnessAlerts(spark, new_scratch_path(spark, "freshness"))
    _process_insert_stream(
        spark, data_dir, alerts.add, "timestamp", "insert_time", "region"
    )
    return alerts.read()


def settled_minutes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit revenue by region for each one-minute window once the watermark has closed it.

    The result covers every sale: each row's ``state`` is ``settled``, ``open`` or ``late``.
    """
    revenue = live.FinalizedMinuteRevenue(spark, new_scratch_path(spark, "settled"))
    _process_insert_stream(spark, data_dir, revenue.add, "*")
    late_df = minute_totals(revenue.late.read()).drop("units_sold")
    dfs_by_state = {
        "settled": revenue.read(),
        "open": revenue.still_open(),
        "late": late_df,
    }
    labeled_dfs = (
        df.withColumn("state", lit(state)) for state, df in dfs_by_state.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def topic_delay_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track and alert on the age of the oldest unread message per consumer and offset sample."""
    path = new_scratch_path(spark, "delays")
    alerts = DelayAlerts(spark, path)
    samples_df = exports.stream(spark, data_dir, "offset_samples")
    runner.process_available(samples_df, alerts.add, f"{path}/checkpoint")
    return alerts.read()


def _ingest(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse(spark, new_scratch_path(spark, "hot-ingest"))
    topic = exports.topic(data_dir)
    checkpoint = warehouse.path("checkpoint")
    runner.finish(
        hot_path.start(
            topic, warehouse.hot, warehouse.quarantine, checkpoint, every=None
        )
    )
    return warehouse


def _process_insert_stream(
    spark: SparkSession, data_dir: str, handle: runner.BatchHandler, *columns: str
) -> None:
    # Prune columns explicitly: Spark cannot infer which ones a batch handler uses.
    inserts_df = exports.stream(spark, data_dir, "pos_transactions").select(*columns)
    runner.process_available(inserts_df, handle, new_scratch_path(spark, "checkpoint"))
