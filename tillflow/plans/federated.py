"""Federated reports and views across the hot and historical stores."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, desc_nulls_last

from tillflow.functions.times import Period
from tillflow.operators import federation
from tillflow.operators.federation import HOT_WINDOW, Stores
from tillflow.operators.totals import totals
from tillflow.sources import exports
from tillflow.sources.exports import DEFAULT_NOW

TREND_DAYS = 30
UNIFIED_VIEW = "unified_sales"
HOT_TEXT_VIEW = "pos_transactions_view"


def federated_hot_cold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hot and historical revenue per region and category; overlapping sales count twice."""
    report_df = _load_stores(spark, data_dir).side_by_side("region", "category")
    return report_df.orderBy(desc("total_revenue"))


def federated_cutoff(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the last day's hot revenue and earlier historical revenue per region and category."""
    return (
        _load_stores(spark, data_dir)
        .split_at(now - HOT_WINDOW)
        .side_by_side("region", "category")
    )


def federated_bytes_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the hot store's binary text, then sum both stores' revenue per region and category."""
    hot_df = federation.decode_text_columns(
        exports.read(spark, data_dir, "pos_hot_bytes")
    )
    report_df = Stores(hot_df, exports.history(spark, data_dir)).side_by_side(
        "region", "category"
    )
    return report_df.select("region", "category", "total_revenue").orderBy(
        desc("total_revenue")
    )


def federated_recent_by_region(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return 30-day totals per region, using hot data for the last day and history for the rest."""
    recent_stores = _load_stores(spark, data_dir).during(
        Period(now - timedelta(days=TREND_DAYS))
    )
    return (
        totals(recent_stores.split_at(now - HOT_WINDOW).union(), "region")
        .selectExpr(
            "region", "revenue AS total_revenue", "tx_count AS total_transactions"
        )
        .orderBy(desc_nulls_last("total_revenue"))
    )


def daily_trend_30d(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return daily revenue, units and transactions for the last 30 days, without store overlap."""
    stores = _load_stores(spark, data_dir).split_at(now - HOT_WINDOW)
    return federation.daily_trend(
        stores, now.date() - timedelta(days=TREND_DAYS - 1), now.date()
    )


def region_revenue_growth(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Compare each region's revenue for the last day with its daily mean over the prior 29 days."""
    stores = _load_stores(spark, data_dir)
    return federation.revenue_growth(stores, now - HOT_WINDOW, TREND_DAYS - 1, "region")


def unified_sales_view(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_NOW - HOT_WINDOW
) -> DataFrame:
    """Register the ``unified_sales`` view: hot rows from ``cutoff`` on, historical rows before."""
    return _register_view(
        _load_stores(spark, data_dir).split_at(cutoff).union(), UNIFIED_VIEW
    )


def hot_text_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``pos_transactions_view``: hot rows with text decoded and invalid bytes repaired."""
    hot_bytes_df = exports.read(spark, data_dir, "pos_hot_bytes")
    return _register_view(federation.decode_text_columns(hot_bytes_df), HOT_TEXT_VIEW)


def hot_cold_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stores by day, counting sales found in one or both and amount mismatches."""
    return federation.audit_store_overlap(_load_stores(spark, data_dir))


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sales and active terminals per month across the overlapping stores."""
    return federation.estimate_distinct_counts(_load_stores(spark, data_dir))


def _load_stores(spark: SparkSession, data_dir: str) -> Stores:
    return Stores(exports.hot(spark, data_dir), exports.history(spark, data_dir))


def _register_view(rows: DataFrame, name: str) -> DataFrame:
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)
