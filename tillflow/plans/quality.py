"""Data quality and latency checks for stored sales."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.functions.times import ALL_TIME, Period
from tillflow.operators import quality, service_levels
from tillflow.sources import exports
from tillflow.sources.scratch import new_scratch_path
from tillflow.sources.table import publish


def amount_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales in the hot table whose total does not equal quantity times unit price."""
    return quality.find_inconsistent_amounts(exports.hot(spark, data_dir))


def catalog_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check charged prices against the 500-dong price step and each product's catalog range."""
    return quality.check_prices(
        exports.hot(spark, data_dir), exports.catalog(spark, data_dir)
    )


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate sales in the hot table and how much they overstate revenue."""
    return quality.find_redeliveries(exports.hot(spark, data_dir))


def data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 16 data quality tests on the historical table, then publish and return the report."""
    sales_df = exports.history(spark, data_dir)
    catalog_df = exports.catalog(spark, data_dir)
    return publish(
        quality.run_data_tests(sales_df, catalog_df),
        new_scratch_path(spark, "data-tests"),
    )


def ingest_lag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily ingest lag per region against the five-second target."""
    return service_levels.ingest_lag(exports.hot(spark, data_dir))


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail percentiles of ingest lag per region."""
    return service_levels.ingest_lag_percentiles(exports.hot(spark, data_dir))


def landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise hourly lag from event time to landing time against the 60-second target."""
    return service_levels.landing_lag(exports.landed(spark, data_dir))


def landing_completeness(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Reconcile the hot and cold paths by hour, counting the rows missing from each."""
    hot_df = exports.hot(spark, data_dir)
    landed_df = exports.landed(spark, data_dir)
    return service_levels.landing_completeness(hot_df, landed_df, period)


def query_latency_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the recorded queries met the latency target for their store path."""
    return service_levels.query_latency(exports.read(spark, data_dir, "query_timings"))


def terminal_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each terminal's latest sale time and last non-null amount and region."""
    return service_levels.terminal_last_seen(exports.landed(spark, data_dir))
