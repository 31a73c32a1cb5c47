"""Plans for analytics tables: staged uploads, the star schema, the daily mart and the forecast."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import forecast, star_schema, uploads
from tillflow.sources import exports
from tillflow.sources.scratch import new_scratch_path
from tillflow.sources.table import publish
from tillflow.warehouse import Warehouse

_FORECAST_FROM = date(2025, 3, 3)


def upload_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage uploaded sales, rejecting incomplete and duplicate rows; return each row's status."""
    staging = uploads.StagingTable(spark, new_scratch_path(spark, "staging"))
    staging.admit(exports.uploads(spark, data_dir), exports.hot(spark, data_dir))
    return staging.table.read().select("upload_row_id", "upload_id", "status")


def upload_dedup_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of rows in each upload that duplicate an online sale."""
    return uploads.dedup_rate(
        exports.uploads(spark, data_dir), exports.hot(spark, data_dir)
    )


def cross_channel_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish online and uploaded sales deduplicated by business key, preferring online rows."""
    deduped_df = uploads.deduplicate_sales(
        exports.hot(spark, data_dir), exports.uploads(spark, data_dir)
    )
    return publish(deduped_df, new_scratch_path(spark, "all-channels"))


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dimension and fact tables from the hot table and return the resulting monthly mart."""
    sales_df = exports.hot(spark, data_dir)
    catalog_df = exports.catalog(spark, data_dir)
    return star_schema.build(sales_df, catalog_df, new_scratch_path(spark, "star"))


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart from history, then refresh only the dates affected by corrections."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "daily-mart"))
    warehouse.historical.table.append(exports.history(spark, data_dir))
    warehouse.daily_mart.refresh(warehouse.corrected, full=True)
    warehouse.corrected.add(exports.read(spark, data_dir, "pos_changes"))
    warehouse.daily_mart.refresh(warehouse.corrected)
    return warehouse.daily_mart.read()


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = _FORECAST_FROM, weeks: int = 2
) -> DataFrame:
    """Write daily forecasts trained on sales before ``cutoff`` and join them to actual units."""
    sales_df = exports.history(spark, data_dir)
    catalog_df = exports.catalog(spark, data_dir)
    forecast_df = forecast.write(
        sales_df, catalog_df, cutoff, weeks, new_scratch_path(spark, "demand")
    )
    actuals_df = forecast.daily_units(
        sales_df, catalog_df, cutoff, cutoff + timedelta(weeks=weeks, days=-1)
    )
    return actuals_df.withColumnRenamed("units", "actual_units").join(
        forecast_df, ["product_id", "date"]
    )
