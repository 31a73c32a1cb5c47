"""Plans for the real-time sales dashboard, its individual panels and the benchmark queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillflow.functions import sql_functions
from tillflow.functions.times import Period, to_utc_date, during, month_number
from tillflow.operators import benchmarks, panels, sql_panels
from tillflow.operators.federation import Stores
from tillflow.operators.panels import DashboardClock
from tillflow.operators.rollups import HOURLY, PRODUCT_DAILY, Rollup, RollupSpec
from tillflow.sources import exports
from tillflow.sources.exports import DEFAULT_NOW
from tillflow.sources.scratch import create_scratch_database, new_scratch_path
from tillflow.sources.table import Table


def realtime_dashboard_refresh(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Publish all eight panels as JSON Lines and read their values back through the catalog."""
    hourly_df = _build_rollup(spark, data_dir, HOURLY).parts()
    database, output_dir = create_scratch_database(spark, "dashboard")
    output_table = Table(spark, output_dir, panels.LIVE_PANELS)
    panels.refresh(
        exports.hot(spark, data_dir), hourly_df, DashboardClock(now), output_table
    )
    output_table.declare(database, "live_panels")
    return spark.table(f"{database}.live_panels").select(
        output_table.layout.schema.names
    )


def dashboard_sql_panels(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Register the views and run one SQL query for each of the 14 panels in both dashboards."""
    sql_functions.register(spark, now)
    date_cols = {
        "event_date": to_utc_date("timestamp"),
        "event_month": month_number("timestamp"),
    }
    hot_df = exports.hot(spark, data_dir).withColumns(date_cols)
    hourly_df = _build_rollup(spark, data_dir, HOURLY).read()
    sql_panels.register_views(
        Stores(hot_df, exports.history(spark, data_dir)), pos_hourly_agg=hourly_df
    )
    return sql_panels.run_panels(spark)


def rt_revenue_today(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Compute revenue since midnight from the hourly rollup."""
    hourly_rollup = _build_rollup(spark, data_dir, HOURLY)
    return panels.revenue_since_midnight(hourly_rollup.parts(), DashboardClock(now))


def rt_today_tiles(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return today's transaction count, units sold, and average basket with its colour band."""
    return panels.compute_tiles(_read_today_sales(spark, data_dir, now))


def rt_revenue_by_category_share(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return today's revenue per category with its share of the total."""
    return panels.category_shares(_read_today_sales(spark, data_dir, now))


def sales_by_region_share(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return today's revenue and transaction count per region with their shares of the totals."""
    return panels.region_shares(_read_today_sales(spark, data_dir, now))


def rt_top_products_today(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return today's top ten product names by revenue."""
    top_products_df = panels.top_products(_read_today_sales(spark, data_dir, now))
    return top_products_df.select("place", "product_name", "revenue")


def top_products_by_units(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return today's top ten product names by units sold."""
    top_products_df = panels.top_products(
        _read_today_sales(spark, data_dir, now), by="units_sold"
    )
    return top_products_df.select("place", "product_name", "units_sold")


def top_products_30d(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the top ten products by revenue over the last 30 days, using the product rollup."""
    daily_df = _build_rollup(spark, data_dir, PRODUCT_DAILY).parts(
        Period.last_days(now, 30)
    )
    return panels.top_products(daily_df, product="product_id")


def rt_revenue_per_minute_by_region(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the last hour's revenue per minute and region."""
    return panels.revenue_per_minute(_chart_minute_totals(spark, data_dir, now))


def rt_revenue_per_minute_pivot(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the last hour's revenue per minute, pivoted to one column per region."""
    return panels.revenue_series(_chart_minute_totals(spark, data_dir, now))


def rt_tx_per_minute(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the transaction count and per-second rate for each minute of the last hour."""
    return panels.sales_rate(_chart_minute_totals(spark, data_dir, now))


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hot table's five latest rows and its row count, as a data freshness check."""
    return panels.get_latest_sales(exports.hot(spark, data_dir))


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time revenue per region from the raw hot table, highest first."""
    return benchmarks.revenue_by_region(exports.hot(spark, data_dir)).orderBy(
        desc("revenue")
    )


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue and units per category from the raw hot table, highest revenue first."""
    return benchmarks.sales_by_category(exports.hot(spark, data_dir)).orderBy(
        desc("revenue")
    )


def raw_rollup_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three benchmark queries against both the raw table and the hourly rollup."""
    rollup = _build_rollup(spark, data_dir, HOURLY)
    return benchmarks.run_benchmark_queries(
        {"raw": exports.hot(spark, data_dir), "rollup": rollup.parts()}
    )


def benchmark_timing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average recorded timings per run and query, with the rollup's speed-up over the row store."""
    return benchmarks.summarise_timings(exports.read(spark, data_dir, "query_timings"))


def _read_today_sales(spark: SparkSession, data_dir: str, now: datetime) -> DataFrame:
    return during(exports.hot(spark, data_dir), DashboardClock(now).today)


def _chart_minute_totals(
    spark: SparkSession, data_dir: str, now: datetime
) -> DataFrame:
    return panels.minute_totals(
        during(exports.hot(spark, data_dir), DashboardClock(now).charted)
    )


def _build_rollup(spark: SparkSession, data_dir: str, summary: RollupSpec) -> Rollup:
    rollup = Rollup(spark, new_scratch_path(spark, "rollup"), summary)
    rollup.add(exports.hot(spark, data_dir))
    return rollup
