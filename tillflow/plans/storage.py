"""Table creation, retention, upserts, schema and partition evolution, and pruned scans."""

import uuid
from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillflow.functions.money import coalesce_zero
from tillflow.functions.times import Period, to_utc_date, during, month_number
from tillflow.operators import history, landing, upkeep
from tillflow.operators.evolution import CatalogTable
from tillflow.operators.federation import HOT_WINDOW
from tillflow.operators.rollups import HOURLY, PRODUCT_DAILY
from tillflow.operators.totals import total_columns, totals
from tillflow.schemas import COLD_SALE, SALE_FIELDS
from tillflow.session import run_concurrently
from tillflow.sources import exports, layouts
from tillflow.sources.exports import DEFAULT_NOW
from tillflow.sources.scratch import create_scratch_database, new_scratch_path
from tillflow.warehouse import Warehouse

_SCANNED_PERIOD = Period(datetime(2025, 3, 17, 9, 15), datetime(2025, 3, 18, 4, 45))
_EARLIER_MOMENTS = (
    datetime(2025, 2, 1),
    datetime(2025, 3, 1),
    datetime(2025, 3, 18, 5, 10),
)


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap and load a database, bootstrap it again, and return counts per catalog table."""
    database = f"sales_{uuid.uuid4().hex[:12]}"
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.bootstrap(database)
    warehouse.load(exports.hot(spark, data_dir), exports.history(spark, data_dir))
    warehouse.bootstrap(database)

    def compute_stats(
        name: str, df: DataFrame, units_col: str, *partition_cols: str
    ) -> DataFrame:
        aggregates = count("*").alias("rows"), F.sum(units_col).alias("units")
        partition_stats_df = df.groupBy(*partition_cols).agg(*aggregates)
        return partition_stats_df.selectExpr(
            f"'{name}' AS table_name",
            "coalesce(sum(rows), 0) AS row_count",
            "count(*) AS partition_count",
            "coalesce(sum(units), 0) AS units_sold",
        )

    hot_df = spark.table(f"{database}.hot")
    historical_df = spark.table(f"{database}.historical")
    stats_dfs = [
        compute_stats("hot", hot_df, "quantity", "event_month"),
        compute_stats("historical", historical_df, "quantity", "region", "category"),
    ]
    for name, rollup_spec in (("hourly", HOURLY), ("product", PRODUCT_DAILY)):
        rollup_df = totals(
            spark.table(f"{database}.{name}"), "event_month", *rollup_spec.keys
        )
        stats_dfs.append(compute_stats(name, rollup_df, "units_sold", "event_month"))
    return reduce(DataFrame.unionByName, stats_dfs)


def hot_retention_expiry(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_NOW,
    days: int = upkeep.RETENTION_DAYS,
) -> DataFrame:
    """Load the hot table and its rollup, expire old sales, and compare the tables by month."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "retention"))
    df = exports.hot(spark, data_dir)
    run_concurrently(
        spark, lambda: warehouse.hot.append(df), lambda: warehouse.hourly.add(df)
    )
    Warehouse(spark, warehouse.location).expire(now, days)

    loaded_df = totals(df, month_number("timestamp").alias("event_month")).alias(
        "stored"
    )
    retained_df = totals(warehouse.hot.read(), "event_month").alias("kept")
    rollup_df = totals(warehouse.hourly.parts(), "event_month").alias("counted")
    return (
        loaded_df.join(retained_df, "event_month", "full_outer")
        .join(rollup_df, "event_month", "full_outer")
        .select(
            "event_month",
            coalesce_zero("kept.tx_count").alias("rows_kept"),
            (col("stored.tx_count") - coalesce_zero("kept.tx_count")).alias(
                "rows_expired"
            ),
            coalesce_zero("kept.revenue").alias("revenue_kept"),
            coalesce_zero("counted.tx_count").alias("rollup_tx_count"),
        )
    )


def landing_hour_scan(
    spark: SparkSession, data_dir: str, period: Period = _SCANNED_PERIOD
) -> DataFrame:
    """Partition the landed sales by hour and aggregate one period using partition pruning."""
    landing_zone = landing.LandingZone(spark, new_scratch_path(spark, "landing"))
    landing_zone.append(exports.landed(spark, data_dir))
    hour_cols = (
        col(name).cast("int").alias(name) for name in landing.HOUR_PARTITION_COLUMNS
    )
    totals_df = totals(
        landing_zone.read(period), *landing.HOUR_PARTITION_COLUMNS, "region"
    )
    return totals_df.select(*hour_cols, "region", "tx_count", "revenue")


def history_partition_scan(
    spark: SparkSession,
    data_dir: str,
    regions: Sequence[str] = ("HN",),
    categories: Sequence[str] = ("yogurt", "drinking_yogurt"),
) -> DataFrame:
    """Load the history and aggregate the given regions and categories using partition pruning."""
    historical_df = _build_warehouse_with_history(spark, data_dir).historical.read()
    filtered_df = history.filter_by_values(
        historical_df, region=regions, category=categories
    )
    return totals(
        filtered_df,
        month_number("timestamp").alias("event_month"),
        "category",
        "store_type",
    )


def history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history and upsert the landed sales into it; return each row with its origin."""
    warehouse = _build_warehouse_with_history(spark, data_dir)
    quarantine = warehouse.table("without_id", history.LANDED_WITHOUT_ID)
    warehouse.historical.merge(exports.landed(spark, data_dir), quarantine)
    sales_df = warehouse.historical.read([history.ORIGIN_FIELD])
    return sales_df.select(*SALE_FIELDS, "origin").fillna({"origin": "history"})


def history_gap_repair(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Backfill the history with older sales found only in the hot table; return daily totals."""
    warehouse = _build_warehouse_with_history(spark, data_dir)
    quarantine = warehouse.table("without_id", history.HOT_WITHOUT_ID)
    warehouse.historical.repair(
        exports.hot(spark, data_dir), now - HOT_WINDOW, quarantine
    )
    sales_df = warehouse.historical.read([history.ORIGIN_FIELD])
    return (
        sales_df.groupBy(to_utc_date("timestamp").alias("date"), "region", "category")
        .agg(count("origin").alias("rows_added"), *total_columns(sales_df))
        .select(
            "date",
            "region",
            "category",
            "rows_added",
            "tx_count",
            "revenue",
            "units_sold",
        )
    )


def history_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert sales before and after adding ``promo_code``; aggregate by date and promo code."""
    landed_df = exports.landed(spark, data_dir)
    database, path = create_scratch_database(spark, "evolving")
    table = CatalogTable(spark, f"{database}.sales", layouts.Layout(COLD_SALE)).create(
        path
    )
    table.insert(landed_df.filter("schema_version = 1"))
    table = table.with_column("promo_code", "string")
    table.insert(landed_df.filter("schema_version != 1"))
    return totals(table.read(), to_utc_date("timestamp").alias("date"), "promo_code")


def history_partition_evolution(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Load the history, switch to partitioning by region and day, and append the landed sales.

    Returns month-to-date revenue and row counts for each layout, by region and date.
    """
    database, path = create_scratch_database(spark, "evolving")
    old = CatalogTable(spark, f"{database}.by_category", layouts.HISTORY).create(
        f"{path}/old"
    )
    old.insert(exports.history(spark, data_dir))
    by_day = layouts.by_accepted_values("region") | layouts.by_date("timestamp")
    new = old.continued_as(
        f"{database}.by_day", by_day, f"{path}/new", view=f"{database}.sales"
    )
    new.insert(exports.landed(spark, data_dir))

    month_to_date = Period.dates(date(now.year, now.month, 1), now.date())
    return (
        during(spark.table(f"{database}.sales"), month_to_date)
        .groupBy("region", col("event_date").alias("date"))
        .agg(
            count_if(col("layout") == "old").alias("old_rows"),
            count_if(col("layout") == "new").alias("new_rows"),
            F.sum("total_amount").alias("revenue"),
        )
    )


def table_as_of(
    spark: SparkSession, data_dir: str, moments: Sequence[datetime] = _EARLIER_MOMENTS
) -> DataFrame:
    """Return the hot table's totals by region as of each timestamp in ``moments``."""
    return history.totals_as_of(exports.hot(spark, data_dir), moments, "region")


def _build_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    """Load the exported history into a warehouse and reopen it to simulate a later run."""
    path = new_scratch_path(spark, "history")
    Warehouse(spark, path).historical.table.append(exports.history(spark, data_dir))
    return Warehouse(spark, path)
