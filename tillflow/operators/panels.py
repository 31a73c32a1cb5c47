"""Panel queries for the live sales dashboard.

Each panel expects input filtered to its time range, either raw sales or totals at a finer grain.
"""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta, tzinfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from tillflow.functions.money import coalesce_zero, rounded_mean
from tillflow.functions.times import Period, during, floor_time, instant
from tillflow.operators.ranking import top_n, top_n_per_group, with_shares
from tillflow.operators.totals import totals
from tillflow.schemas import MONEY_TOTAL, REGIONS, SALE_FIELDS
from tillflow.sources.layouts import Layout
from tillflow.sources.table import Table

# Stored as JSON Lines, partitioned by panel.
LIVE_PANELS = Layout(
    f"panel string, minute timestamp_ntz, label string, value {MONEY_TOTAL}",
    partition_by={"panel": "panel"},
    file_format="json",
)

TOP_PRODUCTS = 10
# Thresholds at which the average basket tile turns yellow and red.
YELLOW_THRESHOLD = 500
RED_THRESHOLD = 900

_RAW_TILES = ("transactions_today", "units_today", "avg_basket_today")


@dataclass(frozen=True)
class DashboardClock:
    """A dashboard's as-of time, chart lookback window and time zone for day boundaries."""

    now: datetime
    time_range: timedelta = timedelta(hours=1)
    zone: tzinfo = UTC

    @property
    def today(self) -> Period:
        return Period.last_days(self.now, 1, self.zone)

    @property
    def charted(self) -> Period:
        return Period.closed(self.now - self.time_range, self.now)


def revenue_since_midnight(hourly: DataFrame, clock: DashboardClock) -> DataFrame:
    """Sum hourly revenue since local midnight into one row, including future-dated sales."""
    since_midnight = Period(clock.today.start)
    if not since_midnight.on_whole_hours:
        raise ValueError(f"days in {clock.zone} do not start on a whole UTC hour")
    return totals(during(hourly, since_midnight, "hour")).select(
        instant(clock.now).alias("as_of"), coalesce_zero("revenue").alias("revenue")
    )


def compute_tiles(df: DataFrame) -> DataFrame:
    """Return one row with the transaction count, units sold, average basket and its colour band."""
    metrics = totals(df).select(
        coalesce_zero("tx_count").alias("tx_count"),
        coalesce_zero("units_sold").alias("units_sold"),
        rounded_mean("revenue", "tx_count").alias("avg_basket"),
    )
    return metrics.withColumn("band", colour_band(col("avg_basket")))


def colour_band(value: Column) -> Column:
    """Classify a value as ``green``, ``yellow`` or ``red``. Nulls stay null."""
    return (
        when(value >= RED_THRESHOLD, "red")
        .when(value >= YELLOW_THRESHOLD, "yellow")
        .when(value.isNotNull(), "green")
    )


def category_shares(df: DataFrame) -> DataFrame:
    """Return revenue per category with its share of the total, highest first."""
    revenue = totals(df, "category").select("category", "revenue")
    return with_shares(revenue, {"share": "revenue"}).orderBy(desc("revenue"))


def region_shares(df: DataFrame) -> DataFrame:
    """Return revenue and transaction count per region, each with its share of the total."""
    region_totals = totals(df, "region").drop("units_sold")
    return with_shares(
        region_totals, {"revenue_share": "revenue", "tx_share": "tx_count"}
    )


def top_products(
    df: DataFrame,
    by: str = "revenue",
    product: str = "product_name",
    n: int = TOP_PRODUCTS,
) -> DataFrame:
    """Return the top ``n`` products with ``place`` and totals. Ties sort by ascending name or id."""
    return top_n(totals(df, product), [desc(by), product], n)


def get_latest_sales(hot_sales: DataFrame, n: int = 5) -> DataFrame:
    """Return the latest ``n`` hot sales with their ``place`` and the row count in ``table_rows``.

    Ties are broken by the other columns. Timestamps are ranked on their own first, so the other
    columns are read only from the parts of the table that contain the latest rows.
    """
    latest_timestamps = (
        hot_sales.select("timestamp").orderBy(desc("timestamp")).limit(n)
    )
    candidates = hot_sales.filter(
        col("timestamp") >= latest_timestamps.agg(F.min("timestamp")).scalar()
    )
    columns = [*SALE_FIELDS, "insert_time"]
    latest_sales = top_n(candidates.select(columns), [desc("timestamp"), *columns], n)
    return latest_sales.withColumn("table_rows", hot_sales.agg(count("*")).scalar())


def minute_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales by minute and region as the input for all charts. Gaps are not filled."""
    return totals(
        sales.withColumn("minute", floor_time("timestamp", "minute")),
        "minute",
        "region",
    )


def revenue_per_minute(per_minute_totals: DataFrame) -> DataFrame:
    """Return revenue per minute and region in chronological order."""
    return per_minute_totals.select("minute", "region", "revenue").orderBy("minute")


def revenue_series(per_minute_totals: DataFrame) -> DataFrame:
    """Pivot revenue per minute into a column per region, plus one for all unknown regions."""
    region_conditions = {region.lower(): col("region") == region for region in REGIONS}
    region_conditions["other_regions"] = col("region").isNull() | ~col("region").isin(
        *REGIONS
    )
    agg_exprs = (
        F.sum(when(condition, col("revenue"))).cast(MONEY_TOTAL).alias(name)
        for name, condition in region_conditions.items()
    )
    return per_minute_totals.groupBy("minute").agg(*agg_exprs).orderBy("minute")


def sales_rate(per_minute_totals: DataFrame) -> DataFrame:
    """Return transactions per minute and per second in chronological order."""
    counts = totals(per_minute_totals, "minute").select("minute", "tx_count")
    return counts.withColumn("tx_per_second", col("tx_count") / 60).orderBy("minute")


def build_all_panels(
    hot_sales: DataFrame, hourly: DataFrame, clock: DashboardClock
) -> DataFrame:
    """Return ``panel``, ``minute``, ``label`` and ``value`` for all eight panels.

    ``hot_sales`` is scanned once and aggregated at a grain fine enough for every panel. The small
    result is then fanned out to the panels that use each row.
    """
    today, chart_period = clock.today, clock.charted
    scan_period = Period(
        min(today.start, chart_period.start), max(today.end, chart_period.end)
    )
    sales = during(hot_sales, scan_period).withColumn(
        "minute", floor_time("timestamp", "minute")
    )
    flagged = sales.withColumns(
        {
            "is_today": today.covers("timestamp"),
            "minute": when(chart_period.covers("timestamp"), col("minute")),
        }
    )
    base_totals = totals(
        flagged, "is_today", "minute", "region", "category", "product_name"
    )
    stack_rows = [
        *(f"is_today, '{tile}', NULL, NULL" for tile in _RAW_TILES),
        "is_today, 'category_revenue', NULL, category",
        "is_today, 'top_products', NULL, product_name",
        "minute IS NOT NULL, 'region_minute_revenue', minute, region",
        "minute IS NOT NULL, 'minute_transactions', minute, NULL",
    ]
    stacked = base_totals.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (is_shown, panel, minute, label)",
        "revenue",
        "units_sold",
        "tx_count",
    )
    # Add placeholder rows so that tiles show a value even when there are no sales.
    placeholders = hot_sales.sparkSession.sql(
        f"SELECT explode(array{_RAW_TILES}) AS panel"
    )
    stacked = stacked.filter("is_shown").unionByName(
        placeholders, allowMissingColumns=True
    )
    panel_totals = totals(stacked, "panel", "minute", "label")
    panel = col("panel")
    value = (
        when(
            panel.isin("transactions_today", "minute_transactions"),
            coalesce_zero("tx_count"),
        )
        .when(panel == "units_today", coalesce_zero("units_sold"))
        .when(panel == "avg_basket_today", rounded_mean("revenue", "tx_count"))
        .otherwise(col("revenue"))
    )
    # Rows of other panels each get their own window partition, so only products are cut to ten.
    keyed_totals = panel_totals.withColumn(
        "own", when(panel != "top_products", col("label"))
    )
    ranked = top_n_per_group(
        keyed_totals,
        ["panel", "minute", "own"],
        [desc("revenue"), "label"],
        TOP_PRODUCTS,
    )
    revenue = revenue_since_midnight(hourly, clock)
    return ranked.select(
        "panel", "minute", "label", value.cast(MONEY_TOTAL).alias("value")
    ).union(revenue.selectExpr("'revenue_today'", "NULL", "NULL", "revenue"))


def refresh(
    hot_sales: DataFrame, hourly: DataFrame, clock: DashboardClock, output: Table
) -> None:
    """Atomically overwrite ``output`` and its catalog table with the eight panels."""
    output.overwrite(build_all_panels(hot_sales, hourly, clock))
