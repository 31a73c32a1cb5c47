"""SQL views over the hot and cold stores, and the panel queries for both dashboards."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillflow.functions import sql_functions
from tillflow.operators.federation import Stores

# One row per sale across both stores, so each measure simply aggregates the column of that name.
_MODEL_COLUMNS = (
    "region",
    "category",
    "store_type AS storeType",
    "product_name AS productName",
    "timestamp",
    "total_amount AS revenue",
    "quantity AS unitsSold",
    "1 AS transactionCount",
    "total_amount AS avgBasketSize",
)

# The month and date predicates enable partition pruning and row group skipping.
_TODAY = "pos_transactions WHERE event_date = today() AND event_month = toYYYYMM(now())"
_CHARTED = """pos_transactions WHERE timeFilter(timestamp)
    AND event_date >= toDate(rangeStart()) AND event_month >= toYYYYMM(rangeStart())"""

# Each query returns a ``value`` column, plus ``time`` and ``label`` if the panel uses them.
PANELS = {
    "revenue_today": """SELECT coalesce(sum(revenue), 0) AS value
        FROM pos_hourly_agg WHERE hour >= toStartOfDay(now())""",
    "transactions_today": f"SELECT count(*) AS value FROM {_TODAY}",
    "units_today": f"SELECT coalesce(sum(quantity), 0) AS value FROM {_TODAY}",
    "avg_basket_today": f"""SELECT bround(try_divide(sum(total_amount), count(*))) AS value
        FROM {_TODAY}""",
    "category_revenue": f"""SELECT category AS label, sum(total_amount) AS value
        FROM {_TODAY} GROUP BY label""",
    "top_products": f"""SELECT product_name AS label, sum(total_amount) AS value
        FROM {_TODAY} GROUP BY label ORDER BY value DESC, label LIMIT 10""",
    "region_minute_revenue": f"""SELECT toStartOfMinute(timestamp) AS time, region AS label,
        sum(total_amount) AS value FROM {_CHARTED} GROUP BY time, label""",
    "minute_transactions": f"""SELECT toStartOfMinute(timestamp) AS time, count(*) AS value
        FROM {_CHARTED} GROUP BY time""",
    "revenue": "SELECT now() AS time, sum(revenue) AS value FROM PosTransactions",
    "transactions": "SELECT now() AS time, count(*) AS value FROM PosTransactions",
    "units": "SELECT now() AS time, sum(unitsSold) AS value FROM PosTransactions",
    "avg_basket": "SELECT now() AS time, avg(avgBasketSize) AS value FROM PosTransactions",
    "revenue_by_category": """SELECT category AS label, sum(revenue) AS value
        FROM PosTransactions GROUP BY label""",
    "revenue_by_region": """SELECT region AS label, sum(revenue) AS value
        FROM PosTransactions GROUP BY label""",
}


def register_views(stores: Stores, **rollups: DataFrame) -> None:
    """Register both stores, the combined sales model and any ``rollups`` as temporary views."""
    views = {
        "pos_transactions": stores.hot,
        "pos_transactions_historical": stores.cold,
        "PosTransactions": stores.union().selectExpr(*_MODEL_COLUMNS),
        **rollups,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def run_panels(spark: SparkSession) -> DataFrame:
    """Run all panel queries and union the results as ``panel``, ``time``, ``label``, ``value``."""

    def run_panel(panel: str, query: str) -> DataFrame:
        df = sql_functions.run(spark, query)
        column_types = {"time": "timestamp_ntz", "label": "string", "value": "double"}
        columns = (
            (col(name) if name in df.columns else lit(None)).cast(data_type).alias(name)
            for name, data_type in column_types.items()
        )
        return df.select(lit(panel).alias("panel"), *columns)

    return reduce(DataFrame.union, map(run_panel, PANELS, PANELS.values()))
