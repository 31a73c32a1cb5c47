"""Queries against the sales semantic model, its pre-aggregate and its dashboard."""

from collections.abc import Mapping
from datetime import datetime, time, timedelta, timezone, tzinfo
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillflow.functions.times import MICROSECOND
from tillflow.operators import metrics
from tillflow.operators.federation import Stores
from tillflow.operators.metric_requests import Filter, Request
from tillflow.operators.metrics import PREAGGREGATE, SalesModel
from tillflow.operators.panels import DashboardClock
from tillflow.operators.rollups import HOURLY, Rollup
from tillflow.session import run_concurrently
from tillflow.sources import exports
from tillflow.sources.batches import Progress
from tillflow.sources.exports import DEFAULT_NOW
from tillflow.sources.scratch import new_scratch_path
from tillflow.sources.table import Table
from tillflow.warehouse import Warehouse

DASHBOARD_ZONE = timezone(timedelta(hours=7))

BIG_CITIES_BY_DAY = {
    "measures": ["revenue", "unitsSold", "transactionCount", "avgBasketSize"],
    "dimensions": ["storeType", "category"],
    "timeDimensions": [
        {
            "dimension": "timestamp",
            "granularity": "day",
            "dateRange": ["2025-02-17", "2025-03-18"],
        }
    ],
    "filters": [{"member": "region", "operator": "equals", "values": ["HN", "HCM"]}],
}


def semantic_load_request(
    spark: SparkSession, data_dir: str, request: Mapping[str, Any] = BIG_CITIES_BY_DAY
) -> DataFrame:
    """Run a JSON-style metric request against all hot and historical sales."""
    model = SalesModel(_read_all_sales(spark, data_dir))
    return model.load(Request.from_dict(request)).withColumnRenamed(
        "period_start", "date"
    )


def semantic_all_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all four measures by month and every other dimension."""
    dimensions = ["region", "category", "store_type", "product_name"]
    request = Request(dimensions=dimensions, grain="month")
    result_df = SalesModel(_read_all_sales(spark, data_dir)).load(request)
    return result_df.withColumnRenamed("period_start", "month")


def semantic_local_time_grains(
    spark: SparkSession, data_dir: str, zone: tzinfo = DASHBOARD_ZONE
) -> DataFrame:
    """Aggregate all four measures by day, week and month in the dashboard's time zone."""
    return metrics.aggregate_by_date_grains(
        _read_all_sales(spark, data_dir), ["day", "week", "month"], zone
    )


def semantic_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six standard panels over all hot and historical sales; return their values."""
    output_table = Table(
        spark, new_scratch_path(spark, "metrics"), metrics.METRIC_PANELS
    )
    metrics.refresh_dashboard(_read_all_sales(spark, data_dir), output_table)
    return output_table.read()


def semantic_preaggregate_refresh(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Build the hourly pre-aggregate as of last midnight, then refresh it with later inserts."""
    hot_df = exports.hot(spark, data_dir)
    preaggregate = Rollup(spark, new_scratch_path(spark, "preaggregate"), PREAGGREGATE)
    preaggregate.add(exports.history(spark, data_dir), Progress("history", 0))
    preaggregate.add_inserted(hot_df, before=datetime.combine(now, time.min))

    last_insert_time = hot_df.agg(F.max("insert_time")).first()[0] or now
    preaggregate.add_inserted(hot_df, before=last_insert_time + MICROSECOND)
    return metrics.with_measures(preaggregate.read())


def semantic_preaggregate_serving(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Query the default model's pre-aggregate before and after a load and a retention run."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "serving"))

    def query_model(stage: str) -> DataFrame:
        model = Warehouse(spark, warehouse.location).model()
        result_df = model.load(Request(dimensions=["region", "category"]))
        return result_df.select(lit(stage).alias("stage"), "*")

    run_concurrently(
        spark,
        lambda: warehouse.hot.append(exports.hot(spark, data_dir)),
        lambda: warehouse.historical.table.append(exports.history(spark, data_dir)),
    )
    before_df = query_model("before")
    run_concurrently(
        spark,
        lambda: warehouse.expire(now),
        lambda: warehouse.historical.table.append(exports.landed(spark, data_dir)),
    )
    return before_df.union(query_model("after"))


def semantic_rollup_routing(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Run four requests on the hot sales, routing to the rollup when it gives an exact result."""
    hot_df = exports.hot(spark, data_dir)
    hourly_rollup = Rollup(spark, new_scratch_path(spark, "rollup"), HOURLY)
    hourly_rollup.add(hot_df)
    model = SalesModel(hot_df, hourly_rollup.parts())
    requests = {
        "by_category": Request(dimensions=["category"]),
        "by_store_type": Request(dimensions=["store_type"]),
        "by_day": Request(grain="day", filters=[Filter("region", "equals", ["HN"])]),
        "by_region_last_hour": Request(
            dimensions=["region"], period=DashboardClock(now).charted
        ),
    }
    result_dfs = (
        model.load(request).selectExpr(
            f"'{name}' AS request",
            f"string({request.keys[0]}) AS label",
            f"'{model.source_for(request)}' AS served_from",
            *request.measures,
        )
        for name, request in requests.items()
    )
    return reduce(DataFrame.unionByName, result_dfs)


def _read_all_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return Stores(
        exports.hot(spark, data_dir), exports.history(spark, data_dir)
    ).union()
