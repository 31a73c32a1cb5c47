"""Three benchmark queries for comparing the raw table with the rollup, and a timing summary."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillflow.functions.money import coalesce_zero
from tillflow.operators.totals import totals

STORE_PATHS = ("row_store", "raw", "rollup", "federated")


def count_sales(df: DataFrame) -> DataFrame:
    """Count sales from raw or pre-aggregated rows."""
    return totals(df).select(coalesce_zero("tx_count").alias("tx_count"))


def revenue_by_region(df: DataFrame) -> DataFrame:
    """Return revenue per region from raw or pre-aggregated rows."""
    return totals(df, "region").select("region", "revenue")


def sales_by_category(df: DataFrame) -> DataFrame:
    """Return revenue and units sold per category from raw or pre-aggregated rows."""
    return totals(df, "category").drop("tx_count")


def run_benchmark_queries(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Run the three queries on each source and union the results in long format for comparison."""
    result_dfs = []
    for store_path, df in sources.items():
        results = {
            "COUNT": count_sales(df),
            "REVENUE_BY_REGION": revenue_by_region(df).withColumnRenamed(
                "region", "label"
            ),
            "SALES_BY_CATEGORY": sales_by_category(df).withColumnRenamed(
                "category", "label"
            ),
        }
        result_dfs += [
            result_df.withColumns(
                {"query_name": lit(name), "store_path": lit(store_path)}
            )
            for name, result_df in results.items()
        ]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        result_dfs,
    )
    return combined_df.select(
        "query_name", "store_path", "label", "revenue", "units_sold", "tx_count"
    )


def summarise_timings(timings_df: DataFrame) -> DataFrame:
    """Return mean milliseconds per run, query and path, and the rollup's speedup over the row store.

    Warm-ups (attempt 0) and failed attempts are excluded. The speedup is null if either mean is 0.
    """
    mean_exprs = (
        expr(
            f"avg(elapsed_ms) FILTER (WHERE attempt > 0 AND store_path = '{path}') AS {path}_ms"
        )
        for path in STORE_PATHS
    )
    speedup = expr("try_divide(nullif(row_store_ms, 0), rollup_ms)")
    return (
        timings_df.groupBy("run_id", "query_name")
        .agg(*mean_exprs)
        .withColumn("speedup", speedup)
    )
