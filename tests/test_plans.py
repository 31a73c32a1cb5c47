"""Test each plan against its DuckDB reference SQL and check it for scalability problems."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark.sql import DataFrame

from tests.compare import assert_matches_sql, assert_rows
from tillflow.plans import all_plans
from tillflow.sources import exports

PLANS = all_plans()

# Plans without reference SQL, mapped to the test module that covers them instead.
TESTED_ELSEWHERE = {
    "demand_forecast": "test_forecast",
    "distinct_counts_approx": "test_estimates",
    "ingest_lag_percentiles": "test_estimates",
    "federated_bytes_total": "test_text",
    "hot_text_view": "test_text",
}


def get_reference_sql(name: str) -> str:
    return getattr(import_module(f"{PLANS[name].__module__}_sql"), name.upper())


def get_physical_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def check(spark, data_dir: str, name: str) -> None:
    result_df = PLANS[name](spark, data_dir)
    assert_matches_sql(result_df, get_reference_sql(name), data_dir)
    physical_plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        operator
        for operator in ("Cartesian", "NestedLoop", "EvalPython")
        if operator in physical_plan
    ]


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def checks(request, spark) -> dict[str, Future]:
    """Check the selected plans on one export, in parallel for speed; return completed futures."""
    data_dir = request.getfixturevalue(request.param)
    selected_items = request.session.items
    test_params = [
        item.callspec.params for item in selected_items if "checks" in item.fixturenames
    ]
    plan_names = [
        params["name"] for params in test_params if params["checks"] == request.param
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, spark, data_dir, name) for name in plan_names}


@pytest.mark.parametrize("name", sorted(PLANS.keys() - TESTED_ELSEWHERE.keys()))
def test_plan_matches_reference_sql(checks, name):
    checks[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "change_apply_stream",
        "history_merge",
        "mart_incremental_refresh",
        "star_schema_build",
        "upload_dedup_rate",
        "upload_intake",
    ],
)
def test_plan_matches_reference_sql_without_broadcast_joins(
    spark, odd_dir, without_broadcasts, name
):
    assert_matches_sql(PLANS[name](spark, odd_dir), get_reference_sql(name), odd_dir)


def test_completeness_counts_all_hot_and_landed_rows(spark, sample_dir):
    hourly_df = PLANS["landing_completeness"](spark, sample_dir)
    totals_df = hourly_df.groupBy().sum("hot_rows", "landed_rows")
    source_dfs = exports.hot(spark, sample_dir), exports.landed(spark, sample_dir)
    assert_rows(totals_df, [[df.count() for df in source_dfs]])


@pytest.mark.parametrize(
    ("name", "column", "highest_first"),
    [
        ("revenue_by_region", "revenue", True),
        ("sales_by_category", "revenue", True),
        ("rt_revenue_by_category_share", "revenue", True),
        ("federated_hot_cold", "total_revenue", True),
        ("federated_bytes_total", "total_revenue", True),
        ("federated_recent_by_region", "total_revenue", True),
        ("rt_revenue_per_minute_by_region", "minute", False),
        ("rt_revenue_per_minute_pivot", "minute", False),
        ("rt_tx_per_minute", "minute", False),
    ],
)
def test_report_is_sorted(spark, sample_dir, name, column, highest_first):
    values = [row[column] for row in PLANS[name](spark, sample_dir).collect()]
    assert values == sorted(values, reverse=highest_first)


@pytest.mark.parametrize(
    "name",
    ["rt_today_tiles", "rt_tx_per_minute", "federated_cutoff", "semantic_load_request"],
)
def test_time_filter_is_pushed_down(spark, sample_dir, capsys, name):
    plan = get_physical_plan(PLANS[name](spark, sample_dir), capsys)
    pushed_filters = [
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    ]
    assert pushed_filters and all("(timestamp,2025" in line for line in pushed_filters)


def test_unused_columns_are_pruned(spark, sample_dir, capsys):
    plan = get_physical_plan(PLANS["revenue_by_region"](spark, sample_dir), capsys)
    assert "ReadSchema: struct<total_amount:decimal(15,2),region:string>" in plan


@pytest.mark.parametrize("name", ["rt_revenue_today", "top_products_30d"])
def test_rollup_query_does_not_scan_the_raw_table(spark, sample_dir, name):
    files = PLANS[name](spark, sample_dir).inputFiles()
    assert files and not [path for path in files if "pos_transactions" in path]
