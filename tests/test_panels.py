"""Test rounding, threshold bands and publishing for the live dashboard."""

import json
from datetime import datetime, timedelta

import pytest

from tests.compare import assert_rows
from tests.rows import NOW, make_dataframe, make_hot_sale
from tillflow import commands
from tillflow.functions.times import Period, parse_time_zone
from tillflow.operators import panels
from tillflow.operators.panels import DashboardClock
from tillflow.operators.rollups import HOURLY
from tillflow.schemas import HOT_ROW
from tillflow.sources import exports
from tillflow.warehouse import Warehouse


@pytest.mark.parametrize(
    ("amounts", "basket", "band"),
    [
        ([2, 3], 2, "green"),
        ([3, 4], 4, "green"),
        ([-2, -3], -2, "green"),
        ([499, 500], 500, "yellow"),
        ([899.49], 899, "yellow"),
        ([899, 900], 900, "red"),
        ([], None, None),
    ],
)
def test_average_basket_rounds_half_to_even(spark, amounts, basket, band):
    sales_df = make_dataframe(
        spark, [make_hot_sale(total_amount=amount) for amount in amounts], HOT_ROW
    )
    assert_rows(
        panels.compute_tiles(sales_df), [(len(amounts), 2 * len(amounts), basket, band)]
    )


def test_share_of_a_zero_total_is_null(spark):
    sales = [
        make_hot_sale(category="a", total_amount=5),
        make_hot_sale(category="b", total_amount=-5),
    ]
    shares_df = panels.category_shares(make_dataframe(spark, sales, HOT_ROW))
    assert_rows(shares_df, [("a", 5, None), ("b", -5, None)])


def test_today_uses_the_dashboard_time_zone():
    clock = DashboardClock(
        datetime(2025, 3, 18, 17), zone=parse_time_zone("Asia/Ho_Chi_Minh")
    )
    assert clock.today == Period(datetime(2025, 3, 18, 17), datetime(2025, 3, 19, 17))


def test_refresh_writes_json_lines_and_replaces_the_previous_panels(spark, tmp_path):
    hot_df = make_dataframe(spark, [make_hot_sale()], HOT_ROW)
    Warehouse(spark, tmp_path).load(hot_df, hot_df)
    commands.bootstrap(Warehouse(spark, tmp_path), "refreshed")
    for _ in range(2):
        commands.dashboard(Warehouse(spark, tmp_path), NOW)
    assert spark.table("refreshed.live_panels").count() == 8
    (path,) = tmp_path.glob("dashboards/live/*/rewrite=2/*/panel=top_products/*.json")
    assert json.loads(path.read_text()) == {"label": "Milk", "value": 1000}

    panels_df = commands.dashboard(Warehouse(spark, tmp_path), NOW + timedelta(days=1))
    zero_panels = [
        (name, 0) for name in ("revenue_today", "transactions_today", "units_today")
    ]
    for df in (panels_df, spark.table("refreshed.live_panels")):
        assert_rows(
            df.select("panel", "value"), [*zero_panels, ("avg_basket_today", None)]
        )


def test_refresh_scans_the_hot_table_once(spark, odd_dir):
    hourly_df = HOURLY.of(make_dataframe(spark, [make_hot_sale()], HOT_ROW))
    panels_df = panels.build_all_panels(
        exports.hot(spark, odd_dir), hourly_df, DashboardClock(NOW)
    )
    assert (
        panels_df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    )


def test_chart_lookback_window_spans_midnight(spark):
    midnight = datetime(2025, 3, 18)
    hot_df = make_dataframe(
        spark, [make_hot_sale(timestamp=midnight - timedelta(minutes=5))], HOT_ROW
    )
    panels_df = panels.build_all_panels(
        hot_df, HOURLY.of(hot_df), DashboardClock(midnight)
    ).filter("value > 0")
    assert_rows(
        panels_df.select("panel"),
        [("region_minute_revenue",), ("minute_transactions",)],
    )
