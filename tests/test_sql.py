"""Tests for warehouse SQL queries and the SQL functions used by dashboard panels."""

from datetime import date, datetime

import pytest

from tests.compare import assert_rows
from tests.rows import NOW
from tillflow import commands
from tillflow.functions import sql_functions
from tillflow.plans import dashboard, semantic
from tillflow.sources import exports
from tillflow.warehouse import Warehouse

# Falls in the daylight saving time gap of the test session's time zone.
TIMESTAMP_LITERAL = "TIMESTAMP_NTZ '2025-03-09 02:45:30.750'"
JSON_PAYLOAD_ARGS = """'{"payload": {"region": "HN", "quantity": -3}}', 'payload'"""


@pytest.fixture(scope="module")
def session(spark):
    sql_functions.register(spark, NOW)
    return spark


@pytest.mark.parametrize(
    ("call", "expected"),
    [
        (f"toStartOfDay({TIMESTAMP_LITERAL})", datetime(2025, 3, 9)),
        (f"toStartOfHour({TIMESTAMP_LITERAL})", datetime(2025, 3, 9, 2)),
        (f"toStartOfMinute({TIMESTAMP_LITERAL})", datetime(2025, 3, 9, 2, 45)),
        (f"toDateTime({TIMESTAMP_LITERAL})", datetime(2025, 3, 9, 2, 45, 30)),
        (f"toDate({TIMESTAMP_LITERAL})", date(2025, 3, 9)),
        ("toStartOfHour(NULL)", None),
        ("toYYYYMM(today())", 202503),
        ("now()", NOW),
        ("CURRENT_TIMESTAMP /* it's fixed */", NOW),
        ("'now()'", "now()"),
        ("current_date()", NOW.date()),
        ("timeFilter(rangeStart())", True),
        ("timeFilter(rangeStart() - INTERVAL 1 SECOND)", False),
        (
            "fromUnixTimestamp64Milli(1700000000123)",
            datetime(2023, 11, 14, 22, 13, 20, 123000),
        ),
        ("from_utf8(X'48FF49')", "H�I"),
        ("from_utf8('HN')", "HN"),
        (f"JSONExtractString({JSON_PAYLOAD_ARGS}, 'region')", "HN"),
        (f"JSONExtractString({JSON_PAYLOAD_ARGS}, 'pos_id')", ""),
        (f"JSONExtractInt({JSON_PAYLOAD_ARGS}, 'quantity')", -3),
        (f"JSONExtractUInt({JSON_PAYLOAD_ARGS}, 'quantity')", 0),
    ],
)
def test_sql_function_returns_expected_value(session, call, expected):
    assert_rows(sql_functions.run(session, f"SELECT {call}"), [(expected,)])


def test_raw_and_rollup_queries_return_same_panel(spark, tmp_path, odd_dir):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.load(exports.hot(spark, odd_dir), exports.history(spark, odd_dir))
    expected_df = dashboard.rt_revenue_by_category_share(spark, odd_dir).drop("share")
    for sql_fragment in (
        "sum(total_amount) FROM pos_transactions WHERE toDate(timestamp) = today()",
        "sum(revenue) FROM pos_hourly_agg WHERE toStartOfDay(hour) = today()",
    ):
        query = (
            f"SELECT from_utf8(category), {sql_fragment} GROUP BY from_utf8(category)"
        )
        assert_rows(commands.sql(warehouse, query, NOW), expected_df)


def test_sql_dashboard_matches_dataframe_results(spark, tmp_path, odd_dir):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.load(exports.hot(spark, odd_dir), exports.history(spark, odd_dir))
    realtime_df = dashboard.realtime_dashboard_refresh(spark, odd_dir)
    semantic_df = semantic.semantic_dashboard_refresh(spark, odd_dir)
    time_expr = f"if(contains(panel, '_by_'), NULL, TIMESTAMP_NTZ '{NOW}')"
    expected_df = realtime_df.selectExpr(
        "panel", "minute", "label", "double(value)"
    ).union(semantic_df.selectExpr("panel", time_expr, "label", "value"))
    assert_rows(commands.sql_dashboard(warehouse, NOW), expected_df)
