"""Evaluate the demand forecast on holdout days against a weekly seasonal naive baseline."""

import math
from datetime import date, datetime, timedelta
from statistics import fmean

import pytest

from tests.compare import assert_rows, query_export
from tests.rows import make_dataframe, make_sale
from tillflow.operators import forecast
from tillflow.plans import marts
from tillflow.schemas import COLD_SALE

CUTOFF = datetime(2025, 3, 3)

LAST_WEEK_SQL = """
SELECT product_id, isodow(timestamp), coalesce(sum(quantity), 0) FROM pos_history
WHERE timestamp >= '2025-02-24' AND timestamp < '2025-03-03' GROUP BY 1, 2
"""


def demand(day: int) -> int:
    """Return units sold at a day offset from the cutoff: 3% weekly growth, doubled on weekends."""
    return round(1000 * 1.03 ** (day // 7) * (2 if day % 7 >= 5 else 1))


def make_daily_sales(days: range, **changes) -> list[dict]:
    return [
        make_sale(
            **{
                "quantity": demand(day),
                "timestamp": CUTOFF + timedelta(days=day),
                **changes,
            }
        )
        for day in days
    ]


def predicted(
    spark, sales: list[dict], product_ids: tuple[str, ...] = ("SKU_1",)
) -> list:
    catalog_df = make_dataframe(
        spark,
        [{"product_id": product_id} for product_id in product_ids],
        "product_id string",
    )
    training_df = forecast.build_training_data(
        make_dataframe(spark, sales, COLD_SALE), catalog_df, CUTOFF.date()
    )
    return sorted(forecast.predict(training_df, CUTOFF.date()).collect())


@pytest.mark.parametrize("export", ["sample_dir", "odd_dir"])
def test_forecast_is_no_worse_than_seasonal_naive_baseline(spark, request, export):
    data_dir = request.getfixturevalue(export)
    rows = marts.demand_forecast(spark, data_dir).collect()
    last_week = {row[:2]: row[2] for row in query_export(data_dir, LAST_WEEK_SQL)[1]}
    baseline = [
        last_week.get((row.product_id, row.date.isoweekday()), 0) for row in rows
    ]

    def rmse(predictions) -> float:
        pairs = zip(predictions, rows, strict=True)
        return math.sqrt(
            fmean((prediction - row.actual_units) ** 2 for prediction, row in pairs)
        )

    product_ids = [row[0] for row in query_export(data_dir, "FROM product_catalog")[1]]
    days = [date(2025, 3, day) for day in range(3, 17)]
    assert_rows(
        [row[:2] for row in rows],
        [(product_id, day) for product_id in product_ids for day in days],
    )
    assert all(0 <= row.forecast_units < math.inf for row in rows)
    assert rmse([row.forecast_units for row in rows]) <= rmse(baseline)


def test_forecast_captures_trend_and_weekly_seasonality(spark):
    units = [
        row.forecast_units for row in predicted(spark, make_daily_sales(range(-200, 0)))
    ]
    assert units == pytest.approx([demand(day) for day in range(14)], rel=0.01)


def test_forecast_is_robust_to_single_outlier(spark):
    outlier_sales = make_daily_sales(range(-10, -9), quantity=1_000_000)
    units = [
        row.forecast_units
        for row in predicted(spark, make_daily_sales(range(-200, 0)) + outlier_sales)
    ]
    assert sum(units) == pytest.approx(sum(map(demand, range(14))), rel=0.1)


def test_new_returned_and_unsold_products(spark):
    sales = make_daily_sales(range(-200, 0)) + make_daily_sales(
        range(-14, 0), product_id="new"
    )
    sales += make_daily_sales(range(-50, 0), product_id="returned", quantity=-1)
    rows = predicted(spark, sales, ("SKU_1", "new", "returned", "unsold"))
    first_day_units = {
        row.product_id: row.forecast_units for row in rows if row.date == CUTOFF.date()
    }
    expected = {"SKU_1": 1000, "new": 1000, "returned": 0, "unsold": 0}
    assert first_day_units == pytest.approx(expected, rel=0.02)


def test_ignores_sales_on_or_after_cutoff(spark):
    history = make_daily_sales(range(-60, 0))
    assert_rows(
        predicted(spark, history + make_daily_sales(range(14), quantity=9)),
        predicted(spark, history),
    )


def test_old_sales_have_small_but_nonzero_weight(spark):
    history = make_daily_sales(range(-300, 0))
    baseline = [row.forecast_units for row in predicted(spark, history)]
    for day in (-280, -20_000):
        units = [
            row.forecast_units
            for row in predicted(spark, history + make_daily_sales([day], quantity=50))
        ]
        assert units != baseline and units == pytest.approx(baseline, rel=0.01)


def test_peak_and_growth_caps_can_be_disabled(spark):
    doubling_sales = [
        row
        for day in range(-84, 0)
        for row in make_daily_sales([day], quantity=2 ** (12 + day // 7))
    ]
    sales_df = make_dataframe(spark, doubling_sales, COLD_SALE)
    catalog_df = make_dataframe(spark, [{"product_id": "SKU_1"}], "product_id string")
    training_df = forecast.build_training_data(
        sales_df, catalog_df, CUTOFF.date(), max_peak=None
    )
    rows = forecast.predict(
        training_df, CUTOFF.date(), weeks=1, max_growth=None
    ).collect()
    assert [row.forecast_units for row in rows] == pytest.approx([2**12] * 7, rel=0.01)
