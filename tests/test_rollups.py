"""Tests that rollups match the raw sales totals regardless of batching or storage layout."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tests.compare import assert_rows
from tests.rows import NOW, make_dataframe, make_hot_sale
from tillflow.functions.times import Period
from tillflow.operators import rollups, upkeep
from tillflow.operators.rollups import HOURLY, PRODUCT_DAILY, Rollup
from tillflow.operators.totals import totals
from tillflow.schemas import HOT_ROW
from tillflow.sources import layouts
from tillflow.sources.batches import Progress
from tillflow.sources.table import Table

END_OF_JANUARY = datetime(2025, 1, 31, 23, 59, 59)


@pytest.fixture(autouse=True)
def no_running_stream(monkeypatch):
    """Disable the backfill wait, since no stream is running to complete a partially written batch."""
    monkeypatch.setattr(upkeep, "BATCH_WAIT_SECONDS", 0)


@pytest.fixture
def sales(spark):
    return make_dataframe(
        spark,
        [
            make_hot_sale(timestamp=END_OF_JANUARY),
            make_hot_sale(product_name="Renamed"),
        ],
        HOT_ROW,
    )


def get_transaction_counts(rollup: Rollup) -> list[int]:
    return [
        row.tx_count for row in rollup.read().orderBy(rollup.summary.grain).collect()
    ]


def test_revenue_is_exact_when_cents_exceed_int64(spark):
    amount = Decimal("9999999999999.99")
    sales_df = spark.range(50_001).selectExpr(
        f"CAST(if(id = 0, -0.07, {amount}) AS decimal(15,2)) AS total_amount",
        "1 AS quantity",
    )
    assert totals(sales_df).first().revenue == amount * 50_000 - Decimal("0.07")


def test_month_is_compacted_when_part_limit_is_exceeded(
    spark, tmp_path, sales, monkeypatch
):
    monkeypatch.setattr(rollups, "MAX_PARTS_PER_MONTH", 2)
    rollup = Rollup(spark, tmp_path, HOURLY)
    for batch_id in (0, 1, 2, 2, 3):
        rollup.add(sales, Progress("stream", batch_id))
    assert get_transaction_counts(rollup) == [4, 4]
    assert rollup.parts().count() == 4


def test_compaction_skips_open_months_and_preserves_totals(spark, tmp_path, sales):
    rollup = Rollup(spark, tmp_path, PRODUCT_DAILY)
    rollup.add(sales)
    rollup.add(sales)
    before_df = rollup.read()
    open_folders = rollup.table.listing().in_months([202503])
    rollup.compact_before(202503)
    compacted_listing = rollup.table.listing()
    rollup.compact_before(202503)
    assert rollup.table.listing() == compacted_listing
    assert_rows(rollup.read(), before_df)
    assert rollup.parts().count() == 3
    assert rollup.table.listing().in_months([202503]) == open_folders

    rollup.add(sales)
    rollup.compact_before(202503)
    assert (get_transaction_counts(rollup), rollup.parts().count()) == ([3, 3], 4)


def test_inserts_are_counted_once_regardless_of_refresh_times(spark, tmp_path, sales):
    for cutoff in (
        END_OF_JANUARY,
        NOW,
        NOW,
        END_OF_JANUARY,
        NOW + timedelta(seconds=1),
        NOW + timedelta(days=1),
    ):
        Rollup(spark, tmp_path, HOURLY).add_inserted(sales, cutoff)
    assert get_transaction_counts(Rollup(spark, tmp_path, HOURLY)) == [1, 1]


def test_follow_counts_appends_and_ignores_rewrites(spark, tmp_path, sales):
    hot_table = Table(spark, tmp_path / "hot", layouts.HOT)
    rollup = Rollup(spark, tmp_path / "r", HOURLY)
    for _ in range(3):
        hot_table.append(sales)
        upkeep.compact_files(hot_table)
        rollup.follow(hot_table)
    rollup.follow(hot_table)
    assert get_transaction_counts(rollup) == [3, 3]

    hot_table.append(sales)
    with pytest.raises(TimeoutError):
        upkeep.backfill(rollup, hot_table, 202501, 202501)
    rollup.follow(hot_table)
    upkeep.compact_files(hot_table)
    rollup.follow(hot_table)
    upkeep.backfill(rollup, hot_table, 202501, 202501)
    assert get_transaction_counts(rollup) == [4, 4]


def test_backfill_rebuilds_selected_months_without_data_loss_or_double_counting(
    spark, tmp_path, sales
):
    hot_table = Table(spark, tmp_path / "hot", layouts.HOT)
    rollup = Rollup(spark, tmp_path / "r", HOURLY)
    hot_table.append(sales, Progress("stream", 0))
    hot_table.append(sales, Progress("stream", 1))
    rollup.add(sales, Progress("stream", 1))
    upkeep.backfill(rollup, hot_table, 202412, 202502)
    rollup.compact_before(202503)
    upkeep.backfill(rollup, hot_table, 202412, 202502)
    assert get_transaction_counts(rollup) == [2, 1]

    hot_table.append(sales, Progress("stream", 2))
    with pytest.raises(TimeoutError):
        upkeep.backfill(rollup, hot_table, 202503, 202503)
    upkeep.expire(hot_table, NOW, days=30)
    with pytest.raises(ValueError, match="expired"):
        upkeep.backfill(rollup, hot_table, 202501, 202501)
    assert get_transaction_counts(rollup) == [2, 1]


def test_reconciliation_flags_mismatches_on_either_side(spark):
    shared_sales = [make_hot_sale(region="match"), make_hot_sale(region="differs")]
    raw_df = make_dataframe(
        spark, [*shared_sales, make_hot_sale(region="missing")], HOT_ROW
    )
    rollup_input_df = make_dataframe(
        spark,
        [*shared_sales, shared_sales[1], make_hot_sale(region="surplus")],
        HOT_ROW,
    )
    result_df = rollups.reconcile(
        HOURLY.of(rollup_input_df), raw_df, Period(datetime(2025, 1, 1))
    )
    assert_rows(
        result_df.select("region", "raw_tx_count", "tx_diff", "revenue_diff", "status"),
        [
            ("match", 1, 0, 0, "match"),
            ("differs", 1, 1, 1000, "differs"),
            ("missing", 1, -1, -1000, "missing"),
            ("surplus", 0, 1, 1000, "differs"),
        ],
    )
    with pytest.raises(ValueError, match="cannot be compared"):
        rollups.reconcile(HOURLY.of(rollup_input_df), raw_df, Period(NOW))
