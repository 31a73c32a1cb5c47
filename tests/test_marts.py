"""Test staging, merges and data marts across multiple runs."""

from dataclasses import replace
from datetime import timedelta

import pytest

from tests.compare import assert_rows
from tests.rows import (
    NOW,
    make_change,
    make_dataframe,
    make_hot_sale,
    make_message,
    make_sale,
    make_upload,
)
from tests.work import measured
from tillflow.operators import history, star_schema
from tillflow.operators.daily_mart import DailyMart
from tillflow.operators.dedup import DeduplicatedMessages
from tillflow.operators.uploads import StagingTable
from tillflow.operators.upserts import KeyedTable
from tillflow.schemas import CHANGE, COLD_SALE, HOT_ROW, LANDED_ROW, MESSAGE, UPLOAD
from tillflow.sources import exports
from tillflow.sources.layouts import Layout
from tillflow.sources.scratch import materialize
from tillflow.sources.table import Table
from tillflow.warehouse import Warehouse

DAYS = [NOW + timedelta(days=offset) for offset in range(4)]


def test_staging_is_idempotent_and_preserves_existing_rows(
    spark, tmp_path, either_join
):
    online_df = make_dataframe(spark, [make_hot_sale("online")] * 2, HOT_ROW)
    staging = StagingTable(spark, str(tmp_path))
    first_batch = [
        make_upload(1, make_sale("online")),
        make_upload(2, make_sale("a")),
        make_upload(3, make_sale(None)),
    ]
    backdated = make_upload(
        4, make_sale("a", product_name="Other"), uploaded_at=NOW - timedelta(days=1)
    )
    for rows in (
        first_batch,
        first_batch,
        [*first_batch, backdated, make_upload(5, make_sale("A"))],
    ):
        staging.admit(make_dataframe(spark, rows, UPLOAD), online_df)
    statuses = [
        "duplicate_online",
        "accepted",
        "invalid",
        "duplicate_upload",
        "accepted",
    ]
    assert_rows(
        staging.table.read().select("upload_row_id", "status"), enumerate(statuses, 1)
    )
    assert_rows(staging.accepted().select("transaction_id"), [("a",), ("A",)])


def test_staging_handles_null_keys_duplicates_and_empty_inputs(
    spark, tmp_path, either_join
):
    online_sales = [
        make_hot_sale(""),
        make_hot_sale(""),
        make_hot_sale(None),
        make_hot_sale("a", quantity=3),
    ]
    cases = [
        (make_upload(1, make_sale("")), "duplicate_online"),
        (make_upload(2, make_sale("")), "duplicate_online"),
        (make_upload(3, make_sale(None)), "invalid"),
        (make_upload(4, make_sale("a", timestamp=None)), "invalid"),
        *[
            (make_upload(5, make_sale("a")), "accepted"),
            (make_upload(6, make_sale("a")), "duplicate_upload"),
        ]
        * 2,
        (make_upload(6, make_sale("b")), "accepted"),
        (make_upload(7, make_sale("c")), "duplicate_upload"),
        (make_upload(8, make_sale("c"), uploaded_at=None), "accepted"),
    ]
    staging = StagingTable(spark, str(tmp_path))
    online_df = make_dataframe(spark, online_sales, HOT_ROW)
    staging.admit(make_dataframe(spark, [], UPLOAD), online_df)
    staging.admit(make_dataframe(spark, [row for row, _ in cases], UPLOAD), online_df)
    staging.admit(
        make_dataframe(spark, [make_upload(9, make_sale("d"))], UPLOAD),
        make_dataframe(spark, [], HOT_ROW),
    )
    expected = [(row["upload_row_id"], status) for row, status in cases] + [
        (9, "accepted")
    ]
    assert_rows(staging.table.read().select("upload_row_id", "status"), expected)


def make_sequential_rows(spark, row: dict, schema: str, count: int):
    """Return copies of ``row`` with transaction and upload row IDs from 1 to ``count``."""
    template_df = make_dataframe(spark, [row], schema).drop(
        "transaction_id", "upload_row_id"
    )
    df = template_df.selectExpr("*", f"explode(sequence(1L, {count})) AS upload_row_id")
    return materialize(df.selectExpr("*", "string(upload_row_id) AS transaction_id"))


def test_staging_shuffles_each_online_key_once(spark, tmp_path, without_broadcasts):
    online_df = make_sequential_rows(spark, make_hot_sale(), HOT_ROW, 1_000)
    staging = StagingTable(spark, str(tmp_path))
    with measured(spark) as metrics:
        staging.admit(
            make_dataframe(spark, [make_upload(1, make_sale("7"))], UPLOAD), online_df
        )
    assert_rows(staging.table.read().select("status"), [("duplicate_online",)])
    assert metrics.rows_shuffled < 1_100


def test_staging_shuffles_only_online_sales_for_dates_in_new_rows(
    spark, tmp_path, without_broadcasts
):
    timestamps = [
        DAYS[1].replace(hour=0, minute=0),
        DAYS[3].replace(hour=23, minute=59, second=59),
    ]
    middle_day_df = make_sequential_rows(
        spark, make_hot_sale(timestamp=DAYS[2]), HOT_ROW, 1_000
    ).drop("upload_row_id")
    online_df = middle_day_df.unionByName(
        make_dataframe(
            spark, [make_hot_sale(timestamp=ts) for ts in timestamps], HOT_ROW
        )
    )
    rows = [
        make_upload(n, make_sale(timestamp=ts))
        for n, ts in enumerate([DAYS[2], *timestamps])
    ]
    staging = StagingTable(spark, str(tmp_path))
    staging.admit(make_dataframe(spark, rows[:1], UPLOAD), online_df)
    with measured(spark) as metrics:
        staging.admit(make_dataframe(spark, rows, UPLOAD), online_df)
    statuses = ["accepted", "duplicate_online", "duplicate_online"]
    assert_rows(
        staging.table.read().select("upload_row_id", "status"), enumerate(statuses)
    )
    assert metrics.rows_shuffled < 100


def test_staging_joins_back_only_online_or_duplicate_keys(
    spark, tmp_path, without_broadcasts
):
    duplicate_df = make_dataframe(spark, [make_upload(1_001, make_sale("8"))], UPLOAD)
    uploads_df = make_sequential_rows(
        spark, make_upload(0, make_sale()), UPLOAD, 1_000
    ).unionByName(duplicate_df)
    staging = StagingTable(spark, str(tmp_path))
    with measured(spark) as metrics:
        staging.admit(uploads_df, make_dataframe(spark, [make_hot_sale("7")], HOT_ROW))
    rejected_df = (
        staging.table.read()
        .filter("status != 'accepted'")
        .select("upload_row_id", "status")
    )
    assert_rows(rejected_df, [(7, "duplicate_online"), (1_001, "duplicate_upload")])
    assert staging.accepted().count() == 999
    assert metrics.rows_shuffled < 2_100


def merge(warehouse: Warehouse, *sales: dict) -> None:
    landed_rows = [
        {"file_id": 1, "row_no": n, "landed_at": NOW, **row}
        for n, row in enumerate(sales)
    ]
    quarantine = warehouse.table("aside", history.LANDED_WITHOUT_ID)
    warehouse.historical.merge(
        make_dataframe(warehouse.spark, landed_rows, LANDED_ROW), quarantine
    )


def test_repeated_merge_and_compaction_leave_rows_unchanged(spark, tmp_path, odd_dir):
    historical = Warehouse(spark, tmp_path).historical
    quarantine = Table(spark, tmp_path / "aside", history.LANDED_WITHOUT_ID)
    landed_df = exports.landed(spark, odd_dir)
    historical.table.append(exports.history(spark, odd_dir))
    historical.merge(landed_df, quarantine)
    expected = historical.read([history.ORIGIN_FIELD]).collect()
    for step in (lambda: historical.merge(landed_df, quarantine), historical.fold) * 2:
        step()
        assert_rows(historical.read([history.ORIGIN_FIELD]), expected)
    assert_rows(historical.table.read(extra=[history.ORIGIN_FIELD]), expected)
    assert_rows(
        quarantine.read(), landed_df.filter("coalesce(transaction_id, '') = ''")
    )


@pytest.mark.parametrize("folds_between", [False, True])
def test_merge_replaces_only_previously_stored_rows(spark, tmp_path, folds_between):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.historical.table.append(
        make_dataframe(spark, [make_sale(quantity=1)], COLD_SALE)
    )
    merge(warehouse, make_sale(quantity=2))
    merge(warehouse, make_sale(quantity=3, region="DN"))
    if folds_between:
        warehouse.historical.fold()
    warehouse.historical.table.append(
        make_dataframe(spark, [make_sale(quantity=4)], COLD_SALE)
    )
    assert_rows(warehouse.historical.read().select("quantity"), [(3,), (4,)])
    warehouse.historical.compact()
    assert_rows(warehouse.historical.table.read().select("quantity"), [(3,), (4,)])


def test_single_row_batch_cost_is_independent_of_table_size(spark, tmp_path):
    schema = f"{MESSAGE}, {COLD_SALE}"
    single_row_df = materialize(
        make_dataframe(spark, [make_message(0, None) | make_sale("7")], schema)
    )
    costs = []
    for size in (300, 3_000):
        warehouse = Warehouse(spark, tmp_path / str(size))
        id_expr = (
            f"explode(transform(sequence(1, {size}), n -> string(n))) AS transaction_id"
        )
        sales_df = single_row_df.drop("transaction_id").selectExpr("*", id_expr)
        deduplicated = DeduplicatedMessages(spark, warehouse.path("firsts"))
        deduplicated.add(sales_df)
        warehouse.historical.table.append(sales_df)
        warehouse.corrected.corrections.add(
            sales_df.selectExpr("*", "1 change_seq", "false is_deleted")
        )
        with measured(spark) as metrics:
            deduplicated.add(single_row_df)
            merge(warehouse, make_sale("7"))
            warehouse.corrected.add(
                make_dataframe(spark, [make_change(2, "u", "7")], CHANGE)
            )
        costs.append(metrics)
    assert costs[0] == costs[1] and costs[0].rows_written == 3


def test_keyed_table_compacts_recent_batches(spark, tmp_path):
    table = Table(spark, tmp_path, Layout("key bigint, version bigint"))
    keyed_table = KeyedTable(table, ["key"], ["version"], fold_every=2)
    for version in (3, 1, 5, 2, 4):
        keyed_table.add(
            spark.createDataFrame(
                [(0, version), (version, version)], table.layout.columns
            )
        )
    assert [(folder.first, folder.last) for folder in table.listing().folders] == [
        (1, 2),
        (3, 4),
        (5, 5),
    ]
    keyed_table.fold()
    assert_rows(table.read(), [(0, 5), *((n, n) for n in range(1, 6))])


def test_gap_repair_backfills_missing_sales_once(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    backdated = {"timestamp": NOW - timedelta(days=2)}
    warehouse.historical.table.append(
        make_dataframe(spark, [make_sale("known")], COLD_SALE)
    )
    hot_sales = [
        make_hot_sale(tx_id, **backdated) for tx_id in ("known", "lost", "lost", "", "")
    ] + [make_hot_sale("new")]
    quarantine = warehouse.table("aside", history.HOT_WITHOUT_ID)
    for _ in range(2):
        warehouse.historical.repair(
            make_dataframe(spark, hot_sales, HOT_ROW), NOW, quarantine
        )
    assert_rows(
        warehouse.historical.read().select("transaction_id"),
        [("known",), *[("lost",)] * 2],
    )
    assert quarantine.read().count() == 2


def test_mart_rewrites_only_changed_date_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    rebuilt_mart = DailyMart(spark, str(tmp_path / "rebuilt"))
    mart = warehouse.daily_mart

    def refresh_and_get_rewritten_days(*changes: dict) -> list[int]:
        folders_before = set(mart.table.listing().folders)
        if changes:
            warehouse.corrected.add(make_dataframe(spark, changes, CHANGE))
        mart.refresh(warehouse.corrected)
        rebuilt_mart.refresh(warehouse.corrected, full=True)
        assert_rows(mart.read(), rebuilt_mart.read())
        changed_dates = {
            folder.values["date"]
            for folder in folders_before ^ set(mart.table.listing().folders)
        }
        return [
            index for index, day in enumerate(DAYS) if str(day.date()) in changed_dates
        ]

    sales = [
        make_sale("moved", timestamp=DAYS[0]),
        make_sale("stays", timestamp=DAYS[3]),
    ]
    warehouse.historical.table.append(make_dataframe(spark, sales, COLD_SALE))
    assert refresh_and_get_rewritten_days() == [0, 3]
    assert refresh_and_get_rewritten_days(
        make_change(2, "u", "moved", timestamp=DAYS[1])
    ) == [0, 1]
    assert (
        refresh_and_get_rewritten_days(make_change(1, "u", "moved", timestamp=DAYS[3]))
        == []
    )
    assert refresh_and_get_rewritten_days(
        make_change(3, "u", "moved", timestamp=DAYS[2])
    ) == [1, 2]
    warehouse.historical.table.append(
        make_dataframe(spark, [make_sale("later", timestamp=DAYS[3])], COLD_SALE)
    )
    assert refresh_and_get_rewritten_days() == [3]
    assert_rows(mart.read().select("tx_count", "refreshed"), [(1, True), (2, False)])

    merge(warehouse, make_sale("stays", timestamp=DAYS[3], total_amount=999.0))
    assert refresh_and_get_rewritten_days() == [3]
    merge(warehouse, make_sale("stays", timestamp=DAYS[1], total_amount=5.0))
    warehouse.compact(NOW)
    assert refresh_and_get_rewritten_days() == [1, 3]
    assert_rows(mart.read().select("revenue"), [(5.0,), (1000.0,), (1000.0,)])


def test_mart_refresh_reads_only_the_newly_loaded_date(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.historical.table.append(
        make_dataframe(spark, [make_sale(timestamp=DAYS[0])] * 500, COLD_SALE)
    )
    warehouse.daily_mart.refresh(warehouse.corrected)
    warehouse.historical.table.append(
        make_dataframe(spark, [make_sale(timestamp=DAYS[2])], COLD_SALE)
    )
    with measured(spark) as metrics:
        warehouse.daily_mart.refresh(warehouse.corrected)
    assert metrics.rows_read < 10
    assert_rows(warehouse.daily_mart.read().select("tx_count"), [(500,), (1,)])


@pytest.mark.parametrize("dimension", ["dim_date", "dim_product", "dim_outlet"])
def test_detects_missing_and_duplicate_dimension_rows(spark, odd_dir, dimension):
    star = star_schema.model(
        make_dataframe(spark, [make_hot_sale()], HOT_ROW),
        exports.catalog(spark, odd_dir),
    )
    dimension_df = getattr(star, dimension)
    for invalid_df in (dimension_df.limit(0), dimension_df.union(dimension_df)):
        assert (
            star_schema.find_broken_references(
                replace(star, **{dimension: invalid_df})
            ).count()
            == 1
        )
