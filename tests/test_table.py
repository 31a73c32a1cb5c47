"""Tests that table writes are atomic and idempotent, and that readers never see a row twice."""

import shutil
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows
from tests.rows import NOW, make_dataframe, make_hot_sale, make_sale
from tests.work import measured
from tillflow.functions.times import Period, during
from tillflow.operators import history, upkeep
from tillflow.operators.evolution import CatalogTable
from tillflow.schemas import COLD_SALE, HOT_ROW
from tillflow.session import run_concurrently
from tillflow.sources import layouts
from tillflow.sources.batches import Progress
from tillflow.sources.files import FileSystem
from tillflow.sources.layouts import Layout
from tillflow.sources.scratch import create_scratch_database, new_scratch_path
from tillflow.sources.table import Table, open_table_for_listing, publish

ID_LAYOUT = Layout("id bigint")


@pytest.fixture
def numbers(spark, tmp_path):
    """Return a factory that reopens the same table, simulating separate job runs."""
    return partial(Table, spark, tmp_path, ID_LAYOUT)


@pytest.fixture
def hot(spark, tmp_path):
    return partial(Table, spark, tmp_path, layouts.HOT)


def list_parquet_files(directory) -> set:
    return set(directory.rglob("*.parquet"))


def ids(table: Table, column: str = "id") -> list:
    return sorted(row[column] for row in table.read().collect())


def delete(paths) -> None:
    """Delete the paths reported by a job, simulating manual cleanup."""
    for path in (Path(uri.removeprefix("file:")) for uri in paths):
        shutil.rmtree(path) if path.is_dir() else path.unlink()


def test_missing_table_is_empty(numbers):
    assert ids(numbers()) == []


def test_replayed_write_is_skipped(spark, numbers):
    for source, position in [
        ("a", 0),
        ("a", 1),
        ("a", 1),
        ("a", 0),
        ("b", 0),
        ("a", 1),
    ]:
        numbers().append(spark.range(1), Progress(source, position))
    assert ids(numbers()) == [0, 0, 0]


def test_failed_write_leaves_table_unchanged(spark, tmp_path, numbers):
    numbers().append(spark.range(2))
    listing = numbers().listing()
    files = list_parquet_files(tmp_path)
    failing_df = (
        spark.range(100)
        .selectExpr("if(id < 99, id, raise_error('lost')) AS id")
        .coalesce(1)
    )
    for write in (
        partial(numbers().replace, listing, listing.folders),
        numbers().append,
    ):
        with pytest.raises(Exception, match="lost"):
            write(failing_df, Progress("a", 0))
    assert ids(numbers()) == [0, 1]
    assert (numbers().listing(), list_parquet_files(tmp_path)) == (listing, files)


def test_concurrent_appends_preserve_all_rows(spark, numbers):
    run_concurrently(
        spark, *(partial(numbers().append, spark.range(n, n + 1)) for n in range(6))
    )
    assert ids(numbers()) == list(range(6))


def test_append_cost_is_constant_as_table_grows(spark, numbers, monkeypatch):
    result_sizes = []
    for method_name in ("glob", "exists", "read_text", "write_text"):

        def record_call(fs, *args, original_method=getattr(FileSystem, method_name)):
            result = original_method(fs, *args)
            result_sizes.append(len(result) if isinstance(result, list | str) else 0)
            return result

        monkeypatch.setattr(FileSystem, method_name, record_call)
    table, costs = numbers(), []
    table.declare(create_scratch_database(spark, "aging")[0], "numbers")
    for batch_id in range(10, 22):
        result_sizes.clear()
        table.append(spark.range(1).coalesce(1), Progress("stream", batch_id))
        costs.append(list(result_sizes))
    assert costs[1] == costs[-1]


def test_replace_preserves_later_appends_and_rejects_stale_listing(spark, numbers):
    numbers().append(spark.range(1))
    listing = numbers().listing()
    numbers().append(spark.range(1, 2))
    with pytest.raises(FileExistsError):
        numbers().append(spark.range(7, 8), after=listing)
    numbers().replace(listing, listing.folders, spark.range(8, 9))
    with pytest.raises(FileExistsError):
        numbers().replace(listing, listing.folders, spark.range(9, 10))
    assert ids(numbers()) == [1, 8]


def test_replaced_paths_are_reported_and_safe_to_delete(spark, tmp_path, numbers):
    for batch_id in range(3):
        numbers().append(
            spark.range(batch_id, batch_id + 1), Progress("stream", batch_id)
        )
        files_before = list_parquet_files(tmp_path)
        replaced_paths = upkeep.compact_files(numbers())
        assert files_before <= list_parquet_files(tmp_path)
    assert (
        replaced_paths == open_table_for_listing(spark, str(tmp_path)).replaced_paths()
    )
    delete(replaced_paths)
    assert len(list_parquet_files(tmp_path)) == 1 and numbers().replaced_paths() == []
    for batch_id in (2, 3):
        numbers().append(
            spark.range(batch_id, batch_id + 1), Progress("stream", batch_id)
        )
    assert ids(numbers()) == [0, 1, 2, 3]


def test_publish_replaces_data_without_affecting_existing_readers(spark, tmp_path):
    previous_df = publish(spark.range(3), tmp_path)
    assert_rows(publish(spark.range(1), tmp_path), [(0,)])
    assert previous_df.count() == 3


def test_schema_and_partition_evolution_do_not_rewrite_files(spark, tmp_path):
    database, _ = create_scratch_database(spark, "evolving")
    table = CatalogTable(spark, f"{database}.old", layouts.HISTORY).create(
        str(tmp_path / "old")
    )
    table.insert(make_dataframe(spark, [make_sale("old")], COLD_SALE))
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in list_parquet_files(tmp_path)
    }
    daily_partitioning = layouts.by_accepted_values("region") | layouts.by_date(
        "timestamp"
    )
    for _ in range(2):
        evolved_table = table.with_column("promo_code", "string")
        new_table = evolved_table.continued_as(
            f"{database}.new", daily_partitioning, f"{tmp_path}/new", f"{database}.all"
        )
    new_sales = [
        make_sale("new", promo_code="X"),
        make_sale("past", timestamp=datetime(2025, 1, 1)),
    ]
    new_table.insert(
        make_dataframe(spark, new_sales, f"{COLD_SALE}, promo_code string")
    )

    today_df = during(spark.table(f"{database}.all"), Period.last_days(NOW, 1))
    assert_rows(
        today_df.select("transaction_id", "promo_code"), [("old", None), ("new", "X")]
    )
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )
    assert list(tmp_path.glob("*/region_key=HN/event_date=2025-03-18"))


def test_history_filter_prunes_partitions(spark, tmp_path):
    table = Table(spark, tmp_path, layouts.HISTORY)
    sales = [
        make_sale(str(region), region=region)
        for region in ("HN", "HN ", "", None, "HCM")
    ]
    table.append(make_dataframe(spark, sales, COLD_SALE))
    for path in tmp_path.glob("*/region_key=HCM/*/*.parquet"):
        path.write_bytes(b"corrupted for the test, so that reading it would fail")
    filtered_df = history.filter_by_values(
        table.read(), region=["HN", ""], category=["dairy"]
    )
    assert_rows(filtered_df.select("region"), [("HN",), ("",)])


def test_hot_compaction_sorts_rows_and_all_readers_see_each_row_once(
    spark, tmp_path, hot
):
    database, _ = create_scratch_database(spark, "compacted")
    hot().declare(database, "hot")
    regions = ["HN", "DN", "HCM", "BD"]
    for region in regions[:3]:
        hot().append(make_dataframe(spark, [make_hot_sale(region=region)], HOT_ROW))
    pre_compaction_dfs = [hot().read(), spark.table(f"{database}.hot")]
    assert len(upkeep.compact_files(hot())) == 3
    hot().append(make_dataframe(spark, [make_hot_sale(region=regions[3])], HOT_ROW))

    assert [df.count() for df in pre_compaction_dfs] == [3, 3]
    for df in (
        hot().read(),
        spark.table(f"{database}.hot"),
        spark.read.parquet(str(tmp_path)),
    ):
        assert_rows(df.select("region"), [(region,) for region in regions])
    assert (
        len(hot().read().inputFiles())
        == len(spark.table(f"{database}.hot").inputFiles())
        == 2
    )
    (compacted_file,) = list_parquet_files(tmp_path / "_rewritten")
    assert pq.ParquetFile(compacted_file).read()["region"].to_pylist() == sorted(
        regions[:3]
    )


def test_compaction_skips_large_files_and_merges_adjacent_small_files(
    spark, numbers, monkeypatch
):
    monkeypatch.setattr(upkeep, "SMALL_FILE_BYTES", 5_000)
    for num_rows in (1, 1, 50_000, 1, 1):
        numbers().append(spark.range(num_rows).coalesce(1))
    upkeep.compact_files(numbers())
    batch_ranges = [
        (folder.first, folder.last, folder.rewrite)
        for folder in numbers().listing().folders
    ]
    assert batch_ranges == [(1, 2, 1), (3, 3, 0), (4, 5, 2)]
    assert numbers().read().count() == 50_004


def test_expiry_is_idempotent_and_reports_all_paths_with_expired_rows(
    spark, tmp_path, hot
):
    cutoff = NOW - timedelta(days=90)
    timestamps = {
        "gone": cutoff - timedelta(milliseconds=1),
        "edge": cutoff,
        "1970": datetime(1970, 1, 1),
    }
    timestamps["future"] = NOW + timedelta(days=40)
    sales = [
        make_hot_sale(transaction_id, timestamp=timestamp)
        for transaction_id, timestamp in timestamps.items()
    ]
    hot().append(make_dataframe(spark, sales, HOT_ROW))
    hot().append(
        make_dataframe(spark, [make_hot_sale("untouched", timestamp=cutoff)], HOT_ROW)
    )
    replaced_paths = upkeep.expire(hot(), NOW)
    listing_after_expiry = hot().listing()

    assert (
        upkeep.expire(hot(), NOW) == replaced_paths
        and hot().listing() == listing_after_expiry
    )
    assert "batch=2/event_month=202412" in [
        folder.name for folder in listing_after_expiry.folders
    ]
    assert spark.read.parquet(str(tmp_path)).count() == 5
    delete(replaced_paths)
    assert ids(hot(), "transaction_id") == ["edge", "future", "untouched"]
    assert (
        sum(pq.read_metadata(path).num_rows for path in list_parquet_files(tmp_path))
        == 3
    )


def test_scratch_paths_are_unique_and_on_shared_storage(spark):
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("layout", [layouts.HOT, layouts.HISTORY])
def test_period_filter_skips_files_for_other_days_in_same_month(
    spark, tmp_path, layout
):
    table = Table(spark, tmp_path, layout)
    for days_ago in (0, 1):
        table.append(
            make_dataframe(
                spark,
                [make_hot_sale(timestamp=NOW - timedelta(days_ago))] * 50,
                HOT_ROW,
            )
        )
    with measured(spark) as metrics:
        assert during(table.read(), Period.last_days(NOW, 1)).count() == 50
    assert metrics.rows_read == 50
