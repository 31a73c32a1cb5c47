"""Tests for JDBC federation, Kafka record mapping and the SQL catalog."""

from datetime import timedelta
from types import SimpleNamespace

import pytest

from tests.compare import assert_rows
from tests.rows import MILLISECOND, NOW, make_dataframe, make_hot_sale, make_sale
from tillflow import commands
from tillflow.functions.times import during
from tillflow.operators import upkeep
from tillflow.schemas import COLD_SALE, HOT_ROW, SALE_FIELDS
from tillflow.sources import topic
from tillflow.warehouse import Warehouse


@pytest.fixture(scope="module")
def stored(spark):
    """Write sales to an embedded Derby database and return the DataFrame and JDBC URL."""
    timestamps = [
        None,
        NOW - MILLISECOND,
        *(NOW + timedelta(hours=hour) for hour in range(-9, 9)),
    ]
    rows = [
        make_sale(region=region, timestamp=ts)
        for ts in timestamps
        for region in ("HN", "HN ", "")
    ]
    sales_df = make_dataframe(spark, rows, COLD_SALE)
    jdbc_url = "jdbc:derby:memory:sales;create=true"
    sales_df.write.jdbc(jdbc_url, "sales")
    return sales_df, jdbc_url


def test_federate_combines_jdbc_table_with_history(spark, tmp_path, stored):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.historical.table.append(
        make_dataframe(spark, [make_sale(), make_sale(region=None)], COLD_SALE)
    )
    report_df = commands.federate(warehouse, stored[1], "sales").select(
        "region", "total_transactions"
    )
    assert_rows(report_df, [("HN", 21), ("HN ", 20), ("", 20), (None, 1)])


def test_kafka_records_map_to_messages_and_back(spark):
    records_df = spark.sql(
        "SELECT 3 AS partition, 7L AS offset, binary('{}') AS value, "
        "TIMESTAMP '2025-03-18 11:30:00Z' AS timestamp"
    )
    messages_df = topic.from_kafka_records(records_df)
    assert_rows(messages_df, [(3, 7, NOW, "{}")])
    keyed_df = messages_df.selectExpr("'HN' AS message_key", "raw")
    assert_rows(topic.to_kafka_records(keyed_df), [("HN", "{}")])


def test_kafka_backlog_is_reported_per_partition(spark):
    source_progress = SimpleNamespace(
        latestOffset='{"s": {"0": 9, "1": 4}}', endOffset='{"s": {"0": 7}}'
    )
    offsets = topic.resolve_topic("kafka://broker:9092/s").offsets(
        spark, source_progress, consumed=0
    )
    assert {partition: state.backlog for partition, state in offsets.items()} == {
        0: 2,
        1: 4,
    }


def test_bootstrap_keeps_catalog_in_sync_without_modifying_data(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "shop's sales")
    hot_df = make_dataframe(
        spark,
        [make_hot_sale("new"), make_hot_sale("old", timestamp=NOW - timedelta(200))],
        HOT_ROW,
    )
    warehouse.bootstrap("shop")
    assert spark.table("shop.hot").isEmpty()
    for _ in range(2):
        warehouse.load(
            hot_df,
            make_dataframe(
                spark, [make_sale(region=None), make_sale(region="")], COLD_SALE
            ),
        )
        assert (
            spark.table("shop.hot").count() == spark.table("shop.hourly").count() == 2
        )
        warehouse.bootstrap("shop")
    assert_rows(spark.table("shop.hot_sales"), hot_df.select(*SALE_FIELDS))
    assert_rows(spark.table("shop.historical").select("region"), [(None,), ("",)])

    upkeep.expire(Warehouse(spark, warehouse.location).hot, NOW)
    assert spark.table("shop.hot").count() == 1
    files_before = set(tmp_path.rglob("*.parquet"))
    warehouse.bootstrap("shop")
    assert_rows(spark.table("shop.hot_sales").select("transaction_id"), [("new",)])
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_bootstrap_does_not_overwrite_unrelated_table_with_same_name(spark, tmp_path):
    spark.sql("CREATE DATABASE taken")
    existing_df = spark.range(3).selectExpr("id", "id AS batch")
    existing_df.write.partitionBy("batch").saveAsTable("taken.hot")
    with pytest.raises(ValueError, match="does not stand for"):
        Warehouse(spark, tmp_path).bootstrap("taken")
    assert spark.table("taken.hot").count() == 3
