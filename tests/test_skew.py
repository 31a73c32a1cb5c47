"""Tests that a skewed key holding a third of all rows neither changes results nor overloads a task."""

import pytest

from tests.compare import assert_rows
from tests.rows import make_dataframe, make_hot_sale, make_sale, make_upload
from tests.work import measured
from tillflow.operators import quality, uploads
from tillflow.schemas import HOT_ROW, UPLOAD
from tillflow.sources.scratch import materialize

NUM_ROWS = 30_000


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark, without_broadcasts):
    """Scale Spark's adaptive query execution thresholds down to match the test data size."""
    overrides = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def copies(spark, row: dict, schema: str, first_id: int):
    """Replicate ``row`` so a third of the rows share one transaction ID and the rest are offset by ``first_id``."""
    numbered_df = make_dataframe(spark, [row], schema).selectExpr(
        "*", f"explode(sequence(0, {NUM_ROWS - 1})) n"
    )
    id_expr = f"if(n % 3 = 0, 'hot', string(n + {first_id})) AS transaction_id"
    base_df = numbered_df.drop("transaction_id", "upload_row_id").repartition(8)
    return materialize(
        base_df.selectExpr("*", id_expr, "bigint(n) AS upload_row_id").drop("n")
    )


@pytest.fixture(scope="module")
def online(spark):
    return copies(spark, make_hot_sale(), HOT_ROW, first_id=NUM_ROWS)


@pytest.fixture(scope="module")
def sheets(spark):
    return copies(spark, make_upload(0, make_sale()), UPLOAD, first_id=0)


def test_find_redeliveries_handles_skew(spark, online):
    with measured(spark) as metrics:
        assert_rows(
            quality.find_redeliveries(online).select("deliveries", "versions"),
            [(NUM_ROWS // 3, 1)],
        )
    assert metrics.most_shuffled_to_a_task < NUM_ROWS / 6


def test_dedup_rate_handles_skew(spark, online, sheets):
    with measured(spark) as metrics:
        assert_rows(
            uploads.dedup_rate(sheets, online), [(1, NUM_ROWS, 0, NUM_ROWS // 3, 1 / 3)]
        )
    assert metrics.most_shuffled_to_a_task < NUM_ROWS / 6


def test_staging_handles_skew(spark, tmp_path, online, sheets):
    staging = uploads.StagingTable(spark, str(tmp_path))
    with measured(spark) as metrics:
        staging.admit(sheets, online)
    status_counts_df = staging.table.read().groupBy("status").count()
    assert_rows(
        status_counts_df,
        [("duplicate_online", NUM_ROWS // 3), ("accepted", NUM_ROWS - NUM_ROWS // 3)],
    )
    assert metrics.most_shuffled_to_a_task < NUM_ROWS / 6
