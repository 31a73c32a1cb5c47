"""Test the cold path across runs: landing, schema evolution, compaction and historical loads."""

import time
from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_rows
from tests.rows import (
    NOW,
    append_parquet_file,
    make_envelope_json,
    make_dataframe,
    make_message,
    make_sale,
    extend_standard_schema,
)
from tests.test_table import delete, list_parquet_files
from tillflow.functions.times import Period
from tillflow.operators.landing import LandingZone
from tillflow.schemas import COLD_SALE, MESSAGE, SALE_FIELDS
from tillflow.sources.file_sink import FileSink
from tillflow.sources.layouts import identifier
from tillflow.sources.topic import FolderTopic
from tillflow.streaming import runner
from tillflow.warehouse import Warehouse


@pytest.fixture
def stores(spark, tmp_path):
    """Return a factory for Warehouse instances on the same path, simulating separate job runs."""
    return partial(Warehouse, spark, tmp_path)


@pytest.fixture
def send(tmp_path):
    """Return a function that publishes messages to the topic and returns the topic."""

    def publish_messages(*payloads) -> FolderTopic:
        rows = [
            make_message(offset, payload) for offset, payload in enumerate(payloads)
        ]
        return FolderTopic(append_parquet_file(tmp_path / "in", rows, MESSAGE))

    return publish_messages


def test_landing_limits_rows_per_file_and_writes_exactly_once(tmp_path, stores, send):
    for payloads in ([make_sale()] * 5, [make_sale(), "{"], []):
        stores().run_cold_path(send(*payloads), every=None, rows_per_file=2)
    files = (tmp_path / "landing/year=2025/month=03/day=18/hour=11").glob("*.parquet")
    assert sorted(pq.read_metadata(path).num_rows for path in files) == [1, 1, 2, 2]
    assert_rows(stores().not_landed.read().select("raw"), [("{",)])


@pytest.mark.parametrize("keep_new_fields", [False, True])
def test_topic_is_read_once_for_both_sales_and_rejects(
    tmp_path, stores, send, keep_new_fields
):
    # The malformed messages are synthetic test data.
    incomplete = make_envelope_json(
        make_sale(None, code="X"), extend_standard_schema(code="string")
    )
    payloads = [
        make_sale("a"),
        make_sale("a"),
        make_sale("", quantity=300),
        None,
        "",
        "{}",
        incomplete,
    ]
    input_row_counts = []

    def await_queries(*queries) -> None:
        runner.finish(*queries)
        input_row_counts.extend(
            batch.numInputRows for query in queries for batch in query.recentProgress
        )

    stores().run_cold_path(
        send(*payloads), every=None, keep_new_fields=keep_new_fields, wait=await_queries
    )
    landed_df = stores().landing.read().select("transaction_id", "quantity")
    assert_rows(landed_df, [("a", 2), ("a", 2), ("", 300)])
    assert_rows(
        stores().not_landed.read().select("raw", "reason"),
        [
            (None, "unparseable"),
            ("", "unparseable"),
            ("{}", "no_payload"),
            (incomplete, "missing"),
        ],
    )
    [path] = (tmp_path / "landing/year=2025").rglob("*.parquet")
    assert pq.read_schema(path).names == list(SALE_FIELDS)
    assert sum(input_row_counts) == len(payloads)


@pytest.mark.parametrize("keep_new_fields", [False, True])
@pytest.mark.parametrize("failing", ["sales", "refusals"])
def test_cold_path_recovers_from_failure_between_writes(
    stores, send, failing, keep_new_fields
):
    # The malformed message is synthetic test data.
    topic = send(make_sale("a"), make_sale("a"), "{")
    warehouse = stores()
    query_starts = []
    options = {"every": None, "keep_new_fields": keep_new_fields}

    def fail_write(*_) -> None:
        raise RuntimeError("planned stop")

    def await_queries(*queries) -> None:
        query_starts.append(queries)
        assert len(query_starts) == 1
        runner.finish(*queries)

    patch_target = (
        (FileSink, "add") if failing == "sales" else (warehouse.not_landed, "append")
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(*patch_target, fail_write)
        with pytest.raises(StreamingQueryException, match="planned stop"):
            warehouse.run_cold_path(topic, wait=await_queries, **options)
    row_counts = warehouse.landing.read().count(), warehouse.not_landed.read().count()
    assert row_counts == ((0, 1) if failing == "sales" else (2, 0))

    stores().run_cold_path(topic, **options)
    assert_rows(stores().landing.read().select("transaction_id"), [("a",), ("a",)])
    assert_rows(stores().not_landed.read().select("raw"), [("{",)])


def test_landing_scan_prunes_hour_partitions_outside_the_period(spark, tmp_path):
    landing_zone = LandingZone(spark, tmp_path)
    timestamps = [
        datetime(2024, 12, 31, 22, 30) + timedelta(minutes=30 * step)
        for step in range(6)
    ]
    landing_zone.append(
        make_dataframe(spark, [make_sale(timestamp=ts) for ts in timestamps], COLD_SALE)
    )
    for path in [
        *tmp_path.rglob("hour=22/*.parquet"),
        *tmp_path.rglob("hour=01/*.parquet"),
    ]:
        path.write_bytes(b"corrupted for the test, so that reading it would fail")
    result_df = landing_zone.read(Period(timestamps[2], timestamps[5]))
    assert_rows(result_df.select("timestamp"), [(ts,) for ts in timestamps[2:5]])


def test_compaction_preserves_rows_and_does_not_cause_duplicate_loads(
    spark, tmp_path, stores, send
):
    sales = [make_sale("")] * 5 + [make_sale(timestamp=datetime(2025, 4, 1))]
    stores().run_cold_path(send(*sales), every=None, rows_per_file=2)
    stores().historical.load(stores().landing)
    stores().run_cold_path(send(*sales), every=None, rows_per_file=2)
    stores().run_cold_path(send(make_sale(timestamp=datetime(2025, 1, 1))), every=None)
    landed_rows = stores().landing.read().collect()

    def count_input_files() -> int:
        return (
            stores().landing.read().selectExpr("input_file_name()").distinct().count()
        )

    assert count_input_files() == 9
    obsolete_paths = [row.path for row in stores().compact(NOW).collect()]
    compacted_listing = stores().landing.merged.listing()
    stores().compact(NOW)
    assert stores().landing.merged.listing() == compacted_listing
    assert spark.read.parquet(str(tmp_path / "landing/year=*")).count() == len(
        landed_rows
    )

    delete(obsolete_paths)
    assert len(list_parquet_files(tmp_path / "landing")) == 3
    assert_rows(stores().landing.read(), landed_rows)
    stores().historical.load(stores().landing)
    assert_rows(
        stores().historical.read().select(*SALE_FIELDS),
        [row[:11] for row in landed_rows],
    )


def test_schema_evolution_loads_declared_fields_of_any_name_into_history(
    spark, tmp_path, stores, send
):
    def ingest(*payloads) -> None:
        stores().run_cold_path(send(*payloads), every=None, keep_new_fields=True)
        stores().historical.load(stores().landing)

    stores().bootstrap("with_new_fields")
    ingest(make_sale("plain"))
    original_mtimes = {
        path: path.stat().st_mtime_ns
        for path in list_parquet_files(tmp_path / "historical")
    }
    field_types = {
        "points": "int32",
        "a.b `c`": "string",
        "Hour": "double",
        "tags": "array",
    }
    values = {"points": 3, "a.b `c`": "x", "Hour": 1.5, "tags": [1]}
    ingest(
        make_envelope_json(
            make_sale("declared", **values), extend_standard_schema(**field_types)
        ),
        make_envelope_json(make_sale("undeclared", **values)),
        make_envelope_json(
            make_sale("mistyped", points="3"), extend_standard_schema(**field_types)
        ),
    )
    ingest(
        make_envelope_json(
            make_sale("retyped", points="many"), extend_standard_schema(points="string")
        )
    )
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )
    stores().compact(NOW)

    columns = ["transaction_id", "points", "a.b `c`", "Hour_2", "tags", "points_2"]
    expected = [
        ("declared", 3, "x", 1.5, "[1]", None),
        ("retyped", *[None] * 4, "many"),
    ]
    expected += [
        (transaction_id, *[None] * 5)
        for transaction_id in ("plain", "undeclared", "mistyped")
    ]
    history_df = stores().historical.read(stores().historical.table.added_columns())
    for df in (
        stores().landing.read(),
        history_df,
        spark.table("with_new_fields.historical"),
    ):
        assert_rows(df.select(*map(identifier, columns)), expected)


def test_stream_restarts_on_new_field_and_writes_exactly_once(stores, send):
    query_starts = []

    def await_queries(*queries) -> None:
        query_starts.append(queries)
        try:
            queries[0].processAllAvailable()
            if len(query_starts) == 1:
                send(
                    make_sale("b"),
                    make_envelope_json(
                        make_sale("c", code="X"), extend_standard_schema(code="string")
                    ),
                )
                while queries[0].isActive:
                    time.sleep(0.05)
        finally:
            for query in queries:
                query.stop()
        runner.finish(*queries)

    options = {
        "every": "100 milliseconds",
        "keep_new_fields": True,
        "wait": await_queries,
    }
    stores().run_cold_path(send(make_sale("a")), **options)
    assert len(query_starts) == 2
    landed_df = stores().landing.read().select("transaction_id", "code")
    assert_rows(landed_df, [("a", None), ("b", None), ("c", "X")])
