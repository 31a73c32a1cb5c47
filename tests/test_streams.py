"""Tests that streams reach the same state regardless of batching, ordering, restarts and replays."""

from datetime import timedelta
from itertools import permutations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_export
from tests.compare import assert_matches_sql, assert_rows
from tests.rows import (
    NOW,
    append_parquet_file,
    make_change,
    make_dataframe,
    make_hot_sale,
    make_message,
    make_sale,
)
from tests.work import measured
from tillflow.operators import envelope, topic_health
from tillflow.operators.dedup import DeduplicatedMessages
from tillflow.operators.rollups import HOURLY, PRODUCT_DAILY, Rollup
from tillflow.plans import streams_sql
from tillflow.schemas import CHANGE, COLD_SALE, HOT_ROW, MESSAGE, OFFSET_SAMPLE
from tillflow.sources import exports
from tillflow.sources.batches import Progress
from tillflow.sources.topic import FolderTopic, read_parquet_stream
from tillflow.streaming import cold_path, hot_path, live, runner
from tillflow.streaming.delays import DelayAlerts
from tillflow.streaming.delivery import deliver
from tillflow.streaming.monitor import IngestMonitor
from tillflow.warehouse import Warehouse


def split_into_three_files(directory: Path, table_name: str) -> str:
    """Split an edge-case export table into three files so related rows land in different batches."""
    rows = odd_export.build_tables()[table_name]
    for start in (2, 0, 1):
        append_parquet_file(directory, rows[start::3], exports.SCHEMAS[table_name])
    return str(directory)


def make_failing_handler(
    handler: runner.BatchHandler, batch_id: int
) -> runner.BatchHandler:
    """Wrap ``handler`` to fail after ``batch_id`` is written but before Spark commits it."""

    def handle_and_fail(batch_df, progress):
        handler(batch_df, progress)
        if progress.position == batch_id:
            raise RuntimeError("planned stop")

    return handle_and_fail


def expect_planned_stop():
    return pytest.raises(StreamingQueryException, match="planned stop")


@pytest.mark.parametrize(
    ("view_type", "settings", "sql"),
    [
        pytest.param(Rollup, [HOURLY], streams_sql.HOURLY_ROLLUP_STREAM, id="hourly"),
        pytest.param(
            Rollup, [PRODUCT_DAILY], streams_sql.PRODUCT_ROLLUP_STREAM, id="product"
        ),
        pytest.param(
            live.MinuteRevenue, [], streams_sql.LIVE_MINUTE_REVENUE_STREAM, id="minutes"
        ),
        pytest.param(
            live.Leaderboard, [], streams_sql.LIVE_TOP_PRODUCTS_STREAM, id="leaderboard"
        ),
        pytest.param(
            live.FreshnessAlerts, [], streams_sql.FRESHNESS_ALERT_STREAM, id="alerts"
        ),
    ],
)
def test_view_is_correct_across_batches_and_replay(
    spark, tmp_path, odd_dir, view_type, settings, sql
):
    inserts_df = read_parquet_stream(
        spark, split_into_three_files(tmp_path / "in", "pos_transactions"), HOT_ROW, 1
    )
    location = str(tmp_path / "view")
    checkpoint = str(tmp_path / "checkpoint")
    view = view_type(spark, location, *settings)
    with expect_planned_stop():
        runner.process_available(
            inserts_df, make_failing_handler(view.add, 1), checkpoint
        )
    restarted_view = view_type(spark, location, *settings)
    runner.process_available(inserts_df, restarted_view.add, checkpoint)
    assert_matches_sql(restarted_view.read(), sql, odd_dir)


def test_hot_path_recovers_from_failure_between_writes(spark, tmp_path, odd_dir):
    topic = FolderTopic(
        split_into_three_files(tmp_path / "topic", "pos_messages"),
        max_files_per_batch=1,
    )
    initial_warehouse = Warehouse(spark, tmp_path)
    handlers = [make_failing_handler(initial_warehouse.hourly.add, 0)]
    checkpoint = initial_warehouse.path("checkpoints/hot_path")
    with expect_planned_stop():
        tables = (initial_warehouse.hot, initial_warehouse.quarantine)
        runner.finish(
            hot_path.start(topic, *tables, checkpoint, followers=handlers, every=None)
        )
    assert (
        initial_warehouse.hourly.read().count()
        and not initial_warehouse.product.read().count()
    )

    warehouse = Warehouse(spark, tmp_path)
    runner.finish(warehouse.start_hot_path(topic, every=None))
    hot_df = warehouse.hot.read()
    actual_df = hot_df.drop("insert_time", "event_date")
    assert_matches_sql(actual_df, streams_sql.HOT_INGEST_STREAM, odd_dir)
    assert_rows(warehouse.hourly.read(), HOURLY.of(hot_df))
    assert_rows(warehouse.product.read(), PRODUCT_DAILY.of(hot_df))
    assert hot_df.filter("insert_time IS NULL").isEmpty()
    rejected_df = exports.messages(spark, odd_dir).join(
        hot_df, "topic_offset", "left_anti"
    )
    assert_rows(warehouse.quarantine.read().select(rejected_df.columns), rejected_df)
    for path in (tmp_path / "hot").rglob("*.parquet"):
        rows = pq.ParquetFile(path).read().to_pylist()
        sort_keys = [
            (row["region"], row["product_id"], row["timestamp"]) for row in rows
        ]
        assert sort_keys == sorted(sort_keys)


def test_too_many_malformed_messages_fail_batch_before_any_write(spark, tmp_path):
    messages = [
        make_message(0, make_sale()),
        make_message(1, "{"),
        make_message(2, None),
        make_message(3, "{}"),
    ]
    topic = FolderTopic(append_parquet_file(tmp_path / "in", messages, MESSAGE))
    warehouse = Warehouse(spark, tmp_path)
    with pytest.raises(StreamingQueryException, match="2 broken messages"):
        runner.finish(warehouse.start_hot_path(topic, every=None, broken_limit=1))
    assert warehouse.hot.read().isEmpty() and warehouse.quarantine.read().isEmpty()
    runner.finish(
        warehouse.start_hot_path(topic, every=None, broken_limit=2, lenient=True)
    )
    assert_rows(warehouse.hot.read().select("transaction_id"), [("t1",), ("",)])


# The malformed messages are synthetic test data.
@pytest.mark.parametrize(
    ("sales", "refused", "limit"),
    [(0, [], 0), (50, [], 0), (50, ["{}"], 0), (50, [None, "", "{", "{", "{}"], None)],
)
def test_batch_is_scanned_once_without_shuffle(spark, tmp_path, sales, refused, limit):
    messages = [
        make_message(offset, payload)
        for offset, payload in enumerate(refused + [make_sale()] * sales)
    ]
    for _ in range(3):
        input_dir = append_parquet_file(tmp_path / "in", messages, MESSAGE)
    batch_df = envelope.decode_hot(spark.read.schema(MESSAGE).parquet(input_dir))
    quarantine = Warehouse(spark, tmp_path).quarantine
    with measured(spark) as metrics:
        deliver([], quarantine, limit, batch_df, Progress("stream", 0))
    assert_rows(
        quarantine.read().select("raw"), [(payload,) for payload in refused * 3]
    )
    assert quarantine.listing().last_batch == (1 if refused else 0)
    # Spark also counts each cached block it reads as one input record.
    assert 3 * len(messages) <= metrics.rows_read <= 3 * len(messages) + 6
    assert metrics.rows_shuffled == 0


def test_hot_path_deduplicates_within_window_across_replay_and_restart(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    topic = FolderTopic(str(tmp_path / "in"))
    options = {"every": None, "dedup_within": "1 hour"}
    first_batch = [
        make_sale("a"),
        make_sale("a"),
        make_sale(""),
        make_sale(""),
        make_sale("b", quantity=-1),
    ]
    append_parquet_file(
        tmp_path / "in",
        [make_message(offset, row) for offset, row in enumerate(first_batch)],
        MESSAGE,
    )
    with expect_planned_stop():
        runner.finish(
            warehouse.start_hot_path(
                topic, [make_failing_handler(lambda *_: None, 0)], **options
            )
        )
    append_parquet_file(
        tmp_path / "in",
        [make_message(5, make_sale("a")), make_message(6, make_sale("b"))],
        MESSAGE,
    )
    runner.finish(warehouse.start_hot_path(topic, **options))
    assert_rows(
        warehouse.hot.read().select("transaction_id"), [("a",), ("",), ("",), ("b",)]
    )


def test_deduplication_keeps_late_first_deliveries_and_malformed_messages(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    late_fields = {"broker_time": NOW - timedelta(days=2)}
    batches = [
        [make_message(0, make_sale("new"))],
        [
            make_message(1, make_sale("old"), **late_fields),
            make_message(2, "{", **late_fields),
        ],
    ]
    for batch in batches:
        topic = FolderTopic(append_parquet_file(tmp_path / "in", batch, MESSAGE))
        runner.finish(
            warehouse.start_hot_path(topic, every=None, dedup_within="1 hour")
        )
    assert_rows(warehouse.hot.read().select("transaction_id"), [("new",), ("old",)])
    assert_rows(warehouse.quarantine.read().select("raw"), [("{",)])


@pytest.mark.parametrize(("files", "tasks"), [(4, None), (1, 4)])
def test_topic_is_consumed_by_multiple_tasks(spark, tmp_path, files, tasks):
    for start in range(files):
        append_parquet_file(
            tmp_path / "in",
            [make_message(n, make_sale()) for n in range(start, 40, files)],
            MESSAGE,
        )
    warehouse = Warehouse(spark, tmp_path)
    runner.finish(
        warehouse.start_hot_path(
            FolderTopic(str(tmp_path / "in"), tasks=tasks), every=None
        )
    )
    assert len(warehouse.hot.read().inputFiles()) == 4
    assert_rows(warehouse.hot.read().select("topic_offset"), [(n,) for n in range(40)])


def test_running_query_ingests_new_files(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    topic = FolderTopic(
        append_parquet_file(tmp_path / "in", [make_message(0, make_sale())], MESSAGE)
    )
    query = warehouse.start_hot_path(topic, every="200 milliseconds")
    try:
        query.processAllAvailable()
        append_parquet_file(tmp_path / "in", [make_message(1, make_sale())], MESSAGE)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(warehouse.hourly.read().select("tx_count"), [(2,)])


def test_deduplication_keeps_first_delivery_across_batches(
    spark, tmp_path, odd_dir, either_join
):
    topic = FolderTopic(
        split_into_three_files(tmp_path / "topic", "pos_messages"),
        max_files_per_batch=1,
    )
    deduplicated = DeduplicatedMessages(spark, str(tmp_path / "firsts"))
    stream_args = (Warehouse(spark, tmp_path).not_landed, str(tmp_path / "checkpoint"))
    with expect_planned_stop():
        runner.finish(
            cold_path.start_sales_stream(
                topic, make_failing_handler(deduplicated.add, 1), *stream_args
            )
        )
    runner.finish(cold_path.start_sales_stream(topic, deduplicated.add, *stream_args))
    columns = ("topic_partition", "topic_offset", "transaction_id", "total_amount")
    expected_sql = f"SELECT {', '.join(columns)} FROM ({streams_sql.DEDUP_STREAM})"
    assert_matches_sql(deduplicated.read().select(*columns), expected_sql, odd_dir)


def test_changes_apply_correctly_across_batches_and_replay(
    spark, tmp_path, odd_dir, either_join
):
    changes_df = read_parquet_stream(
        spark, split_into_three_files(tmp_path / "log", "pos_changes"), CHANGE, 1
    )
    corrected = Warehouse(spark, tmp_path).corrected
    checkpoint = str(tmp_path / "checkpoint")
    corrected.history.table.append(exports.history(spark, odd_dir))
    with expect_planned_stop():
        runner.process_available(
            changes_df, make_failing_handler(corrected.add, 1), checkpoint
        )
    corrected.corrections.fold()
    runner.process_available(changes_df, corrected.add, checkpoint)
    assert_matches_sql(corrected.read(), streams_sql.CHANGE_APPLY_STREAM, odd_dir)


def test_stale_update_does_not_undo_delete_and_corrections_apply_to_later_loads(
    spark, tmp_path
):
    corrected = Warehouse(spark, tmp_path).corrected
    corrected.history.table.append(
        make_dataframe(
            spark, [make_sale("a"), make_sale("a"), make_sale("b")], COLD_SALE
        )
    )
    original_listing = corrected.history.table.listing()
    for change in (
        make_change(5, "d", "a"),
        make_change(4, "u", "a"),
        make_change(5, "d", "a"),
    ):
        corrected.add(make_dataframe(spark, [change], CHANGE))
    assert_rows(corrected.read().select("transaction_id"), [("b",)])
    corrected.add(make_dataframe(spark, [make_change(6, "c", "a")], CHANGE))
    assert corrected.history.table.listing() == original_listing

    corrected.history.table.append(
        make_dataframe(spark, [make_sale("a"), make_sale("c")], COLD_SALE)
    )
    sales_df = corrected.read().select("transaction_id", "change_seq")
    assert_rows(sales_df, [("a", 6), ("b", None), ("c", None)])


def test_product_reenters_leaderboard_with_cumulative_revenue(spark, tmp_path):
    leaderboard = live.Leaderboard(spark, str(tmp_path), places=1)
    for name, amount, expected_leader in [
        ("a", 5, ("a", 5)),
        ("b", 6, ("b", 6)),
        ("a", 2, ("a", 7)),
    ]:
        leaderboard.add(
            make_dataframe(
                spark, [make_hot_sale(product_name=name, total_amount=amount)], HOT_ROW
            )
        )
        assert_rows(
            leaderboard.read().select("product_name", "revenue"), [expected_leader]
        )


def test_late_sales_are_routed_to_side_output(spark, tmp_path):
    view = live.MinuteRevenue(spark, str(tmp_path))
    sales = [
        make_hot_sale(f"{delay}", insert_time=NOW + timedelta(seconds=delay))
        for delay in (600, 601)
    ]
    view.add(make_dataframe(spark, sales, HOT_ROW))
    assert_rows(view.late.read().select("transaction_id"), [("601",)])


def test_monitor_tracks_backlog_across_restart(spark, tmp_path, caplog):
    topic = FolderTopic(str(tmp_path / "in"), max_files_per_batch=1)
    for num_files in (3, 1):
        for _ in range(num_files):
            append_parquet_file(
                tmp_path / "in",
                [make_message(0, make_sale()), make_message(1, "{")],
                MESSAGE,
            )
        monitor = IngestMonitor(spark, str(tmp_path / "samples"), topic, limit=4)
        monitor.watch(Warehouse(spark, tmp_path).start_hot_path(topic, every=None))
    batches_df = monitor.read().filter(
        "batch_id IS NOT NULL AND per_second > 0 AND delay_ms > 0"
    )
    assert_rows(
        batches_df.select("batch_id", "messages", "refused", "backlog", "alert"),
        [
            (0, 2, 1, 6, True),
            (1, 2, 1, 4, False),
            (2, 2, 1, 2, False),
            (3, 2, 1, 2, False),
        ],
    )
    assert "6 messages waited" in caplog.text


def make_sale_inserted_at(insert_minute: int, event_minute: int) -> dict:
    minute_offsets = {"insert_time": insert_minute, "timestamp": event_minute}
    return make_hot_sale(
        **{
            column: NOW + timedelta(minutes=offset)
            for column, offset in minute_offsets.items()
        }
    )


def test_windows_are_finalized_once_and_not_closed_by_clock_skew(spark, tmp_path):
    batches = [
        [make_sale_inserted_at(0, 0), make_sale_inserted_at(0, 600)],
        [make_sale_inserted_at(10, 0)],
        [make_sale_inserted_at(11, 11)],
    ]
    finalized = []
    for batch_id, batch in enumerate([*batches, [make_sale_inserted_at(700, 700)]]):
        for _ in range(2):
            view = live.FinalizedMinuteRevenue(spark, str(tmp_path))
            view.add(
                make_dataframe(spark, batch, HOT_ROW), Progress("stream", batch_id)
            )
        rows = view.read().select("minute", "tx_count").collect()
        finalized.append(
            sorted(((minute - NOW).seconds // 60, count) for minute, count in rows)
        )
    assert finalized == [[], [], [(0, 2)], [(0, 2), (11, 1), (600, 1)]]


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2] + [(2, 1, 0)])
def test_finalized_open_and_late_sales_sum_to_total_in_any_order(
    spark, tmp_path, order
):
    batches = [
        [make_sale_inserted_at(minute, minute + offset) for offset in (0, -11, 5)]
        for minute in (0, 20, 40)
    ]
    view = live.FinalizedMinuteRevenue(spark, str(tmp_path))
    for batch_index in order:
        view.add(make_dataframe(spark, batches[batch_index], HOT_ROW))
    windows = view.read().union(view.still_open()).collect()
    assert len({row.minute for row in windows}) == len(windows)
    assert sum(row.tx_count for row in windows) + view.late.read().count() == 9


def test_delay_alerts_are_correct_across_batches_and_replay(spark, tmp_path, odd_dir):
    input_dir = split_into_three_files(tmp_path / "in", "offset_samples")
    samples_df = read_parquet_stream(spark, input_dir, OFFSET_SAMPLE, 1)
    checkpoint = str(tmp_path / "done")
    with expect_planned_stop():
        runner.process_available(
            samples_df,
            make_failing_handler(DelayAlerts(spark, str(tmp_path)).add, 1),
            checkpoint,
        )
    delay_alerts = DelayAlerts(spark, str(tmp_path))
    runner.process_available(samples_df, delay_alerts.add, checkpoint)
    assert_matches_sql(
        delay_alerts.read(), streams_sql.TOPIC_DELAY_ALERT_STREAM, odd_dir
    )


def test_monitor_warns_on_cold_path_consumer_lag(spark, tmp_path, caplog):
    topic = FolderTopic(
        append_parquet_file(tmp_path / "in", [make_message(0, make_sale())], MESSAGE)
    )
    delay_alerts = DelayAlerts(
        spark, str(tmp_path / "delays"), max_delay=timedelta(milliseconds=1)
    )
    monitor = IngestMonitor(
        spark, str(tmp_path / "seen"), topic, delays=delay_alerts, group="cold_path"
    )

    def monitor_stalled_queries(*queries) -> None:
        runner.finish(*queries)
        append_parquet_file(tmp_path / "in", [make_message(1, make_sale())], MESSAGE)
        monitor.watch(*queries)
        monitor.watch(*queries)

    Warehouse(spark, tmp_path).run_cold_path(
        topic, every=None, wait=monitor_stalled_queries
    )
    alerts_df = delay_alerts.read().select("consumer_group", "backlog", "alert")
    assert_rows(alerts_df, [("cold_path", 1, False), ("cold_path", 1, True)])
    assert "in the topic for cold_path" in caplog.text


def test_audit_detects_missing_and_duplicate_messages(spark):
    def make_messages(*offsets: int):
        return make_dataframe(
            spark, [make_message(offset, None) for offset in offsets], MESSAGE
        )

    sent_df = make_messages(1, 2, 3, 4, 5)
    audit_df = topic_health.audit_delivery(
        sent_df, hot=make_messages(0, 1, 2, 2, 3), quarantine=make_messages(3, 4)
    )
    assert_rows(audit_df, [(0, 5, 4, 2, 1, 2)])
