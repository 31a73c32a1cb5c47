"""End-to-end CLI tests, from sales ingestion to reporting."""

import json
import uuid
from datetime import timedelta

import pytest

from tests.rows import NOW, append_parquet_file, make_change, make_sale, make_upload
from tillflow.cli import main
from tillflow.schemas import CHANGE, LANDED_ROW, PRODUCT, REQUEST, UPLOAD
from tillflow.warehouse import Warehouse


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command and returns its output rows."""

    def run_command(*args) -> list[dict]:
        output_dir = tmp_path / uuid.uuid4().hex
        main(["--output", str(output_dir), *map(str, args)])
        lines = [
            line
            for path in output_dir.glob("*.json")
            for line in path.read_text().splitlines()
        ]
        return [json.loads(line) for line in lines]

    return run_command


def test_end_to_end_from_requests_to_reports(spark, run, tmp_path, capsys):
    store = tmp_path / "store"
    topic = tmp_path / "topic"
    now_args = ("--now", NOW.isoformat())
    age_days = {"today": 0, "earlier": 5, "expired": 200}
    timestamps = {name: NOW - timedelta(days=age) for name, age in age_days.items()}
    bodies = [
        make_sale(name, timestamp=ts.isoformat()) for name, ts in timestamps.items()
    ]
    requests = [
        {"request_id": request_id, "received_at": NOW, "body": json.dumps(body)}
        for request_id, body in enumerate([*bodies, {}])
    ]
    run(
        "intake",
        store,
        append_parquet_file(tmp_path / "requests", requests, REQUEST),
        topic,
    )
    run("hot-path", store, topic, "--once", "--live-views", "--broken-limit", 100)
    run("cold-path", store, topic, "--once")
    run("load-history", store)
    (report,) = run("catch-up", store, topic, *now_args)
    assert (report["revenue_realtime"], report["revenue_historical"]) == (1000, 2000)

    (expired_partition,) = run("expire", store, *now_args)
    assert expired_partition["path"].endswith("event_month=202408")
    run("repair-history", store)
    run("compact", store, *now_args)
    run("backfill", store, "hourly", 202503, 202503)
    run("bootstrap", store, "--database", "from_cli")
    run("retired", store, "hot")
    assert "event_month=202408" in capsys.readouterr().out
    assert run("reconcile", store, *now_args) == []
    assert run("sql", store, "SELECT count(*) AS n FROM pos_transactions") == [{"n": 2}]
    assert run("sql", store, "SELECT sum(tx_count) AS n FROM pos_hourly_agg") == [
        {"n": 3}
    ]

    assert len(run("dashboard", store, *now_args, "--zone", "Asia/Ho_Chi_Minh")) == 8
    assert (
        len(run("dashboard", store, *now_args))
        == spark.table("from_cli.live_panels").count()
    )
    assert len(run("sql-dashboard", store, *now_args)) == 14
    assert len(run("metrics-dashboard", store, "--cutoff", "2025-03-17")) == 6
    metrics_query = json.dumps({"measures": ["transactionCount"]})
    assert run("load-metrics", store, metrics_query) == [{"tx_count": 5}]
    assert run("load-metrics", store, metrics_query, "--cutoff", "2025-03-17") == [
        {"tx_count": 3}
    ]

    uploads_dir = append_parquet_file(
        tmp_path / "sheets", [make_upload(1, make_sale("today"))], UPLOAD
    )
    assert run("stage-uploads", store, uploads_dir) == [
        {"status": "duplicate_online", "count": 1}
    ]
    changelog_dir = append_parquet_file(
        tmp_path / "log", [make_change(1, "d", "earlier")], CHANGE
    )
    run("apply-changes", store, changelog_dir)
    run("refresh-mart", store, "--changes", changelog_dir)
    assert Warehouse(spark, store).corrected.read().count() == 2
    assert Warehouse(spark, store).daily_mart.read().count() == 2

    catalog_dir = append_parquet_file(
        tmp_path / "catalog", [{"product_id": "SKU_1", "category": "x"}], PRODUCT
    )
    assert [row["tx_count"] for row in run("build-star", store, catalog_dir)] == [2]
    assert len(run("forecast-demand", store, catalog_dir, *now_args)) == 14
    landed_rows = [make_sale("today", region="hn", file_id=1, row_no=1, landed_at=NOW)]
    run(
        "merge-history",
        store,
        append_parquet_file(tmp_path / "landed", landed_rows, LANDED_ROW),
    )
    assert spark.table("from_cli.historical").filter("region = 'hn'").count() == 1
    report = run("check-history", store, catalog_dir)
    assert [row["test_name"] for row in report if not row["passed"]] == [
        "accepted_region"
    ]
    run("replay-history", store, tmp_path / "replayed")
    assert spark.read.parquet(str(tmp_path / "replayed")).count() == 3
    run("published", store, "dashboards/live")
    assert capsys.readouterr().out.count("panel=") == 8


def test_watch_delays_reports_alerts_from_offset_samples(run, tmp_path, odd_dir):
    alerts = run("watch-delays", tmp_path, f"{odd_dir}/offset_samples.parquet")
    assert alerts and all(row["delay_ms"] > 30_000 for row in alerts)


def test_runs_plan_on_export(run, odd_dir):
    daily_rows = run(
        "plan", "daily_trend_30d", odd_dir, "--now", "2025-01-31T06:00+07:00"
    )
    assert sorted(row["date"] for row in daily_rows) == [
        f"2025-01-{day:02}" for day in range(1, 31)
    ]


def test_rejects_unknown_plan(run, odd_dir):
    with pytest.raises(SystemExit):
        run("plan", "no_such_plan", odd_dir)
