"""Warehouse jobs run by a scheduler or an operator.

Each function is a command of :mod:`tillflow.cli`, and its parameters are the command's options.
Times are UTC; ``now`` defaults to the current time.
"""

import json
import time
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillflow import schemas
from tillflow.functions import sql_functions
from tillflow.functions.times import as_utc, parse_time_zone
from tillflow.operators import (
    envelope,
    forecast,
    history,
    metrics,
    panels,
    quality,
    requests,
    rollups,
    sql_panels,
    star_schema,
    upkeep,
)
from tillflow.operators.federation import HOT_WINDOW, Stores
from tillflow.operators.metric_requests import Request
from tillflow.operators.uploads import StagingTable
from tillflow.sources.database import DatabaseTable
from tillflow.sources.table import open_table_for_listing, publish
from tillflow.sources.topic import (
    Topic,
    read_parquet_stream,
    resolve_sink,
    resolve_topic,
)
from tillflow.streaming import runner
from tillflow.streaming.cold_path import TRIGGER_INTERVAL, ROWS_PER_FILE
from tillflow.streaming.delays import DelayAlerts
from tillflow.streaming.hot_path import BATCH_EVERY
from tillflow.streaming.monitor import IngestMonitor
from tillflow.warehouse import Warehouse


def bootstrap(warehouse: Warehouse, database: str = "sales") -> None:
    """Create the SQL database and its tables if missing. Later writes keep them up to date."""
    warehouse.bootstrap(database)


def intake(
    warehouse: Warehouse, submitted: str, topic: str, every: str | None = None
) -> None:
    """Validate request files as they arrive in a directory and publish the accepted sales."""
    rejected_table = warehouse.table("refused_requests", requests.REJECTED_REQUESTS)
    process_batch = partial(
        requests.admit,
        topic=resolve_sink(warehouse.spark, topic),
        refusals=rejected_table,
    )
    stream = read_parquet_stream(warehouse.spark, submitted, schemas.REQUEST)
    runner.finish(
        runner.start(stream, process_batch, warehouse.path("checkpoints/intake"), every)
    )


def hot_path(
    warehouse: Warehouse,
    topic: str,
    every: str = BATCH_EVERY,
    broken_limit: int | None = None,
    dedup_within: str | None = None,
    lenient: bool = False,
    live_views: bool = False,
    once: bool = False,
) -> None:
    """Stream the topic into the hot table and its rollups, and monitor consumer lag."""
    source = resolve_topic(topic)
    job = warehouse.start_hot_path(
        source,
        [view.add for view in warehouse.live_views if live_views],
        every=None if once else every,
        broken_limit=broken_limit,
        dedup_within=dedup_within,
        lenient=lenient,
    )
    _create_ingest_monitor(warehouse, source, "hot_path").watch(job)


def cold_path(
    warehouse: Warehouse,
    topic: str,
    every: str = TRIGGER_INTERVAL,
    rows_per_file: int = ROWS_PER_FILE,
    keep_new_fields: bool = False,
    once: bool = False,
) -> None:
    """Archive the topic, partitioned by sale hour, and monitor consumer lag."""
    source = resolve_topic(topic)
    warehouse.run_cold_path(
        source,
        every=None if once else every,
        rows_per_file=rows_per_file,
        keep_new_fields=keep_new_fields,
        wait=_create_ingest_monitor(warehouse, source, "cold_path").watch,
    )


def watch_delays(
    warehouse: Warehouse, samples: str, every: str | None = None
) -> DataFrame:
    """Evaluate offset samples as they arrive in a directory and return message delay alerts."""
    delays = DelayAlerts(warehouse.spark, warehouse.path("delays/sampled"))
    stream = read_parquet_stream(warehouse.spark, samples, schemas.OFFSET_SAMPLE)
    runner.finish(
        runner.start(stream, delays.add, warehouse.path("checkpoints/delays"), every)
    )
    return delays.read().filter("alert")


def load_history(warehouse: Warehouse) -> None:
    """Load the files landed since the last run into the historical table."""
    warehouse.historical.load(warehouse.landing)


def catch_up(
    warehouse: Warehouse, topic: str, now: datetime | None = None
) -> DataFrame:
    """Process the topic's backlog on both paths, load history, and report across both stores."""
    return warehouse.catch_up(resolve_topic(topic), _resolve_now(now) - HOT_WINDOW)


def repair_history(warehouse: Warehouse, cutoff: datetime | None = None) -> None:
    """Backfill missing historical sales from the hot table, by default those over a day old."""
    quarantine_table = warehouse.table("hot_without_id", history.HOT_WITHOUT_ID)
    warehouse.historical.repair(
        warehouse.hot.read(),
        cutoff or _resolve_now(None) - HOT_WINDOW,
        quarantine_table,
    )


def expire(
    warehouse: Warehouse, now: datetime | None = None, days: int = upkeep.RETENTION_DAYS
) -> DataFrame:
    """Remove sales past retention from the hot table and return the paths pending deletion."""
    return warehouse.expire(_resolve_now(now), days)


def compact(warehouse: Warehouse, now: datetime | None = None) -> DataFrame:
    """Compact small files and partial aggregates, and return the paths pending deletion."""
    return warehouse.compact(_resolve_now(now))


def backfill(
    warehouse: Warehouse,
    rollup: Literal["hourly", "product"],
    first_month: int,
    last_month: int,
) -> None:
    """Rebuild a rollup from the hot table for a range of months (YYYYMM, e.g. 202501)."""
    upkeep.backfill(getattr(warehouse, rollup), warehouse.hot, first_month, last_month)


def reconcile(
    warehouse: Warehouse, now: datetime | None = None, days: int = upkeep.RETENTION_DAYS
) -> DataFrame:
    """Return the hours within retention where the hourly rollup does not match the hot table."""
    retention_period = upkeep.get_retention_period(
        _resolve_now(now), days
    ).whole_hours()
    comparison_df = rollups.reconcile(
        warehouse.hourly.parts(), warehouse.hot.read(), retention_period
    )
    return comparison_df.filter("status != 'match'")


def published(warehouse: Warehouse, table: str) -> None:
    """Print a table's current data directories, for use by external readers."""
    stored_table = open_table_for_listing(warehouse.spark, warehouse.path(table))
    for folder in stored_table.listing().folders:
        print(stored_table.path(folder.name))


def retired(warehouse: Warehouse, table: str) -> None:
    """Print a table's replaced or expired paths that are still on disk."""
    for path in open_table_for_listing(
        warehouse.spark, warehouse.path(table)
    ).replaced_paths():
        print(path)


def dashboard(
    warehouse: Warehouse,
    now: datetime | None = None,
    minutes: int = 60,
    zone: str = "+00:00",
    repeat_seconds: int | None = None,
) -> DataFrame:
    """Refresh the eight panels of the live sales dashboard, once or until stopped."""
    output = warehouse.live_panels
    while True:
        clock = panels.DashboardClock(
            _resolve_now(now), timedelta(minutes=minutes), parse_time_zone(zone)
        )
        panels.refresh(warehouse.hot.read(), warehouse.hourly.parts(), clock, output)
        if repeat_seconds is None:
            return output.read()
        time.sleep(repeat_seconds)


def metrics_dashboard(
    warehouse: Warehouse, cutoff: datetime | None = None
) -> DataFrame:
    """Refresh the six standard panels. Without a cutoff, sales in both stores count twice."""
    output = warehouse.metric_panels
    sales_df = warehouse.model(cutoff).rows_for(
        Request(dimensions=["region", "category"])
    )
    metrics.refresh_dashboard(sales_df, output)
    return output.read()


def load_metrics(
    warehouse: Warehouse, request: str, cutoff: datetime | None = None
) -> DataFrame:
    """Run a JSON metrics request. Without a cutoff, sales in both stores count twice."""
    return warehouse.model(cutoff).load(Request.from_dict(json.loads(request)))


def stage_uploads(warehouse: Warehouse, uploads: str) -> DataFrame:
    """Load new rows from uploaded sheets into staging and count all staged rows by status."""
    staging = StagingTable(warehouse.spark, warehouse.path("staging"))
    staging.admit(
        _read_parquet(warehouse, uploads, schemas.UPLOAD), warehouse.hot.read()
    )
    return staging.table.read().groupBy("status").count()


def merge_history(warehouse: Warehouse, landed: str) -> None:
    """Upsert reprocessed landed rows into the historical table by transaction ID."""
    quarantine_table = warehouse.table("landed_without_id", history.LANDED_WITHOUT_ID)
    warehouse.historical.merge(
        _read_parquet(warehouse, landed, schemas.LANDED_ROW), quarantine_table
    )
    # Catalog readers see only the table's data files, so the merge cannot be left to compaction.
    if warehouse.historical.table.is_declared:
        warehouse.historical.fold()


def replay_history(warehouse: Warehouse, topic: str) -> None:
    """Replay all complete historical sales to a topic, keyed by region."""
    quarantine_table = warehouse.table("not_replayed", envelope.INCOMPLETE_SALES_LAYOUT)
    envelope.replay_sales(
        warehouse.historical.read(),
        resolve_sink(warehouse.spark, topic),
        quarantine_table,
    )


def apply_changes(warehouse: Warehouse, changes: str, every: str | None = None) -> None:
    """Merge change log files into the corrected sales as they arrive."""
    stream = read_parquet_stream(warehouse.spark, changes, schemas.CHANGE)
    checkpoint = warehouse.path("checkpoints/changes")
    runner.finish(runner.start(stream, warehouse.corrected.add, checkpoint, every))


def refresh_mart(
    warehouse: Warehouse, changes: str | None = None, full: bool = False
) -> None:
    """Rebuild the mart dates affected by loads, merges or corrections, or run a full refresh."""
    if changes:
        apply_changes(warehouse, changes)
    warehouse.daily_mart.refresh(warehouse.corrected, full=full)


def build_star(warehouse: Warehouse, catalog: str) -> DataFrame:
    """Build the star schema and its monthly mart from the hot table and the product catalog."""
    products_df = _read_parquet(warehouse, catalog, schemas.PRODUCT)
    return star_schema.build(warehouse.hot.read(), products_df, warehouse.path("star"))


def forecast_demand(
    warehouse: Warehouse,
    catalog: str,
    now: datetime | None = None,
    weeks: int = 2,
    keep_peaks: bool = False,
    any_growth: bool = False,
) -> DataFrame:
    """Write a daily demand forecast for each catalog product, starting today."""
    return forecast.write(
        warehouse.historical.read(),
        _read_parquet(warehouse, catalog, schemas.PRODUCT),
        _resolve_now(now).date(),
        weeks,
        warehouse.path("forecast"),
        max_peak=None if keep_peaks else forecast.MAX_PEAK_RATIO,
        max_growth=None if any_growth else forecast.MAX_WEEKLY_GROWTH,
    )


def check_history(warehouse: Warehouse, catalog: str) -> DataFrame:
    """Run the data quality tests on the historical table and write the report."""
    products_df = _read_parquet(warehouse, catalog, schemas.PRODUCT)
    report_df = quality.run_data_tests(warehouse.historical.read(), products_df)
    return publish(report_df, warehouse.path("data_tests"))


def federate(
    warehouse: Warehouse,
    url: str,
    table: str,
    slices: int = 8,
    settings: str | None = None,
) -> DataFrame:
    """Compare JDBC and historical table revenue. A JSON file may supply extra JDBC options."""
    options = json.loads(Path(settings).read_text()) if settings else {}
    hot_df = DatabaseTable(url, table, slices=slices, options=options).read(
        warehouse.spark
    )
    report_df = Stores(hot_df, warehouse.historical.read()).side_by_side(
        "region", "category"
    )
    return report_df.orderBy(desc("total_revenue"))


def sql(
    warehouse: Warehouse, query: str, now: datetime | None = None, minutes: int = 60
) -> DataFrame:
    """Run Spark SQL over the current stores; see the README for the views and extra functions."""
    return sql_functions.run(_prepare_sql_session(warehouse, now, minutes), query)


def sql_dashboard(
    warehouse: Warehouse, now: datetime | None = None, minutes: int = 60
) -> DataFrame:
    """Compute all 14 panels of both dashboards, with one SQL query per panel."""
    return sql_panels.run_panels(_prepare_sql_session(warehouse, now, minutes))


def _prepare_sql_session(
    warehouse: Warehouse, now: datetime | None, minutes: int
) -> SparkSession:
    sql_functions.register(
        warehouse.spark, _resolve_now(now), timedelta(minutes=minutes)
    )
    warehouse.create_temp_views()
    return warehouse.spark


def _create_ingest_monitor(
    warehouse: Warehouse, topic: Topic, group: str
) -> IngestMonitor:
    delays = DelayAlerts(warehouse.spark, warehouse.path(f"delays/{group}"))
    samples_path = warehouse.path(f"samples/{group}")
    return IngestMonitor(
        warehouse.spark, samples_path, topic, delays=delays, group=group
    )


def _read_parquet(warehouse: Warehouse, path: str, columns: str) -> DataFrame:
    return warehouse.spark.read.schema(columns).parquet(path)


def _resolve_now(now: datetime | None) -> datetime:
    return now or as_utc(datetime.now(UTC))
