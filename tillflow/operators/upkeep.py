"""Scheduled table maintenance: retention, small file compaction and rollup backfills."""

import time
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import groupby

from pyspark.sql import functions as F

from tillflow.functions.times import EPOCH, MICROSECOND, Period, during, month_number_of
from tillflow.operators.rollups import COMPACTED_BEFORE, FOLLOWED_BATCHES, Rollup
from tillflow.sources.batches import Folder, TableSnapshot, Progress
from tillflow.sources.table import FolderSize, Table

RETENTION_DAYS = 90
# Compaction skips folders whose average file size is at or above this threshold.
SMALL_FILE_BYTES = 16 * 1024**2
# How long a backfill waits for an in-flight batch to commit to all of its tables.
BATCH_WAIT_SECONDS = 30
# Progress key whose value increases whenever expired rows are removed.
EXPIRIES = "expiries"

_RETENTION = "retention"


def get_retention_period(now: datetime, days: int = RETENTION_DAYS) -> Period:
    """Return the event time range that the hot table retains, including future-dated sales."""
    return Period(now - timedelta(days=days))


def expire(hot: Table, now: datetime, days: int = RETENTION_DAYS) -> list[str]:
    """Remove sales older than ``days`` from the hot table. Rollups keep their totals.

    Fully expired months are dropped without a scan. In the cutoff month, only the batches from the
    first to the last with expired rows are rewritten. Returns the replaced paths still on disk;
    once those are deleted, no file contains an expired row.
    """
    retention_period = get_retention_period(now, days)
    cutoff_month = month_number_of(retention_period.start)

    def replace_expired(
        snapshot: TableSnapshot, to_replace: list[Folder], to_read: list[Folder]
    ) -> None:
        cutoff = Progress(_RETENTION, (retention_period.start - EPOCH) // MICROSECOND)
        expiry_version = Progress(EXPIRIES, snapshot.last_rewrite + 1)
        hot.replace(
            snapshot,
            to_replace,
            during(hot.read(to_read), retention_period),
            cutoff,
            expiry_version,
        )

    snapshot = hot.listing()
    if expired_months := {
        folder.month for folder in hot.sizes(snapshot.in_months(range(cutoff_month)))
    }:
        replace_expired(snapshot, snapshot.in_months(expired_months), [])

    snapshot = hot.listing()
    cutoff_folders = snapshot.in_months([cutoff_month])
    expired = during(
        hot.read(cutoff_folders, with_batch=True), Period(end=retention_period.start)
    )
    min_batch, max_batch = expired.agg(
        F.min("first_batch"), F.max("first_batch")
    ).first()
    if min_batch is not None:
        to_rewrite = [
            folder
            for folder in cutoff_folders
            if min_batch <= folder.first <= max_batch
        ]
        replace_expired(snapshot, to_rewrite, to_rewrite)
    return hot.replaced_paths()


def get_expiry_cutoff(hot: TableSnapshot) -> datetime | None:
    """Return the cutoff last applied by :func:`expire`, or None if it has never removed sales."""
    return (
        EPOCH + hot.progress[_RETENTION] * MICROSECOND
        if _RETENTION in hot.progress
        else None
    )


def compact_files(table: Table, through_batch: int | None = None) -> list[str]:
    """Compact each partition's small files into fewer large ones, without changing any rows.

    Large files are not rewritten, so the cost of a run scales with the data added since the last.
    Batches after ``through_batch`` are skipped. Returns the replaced paths still on disk.
    """
    snapshot = table.listing()
    max_batch = snapshot.last_batch if through_batch is None else through_batch
    folders = [folder for folder in snapshot.folders if folder.last <= max_batch]
    for rewrite_count, group in enumerate(
        _find_compaction_groups(folders, table.sizes(folders))
    ):
        extra_columns = table.added_columns(group)
        expected_snapshot = snapshot._replace(
            last_rewrite=snapshot.last_rewrite + rewrite_count
        )
        table.replace(
            expected_snapshot,
            group,
            table.read(group, extra_columns),
            extra=extra_columns,
            rebalance=True,
        )
    return table.replaced_paths()


def backfill(rollup: Rollup, hot: Table, first_month: int, last_month: int) -> None:
    """Rebuild months of ``rollup`` from the hot table. Safe to run while a stream writes to both.

    Partly or fully expired months are rejected: the rollup is the only record of their totals.
    """
    rollup_snapshot, hot_snapshot = _get_consistent_snapshots(
        rollup.table, hot, Period.months(first_month, last_month).start
    )
    rollup.backfill(
        hot.read(hot_snapshot.folders), first_month, last_month, as_of=rollup_snapshot
    )


def _find_compaction_groups(
    folders: list[Folder], sizes: dict[Folder, FolderSize]
) -> list[list[Folder]]:
    """Find runs of consecutive small-file folders that hold more than one file in total.

    Runs bounded by the same large-file batches are grouped together across partitions.
    """
    large_folders = {
        f for f, size in sizes.items() if size.bytes >= size.files * SMALL_FILE_BYTES
    }
    groups = defaultdict(list)
    sorted_folders = sorted(folders, key=lambda folder: (folder.partition, folder))
    for _, partition_folders in groupby(
        sorted_folders, key=lambda folder: folder.partition
    ):
        run, lower_bound = [], None
        for folder in [*partition_folders, None]:
            if folder and folder not in large_folders:
                run.append(folder)
                continue
            if sum(sizes[f].files for f in run if f in sizes) > 1:
                groups[lower_bound, folder and folder.first] += run
            run, lower_bound = [], folder and folder.last
    return list(groups.values())


def _get_consistent_snapshots(
    rollup: Table, hot: Table, start: datetime
) -> tuple[TableSnapshot, TableSnapshot]:
    """Poll for snapshots in which each rollup batch is committed to both tables or to neither."""
    deadline = time.monotonic() + BATCH_WAIT_SECONDS
    while True:
        rollup_snapshot, hot_snapshot = rollup.listing(), hot.listing()
        if (get_expiry_cutoff(hot_snapshot) or start) > start:
            raise ValueError(f"sales of {start:%Y-%m} have expired from {hot.location}")
        hot_progress = {
            **hot_snapshot.progress,
            FOLLOWED_BATCHES: hot_snapshot.last_batch,
        }
        sources = rollup_snapshot.progress.keys() - {COMPACTED_BEFORE}
        if all(
            hot_progress.get(source) == rollup_snapshot.progress[source]
            for source in sources
        ):
            return rollup_snapshot, hot_snapshot
        if time.monotonic() >= deadline:
            raise TimeoutError(f"{rollup.location} is not in step with {hot.location}")
        time.sleep(0.1)
