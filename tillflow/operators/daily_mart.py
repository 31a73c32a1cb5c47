"""Daily totals by region over the corrected sales history, refreshed incrementally by date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, lit

from tillflow.functions.times import to_utc_date, is_in_dates
from tillflow.operators.changes import CorrectedSales
from tillflow.operators.totals import totals
from tillflow.sources.batches import Folder, Progress
from tillflow.sources.layouts import Layout
from tillflow.sources.scratch import staged
from tillflow.sources.table import Table

DAILY_MART_LAYOUT = Layout(
    columns=(
        "date date, region string, revenue double, units_sold bigint, tx_count bigint, "
        "refreshed boolean"
    ),
    partition_by={"date": "date"},
)

_REQUIRED_COLUMNS = (
    "transaction_id",
    "timestamp",
    "region",
    "quantity",
    "total_amount",
)
_HISTORY, _CORRECTIONS = "history", "corrections"


class DailyMart:
    """The daily mart table, partitioned by date. Null timestamps get their own partition."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = Table(spark, location, DAILY_MART_LAYOUT)

    def read(self) -> DataFrame:
        """Return totals by date and region; ``refreshed`` flags dates affected by corrections."""
        return self.table.read()

    def corrections_seen(self) -> int | None:
        """Return the last corrections batch applied to the mart, or None before the first build."""
        return self.table.listing().progress.get(_CORRECTIONS)

    def refresh(self, sales: CorrectedSales, *, full: bool = False) -> None:
        """Bring the mart up to date.

        Unless ``full`` is set, only dates affected by loads, merges or corrections since the last
        refresh are recomputed. Their partitions are replaced atomically, so an interrupted refresh
        leaves the mart unchanged.
        """
        snapshot = self.table.listing()
        corrections_snapshot = sales.corrections.table.listing()
        log_batch = sales.history.note_touched_dates()
        progress = Progress(_HISTORY, log_batch), Progress(
            _CORRECTIONS, corrections_snapshot.last_batch
        )
        if not full and all(marker.is_within(snapshot.progress) for marker in progress):
            return
        history = sales.history.read()
        corrections = sales.corrections.read(corrections_snapshot.folders)
        stale_folders, new_folders = snapshot.folders, corrections_snapshot.after(
            snapshot.progress.get(_CORRECTIONS, 0)
        )
        upserts = corrections.filter("NOT is_deleted")
        if snapshot.progress and new_folders is not None and not full:
            dates = sales.history.touched_dates(after=snapshot.progress[_HISTORY])
            dates |= _find_affected_dates(
                sales,
                sorted(set(corrections_snapshot.folders) - set(new_folders)),
                new_folders,
            )
            partition_values = {day and str(day) for day in dates}
            stale_folders = [
                folder
                for folder in stale_folders
                if folder.values["date"] in partition_values
            ]
            history = history.filter(is_in_dates("event_date", dates))
            upserts = upserts.filter(is_in_dates("date(timestamp)", dates))
        self.table.replace(
            snapshot,
            stale_folders,
            _compute_daily_totals(history, corrections, upserts),
            *progress
        )


def _find_affected_dates(
    sales: CorrectedSales, processed_folders: list[Folder], new_folders: list[Folder]
) -> set[date | None]:
    """Return the dates where new corrections add or remove rows, collecting one row per date."""
    if not new_folders:
        return set()
    previous_corrections = sales.corrections.read(processed_folders).selectExpr(
        "transaction_id", "struct(change_seq, is_deleted, timestamp) AS earlier"
    )
    effective_changes = (
        sales.corrections.read(new_folders)
        .select("transaction_id", "change_seq", "is_deleted", "timestamp")
        .join(previous_corrections, "transaction_id", "left")
        .filter("earlier IS NULL OR change_seq > earlier.change_seq")
    )
    with staged(effective_changes) as effective_changes:
        first_changes = effective_changes.filter("earlier IS NULL")
        timestamps = (
            sales.history.read()
            .join(first_changes, "transaction_id", "left_semi")
            .select("timestamp")
            .union(
                effective_changes.filter("NOT earlier.is_deleted").select(
                    "earlier.timestamp"
                )
            )
            .union(effective_changes.filter("NOT is_deleted").select("timestamp"))
        )
        return {
            day
            for (day,) in timestamps.select(to_utc_date("timestamp"))
            .distinct()
            .collect()
        }


def _compute_daily_totals(
    history: DataFrame, corrections: DataFrame, upserts: DataFrame
) -> DataFrame:
    removals = corrections.select("transaction_id", lit("removed").alias("fate"))
    rows = history.select(*_REQUIRED_COLUMNS).join(removals, "transaction_id", "left")
    rows = rows.unionByName(
        upserts.select(*_REQUIRED_COLUMNS, lit("added").alias("fate"))
    )
    subtotals = totals(rows, to_utc_date("timestamp").alias("date"), "region", "fate")
    flagged = subtotals.withColumn(
        "refreshed", count("fate").over(Window.partitionBy("date")) > 0
    )
    return totals(
        flagged.filter("fate IS DISTINCT FROM 'removed'"), "date", "region", "refreshed"
    )
