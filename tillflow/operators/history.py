"""The historical sales table: loads, upserts, backfills, and filtered or point-in-time reads."""

import hashlib
from collections.abc import Collection, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, when
from pyspark.sql.types import StringType, StructField

from tillflow.functions.text import has_transaction_id
from tillflow.functions.times import Period, during, instant
from tillflow.operators import upkeep
from tillflow.operators.landing import LandingZone
from tillflow.operators.totals import Measure, total_columns
from tillflow.operators.upserts import last_per
from tillflow.schemas import HOT_ROW, LANDED_ROW, ACCEPTED_VALUES
from tillflow.sources.batches import Folder, TableSnapshot, Progress
from tillflow.sources.layouts import HISTORY, OTHER_PARTITION, Layout
from tillflow.sources.table import Table
from tillflow.streaming import runner

LANDED_WITHOUT_ID = Layout(LANDED_ROW)
HOT_WITHOUT_ID = Layout(HOT_ROW)
# 'landing' in rows from a merge, 'hot' in rows from a repair, and null in all others.
ORIGIN_FIELD = StructField("origin", StringType())

# A merged sale supersedes stored rows with the same id in batches up to ``through_batch``.
_MERGE_LAYOUT = Layout(
    f"{HISTORY.columns}, through_batch bigint",
    derived={**HISTORY.derived, **HISTORY.partition_by},
)
_LOADS, _MERGES = "loads", "merges"
_LATEST_SALE_TIME = Measure(
    "newest_sale", "timestamp_ntz", "max(timestamp)", combine="max"
)


class HistoryTable:
    """All loaded sales, partitioned by region and category.

    Upserts are merge-on-read, so their cost scales with the batch size. The latest rows are staged
    in ``merges`` and applied at read time until a scheduled :meth:`fold` writes them to the table.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.table = Table(spark, location, HISTORY)
        self.merges = Table(spark, f"{location}/_merges", _MERGE_LAYOUT)
        self._touched = Table(spark, f"{location}/_touched", Layout("date date"))

    def read(self, extra: Sequence[StructField] = ()) -> DataFrame:
        """Read sales with any ``extra`` columns, such as :data:`ORIGIN_FIELD` or added columns."""
        merge_snapshot = self.merges.listing()
        snapshot = self.table.listing()
        return self._overlaid(
            snapshot.folders, _get_pending_merges(snapshot, merge_snapshot), extra
        )

    def load(self, landing: LandingZone) -> None:
        """Append the files landed since the last load, without cleaning or deduplication.

        Spark's file source checkpoints its progress, so each file is loaded exactly once even if a
        run is interrupted. New columns in landed files are added without rewriting existing files.
        """
        if (sales := landing.stream()) is not None:
            extra = [
                field
                for field in sales.schema
                if field.name not in landing.layout.schema.names
            ]
            source_id = hashlib.sha256(landing.merged.location.encode()).hexdigest()[
                :16
            ]
            append = partial(self.table.append, extra=extra)
            runner.process_available(
                sales, append, self.table.path(f"_loads/{source_id}")
            )

    def merge(self, landed: DataFrame, quarantine: Table) -> None:
        """Upsert landed sales by transaction id, so reprocessed files create no duplicates.

        The most recently landed row replaces all stored rows with the same id. Rows without an id
        are written to ``quarantine`` exactly once.
        """
        row_key = ["file_id", "row_no"]
        without_id = landed.filter(~has_transaction_id())
        with_id = landed.filter(has_transaction_id())
        quarantine.append(without_id.join(quarantine.read(), row_key, "left_anti"))
        upserts = last_per(with_id, ["transaction_id"], ["landed_at", *row_key])
        through_batch = lit(self.table.listing().last_batch)
        self.merges.append(upserts.withColumn("through_batch", through_batch))

    def fold(self) -> None:
        """Apply pending merges by rewriting the partitions in which they add or remove rows."""
        merge_snapshot = self.merges.listing()
        snapshot = self.table.listing()
        if not (pending_merges := _get_pending_merges(snapshot, merge_snapshot)):
            return
        self.note_touched_dates()
        partition_columns = list(HISTORY.partition_by)
        upserts = self.merges.read(pending_merges)
        superseded = self.table.read(snapshot.folders).join(
            upserts, "transaction_id", "left_semi"
        )
        affected_partitions = set(
            superseded.select(partition_columns)
            .union(upserts.select(partition_columns))
            .distinct()
            .collect()
        )
        folders = [
            folder
            for folder in snapshot.folders
            if tuple(folder.values.values()) in affected_partitions
        ]
        extra = [
            ORIGIN_FIELD,
            *(
                field
                for field in self.table.added_columns(folders)
                if field != ORIGIN_FIELD
            ),
        ]
        merged = self._overlaid(folders, pending_merges, extra)
        self.table.replace(
            snapshot,
            folders,
            merged,
            Progress(_MERGES, merge_snapshot.last_batch),
            extra=extra,
        )
        self.merges.replace(
            merge_snapshot, merge_snapshot.folders, self.merges.read([])
        )

    def compact(self) -> None:
        """Log the affected dates, then apply pending merges and compact small files."""
        last_batch = self.table.listing().last_batch
        self.note_touched_dates()
        self.fold()
        upkeep.compact_files(self.table, last_batch)

    def repair(self, hot: DataFrame, cutoff: datetime, quarantine: Table) -> None:
        """Backfill hot sales before ``cutoff`` whose id is not in the history, keeping duplicates.

        Sales before ``cutoff`` without an id go to ``quarantine``. Both writes are idempotent.
        """
        snapshot = self.table.listing()
        eligible = during(hot, Period(end=cutoff))
        quarantined = quarantine.read()
        quarantine.append(
            eligible.filter(~has_transaction_id())
            .select(quarantined.columns)
            .exceptAll(quarantined)
        )
        existing_ids = self.read().select("transaction_id").distinct()
        missing = eligible.filter(has_transaction_id()).join(
            existing_ids, "transaction_id", "left_anti"
        )
        self.table.append(
            missing.withColumn("origin", lit("hot")),
            after=snapshot,
            extra=[ORIGIN_FIELD],
        )

    def note_touched_dates(self) -> int:
        """Log the dates affected by loads and merges, and return the log's last batch number."""
        log_progress = self._touched.listing().progress
        merge_snapshot = self.merges.listing()
        snapshot = self.table.listing()

        def log_dates(sales: DataFrame, progress: Progress) -> None:
            self._touched.append(
                sales.selectExpr("event_date AS date").distinct(), progress
            )

        if snapshot.last_batch > log_progress.get(_LOADS, 0):
            loaded = self.table.read(snapshot.after(log_progress.get(_LOADS, 0)))
            log_dates(loaded, Progress(_LOADS, snapshot.last_batch))
        if merge_snapshot.last_batch > log_progress.get(_MERGES, 0):
            versions = self.table.read(snapshot.folders).unionByName(
                self.merges.read(), True
            )
            new_upserts = self.merges.read(
                merge_snapshot.after(log_progress.get(_MERGES, 0))
            )
            log_dates(
                versions.join(new_upserts, "transaction_id", "semi"),
                Progress(_MERGES, merge_snapshot.last_batch),
            )
        return self._touched.listing().last_batch

    def touched_dates(self, after: int) -> set[date | None]:
        """Return the dates logged since batch ``after``. Only one row per date is collected."""
        logged_dates = self._touched.read(self._touched.listing().after(after))
        return {row.date for row in logged_dates.distinct().collect()}

    def _overlaid(
        self,
        folders: list[Folder],
        pending_merges: list[Folder],
        extra: Sequence[StructField],
    ) -> DataFrame:
        if not pending_merges:
            return self.table.read(folders, extra)
        base_rows = self.table.read(folders, extra, with_batch=True)
        versions = self.merges.read(pending_merges, with_batch=True)
        merge_keys = versions.selectExpr(
            "transaction_id AS _merged_id", "through_batch"
        )
        is_superseded = expr(
            "transaction_id = _merged_id AND first_batch <= through_batch"
        )
        upserts = last_per(versions, ["transaction_id"], ["first_batch"]).drop(
            "through_batch"
        )
        if ORIGIN_FIELD in extra:
            upserts = upserts.withColumn("origin", lit("landing"))
        unchanged = base_rows.join(merge_keys, is_superseded, "left_anti")
        return unchanged.unionByName(upserts, allowMissingColumns=True).drop(
            "first_batch"
        )


def _get_pending_merges(
    snapshot: TableSnapshot, merge_snapshot: TableSnapshot
) -> list[Folder]:
    return [
        folder
        for folder in merge_snapshot.folders
        if folder.last > snapshot.progress.get(_MERGES, 0)
    ]


def filter_by_values(sales: DataFrame, **filters: Collection[str]) -> DataFrame:
    """Return the sales that match one of the given values for every column in ``filters``.

    Partitions are pruned when the table is partitioned by a filtered column.
    """
    for column, values in filters.items():
        sales = sales.filter(col(column).isin(*values))
        if f"{column}_key" in sales.columns:
            keys = {
                value if value in ACCEPTED_VALUES[column] else OTHER_PARTITION
                for value in values
            }
            sales = sales.filter(col(f"{column}_key").isin(*keys))
    return sales


def as_of(sales: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the rows of an append-only table that were inserted at or before ``timestamp``."""
    return sales.filter(col("insert_time") <= instant(timestamp))


def totals_as_of(
    sales: DataFrame, timestamps: Sequence[datetime], *keys: str
) -> DataFrame:
    """Return totals and ``newest_sale`` per group as of each of the given ``timestamps``.

    Uses a single scan: rows are aggregated under the earliest timestamp at which they are visible,
    and only those partial aggregates are replicated for later timestamps.
    """
    timestamps = sorted(set(timestamps))
    cutoffs = [instant(timestamp) for timestamp in timestamps]
    first_seen = coalesce(
        *(when(col("insert_time") <= cutoff, cutoff) for cutoff in cutoffs)
    )
    partial_totals = (
        as_of(sales, timestamps[-1])
        .groupBy(first_seen.alias("first_seen"), *keys)
        .agg(*total_columns(sales, _LATEST_SALE_TIME))
    )
    return (
        partial_totals.withColumn("as_of", explode(array(*cutoffs)))
        .filter("as_of >= first_seen")
        .groupBy("as_of", *keys)
        .agg(*total_columns(partial_totals, _LATEST_SALE_TIME))
    )
