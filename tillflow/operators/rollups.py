"""Incremental rollup tables that handle arbitrarily late-arriving sales.

Each batch appends its own partial aggregates, which are merged on read. Update cost therefore
scales with the batch rather than the table, and no streaming state or watermark is needed.
"""

from collections import Counter
from collections.abc import Collection, Container
from contextlib import suppress
from dataclasses import dataclass
from datetime import date, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillflow.functions.money import coalesce_zero
from tillflow.functions.times import (
    ALL_TIME,
    EPOCH,
    MICROSECOND,
    Period,
    to_utc_date,
    during,
    floor_time,
    month_number_of,
    is_in_dates,
)
from tillflow.operators.totals import EXACT_REVENUE, TX_COUNT, UNITS_SOLD, Measure
from tillflow.schemas import MONEY_TOTAL
from tillflow.sources.batches import TableSnapshot, Progress
from tillflow.sources.layouts import Layout, by_month
from tillflow.sources.table import Table

# Compaction runs often enough to cap each month at roughly this many batches of partial aggregates.
MAX_PARTS_PER_MONTH = 16
# The only rollup progress key that does not track an input source.
COMPACTED_BEFORE = "compacted_before"
# Progress key for the last batch processed from the rollup's source table.
FOLLOWED_BATCHES = "followed_batches"


@dataclass(frozen=True)
class RollupSpec:
    """Rollup definition: ``measures`` grouped by ``dimensions`` and ``time`` at a given ``grain``.

    ``labels`` are descriptive string columns that are not part of the key. If a key has several
    values for a label, the maximum is used, so the result is independent of arrival order.
    """

    grain: Literal["minute", "hour", "date"]
    dimensions: tuple[str, ...]
    measures: tuple[Measure, ...] = (EXACT_REVENUE, UNITS_SOLD, TX_COUNT)
    labels: tuple[str, ...] = ()
    time: str = "timestamp"

    @property
    def keys(self) -> list[str]:
        return [self.grain, *self.dimensions]

    @property
    def layout(self) -> Layout:
        columns = [
            f"{self.grain} {'date' if self.grain == 'date' else 'timestamp_ntz'}",
            *(f"{name} string" for name in (*self.dimensions, *self.labels)),
            *(f"{measure.name} {measure.data_type}" for measure in self.measures),
            "event_month int",
        ]
        return Layout(", ".join(columns), by_month(self.grain), sort_by=[self.grain])

    def parts_of(self, sales: DataFrame, *extra_keys: str) -> DataFrame:
        """Compute partial aggregates of ``sales``, grouped by keys, labels and any ``extra_keys``.

        Grouping by the labels keeps the aggregation hash-based; their maximum would need a sort.
        """
        time_bucket = (
            to_utc_date(self.time)
            if self.grain == "date"
            else floor_time(self.time, self.grain)
        )
        grouped = sales.withColumn(self.grain, time_bucket).groupBy(
            *self.keys, *self.labels, *extra_keys
        )
        return grouped.agg(*(measure.over_sales() for measure in self.measures))

    def merge(self, partial_aggs: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key."""
        return partial_aggs.groupBy(self.keys).agg(
            *(F.max(label).alias(label) for label in self.labels),
            *(measure.over_parts() for measure in self.measures),
        )

    def of(self, sales: DataFrame) -> DataFrame:
        """Aggregate ``sales`` to one row per key."""
        return self.merge(self.parts_of(sales)) if self.labels else self.parts_of(sales)


HOURLY = RollupSpec("hour", ("region", "category"))
PRODUCT_DAILY = RollupSpec("date", ("category", "product_id"), labels=("product_name",))


class Rollup:
    """An aggregate table defined by a :class:`RollupSpec` and partitioned by month."""

    def __init__(self, spark: SparkSession, location: str, summary: RollupSpec):
        self.summary = summary
        self.table = Table(spark, location, summary.layout)

    def read(self, period: Period = ALL_TIME) -> DataFrame:
        """Return one row per key whose time bucket starts within ``period``."""
        return self.summary.merge(self.parts(period))

    def parts(self, period: Period = ALL_TIME) -> DataFrame:
        """Return unmerged partial aggregates, for callers that roll them up to a coarser grain."""
        return during(self.table.read(), period, self.summary.grain)

    def add(
        self,
        sales: DataFrame,
        progress: Progress | None = None,
        after: TableSnapshot | None = None,
    ) -> None:
        """Append partial aggregates of ``sales``, unless ``progress`` is already committed."""
        batch_id = self.table.append(
            self.summary.parts_of(sales), progress, after=after
        )
        if batch_id % (MAX_PARTS_PER_MONTH + 1) == 0:
            folders_per_month = Counter(
                folder.month for folder in self.table.listing().folders
            )
            # A conflict with a concurrent rewrite only defers compaction.
            with suppress(FileExistsError):
                self.compact(
                    {month for month, count in folders_per_month.items() if count > 1}
                )

    def add_inserted(self, hot: DataFrame, before: datetime) -> None:
        """Add the rows inserted between the previous call's ``before`` and this call's.

        All inserts with a timestamp earlier than ``before`` must have completed.
        """
        snapshot = self.table.listing()
        last_cutoff = snapshot.progress.get("insert_time")
        insert_period = Period(
            None if last_cutoff is None else EPOCH + last_cutoff * MICROSECOND, before
        )
        progress = Progress("insert_time", (before - EPOCH) // MICROSECOND)
        self.add(hot.filter(insert_period.covers("insert_time")), progress, snapshot)

    def follow(self, source: Table) -> TableSnapshot:
        """Add the batches appended to ``source`` since the last call and return its snapshot.

        The rollup is fully rebuilt if new batches were compacted with already processed ones.
        """
        rollup_snapshot = self.table.listing()
        source_snapshot = source.listing()
        last_processed = rollup_snapshot.progress.get(FOLLOWED_BATCHES, 0)
        progress = Progress(FOLLOWED_BATCHES, source_snapshot.last_batch)
        if (new_folders := source_snapshot.after(last_processed)) is None:
            rebuilt = self.summary.of(source.read(source_snapshot.folders))
            self.table.replace(
                rollup_snapshot, rollup_snapshot.folders, rebuilt, progress
            )
        elif source_snapshot.last_batch > last_processed:
            self.add(source.read(new_folders), progress, rollup_snapshot)
        return source_snapshot

    def backfill(
        self,
        sales: DataFrame,
        first_month: int,
        last_month: int,
        as_of: TableSnapshot | None = None,
    ) -> None:
        """Recompute and overwrite the months from ``first_month`` through ``last_month``.

        Batches added after the ``as_of`` snapshot are preserved, so ``sales`` must exclude them.
        """
        snapshot = as_of or self.table.listing()
        rebuilt = self.summary.of(during(sales, Period.months(first_month, last_month)))
        self.table.replace(
            snapshot, snapshot.in_months(range(first_month, last_month + 1)), rebuilt
        )

    def recount(
        self,
        as_of: TableSnapshot,
        sales: DataFrame,
        dates: Collection[date | None],
        *progress: Progress,
    ) -> None:
        """Like :meth:`backfill`, but for individual ``dates``; no other ``event_date`` is read."""
        folders = as_of.in_months({month_number_of(day) if day else 0 for day in dates})
        unchanged = self.table.read(folders).filter(
            ~is_in_dates(f"date({self.summary.grain})", dates)
        )
        rebuilt = self.summary.of(sales.filter(is_in_dates("event_date", dates)))
        self.table.replace(
            as_of, folders, rebuilt.union(unchanged.select(rebuilt.columns)), *progress
        )

    def compact(self, months: Container[int], *progress: Progress) -> None:
        """Compact ``months`` to one row per key. Readers see the same totals throughout."""
        snapshot = self.table.listing()
        if folders := snapshot.in_months(months):
            merged = self.summary.merge(self.table.read(folders))
            self.table.replace(snapshot, folders, merged, *progress)

    def compact_before(self, open_month: int) -> None:
        """Compact the closed months before ``open_month``.

        A previously compacted month is rewritten only if it has received late-arriving sales.
        """
        snapshot = self.table.listing()
        compacted_before = snapshot.progress.get(COMPACTED_BEFORE, 0)
        folders_per_month = Counter(
            folder.month for folder in snapshot.in_months(range(open_month))
        )
        months = {
            month
            for month, count in folders_per_month.items()
            if count > 1 or month >= compacted_before
        }
        self.compact(months, Progress(COMPACTED_BEFORE, open_month))


def reconcile(hourly: DataFrame, sales: DataFrame, period: Period) -> DataFrame:
    """Return hourly rollup totals minus raw ``sales`` totals, per key on either side in ``period``.

    ``status`` is ``missing`` if the rollup lacks the key, otherwise ``match`` or ``differs``. The
    period must be aligned to hour boundaries and fall within the raw table's retention window.
    """
    if not period.on_whole_hours:
        raise ValueError(f"hourly totals cannot be compared over {period}")
    stored = HOURLY.merge(during(hourly, period, "hour")).alias("stored")
    raw = HOURLY.of(during(sales, period)).alias("raw")
    tx_diff, units_diff, revenue_diff = (
        coalesce_zero(f"stored.{name}") - coalesce_zero(f"raw.{name}")
        for name in ("tx_count", "units_sold", "revenue")
    )
    status = (
        when(col("stored.tx_count").isNull(), "missing")
        .when((tx_diff == 0) & (units_diff == 0) & (revenue_diff == 0), "match")
        .otherwise("differs")
    )
    return stored.join(raw, HOURLY.keys, "full_outer").select(
        *HOURLY.keys,
        coalesce_zero("raw.tx_count").alias("raw_tx_count"),
        tx_diff.alias("tx_diff"),
        units_diff.alias("units_diff"),
        revenue_diff.cast(MONEY_TOTAL).alias("revenue_diff"),
        status.alias("status"),
    )
