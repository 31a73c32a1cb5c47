"""Incremental materialized views over hot table inserts: minute revenue, leaderboard and alerts.

Each class has an ``add`` method that takes a batch of hot rows. Pass it in the hot path's
``followers``, or to :func:`tillflow.streaming.runner.start` with any stream of such rows. Only
:class:`FinalizedMinuteRevenue` depends on arrival order.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from tillflow.functions.times import EPOCH, MICROSECOND, Period, instant, month_number
from tillflow.operators.panels import TOP_PRODUCTS
from tillflow.operators.ranking import top_n_per_group
from tillflow.operators.rollups import Rollup, RollupSpec
from tillflow.operators.service_levels import with_lag
from tillflow.operators.totals import EXACT_REVENUE, TX_COUNT, Measure
from tillflow.operators.upserts import KeyedTable
from tillflow.schemas import HOT_ROW, MONEY_TOTAL
from tillflow.session import run_concurrently
from tillflow.sources.batches import Progress
from tillflow.sources.layouts import Layout
from tillflow.sources.table import Table

MAX_LATENESS = timedelta(minutes=10)
MAX_LAG = timedelta(seconds=30)

_CLOSED_BEFORE = "closed_before"


class MinuteRevenue:
    """Revenue per minute and region. Sales with ingest lag over ``max_lateness`` go to ``late``."""

    def __init__(
        self, spark: SparkSession, location: str, max_lateness: timedelta = MAX_LATENESS
    ):
        spec = RollupSpec("minute", ("region",), (EXACT_REVENUE, TX_COUNT))
        self.totals = Rollup(spark, f"{location}/totals", spec)
        self.late = Table(spark, f"{location}/late", Layout(HOT_ROW))
        self._is_late = col("lag_ms") > _to_millis(max_lateness)

    def add(
        self,
        sales_df: DataFrame,
        progress: Progress | None = None,
        cutoff: datetime | None = None,
    ) -> None:
        """Add a batch to the totals. Sales with an event time before ``cutoff`` are also late."""
        sales_df, is_late = with_lag(sales_df), self._is_late
        if cutoff is not None:
            is_late |= col("timestamp") < instant(cutoff)
        is_late = coalesce(is_late, lit(True))
        run_concurrently(
            self.late.spark,
            lambda: self.late.append(sales_df.filter(is_late), progress),
            lambda: self.totals.add(sales_df.filter(~is_late), progress),
        )

    def read(self) -> DataFrame:
        return self.totals.read()


class Leaderboard:
    """The top product names by revenue for each day.

    Totals are kept for all products, so one that leaves the top N can return with its full revenue.
    """

    def __init__(self, spark: SparkSession, location: str, places: int = TOP_PRODUCTS):
        spec = RollupSpec("date", ("product_name",), (EXACT_REVENUE,))
        schema = f"date date, place int, product_name string, revenue {MONEY_TOTAL}"
        self.totals = Rollup(spark, f"{location}/totals", spec)
        self.board = _open_versioned_table(
            spark, f"{location}/board", schema, ["date", "place"]
        )
        self._places = places

    def add(self, sales_df: DataFrame, progress: Progress | None = None) -> None:
        self.totals.add(sales_df, progress)
        _refresh_view(self.board, self.totals, sales_df, self._ranked, progress)

    def read(self) -> DataFrame:
        return self.board.read().drop("version")

    def _ranked(self, totals_df: DataFrame) -> DataFrame:
        return top_n_per_group(
            totals_df, ["date"], [desc("revenue"), "product_name"], self._places
        )


class FreshnessAlerts:
    """One alert per insert minute and region in which any sale's ingest lag exceeds ``max_lag``."""

    def __init__(
        self, spark: SparkSession, location: str, max_lag: timedelta = MAX_LAG
    ):
        measures = (
            Measure("breaches", "bigint", f"count_if(lag_ms > {_to_millis(max_lag)})"),
            TX_COUNT,
            Measure("max_lag_ms", "bigint", "max(lag_ms)", combine="max"),
        )
        spec = RollupSpec("minute", ("region",), measures, time="insert_time")
        self.totals = Rollup(spark, f"{location}/totals", spec)
        schema = spec.layout.columns.removesuffix(", event_month int")
        self.alerts = _open_versioned_table(
            spark, f"{location}/alerts", schema, spec.keys
        )

    def add(self, sales_df: DataFrame, progress: Progress | None = None) -> None:
        sales_df = with_lag(sales_df)
        self.totals.add(sales_df, progress)
        _refresh_view(
            self.alerts,
            self.totals,
            sales_df,
            lambda df: df.filter("breaches > 0"),
            progress,
        )

    def read(self) -> DataFrame:
        return self.alerts.read().drop("version")


class FinalizedMinuteRevenue:
    """Append-only revenue per minute and region, for consumers that cannot handle updates.

    The watermark is the latest insert time minus ``max_lateness``, so terminal clock skew cannot
    advance it. A minute window is finalized and written once, when the watermark passes its end.
    Every sale is in a finalized window, in an open window, or in ``late``, which holds sales that
    exceeded ``max_lateness`` or arrived after their window was finalized.
    """

    def __init__(
        self, spark: SparkSession, location: str, max_lateness: timedelta = MAX_LATENESS
    ):
        self._minutes = MinuteRevenue(spark, location, max_lateness)
        self._max_lateness = max_lateness
        self.late = self._minutes.late
        self.settled = Table(
            spark, f"{location}/settled", self._minutes.totals.summary.layout
        )

    def add(self, sales_df: DataFrame, progress: Progress | None = None) -> None:
        cutoff = self._closed_before()
        self._minutes.add(sales_df, progress, cutoff)
        if (
            max_insert_time := sales_df.agg(F.max("insert_time")).first()[0]
        ) is not None:
            to_finalize = Period(
                cutoff,
                (max_insert_time - self._max_lateness).replace(second=0, microsecond=0),
            )
            watermark_progress = Progress(
                _CLOSED_BEFORE, (to_finalize.end - EPOCH) // MICROSECOND
            )
            self.settled.append(
                self._minutes.totals.read(to_finalize), watermark_progress
            )

    def read(self) -> DataFrame:
        return self.settled.read().drop("event_month")

    def still_open(self) -> DataFrame:
        """Return the current totals for the minute windows that are not yet finalized."""
        return self._minutes.totals.read(Period(self._closed_before()))

    def _closed_before(self) -> datetime | None:
        watermark_micros = self.settled.reached(_CLOSED_BEFORE)
        return (
            None if watermark_micros is None else EPOCH + watermark_micros * MICROSECOND
        )


def _refresh_view(
    view: KeyedTable,
    rollup: Rollup,
    sales_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    progress: Progress | None,
) -> None:
    """Upsert the view's rows for only the minutes or dates affected by ``sales_df``."""
    grain = rollup.summary.grain
    listing = rollup.table.listing()
    affected_df = rollup.summary.parts_of(sales_df).select(grain)
    months = {
        month or 0
        for (month,) in affected_df.select(month_number(grain)).distinct().collect()
    }
    partials_df = rollup.table.read(listing.in_months(months)).join(
        affected_df, grain, "left_semi"
    )
    updates_df = transform(rollup.summary.merge(partials_df))
    view.add(updates_df.withColumn("version", lit(listing.last_batch)), progress)


def _open_versioned_table(
    spark: SparkSession, location: str, schema: str, keys: list[str]
) -> KeyedTable:
    table = Table(spark, location, Layout(f"{schema}, version bigint"))
    return KeyedTable(table, keys, ["version"])


def _to_millis(duration: timedelta) -> int:
    return duration // timedelta(milliseconds=1)
