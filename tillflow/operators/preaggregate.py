"""Hourly pre-aggregates kept in sync with the sales in the hot and historical stores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillflow.functions.times import Period, month_number_of
from tillflow.operators import upkeep
from tillflow.operators.history import HistoryTable
from tillflow.operators.metrics import PREAGGREGATE
from tillflow.operators.rollups import FOLLOWED_BATCHES, Rollup
from tillflow.session import run_concurrently
from tillflow.sources.batches import Progress
from tillflow.sources.table import Table

_AFFECTED_DATES_KEY = "touched_dates"


class Preaggregate:
    """Hourly totals for the sales model. Unlike the rollups, they exclude expired sales."""

    def __init__(self, spark: SparkSession, location: str):
        self.hot = Rollup(spark, f"{location}/hot", PREAGGREGATE)
        self.historical = Rollup(spark, f"{location}/historical", PREAGGREGATE)

    def refresh(self, hot_table: Table, history: HistoryTable) -> None:
        """Incrementally refresh from both stores, reading only the changes since the last call.

        This covers new hot batches, the cutoff month after an expiry, and the historical dates
        affected by loads and merges.
        """
        run_concurrently(
            hot_table.spark,
            lambda: self._follow_hot(hot_table),
            lambda: self._follow(history),
        )

    def parts(self, cutoff: datetime | None = None) -> DataFrame:
        """Union the partial aggregates. With a cutoff, use historical before it and hot from it on."""
        hot_totals = self.hot.parts(Period(start=cutoff))
        return hot_totals.unionByName(self.historical.parts(Period(end=cutoff)))

    def hot_batches_seen(self) -> int | None:
        """Return the id of the last aggregated hot batch, or None before the first refresh."""
        return self.hot.table.listing().progress.get(FOLLOWED_BATCHES)

    def _follow_hot(self, hot_table: Table) -> None:
        sales_snapshot = self.hot.follow(hot_table)
        totals_snapshot = self.hot.table.listing()
        expiry_progress = Progress(
            upkeep.EXPIRIES, sales_snapshot.progress.get(upkeep.EXPIRIES, 0)
        )
        if expiry_progress.position and not expiry_progress.is_within(
            totals_snapshot.progress
        ):
            months = range(
                month_number_of(upkeep.get_expiry_cutoff(sales_snapshot)) + 1
            )
            recomputed = PREAGGREGATE.of(
                hot_table.read(sales_snapshot.in_months(months))
            )
            self.hot.table.replace(
                totals_snapshot,
                totals_snapshot.in_months(months),
                recomputed,
                expiry_progress,
            )

    def _follow(self, history: HistoryTable) -> None:
        totals_snapshot = self.historical.table.listing()
        progress = Progress(_AFFECTED_DATES_KEY, history.note_touched_dates())
        if progress.position and not progress.is_within(totals_snapshot.progress):
            affected_dates = history.touched_dates(
                after=totals_snapshot.progress.get(_AFFECTED_DATES_KEY, 0)
            )
            self.historical.recount(
                totals_snapshot, history.read(), affected_dates, progress
            )
