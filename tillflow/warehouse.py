"""All stores of a deployment under one root location, and the jobs that span multiple stores."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.times import Period, month_number_of
from tillflow.operators import metrics, panels, sql_panels, upkeep
from tillflow.operators.changes import CorrectedSales
from tillflow.operators.daily_mart import DailyMart
from tillflow.operators.federation import Stores
from tillflow.operators.history import HistoryTable
from tillflow.operators.landing import LandingZone
from tillflow.operators.metrics import SalesModel
from tillflow.operators.preaggregate import Preaggregate
from tillflow.operators.rollups import HOURLY, PRODUCT_DAILY, Rollup
from tillflow.schemas import SALE_FIELDS
from tillflow.session import run_concurrently
from tillflow.sources import catalog, layouts
from tillflow.sources.batches import Progress
from tillflow.sources.layouts import identifier
from tillflow.sources.table import Table
from tillflow.sources.topic import Topic
from tillflow.streaming import cold_path, hot_path, live, runner

SALES_VIEW = "hot_sales"

_INITIAL_LOAD_PROGRESS = Progress("initial_load", 0)


class Warehouse:
    """The stores under ``location``. Each is created on first write."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def table(self, name: str, layout: layouts.Layout) -> Table:
        return Table(self.spark, self.path(name), layout)

    @cached_property
    def hot(self) -> Table:
        """Recent sales with exact amounts."""
        return self.table("hot", layouts.HOT)

    @cached_property
    def hourly(self) -> Rollup:
        """Hot path totals per hour, region and category."""
        return Rollup(self.spark, self.path("hourly"), HOURLY)

    @cached_property
    def product(self) -> Rollup:
        """Hot path totals per date, category and product."""
        return Rollup(self.spark, self.path("product"), PRODUCT_DAILY)

    @cached_property
    def quarantine(self) -> Table:
        """Messages rejected by the hot path."""
        return self.table("quarantine", layouts.QUARANTINE)

    @cached_property
    def landing(self) -> LandingZone:
        """The cold path's files, partitioned by sale hour."""
        return LandingZone(self.spark, self.path("landing"))

    @cached_property
    def not_landed(self) -> Table:
        """Messages rejected by the cold path."""
        return self.table("not_landed", layouts.QUARANTINE)

    @cached_property
    def historical(self) -> HistoryTable:
        """All loaded sales, by region and category."""
        return HistoryTable(self.spark, self.path("historical"))

    @cached_property
    def corrected(self) -> CorrectedSales:
        """Historical sales with corrections from the change log applied."""
        return CorrectedSales(self.historical, self.path("corrected"))

    @cached_property
    def daily_mart(self) -> DailyMart:
        """Daily totals of corrected sales per region."""
        return DailyMart(self.spark, self.path("daily_mart"))

    @cached_property
    def preaggregate(self) -> Preaggregate:
        """Hourly totals of the hot and historical stores, used by the sales model."""
        return Preaggregate(self.spark, self.path("preaggregate"))

    @cached_property
    def live_views(
        self,
    ) -> tuple[live.MinuteRevenue, live.Leaderboard, live.FreshnessAlerts]:
        """Materialized views that the hot path can update incrementally."""
        return (
            live.MinuteRevenue(self.spark, self.path("minute_revenue")),
            live.Leaderboard(self.spark, self.path("leaderboard")),
            live.FreshnessAlerts(self.spark, self.path("freshness")),
        )

    @cached_property
    def live_panels(self) -> Table:
        """The latest snapshot of the live dashboard."""
        return self.table("dashboards/live", panels.LIVE_PANELS)

    @cached_property
    def metric_panels(self) -> Table:
        """The latest snapshot of the standard panels."""
        return self.table("dashboards/metrics", metrics.METRIC_PANELS)

    def stores(self) -> Stores:
        return Stores(self.hot.read(), self.historical.read())

    def model(self, cutoff: datetime | None = None) -> SalesModel:
        """Build the sales model from hot sales since ``cutoff`` and historical sales before it.

        Without a cutoff, the model covers both stores in full, including any overlap. Unless the
        cutoff falls mid-hour, the pre-aggregate is refreshed and used for the queries it supports.
        """
        stores = self.stores()
        sales_df = (stores if cutoff is None else stores.split_at(cutoff)).union()
        if not Period(cutoff).on_whole_hours:
            return SalesModel(sales_df)
        # A write conflict is safe to ignore: the concurrent job's refresh is equally valid.
        with suppress(FileExistsError):
            self.preaggregate.refresh(self.hot, self.historical)
        return SalesModel(sales_df, self.preaggregate.parts(cutoff))

    def create_temp_views(self) -> None:
        """Register current snapshots of the stores as temporary views in this session."""
        historical_df = self.historical.read(self.landing.added_columns())
        rollups = {
            "pos_hourly_agg": self.hourly.read(),
            "pos_product_agg": self.product.read(),
        }
        sql_panels.register_views(Stores(self.hot.read(), historical_df), **rollups)

    def bootstrap(self, database: str) -> None:
        """Create ``database`` with the stores, the dashboards and the sales view, if missing.

        No data is modified, and subsequent writes keep the catalog entries up to date. The two
        rollups hold partial sums, so query them with ``sum``.
        """
        tables = {
            "hot": self.hot,
            "hourly": self.hourly.table,
            "product": self.product.table,
            "historical": self.historical.table,
            "live_panels": self.live_panels,
            "metric_panels": self.metric_panels,
        }
        catalog.create_database(self.spark, database, self.location)
        self.historical.fold()
        for name, table in tables.items():
            table.declare(database, name)
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {identifier(database, SALES_VIEW)} AS "
            f"SELECT {', '.join(SALE_FIELDS)} FROM {identifier(database, 'hot')}"
        )

    def expire(self, now: datetime, days: int = upkeep.RETENTION_DAYS) -> DataFrame:
        """Expire hot sales past the retention period; return each obsolete ``path`` to delete."""
        self._update_preaggregate()
        return self._paths(upkeep.expire(self.hot, now, days))

    def compact(self, now: datetime) -> DataFrame:
        """Compact small files, partial sums and versions; return each obsolete ``path`` to delete.

        Downstream consumers of each store catch up first, so none of them depend on those paths.
        """
        self.landing.compact()
        self.historical.load(self.landing)
        self.historical.compact()
        self._update_preaggregate()
        upkeep.compact_files(self.hot, self.preaggregate.hot_batches_seen())
        self.corrected.corrections.fold(self.daily_mart.corrections_seen())

        minute_revenue, leaderboard, freshness = self.live_views
        append_tables = (self.quarantine, self.not_landed, minute_revenue.late)
        rollups = (
            self.hourly,
            self.product,
            *(view.totals for view in self.live_views),
        )
        keyed_tables = (leaderboard.board, freshness.alerts)
        for table in append_tables:
            upkeep.compact_files(table)
        for rollup in rollups:
            rollup.compact_before(month_number_of(now))
        for view in keyed_tables:
            view.fold()

        stores = (
            *rollups,
            *keyed_tables,
            self.historical,
            self.corrected.corrections,
            self.daily_mart,
        )
        stores += (self.preaggregate.hot, self.preaggregate.historical)
        tables = [
            *append_tables,
            *(store.table for store in stores),
            self.hot,
            self.landing.merged,
        ]
        tables += [self.historical.merges, self.live_panels, self.metric_panels]
        obsolete_paths = [path for table in tables for path in table.replaced_paths()]
        return self._paths(obsolete_paths).union(self.landing.replaced_files())

    def load(self, hot_df: DataFrame, historical_df: DataFrame) -> None:
        """Run the initial load of sales from a legacy system. Each table is loaded only once."""
        run_concurrently(
            self.spark,
            lambda: self.historical.table.append(historical_df, _INITIAL_LOAD_PROGRESS),
            lambda: self.hot.append(hot_df, _INITIAL_LOAD_PROGRESS),
            lambda: self.hourly.add(hot_df, _INITIAL_LOAD_PROGRESS),
            lambda: self.product.add(hot_df, _INITIAL_LOAD_PROGRESS),
        )

    def start_hot_path(
        self, topic: Topic, followers: Sequence[runner.BatchHandler] = (), **options
    ) -> StreamingQuery:
        """Stream into the hot table, both rollups and ``followers``; see :func:`hot_path.start`."""
        followers = (self.hourly.add, self.product.add, *followers)
        checkpoint = self.path("checkpoints/hot_path")
        return hot_path.start(
            topic, self.hot, self.quarantine, checkpoint, followers=followers, **options
        )

    def run_cold_path(self, topic: Topic, **options) -> None:
        """Stream into the landing zone; see :func:`cold_path.run`."""
        checkpoint = self.path("checkpoints/cold_path")
        cold_path.run(topic, self.landing, self.not_landed, checkpoint, **options)

    def catch_up(self, topic: Topic, cutoff: datetime) -> DataFrame:
        """Process the topic backlog on both paths, load the history, and report across both stores.

        The report has a row per region and category, from hot sales since ``cutoff`` and historical
        sales before it. Each path resumes independently from its own checkpoint.
        """

        def run_hot_path() -> None:
            runner.finish(self.start_hot_path(topic, every=None))

        def run_cold_path() -> None:
            self.run_cold_path(topic, every=None)
            self.historical.load(self.landing)

        run_concurrently(self.spark, run_cold_path, run_hot_path)
        return self.stores().split_at(cutoff).side_by_side("region", "category")

    def _update_preaggregate(self) -> None:
        """Refresh the pre-aggregate, if in use, so a table rewrite won't force a full rebuild."""
        if self.preaggregate.hot_batches_seen() is not None:
            self.preaggregate.refresh(self.hot, self.historical)

    def _paths(self, paths: list[str]) -> DataFrame:
        return self.spark.createDataFrame([(path,) for path in paths], "path string")
