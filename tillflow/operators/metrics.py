"""Sales semantic model: measures are defined once and computed from the cheapest exact source."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta, tzinfo
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    inline,
    lit,
    struct,
    trunc,
)

from tillflow.functions.times import during, floor_time, to_local_time
from tillflow.operators.metric_requests import (
    DIMENSIONS,
    MEASURES,
    TIME_GRAINS,
    Request,
)
from tillflow.operators.ranking import with_shares
from tillflow.operators.rollups import RollupSpec
from tillflow.operators.totals import (
    FLOAT_REVENUE,
    PRICED_COUNT,
    TX_COUNT,
    UNITS_SOLD,
    total_columns,
)
from tillflow.sources.layouts import Layout
from tillflow.sources.scratch import staged
from tillflow.sources.table import Table

# Hourly totals from which every measure can be derived, for both hot and historical sales.
PREAGGREGATE = RollupSpec(
    "hour", ("region", "category"), (FLOAT_REVENUE, UNITS_SOLD, TX_COUNT, PRICED_COUNT)
)

METRIC_PANELS = Layout(
    "panel string, label string, value double, share double",
    partition_by={"panel": "panel"},
    file_format="json",
)


@dataclass(frozen=True)
class SalesModel:
    """Raw ``sales`` with an optional ``hourly`` rollup of exactly the same sales."""

    sales: DataFrame
    hourly: DataFrame | None = None

    def source_for(self, request: Request) -> str:
        """Return ``rollup`` if the hourly totals can answer the request exactly, else ``raw``."""
        if self.hourly is None:
            return "raw"
        referenced_columns = {
            *request.dimensions,
            *(filter_.member for filter_ in request.filters),
        }
        has_dimensions = referenced_columns.intersection(DIMENSIONS).issubset(
            self.hourly.columns
        )
        return "rollup" if has_dimensions and _is_hour_aligned(request) else "raw"

    def rows_for(self, request: Request) -> DataFrame:
        return self.hourly if self.source_for(request) == "rollup" else self.sales

    def load(self, request: Request) -> DataFrame:
        """Execute a request with one scan and one aggregation, regardless of the source."""
        return execute_request(request, self.rows_for(request))


def execute_request(request: Request, df: DataFrame) -> DataFrame:
    """Execute a request against raw sales or totals at a sufficiently fine grain."""
    time_column = (
        "hour"
        if "hour" in df.columns and "timestamp" not in df.columns
        else "timestamp"
    )
    df = during(df, request.period, time_column)
    for filter_ in request.filters:
        if filter_.member in DIMENSIONS:
            df = df.filter(filter_.condition())
    if request.grain:
        df = df.withColumn("period_start", _period_start(request, time_column))
    result = with_measures(summarize(df, *request.keys))
    for filter_ in request.filters:
        if filter_.member in MEASURES:
            result = result.filter(filter_.condition())
    result = result.select(request.columns)
    if request.order:
        sort_funcs = {"asc": asc_nulls_last, "desc": desc_nulls_last}
        result = result.orderBy(
            *(sort_funcs[direction](name) for name, direction in request.order)
        )
    return result if request.limit is None else result.limit(request.limit)


def aggregate_by_date_grains(
    sales: DataFrame, grains: Sequence[str], zone: tzinfo
) -> DataFrame:
    """Compute the measures per ``grain`` (day or coarser) and ``period_start`` in one scan."""
    timestamped = sales.filter(col("timestamp").isNotNull())
    daily = summarize(
        timestamped, to_local_time("timestamp", zone).cast("date").alias("day")
    )
    periods = (
        struct(
            lit(grain).alias("grain"),
            _truncate_date(col("day"), grain).alias("period_start"),
        )
        for grain in grains
    )
    exploded = daily.select("*", inline(array(*periods)))
    return with_measures(summarize(exploded, "grain", "period_start"))


def summarize(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate sales or finer-grained totals by ``keys`` into the measures' additive totals."""
    if "tx_count" in df.columns and "priced_count" not in df.columns:
        # These totals come from the hot store, where every sale has an amount.
        df = df.withColumn("priced_count", col("tx_count"))
    return df.groupBy(*keys).agg(*total_columns(df, PRICED_COUNT))


def with_measures(summary: DataFrame) -> DataFrame:
    """Derive the model's measures from additive totals."""
    measures = {name: expr(sql) for name, sql in MEASURES.items()}
    return summary.withColumns(measures).drop("priced_count")


def refresh_dashboard(df: DataFrame, output: Table) -> None:
    """Overwrite ``output`` with the six standard panels, scanning the sales or totals once."""
    with staged(summarize(df, "region", "category")) as summary:

        def build_panel(
            name: str, measure: str, dimension: str | None = None
        ) -> DataFrame:
            request = Request([measure], [dimension] if dimension else [])
            return execute_request(request, summary).selectExpr(
                f"'{name}' AS panel",
                f"string({dimension or 'NULL'}) AS label",
                f"double({measure}) AS value",
                "double(NULL) AS share",
            )

        panels = [
            build_panel("revenue", "revenue"),
            build_panel("transactions", "tx_count"),
            build_panel("units", "units_sold"),
            build_panel("avg_basket", "avg_basket"),
            with_shares(
                build_panel("revenue_by_category", "revenue", "category"),
                {"share": "value"},
            ),
            build_panel("revenue_by_region", "revenue", "region"),
        ]
        output.overwrite(reduce(DataFrame.union, panels))


def _is_hour_aligned(request: Request) -> bool:
    if not request.period.on_whole_hours or request.grain in ("second", "minute"):
        return False
    # A named time zone has no fixed UTC offset and may have had a fractional-hour one in the past.
    offset = request.zone.utcoffset(None)
    return request.grain is None or (
        offset is not None and not offset % timedelta(hours=1)
    )


def _period_start(request: Request, time_column: str) -> Column:
    local_time = to_local_time(time_column, request.zone)
    if request.grain in TIME_GRAINS:
        return floor_time(local_time, request.grain)
    return _truncate_date(local_time.cast("date"), request.grain)


def _truncate_date(day: Column, grain: str) -> Column:
    return day if grain == "day" else trunc(day, grain)
