"""Additive sales measures, defined once for both raw and pre-aggregated data."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillflow.functions.money import exact_sum
from tillflow.schemas import MONEY_TOTAL


class Measure(NamedTuple):
    """A measure that can be computed as partial aggregates and then merged.

    ``of_sales`` is the SQL aggregate over raw sales; ``combine`` names the merge function.
    """

    name: str
    data_type: str
    of_sales: str
    combine: str = "sum"

    def over_sales(self) -> Column:
        return expr(f"{self.of_sales} AS {self.name}")

    def over_parts(self) -> Column:
        return expr(
            f"CAST({self.combine}({self.name}) AS {self.data_type}) AS {self.name}"
        )


EXACT_REVENUE = Measure("revenue", MONEY_TOTAL, exact_sum("total_amount"))
FLOAT_REVENUE = Measure("revenue", "double", "sum(double(total_amount))")
UNITS_SOLD = Measure("units_sold", "bigint", "sum(quantity)")
TX_COUNT = Measure("tx_count", "bigint", "count(*)")
# Denominator for the average amount. It can differ from ``tx_count`` only in historical data.
PRICED_COUNT = Measure("priced_count", "bigint", "count(total_amount)")


def total_columns(df: DataFrame, *extra: Measure) -> list[Column]:
    """Return aggregate expressions for ``revenue``, ``units_sold``, ``tx_count`` and ``extra``.

    ``df`` holds either raw sales or finer-grained aggregates, such as a rollup. Revenue is a double
    if the input amounts are doubles, and otherwise exact to the cent.
    """
    column_types = dict(df.dtypes)
    is_raw = "total_amount" in column_types
    is_float = column_types["total_amount" if is_raw else "revenue"] == "double"
    measures = (
        FLOAT_REVENUE if is_float else EXACT_REVENUE,
        UNITS_SOLD,
        TX_COUNT,
        *extra,
    )
    return [
        measure.over_sales() if is_raw else measure.over_parts() for measure in measures
    ]


def totals(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute :func:`total_columns` per group. Spark prunes measures not selected downstream."""
    return df.groupBy(*keys).agg(*total_columns(df))
