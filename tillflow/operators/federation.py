"""Federated queries across the hot and historical stores.

Both are fed by the same topic, so they overlap. :meth:`Stores.split_at` reads each period from only
one store; without it, sales present in both are double-counted.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    date_add,
    date_format,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    when,
)

from tillflow.functions.money import coalesce_zero, safe_divide
from tillflow.functions.text import decode_utf8, has_invalid_utf8
from tillflow.functions.times import Period, to_utc_date, during
from tillflow.operators.totals import totals
from tillflow.schemas import AMOUNT_FIELDS, SALE_FIELDS, TEXT_FIELDS

# Sales at least this old are assumed to have reached the historical table.
HOT_WINDOW = timedelta(days=1)

_COMMON_TYPES = {"quantity": "int", **dict.fromkeys(AMOUNT_FIELDS, "double")}


@dataclass(frozen=True)
class Stores:
    """Sales from the ``hot`` store (decimal amounts) and the ``cold`` store (double amounts)."""

    hot: DataFrame
    cold: DataFrame

    def split_at(self, cutoff: datetime) -> "Stores":
        """Keep hot sales from ``cutoff`` on and cold sales before it, dropping null timestamps."""
        return Stores(
            during(self.hot, Period(start=cutoff)),
            during(self.cold, Period(end=cutoff)),
        )

    def during(self, period: Period) -> "Stores":
        return Stores(during(self.hot, period), during(self.cold, period))

    def union(self) -> DataFrame:
        """Union both stores under a common schema, tagging each row with its source ``store``."""
        fields = [
            (
                f"CAST({name} AS {_COMMON_TYPES[name]}) AS {name}"
                if name in _COMMON_TYPES
                else name
            )
            for name in SALE_FIELDS
        ]
        hot = self.hot.selectExpr(*fields, "'hot' AS store")
        return hot.unionByName(self.cold.selectExpr(*fields, "'cold' AS store"))

    def side_by_side(self, *keys: str) -> DataFrame:
        """Return each store's revenue per group (0 if absent) and the combined totals.

        Both sides are aggregated before the join, so each has one row per group. Groups with a
        null join key never match across stores.
        """
        hot = totals(self.hot, *keys).alias("hot")
        cold = totals(self.cold, *keys).alias("cold")
        hot_revenue = coalesce_zero("hot.revenue")
        cold_revenue = coalesce_zero("cold.revenue")
        return hot.join(cold, list(keys), "full_outer").select(
            *keys,
            hot_revenue.alias("revenue_realtime"),
            cold_revenue.alias("revenue_historical"),
            (hot_revenue + cold_revenue).alias("total_revenue"),
            (coalesce_zero("hot.tx_count") + coalesce_zero("cold.tx_count")).alias(
                "total_transactions"
            ),
        )


def daily_trend(stores: Stores, start_date: date, end_date: date) -> DataFrame:
    """Return totals for every date in the inclusive range, with 0 for dates without sales."""
    sales = stores.during(Period.dates(start_date, end_date)).union()
    offsets = sales.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    )
    date_spine = offsets.select(
        date_add(lit(start_date), F.col("id").cast("int")).alias("date")
    )
    daily_totals = date_spine.join(
        totals(sales, to_utc_date("timestamp").alias("date")), "date", "left"
    )
    return daily_totals.fillna(0)


def revenue_growth(
    stores: Stores, cutoff: datetime, baseline_days: int, *keys: str
) -> DataFrame:
    """Compare hot revenue since ``cutoff`` with the daily mean of the preceding ``baseline_days``.

    ``growth_ratio`` is null where that mean is zero or negative.
    """
    split_stores = stores.split_at(cutoff).during(
        Period(cutoff - timedelta(days=baseline_days))
    )
    recent = F.col("revenue_realtime")
    baseline = F.col("revenue_historical") / baseline_days
    return split_stores.side_by_side(*keys).select(
        *keys,
        recent.alias("recent_revenue"),
        baseline.alias("daily_baseline"),
        when(baseline > 0, safe_divide(recent, baseline)).alias("growth_ratio"),
    )


def decode_text_columns(raw_sales: DataFrame) -> DataFrame:
    """Decode binary text columns as UTF-8; ``repaired`` flags rows with invalid byte sequences."""
    is_repaired = greatest(*map(has_invalid_utf8, TEXT_FIELDS))
    decoded = {name: decode_utf8(name).alias(name) for name in TEXT_FIELDS}
    fields = (decoded.get(name, name) for name in SALE_FIELDS)
    return raw_sales.select(*fields, is_repaired.alias("repaired"))


def audit_store_overlap(stores: Stores, tolerance: float = 0.004) -> DataFrame:
    """Count, per date, the sales found in one or both stores and those with mismatched amounts.

    Each distinct transaction id counts as one sale, dated by its earliest row. Its maximum amount
    in each store is used for the comparison.
    """
    is_hot = F.col("store") == "hot"
    sales = (
        stores.union()
        .filter(F.col("transaction_id") != "")
        .groupBy("transaction_id")
        .agg(
            F.min("timestamp").alias("timestamp"),
            F.max(is_hot).alias("in_hot"),
            F.max(~is_hot).alias("in_cold"),
            F.max(when(is_hot, F.col("total_amount"))).alias("hot_amount"),
            F.max(when(~is_hot, F.col("total_amount"))).alias("cold_amount"),
        )
    )
    in_both = F.col("in_hot") & F.col("in_cold")
    abs_diff = F.abs(F.col("hot_amount") - F.col("cold_amount"))
    return sales.groupBy(to_utc_date("timestamp").alias("date")).agg(
        count_if(~F.col("in_cold")).alias("hot_only"),
        count_if(~F.col("in_hot")).alias("cold_only"),
        count_if(in_both).alias("in_both"),
        count_if(in_both & (abs_diff.isNull() | (abs_diff > tolerance))).alias(
            "amount_differs"
        ),
    )


def estimate_distinct_counts(stores: Stores, sketch_bits: int = 16) -> DataFrame:
    """Estimate distinct sales and terminals per month and overall (period ``all``).

    Tasks shuffle HyperLogLog sketches instead of ids, and the monthly sketches are merged for
    ``all``. With 16 bits a sketch takes 64 KB and has a standard error of 0.4%. Null and empty ids
    are ignored.
    """
    id_columns = {"distinct_sales": "transaction_id", "active_terminals": "pos_id"}
    monthly_sketches = (
        stores.union()
        .filter(F.col("timestamp").isNotNull())
        .groupBy(trunc(to_utc_date("timestamp"), "month").alias("month"))
        .agg(
            count("*").alias("row_count"),
            *(
                hll_sketch_agg(col, sketch_bits).alias(name)
                for name, col in id_columns.items()
            ),
        )
    )
    periods = array(date_format("month", "yyyy-MM"), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in id_columns
            ),
        )
    )
