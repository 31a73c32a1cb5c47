"""Top-N ranking and share-of-total calculations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

from tillflow.functions.money import safe_divide


def top_n(df: DataFrame, order_by: Sequence[str | Column], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, ranked from 1 in a leading ``place`` column.

    Each task keeps only its local top rows, which avoids a full sort or shuffle.
    """
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("place"), "*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Like :func:`top_n`, but per group. Spark applies the group limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def with_shares(totals: DataFrame, share_columns: Mapping[str, str]) -> DataFrame:
    """Add each value's share of its column total. ``share_columns`` maps new to source columns.

    A share is null if the total is 0. A scalar subquery computes the totals to avoid moving all
    rows to one partition. It reuses the shuffle of ``totals`` if that has no other measures.
    """
    sums = struct(*(F.sum(column).alias(column) for column in share_columns.values()))
    grand_totals = totals.agg(sums).scalar()
    return totals.withColumns(
        {
            name: safe_divide(col(column), grand_totals[column])
            for name, column in share_columns.items()
        }
    )
