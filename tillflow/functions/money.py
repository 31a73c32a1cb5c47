"""Sums, means and rounding of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, coalesce, lit, try_divide

from tillflow.schemas import MONEY, MONEY_TOTAL


def exact_sum(amount: str) -> str:
    """Return SQL that sums ``decimal(15,2)`` amounts exactly. The sum of no rows is null.

    Spark sums these decimals as ``BigDecimal`` objects. Splitting them into whole units and cents
    lets it use 64-bit integers, which are faster and can hold any ``decimal(20,2)`` total.
    """
    units = f"bigint({amount})"
    cents = f"CAST({amount} - CAST({units} AS {MONEY}) AS decimal(8,2))"
    return f"CAST(sum({units}) + sum({cents}) AS {MONEY_TOTAL})"


def coalesce_zero(value: str | Column) -> Column:
    """Replace null with 0 of the same type."""
    return coalesce(value, lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_mean(total: str | Column, count: str | Column) -> Column:
    """Round ``total / count`` to an integer, half to even. Return null if ``count`` is 0.

    The division uses decimal arithmetic, so exact ties are detected correctly.
    """
    return bround(try_divide(total, count)).cast("long")


def round_to_step(price: Column, step: int) -> Column:
    """Round a decimal price to the nearest multiple of ``step``, with ties to the even multiple."""
    return bround(price / step) * step
