"""Forecast daily demand per product as level times weekday seasonality times growth.

Growth and the global weekday profile are pooled across all products, because most products' sales
are too sparse to estimate them. A product's own profile gains weight with its sales volume.
"""

import math
from collections import Counter
from collections.abc import Mapping
from datetime import date, timedelta
from statistics import median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    flatten,
    greatest,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    transform,
    try_divide,
    when,
)

from tillflow.functions.money import coalesce_zero
from tillflow.functions.times import Period, to_utc_date, during
from tillflow.sources.scratch import materialize, staged
from tillflow.sources.table import publish

# Exponential decay: the weight of each week relative to the following week.
WEEKLY_DECAY = 0.85
# Discounted volume at which a product's own weekday profile and the global one have equal weight.
PROFILE_PRIOR_UNITS = 20_000
# Default limit on the factor by which weekly growth or decline is extrapolated.
MAX_WEEKLY_GROWTH = 1.25
# Default outlier cap: roughly this multiple of the product's 85th-percentile daily units.
MAX_PEAK_RATIO = 2.0


def write(
    sales: DataFrame,
    catalog: DataFrame,
    cutoff: date,
    weeks: int,
    location: str,
    *,
    max_peak: float | None = MAX_PEAK_RATIO,
    max_growth: float | None = MAX_WEEKLY_GROWTH,
) -> DataFrame:
    """Train on all sales before ``cutoff``, then write and return forecasts from that date on.

    ``max_peak`` and ``max_growth`` guard against outlier days and weeks; None disables either.
    """
    with staged(build_training_data(sales, catalog, cutoff, max_peak)) as training:
        return publish(predict(training, cutoff, weeks, max_growth), location)


def daily_units(
    sales: DataFrame, catalog: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return ``units`` per catalog product and date in the inclusive range, filling gaps with 0."""
    units_sold = _aggregate_units_sold(
        during(sales, Period.dates(start_date, end_date))
    )
    return _fill_missing_dates(
        sequence(lit(start_date), lit(end_date)), catalog, units_sold
    )


def build_training_data(
    sales: DataFrame,
    catalog: DataFrame,
    cutoff: date,
    max_peak: float | None = MAX_PEAK_RATIO,
) -> DataFrame:
    """Return daily units for the week before ``cutoff`` and every earlier week that has sales.

    ``age`` is in weeks, 0 for the latest; ``weekday`` is 0 on the weekday of ``cutoff``. Spikes
    from bulk orders or redeliveries are not predictive, so unless ``max_peak`` is None, daily units
    are clipped to roughly that multiple of the product's 85th percentile.
    """
    end_date = cutoff - timedelta(days=1)
    age = (datediff(lit(end_date), "date") / 7).cast("int").alias("age")
    units_sold = materialize(
        _aggregate_units_sold(
            during(sales, Period(end=Period.dates(end_date, end_date).end))
        )
    )
    ages = {0, *(row.age for row in units_sold.select(age).distinct().collect())}
    day_offsets = transform(
        lit(sorted(ages)), lambda week: sequence(week * 7, week * 7 + 6)
    )
    dates = transform(
        flatten(day_offsets), lambda offset: date_sub(lit(end_date), offset)
    )

    product_window = Window.partitionBy("product_id")
    first_sale_date = F.min(when(col("units") != 0, col("date"))).over(product_window)
    daily = _fill_missing_dates(dates, catalog, units_sold).withColumn(
        "on_sale", col("date") >= first_sale_date
    )
    if max_peak is not None:
        # Use at least a week of data so that a product's first day cannot set its own cap.
        in_baseline = col("on_sale") | (col("date") > lit(end_date - timedelta(days=7)))
        p85_units = percentile_approx(when(in_baseline, F.abs("units")), 0.85).over(
            product_window
        )
        cap = ceil(max_peak * p85_units) + 10
        daily = daily.withColumn("units", greatest(least("units", cap), -cap))
    weekday = pmod(datediff("date", lit(cutoff)), lit(7)).alias("weekday")
    return daily.select("product_id", "on_sale", age, weekday, "units")


def predict(
    training: DataFrame,
    cutoff: date,
    weeks: int = 2,
    max_growth: float | None = MAX_WEEKLY_GROWTH,
) -> DataFrame:
    """Return ``forecast_units`` per product and date for ``weeks`` weeks starting at ``cutoff``.

    ``training`` comes from :func:`build_training_data` and is scanned twice. Only totals across
    all products, one row per training day, are collected to the driver.
    """
    by_week, by_weekday = Counter(), Counter()
    for age, weekday, units in (
        training.groupBy("age", "weekday").sum("units").collect()
    ):
        by_week[age] += units
        by_weekday[weekday] += max(units, 0)
    growth = _estimate_weekly_growth(by_week)
    if max_growth is not None:
        growth = min(max(growth, 1 / max_growth), max_growth)
    global_profile = lit(
        [(by_weekday[day] + 1) / (by_weekday.total() + 7) for day in range(7)]
    )

    # When demand declines, discount further so that older, higher-volume weeks still decay.
    discount = WEEKLY_DECAY * min(growth, 1)
    weekday_totals = training.groupBy("product_id", "weekday").agg(
        F.sum(F.pow(lit(discount), "age") * col("units")).alias("units"),
        F.sum(when(col("on_sale"), F.pow(lit(discount / growth), "age"))).alias(
            "weeks"
        ),
    )
    product_window = Window.partitionBy("product_id")
    global_share = global_profile[col("weekday")]
    volume = greatest(F.sum("units").over(product_window), lit(0))
    weekly_level = try_divide(
        volume, F.sum(global_share * col("weeks")).over(product_window)
    )
    prior_level = coalesce_zero(weekly_level * global_share)
    observed_level = coalesce(try_divide("units", "weeks"), prior_level)
    weight = volume / (volume + PROFILE_PRIOR_UNITS)
    level = greatest(weight * observed_level + (1 - weight) * prior_level, lit(0))
    return (
        weekday_totals.withColumn("level", level)
        .withColumn("week", explode(sequence(lit(0), lit(weeks - 1))))
        .select(
            "product_id",
            date_add(lit(cutoff), col("week") * 7 + col("weekday")).alias("date"),
            (col("level") * F.pow(lit(growth), col("week") + 1)).alias(
                "forecast_units"
            ),
        )
    )


def _aggregate_units_sold(sales: DataFrame) -> DataFrame:
    grouped = sales.groupBy("product_id", to_utc_date("timestamp").alias("date"))
    return grouped.agg(F.sum("quantity").alias("units"))


def _fill_missing_dates(
    dates: Column, catalog: DataFrame, units_sold: DataFrame
) -> DataFrame:
    date_spine = catalog.select("product_id", explode(dates).alias("date"))
    return date_spine.join(units_sold, ["product_id", "date"], "left").fillna(0)


def _estimate_weekly_growth(units_by_age: Mapping[int, int]) -> float:
    """Return the median weekly growth between weeks half the history apart; robust to outliers."""
    ages = sorted(age for age, units in units_by_age.items() if units > 0)
    midpoint = (len(ages) + 1) // 2
    log_rates = [
        math.log(units_by_age[newer] / units_by_age[older]) / (older - newer)
        for newer, older in zip(ages, ages[midpoint:])
    ]
    return math.exp(median(log_rates)) if len(log_rates) > 2 else 1.0
