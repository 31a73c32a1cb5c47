"""Read-only data quality checks for stored sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from tillflow.functions.money import round_to_step, coalesce_zero
from tillflow.functions.text import has_transaction_id
from tillflow.schemas import MONEY_TOTAL, SALE_FIELDS, ACCEPTED_VALUES

# Shelf prices are multiples of this amount, in Vietnamese dong.
PRICE_STEP = 500


def find_inconsistent_amounts(sales: DataFrame) -> DataFrame:
    """Return the sales whose total is not quantity times unit price, with the ``difference``."""
    expected = (col("quantity") * col("unit_price")).cast(MONEY_TOTAL)
    return sales.filter(col("total_amount") != expected).select(
        "transaction_id",
        "pos_id",
        "timestamp",
        "total_amount",
        expected.alias("expected_amount"),
        (col("total_amount") - expected).cast(MONEY_TOTAL).alias("difference"),
    )


def check_prices(
    sales: DataFrame, catalog: DataFrame, step: int = PRICE_STEP
) -> DataFrame:
    """Count each product's sales priced off ``step`` or, after rounding, outside the catalog range.

    ``rounding_effect`` is the revenue change from rounding prices to a multiple of ``step``.
    ``out_of_range`` is null for products missing from the catalog. Sales are aggregated first, so
    the rounding and join process one row per product and price.
    """
    prices = (
        sales.groupBy("product_id", "unit_price")
        .agg(count("*").alias("sales"), F.sum("quantity").alias("units"))
        .withColumn("step_price", round_to_step(col("unit_price"), step))
        .join(
            catalog.select("product_id", "min_price", "max_price"), "product_id", "left"
        )
    )
    price_delta = (col("step_price") - col("unit_price")).cast("decimal(12,2)")
    is_out_of_range = ~col("step_price").between(col("min_price"), col("max_price"))
    return prices.groupBy("product_id").agg(
        F.sum("sales").alias("tx_count"),
        F.sum(col("sales") * (price_delta != 0).cast("int")).alias("off_step"),
        F.sum(col("sales") * is_out_of_range.cast("int")).alias("out_of_range"),
        F.sum(col("units") * price_delta).cast(MONEY_TOTAL).alias("rounding_effect"),
    )


def find_redeliveries(sales: DataFrame) -> DataFrame:
    """Return duplicated transactions and their excess revenue over the first inserted row.

    ``versions`` is the number of distinct payloads stored for a transaction id.
    """
    versions = (
        sales.filter(has_transaction_id())
        .groupBy(*SALE_FIELDS)
        .agg(
            count("*").alias("copies"),
            F.min("insert_time").alias("first_insert"),
            F.max("insert_time").alias("last_insert"),
        )
    )
    revenue = F.sum(col("total_amount") * col("copies")).cast(MONEY_TOTAL)
    first_amount = F.min(struct("first_insert", "total_amount"))["total_amount"]
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.sum("copies").alias("deliveries"),
            count("*").alias("versions"),
            F.min("first_insert").alias("first_insert"),
            F.max("last_insert").alias("last_insert"),
            (revenue - first_amount).cast(MONEY_TOTAL).alias("excess_revenue"),
        )
        .filter(col("deliveries") > 1)
    )


def run_data_tests(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Run not-null, accepted-values, uniqueness and referential integrity tests.

    The result has one row per test with its failing row count. Nulls fail only the not-null tests.
    All row-level tests share one scan.
    """
    row_tests = {f"not_null_{name}": col(name).isNull() for name in SALE_FIELDS}
    for name, accepted_values in ACCEPTED_VALUES.items():
        row_tests[f"accepted_{name}"] = ~col(name).isin(*accepted_values)
    failure_counts = sales.agg(
        *(count_if(is_invalid).alias(name) for name, is_invalid in row_tests.items())
    )
    report = failure_counts.unpivot([], list(row_tests), "test_name", "failing_rows")
    key_tests = {
        "unique_transaction_id": _value_counts(sales, "transaction_id").filter(
            "count > 1"
        ),
        "known_product_id": _value_counts(sales, "product_id").join(
            catalog, "product_id", "anti"
        ),
    }
    for name, violations in key_tests.items():
        report = report.union(violations.agg(lit(name), coalesce_zero(F.sum("count"))))
    return report.withColumn("passed", col("failing_rows") == 0)


def _value_counts(sales: DataFrame, column: str) -> DataFrame:
    return sales.filter(col(column).isNotNull()).groupBy(column).count()
