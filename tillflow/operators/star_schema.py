"""A star schema over the hot sales: three dimensions, a fact table and a monthly mart.

Surrogate keys are hashes of the natural keys, so they are stable across builds and the fact table
is written without a join or shuffle. :func:`find_broken_references` detects hash collisions.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, lit

from tillflow.functions.times import to_utc_date
from tillflow.operators.totals import total_columns, totals
from tillflow.session import run_concurrently
from tillflow.sources.layouts import by_month
from tillflow.sources.table import publish

UNKNOWN_CATEGORY = "unknown"

_OUTLET_COLUMNS = ("pos_id", "region", "store_type")
_DATE_KEY = "year(date) * 10000 + month(date) * 100 + day(date) AS date_key"
_PRODUCT_KEY = "xxhash64(product_id) AS product_key"
_OUTLET_KEY = f"xxhash64({', '.join(_OUTLET_COLUMNS)}) AS outlet_key"


class ReferentialIntegrityError(RuntimeError):
    """Raised when a foreign key in the fact table does not match exactly one dimension row."""


@dataclass(frozen=True)
class StarSchema:
    dim_date: DataFrame
    dim_product: DataFrame
    dim_outlet: DataFrame
    fct_sales: DataFrame


def build(sales: DataFrame, catalog: DataFrame, location: str) -> DataFrame:
    """Write and validate the star schema under ``location``, then write and return the mart."""
    writes = (
        partial(publish, df, f"{location}/{name}", _partitioning(name))
        for name, df in vars(model(sales, catalog)).items()
    )
    published = StarSchema(*run_concurrently(sales.sparkSession, *writes))
    violation_count = find_broken_references(published).count()
    if violation_count:
        raise ReferentialIntegrityError(
            f"{violation_count} keys of {location}/fct_sales lack a single dimension row"
        )
    return publish(build_monthly_mart(published), f"{location}/mart_monthly_sales")


def model(sales: DataFrame, catalog: DataFrame) -> StarSchema:
    """Build the dimension and fact tables. Categories come from the catalog, not the sales."""
    sales_with_date = sales.withColumn("date", to_utc_date("timestamp"))
    products = (
        sales.select("product_id").distinct().join(catalog, "product_id", "full_outer")
    )
    return StarSchema(
        dim_date=sales_with_date.select("date")
        .distinct()
        .selectExpr(
            _DATE_KEY,
            "date",
            "trunc(date, 'month') AS month",
            "dayname(date) AS weekday",
        ),
        dim_product=products.fillna({"category": UNKNOWN_CATEGORY}).selectExpr(
            _PRODUCT_KEY, "*"
        ),
        dim_outlet=sales.select(*_OUTLET_COLUMNS)
        .distinct()
        .selectExpr(_OUTLET_KEY, "*"),
        fct_sales=sales_with_date.selectExpr(
            _DATE_KEY,
            _PRODUCT_KEY,
            _OUTLET_KEY,
            "transaction_id",
            "timestamp",
            "quantity",
            "unit_price",
            "total_amount",
        ),
    )


def find_broken_references(star: StarSchema) -> DataFrame:
    """Return the fact table's foreign keys that do not match exactly one dimension row."""
    dimensions = {
        "date_key": star.dim_date,
        "product_key": star.dim_product,
        "outlet_key": star.dim_outlet,
    }
    fact_keys = star.fct_sales.unpivot([], list(dimensions), "column", "key")
    dimension_keys = (
        df.unpivot([], key, "column", "key") for key, df in dimensions.items()
    )
    return (
        reduce(DataFrame.unionByName, dimension_keys)
        .withColumn("is_fact", lit(False))
        .unionByName(fact_keys.withColumn("is_fact", lit(True)))
        .groupBy("column", "key")
        .agg(
            count_if("is_fact").alias("facts"),
            count_if(~col("is_fact")).alias("entries"),
        )
        .filter("facts > 0 AND entries != 1")
    )


def build_monthly_mart(star: StarSchema) -> DataFrame:
    """Compute totals and distinct products and outlets per month, category, region and store type.

    Facts are pre-aggregated by month, product and outlet before joining the two potentially large
    dimensions, so best-selling products do not skew those joins.
    """
    facts_with_date = star.fct_sales.join(star.dim_date, "date_key")
    monthly_totals = (
        totals(facts_with_date, "month", "product_key", "outlet_key")
        .join(star.dim_product.select("product_key", "category"), "product_key")
        .join(star.dim_outlet, "outlet_key")
    )
    return monthly_totals.groupBy("month", "category", "region", "store_type").agg(
        *total_columns(monthly_totals),
        count_distinct("product_key").alias("products"),
        count_distinct("outlet_key").alias("outlets"),
    )


def _partitioning(table_name: str) -> dict[str, str]:
    return by_month("timestamp") if table_name == "fct_sales" else {}
