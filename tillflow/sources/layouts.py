"""Schemas and partitioning of the stored sales tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tillflow.schemas import (
    COLD_SALE,
    HOT_ROW,
    MESSAGE,
    MESSAGE_POSITION,
    ACCEPTED_VALUES,
)

OTHER_PARTITION = "other"


@dataclass(frozen=True)
class Layout:
    """A table's schema and physical layout.

    Attributes:
        columns: DDL schema string, including the partition columns.
        partition_by: SQL expression for each partition column.
        derived: SQL expression for each derived non-partition column. Spark cannot skip row groups
            on a ``timestamp_ntz`` filter, so tables queried by time range also store the date.
        sort_by: Sort order within each file.
        optional: Columns that a writer may omit.
        rebalance: Whether to shuffle before writing, which coalesces each small partition into one
            file and splits large ones across tasks. Otherwise each task writes its own rows.
        may_grow: Whether writers may add columns (schema evolution). Rewrites must then discover
            and preserve those columns.
    """

    columns: str
    partition_by: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)
    sort_by: Sequence[str] = ()
    optional: Sequence[str] = ()
    rebalance: bool = False
    may_grow: bool = False
    file_format: str = "parquet"

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def arrange(self, df: DataFrame, extra: Sequence[StructField] = ()) -> DataFrame:
        """Conform ``df`` to the schema plus ``extra``, then rebalance and sort as configured."""
        null_exprs = dict.fromkeys(set(self.optional) - set(df.columns), "NULL")
        column_exprs = {**null_exprs, **self.derived, **self.partition_by}
        df = df.selectExpr(*_build_cast_exprs([*self.schema, *extra], column_exprs))
        if self.rebalance:
            df = df.hint("rebalance", *self.partition_by)
        sort_cols = [*self.partition_by, *self.sort_by]
        return df.sortWithinPartitions(*sort_cols) if sort_cols else df


def identifier(*parts: str) -> str:
    """Return a backtick-quoted SQL identifier, such as a column or qualified table name."""
    return ".".join("`{}`".format(part.replace("`", "``")) for part in parts)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that Catalyst knows is empty, so joins with it are optimized away."""
    null_exprs = dict.fromkeys(schema.names, "NULL")
    return (
        spark.range(1)
        .selectExpr(*_build_cast_exprs(schema.fields, null_exprs))
        .filter("false")
    )


def _build_cast_exprs(
    columns: Sequence[StructField], column_exprs: Mapping[str, str]
) -> list[str]:
    """Build a CAST per column, from ``column_exprs`` or else the input column of the same name."""
    return [
        f"CAST({column_exprs.get(column.name, identifier(column.name))}"
        f" AS {column.dataType.simpleString()}) AS {identifier(column.name)}"
        for column in columns
    ]


def by_month(column: str) -> dict[str, str]:
    """Return the ``event_month`` partition spec: ``year * 100 + month`` of a timestamp or date."""
    return {"event_month": f"year({column}) * 100 + month({column})"}


def by_date(column: str) -> dict[str, str]:
    """Return the ``event_date`` column or partition spec: the UTC date of a timestamp."""
    return {"event_date": f"CAST({column} AS date)"}


def by_accepted_values(column: str) -> dict[str, str]:
    """Return the ``<column>_key`` spec: one partition per accepted value, plus a catch-all.

    Free text is unsafe as a partition value: null and empty strings become indistinguishable, long
    strings fail the write, and invalid values create an unbounded number of partitions. The
    original column is therefore kept in the data files.
    """
    literals = ", ".join(f"'{value}'" for value in ACCEPTED_VALUES[column])
    return {
        f"{column}_key": f"if({column} IN ({literals}), {column}, '{OTHER_PARTITION}')"
    }


# Outgoing topic messages. A broker that receives them assigns its own partition, offset and time.
OUTBOX = Layout(columns=f"message_key string, {MESSAGE}")

# Sorted so that a filter on region or product skips most of each file.
HOT = Layout(
    columns=f"{MESSAGE_POSITION}, {HOT_ROW}, event_date date, event_month int",
    partition_by=by_month("timestamp"),
    derived=by_date("timestamp"),
    sort_by=("region", "product_id", "timestamp"),
    optional=("topic_partition", "topic_offset"),
)

QUARANTINE = Layout(columns=f"{MESSAGE}, reason string, field string")

# Partitioned as year=YYYY/month=MM/day=dd/hour=HH by the sale's UTC event time.
LANDING = Layout(
    columns=f"{COLD_SALE}, year string, month string, day string, hour string",
    partition_by={
        "year": "lpad(year(timestamp), 4, '0')",
        "month": "lpad(month(timestamp), 2, '0')",
        "day": "lpad(day(timestamp), 2, '0')",
        "hour": "lpad(hour(timestamp), 2, '0')",
    },
    rebalance=True,
    may_grow=True,
)

HISTORY = Layout(
    columns=f"{COLD_SALE}, event_date date, region_key string, category_key string",
    partition_by=by_accepted_values("region") | by_accepted_values("category"),
    derived=by_date("timestamp"),
    sort_by=("timestamp",),
    rebalance=True,
    may_grow=True,
)
