"""Schema and partition evolution for catalog tables, without rewriting data files."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillflow.sources import catalog
from tillflow.sources.layouts import Layout, identifier


@dataclass(frozen=True)
class CatalogTable:
    """A table registered in the catalog as ``name`` and stored according to ``layout``."""

    spark: SparkSession
    name: str
    layout: Layout

    def create(self, location: str) -> "CatalogTable":
        """Create the external table if it does not exist."""
        catalog.create_table(self.spark, self.name, self.layout, location)
        return self

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def insert(self, df: DataFrame) -> None:
        """Append rows as new files."""
        ordered_columns = map(identifier, self.read().columns)
        self.layout.arrange(df).select(*ordered_columns).write.insertInto(self.name)

    def with_column(self, name: str, data_type: str) -> "CatalogTable":
        """Add the column if it is missing and return the table. It is null for existing rows."""
        if name in self.layout.schema.names:
            return self
        columns = f"{self.layout.columns}, {identifier(name)} {data_type}"
        new_layout = replace(
            self.layout, columns=columns, optional=(*self.layout.optional, name)
        )
        catalog.add_columns(self.spark, self.name, new_layout.schema)
        return replace(self, layout=new_layout)

    def continued_as(
        self, name: str, partition_by: Mapping[str, str], location: str, view: str
    ) -> "CatalogTable":
        """Create a successor table ``name`` with new partitioning, and a ``view`` over both tables.

        The view exposes the new partition columns and a ``layout`` column (``old`` or ``new``).
        Spark pushes filters down to both tables, and each prunes partitions where it can.
        """
        data_columns = (
            self.read().drop(*self.layout.partition_by, *partition_by).columns
        )
        partition_exprs = {column: expr(sql) for column, sql in partition_by.items()}
        schema_df = (
            self.read()
            .select(*map(identifier, data_columns))
            .withColumns(partition_exprs)
        )
        columns = ", ".join(
            f"{identifier(column)} {dtype}" for column, dtype in schema_df.dtypes
        )
        layout = replace(self.layout, columns=columns, partition_by=partition_by)
        successor = CatalogTable(self.spark, name, layout).create(location)

        data_sql = ", ".join(map(identifier, data_columns))
        partition_sql = ", ".join(
            column if column in self.layout.schema.names else f"{sql} AS {column}"
            for column, sql in partition_by.items()
        )
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {view} AS "
            f"SELECT {data_sql}, {partition_sql}, 'old' AS layout FROM {self.name} "
            f"UNION ALL SELECT {data_sql}, {', '.join(partition_by)}, 'new' FROM {name}"
        )
        return successor
