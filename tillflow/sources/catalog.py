"""Manage databases, external tables and views in the Spark catalog for SQL access."""

import hashlib
from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from tillflow.sources.batches import Folder, TableSnapshot
from tillflow.sources.layouts import Layout, identifier


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {identifier(database)} LOCATION {_quote_literal(location)}"
    )


def create_table(
    spark: SparkSession,
    name: str,
    layout: Layout,
    location: str,
    *extra_partition_cols: str,
) -> None:
    """Create an external table if it does not exist. Extra partition columns are strings."""
    columns = ", ".join(
        [layout.columns, *(f"{column} string" for column in extra_partition_cols)]
    )
    partition_cols = [*layout.partition_by, *extra_partition_cols]
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {layout.file_format} "
        f"{partition_clause} LOCATION {_quote_literal(location)}"
    )


def add_columns(spark: SparkSession, name: str, columns: Iterable[StructField]) -> bool:
    """Add missing ``columns`` to a table and return whether any were added.

    The new columns read as null from files that do not contain them.
    """
    existing = spark.table(name).columns
    missing = StructType([column for column in columns if column.name not in existing])
    if missing:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({missing.toDDL()})")
    return bool(missing)


class CatalogView:
    """The view ``database.name`` over an external table with one partition per data folder.

    Each new batch adds partitions. The catalog cannot drop and add partitions atomically, so a
    rewrite creates a new external table and repoints the view once that table is complete. Readers
    therefore always see each row exactly once. Only catalog metadata changes, never data files.
    """

    def __init__(self, spark: SparkSession, name: str, location: str, layout: Layout):
        self._spark = spark
        self._location = location
        self._layout = layout
        self._database, view_name = name.split(".")
        self._view = identifier(self._database, view_name)
        self._stem = (
            f"{view_name}_{hashlib.sha256(location.encode()).hexdigest()[:8]}_".lower()
        )
        self._comment = f"The rows at {location}"
        self.last_batch = self.last_rewrite = -1

    def exists(self) -> bool:
        return self._spark.catalog.tableExists(self._view)

    def show(self, snapshot: TableSnapshot, extra: Sequence[StructField]) -> None:
        """Create or update the view to expose the folders in ``snapshot``."""
        if (
            self.exists()
            and self._spark.catalog.getTable(self._view).description != self._comment
        ):
            raise ValueError(
                f"{self._view} exists and does not stand for {self._location}"
            )
        self.last_batch, self.last_rewrite = -1, snapshot.last_rewrite
        create_table(self._spark, self._table, self._layout, self._location, "batch")
        add_columns(self._spark, self._table, extra)
        self.add_batch(snapshot.last_batch, snapshot.folders, ())
        self._point_view()
        self._drop_old_tables()

    def add_batch(
        self, batch_id: int, folders: list[Folder], extra: Sequence[StructField]
    ) -> None:
        if extra and add_columns(self._spark, self._table, extra):
            self._point_view()
        if folders:
            partitions = " ".join(map(self._partition, folders))
            self._spark.sql(f"ALTER TABLE {self._table} ADD IF NOT EXISTS {partitions}")
        self.last_batch = batch_id

    @property
    def _table(self) -> str:
        return identifier(self._database, f"{self._stem}{self.last_rewrite}")

    def _partition(self, folder: Folder) -> str:
        values = {**folder.values, "batch": f"{folder.first}-{folder.last}"}
        spec = ", ".join(
            f"{column} = {_quote_literal(value)}" for column, value in values.items()
        )
        return f"PARTITION ({spec}) LOCATION {_quote_literal(f'{self._location}/{folder.name}')}"

    def _point_view(self) -> None:
        query = f"SELECT * EXCEPT (batch) FROM {self._table}"
        if self.exists():
            self._spark.sql(f"ALTER VIEW {self._view} AS {query}")
        else:
            self._spark.sql(
                f"CREATE VIEW {self._view} COMMENT {_quote_literal(self._comment)} AS {query}"
            )

    def _drop_old_tables(self) -> None:
        """Drop superseded external tables, keeping the previous one for in-flight queries."""
        tables_df = self._spark.sql(
            f"SHOW TABLES IN {identifier(self._database)} LIKE '{self._stem}*'"
        )
        versions = sorted(
            int(row.tableName.removeprefix(self._stem)) for row in tables_df.collect()
        )
        for version in versions[:-2]:
            table = identifier(self._database, f"{self._stem}{version}")
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def _quote_literal(value: str | None) -> str:
    if value is None:
        return "NULL"
    return "'{}'".format(value.replace("\\", "\\\\").replace("'", "\\'"))
