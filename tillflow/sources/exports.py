"""Readers for an export directory, which stores each platform table as ``<name>.parquet``.

A table may be a single Parquet file or a directory of them. Schemas are explicit, never inferred.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillflow import schemas
from tillflow.sources.topic import FolderTopic, read_parquet_stream

# Default reference time that plans use as "now".
DEFAULT_NOW = datetime(2025, 3, 18, 11, 30)

SCHEMAS = {
    "pos_requests": schemas.REQUEST,
    "pos_messages": schemas.MESSAGE,
    "pos_transactions": schemas.HOT_ROW,
    "pos_hot_bytes": schemas.sale_columns(
        quantity="smallint", amount=schemas.MONEY, text="binary"
    ),
    "pos_landing": schemas.LANDED_ROW,
    "pos_history": schemas.COLD_SALE,
    "pos_uploads": schemas.UPLOAD,
    "pos_changes": schemas.CHANGE,
    "offset_samples": schemas.OFFSET_SAMPLE,
    "query_timings": (
        "run_id bigint, query_name string, store_path string, attempt bigint, elapsed_ms double"
    ),
    "product_catalog": schemas.PRODUCT,
    "run_messages": f"{schemas.MESSAGE_POSITION}, broker_time timestamp_ntz",
    "run_hot_rows": f"{schemas.MESSAGE_POSITION}, {schemas.HOT_ROW}",
    "run_quarantine": f"{schemas.MESSAGE_POSITION}, raw string, insert_time timestamp_ntz",
}


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an exported table."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(_path(data_dir, table_name))


def stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an exported table as a streaming DataFrame."""
    return read_parquet_stream(spark, _path(data_dir, table_name), SCHEMAS[table_name])


def topic(data_dir: str) -> FolderTopic:
    """Return the exported backlog of sale messages as a file-based topic."""
    return FolderTopic(_path(data_dir, "pos_messages"))


def hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read recent sales, with exact amounts and insert times."""
    return read(spark, data_dir, "pos_transactions")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical sales, which overlap with recent sales."""
    return read(spark, data_dir, "pos_history")


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cold path's landed rows, each with its source file and that file's close time."""
    return read(spark, data_dir, "pos_landing")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic backlog as a batch DataFrame."""
    return read(spark, data_dir, "pos_messages")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the request bodies sent to the ingest endpoint."""
    return read(spark, data_dir, "pos_requests")


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales that stores uploaded as spreadsheets."""
    return read(spark, data_dir, "pos_uploads")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product catalog, with one row per product."""
    return read(spark, data_dir, "product_catalog")


def _path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"
