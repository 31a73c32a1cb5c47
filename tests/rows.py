"""Test data builders for sales, messages and Parquet files. All values are synthetic."""

import json
import uuid
from collections.abc import Mapping, Sequence
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillflow.functions.times import EPOCH
from tillflow.operators.envelope import STANDARD_SCHEMA
from tillflow.sources.exports import DEFAULT_NOW, SCHEMAS

NOW = DEFAULT_NOW
MILLISECOND = timedelta(milliseconds=1)


def make_sale(transaction_id: str | None = "t1", **changes) -> dict:
    """Build a sale record with floating-point amounts."""
    return {
        "transaction_id": transaction_id,
        "pos_id": "POS_0001",
        "product_id": "SKU_1",
        "product_name": "Milk",
        "category": "dairy",
        "quantity": 2,
        "unit_price": 500.0,
        "total_amount": 1000.0,
        "region": "HN",
        "store_type": "supermarket",
        "timestamp": NOW,
        **changes,
    }


def with_decimal_amounts(row: Mapping) -> dict:
    """Return a copy of the row with its amounts converted to decimals."""
    amount_fields = (
        name for name in ("unit_price", "total_amount") if row[name] is not None
    )
    return {**row, **{name: Decimal(f"{row[name]:.2f}") for name in amount_fields}}


def make_hot_sale(transaction_id: str = "t1", **changes) -> dict:
    """Build a hot table row. ``insert_time`` defaults to the sale time, truncated to seconds."""
    row = with_decimal_amounts(make_sale(transaction_id, **changes))
    return {"insert_time": row["timestamp"].replace(microsecond=0), **row}


def make_envelope_json(row: Mapping, schema: Mapping | None = STANDARD_SCHEMA) -> str:
    payload = {**row, "timestamp": (row["timestamp"] - EPOCH) // MILLISECOND}
    return json.dumps({"schema": schema, "payload": payload})


def extend_standard_schema(**field_types: str) -> dict:
    """Return the standard schema with extra optional fields appended."""
    extra_fields = [
        {"field": name, "type": dtype, "optional": True}
        for name, dtype in field_types.items()
    ]
    return {**STANDARD_SCHEMA, "fields": [*STANDARD_SCHEMA["fields"], *extra_fields]}


def make_message(offset: int, content: Mapping | str | None, **changes) -> dict:
    """Build a topic message from a sale record or raw text."""
    raw = make_envelope_json(content) if isinstance(content, Mapping) else content
    return {
        "topic_partition": 0,
        "topic_offset": offset,
        "broker_time": NOW,
        "raw": raw,
        **changes,
    }


def make_change(seq: int, op: str, transaction_id: str, **fields) -> dict:
    after_row = None if op == "d" else make_sale(**fields)
    event = {
        "change_seq": seq,
        "op": op,
        "change_time": NOW,
        "transaction_id": transaction_id,
    }
    return {**event, "after_row": after_row}


def make_upload(row_id: int, row: Mapping, **changes) -> dict:
    return {
        **with_decimal_amounts(row),
        "upload_row_id": row_id,
        "upload_id": 1,
        "uploaded_at": NOW,
        **changes,
    }


def make_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def append_parquet_file(table_dir: Path, rows: Sequence[Mapping], schema: str) -> str:
    """Write the rows to a new Parquet file in ``table_dir`` and return the directory path."""
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, schema), table_dir / f"{uuid.uuid4().hex}.parquet"
    )
    return str(table_dir)


def write_export(export_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write an export with two Parquet files per table. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        for part in (rows[::2], rows[1::2]):
            append_parquet_file(export_dir / f"{name}.parquet", part, schema)
    return str(export_dir)


def _to_arrow_table(rows: Sequence[Mapping], schema: str) -> pa.Table:
    duckdb_ddl = (
        schema.replace("timestamp_ntz", "timestamp").replace("<", "(").replace(">", ")")
    )
    with duckdb.connect() as connection:
        connection.sql(f"CREATE TABLE shape ({duckdb_ddl})")
        arrow_schema = pa.table(connection.table("shape")).schema
    return pa.Table.from_pylist(list(rows), arrow_schema)
