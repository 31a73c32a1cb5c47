"""Encode and decode sales as JSON envelopes: ``{"schema": ..., "payload": {sale fields}}``."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    expr,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from tillflow.functions.strict_json import (
    ValidatedField,
    JsonField,
    is_json_object,
    with_parsed_document,
)
from tillflow.functions.times import current_second, to_epoch_millis
from tillflow.schemas import (
    AMOUNT_FIELDS,
    COLD_SALE,
    INT32_RANGE,
    MONEY,
    SALE_FIELDS,
    TEXT_FIELDS,
    sale_columns,
)
from tillflow.session import run_concurrently
from tillflow.sources.layouts import Layout
from tillflow.sources.table import Table
from tillflow.sources.topic import FOLDER_PARTITIONS, MessageSink

INCOMPLETE_SALES_LAYOUT = Layout(COLD_SALE)

HOT_QUANTITY_RANGE = (0, 255)
# Epoch milliseconds from 1970 to the start of 2100. Microsecond timestamps fall out of range.
SALE_TIME_RANGE_MS = (0, 4_102_444_800_000)

# Kafka Connect types of the non-string fields, and the logical type of the timestamp.
_CONNECT_TYPES = {
    "quantity": "int32",
    "unit_price": "double",
    "total_amount": "double",
    "timestamp": "int64",
}
_CONNECT_TIMESTAMP = {"name": "org.apache.kafka.connect.data.Timestamp"}

STANDARD_SCHEMA = {
    "type": "struct",
    "fields": [
        {"field": name, "type": _CONNECT_TYPES.get(name, "string"), "optional": False}
        | (_CONNECT_TIMESTAMP if name == "timestamp" else {})
        for name in SALE_FIELDS
    ],
    "optional": False,
    "name": "pos_transaction",
}

STANDARD_FIELDS_MARKER = "usual"

_STANDARD_ENVELOPE_PREFIX = f'{{"schema": {json.dumps(STANDARD_SCHEMA)}, "payload": '

# The constant schema prefix is two thirds of a standard message, so strip it before parsing.
_STRIP_STANDARD_SCHEMA_SQL = f"""if(
    startswith(raw, '{_STANDARD_ENVELOPE_PREFIX}'),
    concat('{{"payload": ', string(substring(binary(raw), {len(_STANDARD_ENVELOPE_PREFIX) + 1}))),
    raw
)"""

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_FIELD_DEFAULTS = {
    **dict.fromkeys(TEXT_FIELDS, "''"),
    **dict.fromkeys(AMOUNT_FIELDS, f"CAST(0 AS {MONEY})"),
    "quantity": "CAST(0 AS smallint)",
    "timestamp": _EPOCH,
}
_POSITION_COLUMNS = ("topic_partition", "topic_offset", "broker_time")


def encode_envelope(timestamp_ms: Column) -> Column:
    """Serialize a row's sale fields as a JSON envelope, given its time in epoch milliseconds."""
    payload = struct(*SALE_FIELDS[:-1], timestamp_ms.alias("timestamp"))
    return concat(lit(_STANDARD_ENVELOPE_PREFIX), to_json(payload), lit("}"))


def unwrap_messages(messages: DataFrame, *keep_columns: str | Column) -> DataFrame:
    """Select ``keep_columns`` and payloads of known-valid messages (see :func:`encode_envelope`)."""
    payload_schema = sale_columns(quantity="int", amount="double", timestamp="bigint")
    parsed = from_json(
        expr(_STRIP_STANDARD_SCHEMA_SQL), f"payload struct<{payload_schema}>"
    )
    sales = messages.select("*", inline(array(parsed))).select(
        *keep_columns, "payload.*"
    )
    return sales.withColumnRenamed("timestamp", "timestamp_ms")


def schema_summary_columns() -> list[Column]:
    """Return a valid message's ``schema_name`` and comma-separated ``schema_fields``."""
    envelope_schema = "schema struct<name string, fields array<struct<field string>>>"
    schema = from_json("raw", envelope_schema)["schema"]
    is_standard = col("raw").startswith(_STANDARD_ENVELOPE_PREFIX)
    name = when(is_standard, STANDARD_SCHEMA["name"]).otherwise(schema["name"])
    declared_names = array_join(schema["fields"]["field"], ",")
    fields = when(is_standard, ",".join(SALE_FIELDS)).otherwise(declared_names)
    return [name.alias("schema_name"), fields.alias("schema_fields")]


def replay_sales(sales: DataFrame, topic: MessageSink, quarantine: Table) -> None:
    """Publish each sale to the topic, keyed by region.

    All schema fields are required, so sales with a null field go to ``quarantine`` instead.
    """
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in SALE_FIELDS))
    messages = sales.filter(is_complete).select(
        col("region").alias("message_key"),
        (monotonically_increasing_id() % FOLDER_PARTITIONS).alias("topic_partition"),
        monotonically_increasing_id().alias("topic_offset"),
        current_second().alias("broker_time"),
        encode_envelope(to_epoch_millis(col("timestamp"))).alias("raw"),
    )
    run_concurrently(
        sales.sparkSession,
        lambda: topic.append(messages),
        lambda: quarantine.append(sales.filter(~is_complete)),
    )


def decode_hot(messages: DataFrame) -> DataFrame:
    """Decode messages for the hot table: amounts with cent precision, quantities from 0 to 255.

    Returns one row per message. Rejected rows have a ``reason``, the first invalid ``field`` and
    the ``raw`` text; all three are null in accepted rows.
    """
    return _decode(messages, _payload_fields(HOT_QUANTITY_RANGE))


def decode_cold(messages: DataFrame, *, keep_text: bool = False) -> DataFrame:
    """Like :func:`decode_hot` for the cold store: unrounded amounts and any 32-bit quantity.

    If ``keep_text`` is set, accepted messages also keep their ``raw`` text.
    """
    fields = _payload_fields(INT32_RANGE)
    overrides = {name: f"document.payload.{name}" for name in AMOUNT_FIELDS}
    overrides["quantity"] = "try_cast(document.payload.quantity AS int)"
    fields |= {
        name: ValidatedField(value, fields[name].fault)
        for name, value in overrides.items()
    }
    return _decode(messages, fields, keep_text)


def decode_lenient(messages: DataFrame) -> DataFrame:
    """Like :func:`decode_hot`, but reject only messages that are not JSON objects.

    Invalid fields default to an empty string, 0 or the Unix epoch and are counted in ``defaulted``.
    Quantities wrap around at 256, as in an unsigned byte.
    """
    fields = _payload_fields((0, 2**63 - 1))
    defaulted_count = " + ".join(f"int({name}_fault IS NOT NULL)" for name in fields)
    return _with_field_errors(messages, fields).selectExpr(
        *_POSITION_COLUMNS,
        *(
            f"if({name}_fault IS NULL, {field.value}, {_FIELD_DEFAULTS[name]}) AS {name}"
            for name, field in fields.items()
        ),
        f"{defaulted_count} AS defaulted",
        "if(document IS NULL, 'unparseable', NULL) AS reason",
        "CAST(NULL AS string) AS field",
        "if(document IS NULL, raw, NULL) AS raw",
    )


def accepted(decoded: DataFrame) -> DataFrame:
    """Return the successfully decoded sales."""
    return decoded.filter("reason IS NULL").drop("reason", "field", "raw")


def refused(decoded: DataFrame) -> DataFrame:
    """Return the rejected messages with their raw text."""
    return decoded.filter("reason IS NOT NULL").select(
        *_POSITION_COLUMNS, "raw", "reason", "field"
    )


def is_parseable() -> Column:
    """Check whether a message is a strict JSON object, regardless of payload. Never null."""
    return expr(is_json_object(_STRIP_STANDARD_SCHEMA_SQL))


def declared_fields() -> Column:
    """Return a parseable message's ``schema.fields`` as JSON text, or null if absent.

    Messages with the exact :func:`encode_envelope` prefix skip parsing and get
    :data:`STANDARD_FIELDS_MARKER` instead.
    """
    fields_json = to_json(
        try_variant_get(try_parse_json("raw"), "$.schema.fields", "variant")
    )
    return when(
        col("raw").startswith(_STANDARD_ENVELOPE_PREFIX), STANDARD_FIELDS_MARKER
    ).otherwise(fields_json)


def _payload_fields(quantity_range: tuple[int, int]) -> dict[str, ValidatedField]:
    """Return the validated sale fields in schema order, typed for the hot table."""
    json_fields = {name: JsonField("raw", f"payload.{name}") for name in SALE_FIELDS}
    fields = {name: json_fields[name].text() for name in TEXT_FIELDS}
    fields |= {name: json_fields[name].money() for name in AMOUNT_FIELDS}
    quantity, error = json_fields["quantity"].integer(*quantity_range)
    fields["quantity"] = ValidatedField(f"CAST({quantity} % 256 AS smallint)", error)
    millis, error = json_fields["timestamp"].integer(*SALE_TIME_RANGE_MS)
    timestamp = f"if(timestamp_fault IS NULL, timestampadd(MILLISECOND, {millis}, {_EPOCH}), NULL)"
    fields["timestamp"] = ValidatedField(timestamp, error)
    return {name: fields[name] for name in SALE_FIELDS}


def _with_field_errors(
    messages: DataFrame, fields: dict[str, ValidatedField]
) -> DataFrame:
    """Add the parsed ``document`` and a ``<field>_fault`` error column for each field."""
    payload_schema = sale_columns(
        quantity="bigint", amount="double", timestamp="bigint"
    )
    parsed = with_parsed_document(
        messages, _STRIP_STANDARD_SCHEMA_SQL, f"payload struct<{payload_schema}>"
    )
    error_exprs = (f"{field.fault} AS {name}_fault" for name, field in fields.items())
    return parsed.selectExpr("*", *error_exprs)


def _decode(
    messages: DataFrame, fields: dict[str, ValidatedField], keep_text: bool = False
) -> DataFrame:
    reason = f"""CASE
        WHEN document IS NULL THEN 'unparseable'
        WHEN document.payload IS NULL THEN 'no_payload'
        ELSE coalesce({", ".join(f"{name}_fault" for name in fields)})
    END"""
    first_invalid_field = " ".join(
        f"WHEN {name}_fault IS NOT NULL THEN '{name}'" for name in fields
    )
    return _with_field_errors(messages, fields).selectExpr(
        *_POSITION_COLUMNS,
        *(f"{field.value} AS {name}" for name, field in fields.items()),
        f"{reason} AS reason",
        f"CASE WHEN document.payload IS NULL THEN NULL {first_invalid_field} END AS field",
        "raw" if keep_text else f"if({reason} IS NULL, NULL, raw) AS raw",
    )
