"""DuckDB reference queries for :mod:`tillflow.plans.intake`."""

from tillflow.schemas import AMOUNT_FIELDS, INT32_RANGE, SALE_FIELDS, ACCEPTED_VALUES

FIELDS = ", ".join(SALE_FIELDS)
FIELDS_WITH_MILLIS = ", ".join(
    [*SALE_FIELDS[:-1], "epoch_ms(timestamp) AS timestamp_ms"]
)


def strict_json_object(expr: str) -> str:
    """Build SQL that returns ``expr`` if it is a strict JSON object, and NULL otherwise.

    The extra checks are needed because DuckDB accepts NaN and trailing commas.
    """
    without_strings = rf"""regexp_replace({expr}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN json_valid({expr}) AND regexp_matches({expr}, '^\s*\{{')
        AND NOT regexp_matches({without_strings}, '(?i)nan|inf|,\s*[\]}}]') THEN {expr} END"""


def _fault(path: str, field_type: str, is_valid: str, error_code: str) -> str:
    type_checks = {
        "string": f"json_type(doc, '{path}') = 'VARCHAR'",
        "integer": rf"regexp_full_match(json_extract(doc, '{path}')::VARCHAR, '-?\d+')",
        "number": f"json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')",
    }
    return f"""CASE
        WHEN coalesce(json_type(doc, '{path}'), 'NULL') = 'NULL' THEN 'missing'
        WHEN NOT {type_checks[field_type]} THEN 'wrong_type'
        WHEN ({is_valid}) IS NOT TRUE THEN '{error_code}' END"""


def _decoded_messages_sql(
    min_quantity: int, max_quantity: int, amount_type: str
) -> str:
    """Build a subquery of all messages with each field's decoded value and validation error."""
    columns = []
    for name in SALE_FIELDS:
        path = f"$.payload.{name}"
        text = f"json_extract_string(doc, '{path}')"
        field_type = "string"
        value = text
        is_valid = "true"
        if name == "quantity":
            field_type = "integer"
            value = f"TRY_CAST({text} AS BIGINT)"
            is_valid = f"{value} BETWEEN {min_quantity} AND {max_quantity}"
        elif name == "timestamp":
            is_valid = f"TRY_CAST({text} AS BIGINT) BETWEEN 0 AND 4102444800000"
            field_type = "integer"
            value = f"CASE WHEN {is_valid} THEN epoch_ms({text}::BIGINT) END"
        elif name in AMOUNT_FIELDS:
            field_type = "number"
            value = f"TRY_CAST({text} AS {amount_type})"
            is_valid = f"TRY_CAST({text} AS DECIMAL(15,2)) IS NOT NULL"
        error_expr = _fault(path, field_type, is_valid, "out_of_range")
        columns.append(f"{value} AS {name}, {error_expr} AS {name}_fault")
    return f"""(
        SELECT topic_partition, topic_offset, broker_time, doc, {", ".join(columns)}
        FROM (SELECT *, {strict_json_object("raw")} AS doc FROM pos_messages)
    )"""


def _request_error_sql(name: str) -> str:
    text = f"json_extract_string(doc, '$.{name}')"
    field_type = "number" if name in AMOUNT_FIELDS else "string"
    is_valid = "true"
    if name == "quantity":
        field_type = "integer"
        is_valid = f"TRY_CAST({text} AS INTEGER) IS NOT NULL"
    elif name == "timestamp":
        hh_mm_pattern = r"([01]\d|2[0-3]):[0-5]\d"
        iso_pattern = rf"\d{{4}}-\d\d-\d\dT{hh_mm_pattern}:[0-5]\d(\.\d+)?(Z|[+-]{hh_mm_pattern})?"
        is_valid_date = f"TRY_CAST({text}[:10] AS DATE) IS NOT NULL"
        is_valid = f"regexp_full_match({text}, '{iso_pattern}') AND {is_valid_date}"
    elif name in ACCEPTED_VALUES:
        is_valid = f"{text} IN {ACCEPTED_VALUES[name]}"
    return _fault(f"$.{name}", field_type, is_valid, "bad_value")


_FIRST_ERROR = f"coalesce({', '.join(f'{name}_fault' for name in SALE_FIELDS)})"
_REQUESTS = f"""(
    SELECT *, {", ".join(f"{_request_error_sql(name)} AS {name}_fault" for name in SALE_FIELDS)}
    FROM (SELECT request_id, {strict_json_object("body")} AS doc FROM pos_requests)
)"""

HOT_MESSAGES = f"""(
    SELECT * REPLACE (quantity::SMALLINT AS quantity)
    FROM {_decoded_messages_sql(0, 255, "DECIMAL(15,2)")} WHERE {_FIRST_ERROR} IS NULL
)"""

WELL_FORMED_MESSAGES = f"""(
    SELECT * REPLACE (quantity::INTEGER AS quantity)
    FROM {_decoded_messages_sql(*INT32_RANGE, "DOUBLE")} WHERE {_FIRST_ERROR} IS NULL
)"""

REQUEST_INTAKE = rf"""
WITH accepted AS (SELECT *, doc->>'timestamp' AS iso FROM {_REQUESTS} WHERE {_FIRST_ERROR} IS NULL)
SELECT request_id,
    doc->>'transaction_id' AS transaction_id, doc->>'pos_id' AS pos_id,
    doc->>'product_id' AS product_id, doc->>'product_name' AS product_name,
    doc->>'category' AS category, (doc->>'quantity')::INTEGER AS quantity,
    (doc->>'unit_price')::DOUBLE AS unit_price, (doc->>'total_amount')::DOUBLE AS total_amount,
    doc->>'region' AS region, doc->>'store_type' AS store_type,
    epoch_ms(iso[:19]::TIMESTAMP) + rpad(regexp_extract(iso, '\.(\d+)', 1), 3, '0')::BIGINT
        - CASE WHEN iso[-6] IN ('+', '-')
            THEN (iso[-6] || '1')::BIGINT * (iso[-5:-4]::BIGINT * 60 + iso[-2:]::BIGINT) * 60000
            ELSE 0 END AS timestamp_ms
FROM accepted
"""

REQUEST_REJECTS = f"""
WITH checked AS MATERIALIZED {_REQUESTS}
SELECT request_id, 'body' AS field, 'unparseable' AS reason FROM checked WHERE doc IS NULL
UNION ALL
SELECT request_id, replace(field, '_fault', ''), reason
FROM (UNPIVOT checked ON COLUMNS('_fault$') INTO NAME field VALUE reason) WHERE doc IS NOT NULL
"""

MESSAGE_REJECTS = f"""
SELECT topic_partition, topic_offset,
    CASE WHEN doc IS NULL THEN 'unparseable'
        WHEN json_type(doc, '$.payload') IS DISTINCT FROM 'OBJECT' THEN 'no_payload'
        ELSE {_FIRST_ERROR} END AS reason,
    CASE WHEN reason IN ('unparseable', 'no_payload') THEN NULL
        {" ".join(f"WHEN {name}_fault IS NOT NULL THEN '{name}'" for name in SALE_FIELDS)}
    END AS field
FROM {_decoded_messages_sql(0, 255, "DECIMAL(15,2)")} WHERE {_FIRST_ERROR} IS NOT NULL
"""

MESSAGE_DECODE_DEFAULTS = f"""
SELECT topic_partition, topic_offset,
    if(transaction_id_fault IS NULL, transaction_id, '') AS transaction_id,
    if(pos_id_fault IS NULL, pos_id, '') AS pos_id,
    if(product_id_fault IS NULL, product_id, '') AS product_id,
    if(product_name_fault IS NULL, product_name, '') AS product_name,
    if(category_fault IS NULL, category, '') AS category,
    if(quantity_fault IS NULL, quantity & 255, 0)::SMALLINT AS quantity,
    if(unit_price_fault IS NULL, unit_price, 0) AS unit_price,
    if(total_amount_fault IS NULL, total_amount, 0) AS total_amount,
    if(region_fault IS NULL, region, '') AS region,
    if(store_type_fault IS NULL, store_type, '') AS store_type,
    if(timestamp_fault IS NULL, timestamp, TIMESTAMP '1970-01-01') AS timestamp,
    list_count([{", ".join(f"{name}_fault" for name in SALE_FIELDS)}])::INTEGER AS defaulted
FROM {_decoded_messages_sql(0, 2**63 - 1, "DECIMAL(15,2)")} WHERE doc IS NOT NULL
"""

ENVELOPE_ENCODE = f"""
SELECT region AS message_key, 'pos_transaction' AS schema_name,
    '{",".join(SALE_FIELDS)}' AS schema_fields, {FIELDS_WITH_MILLIS}
FROM pos_history WHERE COLUMNS(*) IS NOT NULL
"""
