"""Validation of sale requests from POS terminals before they are published to the topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    format_string,
    inline_outer,
    lit,
    pmod,
    replace,
    when,
)

from tillflow.functions.strict_json import JsonField, with_parsed_document
from tillflow.functions.times import iso_to_epoch_millis
from tillflow.operators import envelope
from tillflow.schemas import (
    AMOUNT_FIELDS,
    INT32_RANGE,
    REQUEST,
    SALE_FIELDS,
    ACCEPTED_VALUES,
    sale_columns,
)
from tillflow.session import cached, run_concurrently
from tillflow.sources.batches import Progress
from tillflow.sources.layouts import Layout
from tillflow.sources.table import Table
from tillflow.sources.topic import FOLDER_PARTITIONS, MessageSink

REJECTED_REQUESTS = Layout(
    f"{REQUEST}, faults array<struct<field: string, reason: string>>"
)


def admit(
    requests: DataFrame,
    progress: Progress | None = None,
    *,
    topic: MessageSink,
    refusals: Table,
) -> None:
    """Publish valid requests to ``topic`` and append the rest, with their errors, to ``refusals``."""
    with cached(validate(requests)) as validated:
        run_concurrently(
            refusals.spark,
            lambda: refusals.append(refused(validated), progress),
            lambda: topic.append(to_messages(validated), progress),
        )


def validate(requests: DataFrame) -> DataFrame:
    """Parse each request's sale fields and add ``faults``, one ``(field, reason)`` per invalid field.

    Reasons are ``missing``, ``wrong_type`` and ``bad_value``. A body that is not a JSON object gets
    the single error ``(body, unparseable)``. Only invalid requests keep their ``body``. The event
    time is returned as ``timestamp_ms``. If an amount overflows a double, its original literal is
    preserved in ``<amount>_digits``.
    """
    body_fields = sale_columns(quantity="bigint", amount="double", timestamp="string")
    field_checks = ", ".join(_verdict(name, _fault(name)) for name in SALE_FIELDS)
    errors_sql = f"""if(
        document IS NULL,
        array({_verdict("body", "'unparseable'")}),
        filter(array({field_checks}), verdict -> verdict.reason IS NOT NULL)
    )"""
    return (
        with_parsed_document(requests, "body", body_fields)
        .withColumn("timestamp_ms", iso_to_epoch_millis(col("document.timestamp")))
        .withColumn("faults", expr(errors_sql))
        .selectExpr(
            "request_id",
            "received_at",
            "if(size(faults) > 0, body, NULL) AS body",
            *(f"document.{name}" for name in SALE_FIELDS[:-1]),
            "timestamp_ms",
            *(
                f"{_digits_if_infinite(name)} AS {name}_digits"
                for name in AMOUNT_FIELDS
            ),
            "faults",
        )
    )


def refused(validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their original body."""
    return validated.filter("size(faults) > 0").select(
        "request_id", "received_at", "body", "faults"
    )


def explode_validation_errors(validated: DataFrame) -> DataFrame:
    """Return one row per request and invalid field."""
    # With a plain inline, Catalyst would add a filter to skip valid requests and validate twice.
    return validated.select("request_id", inline_outer("faults")).filter(
        "field IS NOT NULL"
    )


def to_messages(validated: DataFrame) -> DataFrame:
    """Convert valid requests to unkeyed topic messages.

    The request's id and receive time are the offset and broker time unless a broker assigns them.
    """
    raw = envelope.encode_envelope(col("timestamp_ms"))
    for name in AMOUNT_FIELDS:
        # JSON has no infinity, so Spark writes it as a string. Replacing "" is a no-op.
        is_finite = col(f"{name}_digits").isNull()
        infinity_json = when(is_finite, "").otherwise(
            format_string(f'"{name}":"%s"', name)
        )
        raw = replace(
            raw, infinity_json, concat_ws("", lit(f'"{name}":'), f"{name}_digits")
        )
    return validated.filter("size(faults) = 0").select(
        lit(None).cast("string").alias("message_key"),
        pmod("request_id", lit(FOLDER_PARTITIONS)).alias("topic_partition"),
        col("request_id").alias("topic_offset"),
        col("received_at").alias("broker_time"),
        raw.alias("raw"),
    )


def _digits_if_infinite(name: str) -> str:
    """Build SQL to extract a body literal that overflows to the amount's value; null if finite."""
    value = f"document.{name}"
    matches = rf"""regexp_extract_all(body, r'"{name}"\s*:\s*(-?\d[\d.eE+-]*)')"""
    literal = (
        f"get(filter({matches}, digits -> try_cast(digits AS double) = {value}), 0)"
    )
    fallback = f"if({value} < 0, '-1e999', '1e999')"
    return f"if(abs({value}) = double('inf'), coalesce({literal}, {fallback}), NULL)"


def _verdict(field: str, reason: str) -> str:
    return f"named_struct('field', '{field}', 'reason', {reason})"


def _fault(name: str) -> str:
    field = JsonField("body", name)
    if name in AMOUNT_FIELDS:
        return field.number().fault
    if name == "quantity":
        return (
            f"replace({field.integer(*INT32_RANGE).fault}, 'out_of_range', 'bad_value')"
        )
    value, error_sql = field.text()
    if name == "timestamp":
        return f"coalesce({error_sql}, if(timestamp_ms IS NULL, 'bad_value', NULL))"
    if name in ACCEPTED_VALUES:
        accepted_sql = ", ".join(f"'{accepted}'" for accepted in ACCEPTED_VALUES[name])
        return (
            f"coalesce({error_sql}, if({value} IN ({accepted_sql}), NULL, 'bad_value'))"
        )
    return error_sql
