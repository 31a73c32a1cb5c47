"""Test the JSON decoders against a pure Python reference implementation.

All inputs are synthetic, and most are deliberately malformed.
"""

import json
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.compare import assert_rows
from tests.rows import MILLISECOND, NOW, make_dataframe, make_message, make_sale
from tillflow.functions.times import EPOCH, as_utc
from tillflow.operators import envelope, requests
from tillflow.schemas import (
    AMOUNT_FIELDS,
    INT32_RANGE,
    MESSAGE,
    REQUEST,
    SALE_FIELDS,
    TEXT_FIELDS,
    ACCEPTED_VALUES,
)

JSON_VALUES = r"""
    null true false [] [1] ["a"] {} {"a":1} "" "3" "3.5" "true" "null" "[1]" "{}" "NaN" "Infinity"
    "\"q\"" "\u00e9\ud83e\udd5b\n\\" "é" "HN" "dairy" "-1" "1e5" "\u0000" "\x" "\u12" 'a' NaN
    Infinity -Infinity 0 -0 -0.0 1 -1 255 256 300 3.0 3e0 1E2 01 +1 1. .5 0x1 2147483647 2147483648
    -2147483648 -2147483649 4102444800000 4102444800001 9223372036854775807 9223372036854775808
    123456789012345678901234567890123456789012 1.005 -1.005 2.675 0.005 0.004999999999999999999
    1.00499999999999999999 1005e-3 8999999999999.995 9999999999999.99 9999999999999.994
    9999999999999.995 -9999999999999.995 1e13 1e300 1e-300 4999999999999.985 123456789012.345
""".split()
TIMESTAMP_STRINGS = """
    2025-03-18T11:30:00 2025-03-18T11:30:00Z 2025-03-18T11:30:00.1+07:00 2025-03-09T02:30:00
    2025-03-18T11:30:00.999999999-03:30 1969-12-31T23:59:59.9999 2024-02-29T00:00:00
    2025-02-29T00:00:00 2025-03-18T24:00:00 2025-03-18T11:30:60 2025-03-18T11:60:00 2025-03-18
    2025-13-01T00:00:00 2025-03-18t11:30:00 2025-03-18T11:30:00z 2025-03-18T11:30:00+0700
    2025-03-18T11:30:00. 2025-03-18T11:30 0001-01-02T00:00:00 9999-12-31T23:59:59.999
    0000-01-01T00:00:00 1582-10-10T00:00:00 2025-03-18T11:30:00+25:00 2025-3-18T11:30:00
""".split()


def make_json_record(timestamp: str, **overrides: str) -> str:
    fields = {
        name: json.dumps(value) for name, value in make_sale(timestamp=None).items()
    }
    fields |= {"timestamp": timestamp, **overrides}
    return "{" + ", ".join(f'"{name}": {text}' for name, text in fields.items()) + "}"


def make_record_variants(timestamp: str) -> list[str]:
    field_names = ("transaction_id", "category", "quantity", "unit_price", "timestamp")
    return [
        make_json_record(**{"timestamp": timestamp, name: value})
        for name in field_names
        for value in JSON_VALUES
    ]


def make_corrupted_variants(text: str) -> list[str | None]:
    rng = random.Random(1)
    texts = [None, "", " ", "null", "1", '"x"', "{}"]
    texts += [f"[{text}]", f" \n{text}\r\t", f"\ufeff{text}"]
    texts += [
        text + suffix for suffix in ("x", "}", "]", ",", ",{}", text, "//", "]}", "\0")
    ]
    texts += [
        text + ',{"end_of_text":1}]}',
        text[:-1] + ",}",
        text.replace('"', "'"),
        text.upper(),
    ]
    texts += [
        json.dumps(json.loads(text), indent=1, sort_keys=True),
        text.replace("Milk", "a\tb"),
    ]
    texts += [text[:-1] + ', "error": [{"end_of_text": "x"}], "end_of_text": "x"}']
    texts += [text[:length] for length in range(len(text) - 40, len(text))]
    for _ in range(600):
        position = rng.randrange(max(len(text) - 300, 0), len(text))
        inserted = rng.choice(["", *'"\\{}[],:.-e0 '])
        texts.append(text[:position] + inserted + text[position + rng.randrange(2) :])
    return texts


def strict_object(text: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(
            text or "", parse_float=Decimal, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_type_error(value, allowed_types: tuple[type, ...]) -> str | None:
    return (
        "missing"
        if value is None
        else None if type(value) in allowed_types else "wrong_type"
    )


def parse_payload_field(name: str, value, quantity_range: tuple[int, int]) -> tuple:
    """Return the field's value for the hot table and its validation error, if any."""
    allowed_types = (
        (str,)
        if name in TEXT_FIELDS
        else (int, Decimal) if name in AMOUNT_FIELDS else (int,)
    )
    if get_type_error(value, allowed_types) or name in TEXT_FIELDS:
        return value, get_type_error(value, allowed_types)
    if name in AMOUNT_FIELDS:
        if Decimal(value).copy_abs() < Decimal("9999999999999.995"):
            return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP), None
    elif name == "quantity":
        if quantity_range[0] <= value <= quantity_range[1]:
            return value % 256, None
    elif 0 <= value <= 4102444800000:
        return EPOCH + value * MILLISECOND, None
    return None, "out_of_range"


def parse_message(
    text: str | None, quantity_range: tuple[int, int]
) -> tuple[dict, str | None]:
    """Return a (value, error) pair for each field, and the message-level error, if any."""
    document = strict_object(text)
    payload = (document or {}).get("payload")
    message_error = (
        "unparseable"
        if document is None
        else None if type(payload) is dict else "no_payload"
    )
    fields = {} if message_error else payload
    return {
        name: parse_payload_field(name, fields.get(name), quantity_range)
        for name in SALE_FIELDS
    }, message_error


def parse_iso_millis(text: str) -> int | None:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?"
    if not re.fullmatch(pattern, text, re.ASCII):
        return None
    try:
        return (as_utc(datetime.fromisoformat(text)) - EPOCH) // MILLISECOND
    except ValueError:
        return None


def get_request_field_error(name: str, value) -> str | None:
    allowed_types = (
        (int,)
        if name == "quantity"
        else (int, Decimal) if name in AMOUNT_FIELDS else (str,)
    )
    if get_type_error(value, allowed_types):
        return get_type_error(value, allowed_types)
    is_invalid = (
        (name == "quantity" and not INT32_RANGE[0] <= value <= INT32_RANGE[1])
        or (name == "timestamp" and parse_iso_millis(value) is None)
        or (name in ACCEPTED_VALUES and value not in ACCEPTED_VALUES[name])
    )
    return "bad_value" if is_invalid else None


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    prefixes = (
        f'{{"schema": {json.dumps(envelope.STANDARD_SCHEMA)}, "payload": ',
        '{"payload":',
    )
    payloads = [*make_record_variants("1742297400123"), *JSON_VALUES]
    envelopes = [f"{prefix}{payload}}}" for prefix in prefixes for payload in payloads]
    return envelopes + make_corrupted_variants(
        f"{prefixes[0]}{make_json_record('1742297400123')}}}"
    )


@pytest.fixture(scope="module")
def messages(spark, texts):
    return make_dataframe(
        spark,
        [make_message(offset, text) for offset, text in enumerate(texts)],
        MESSAGE,
    )


def test_is_parseable_accepts_only_strict_json_objects(messages, texts):
    expected = [
        (offset, strict_object(text) is not None) for offset, text in enumerate(texts)
    ]
    assert_rows(messages.select("topic_offset", envelope.is_parseable()), expected)


def test_hot_decoding_accepts_or_rejects_each_message(messages, texts):
    expected_sales, expected_rejects = [], []
    for offset, text in enumerate(texts):
        fields, message_error = parse_message(text, (0, 255))
        field_errors = [(error, name) for name, (_, error) in fields.items() if error]
        if field_errors:
            expected_rejects.append(
                (
                    offset,
                    text,
                    *((message_error, None) if message_error else field_errors[0]),
                )
            )
        else:
            expected_sales.append((offset, *(value for value, _ in fields.values())))
    decoded_df = envelope.decode_hot(messages)
    rejected_df = envelope.refused(decoded_df)
    assert_rows(
        rejected_df.select("topic_offset", "raw", "reason", "field"), expected_rejects
    )
    assert_rows(
        envelope.accepted(decoded_df).select("topic_offset", *SALE_FIELDS),
        expected_sales,
    )


def test_cold_decoding_preserves_numeric_values(messages, texts):
    expected = []
    for offset, text in enumerate(texts):
        if not any(error for _, error in parse_message(text, INT32_RANGE)[0].values()):
            payload = strict_object(text)["payload"]
            expected.append((offset, payload["quantity"], float(payload["unit_price"])))
    sales_df = envelope.accepted(envelope.decode_cold(messages))
    assert (
        sorted(sales_df.select("topic_offset", "quantity", "unit_price").collect())
        == expected
    )


def test_lenient_decoding_fills_invalid_fields_with_defaults(messages, texts):
    expected = []
    for offset, text in enumerate(texts):
        fields, message_error = parse_message(text, (0, 2**63 - 1))
        if message_error != "unparseable":
            defaults = {**dict.fromkeys(TEXT_FIELDS, ""), "timestamp": EPOCH}
            values = [
                defaults.get(name, 0) if error else value
                for name, (value, error) in fields.items()
            ]
            expected.append(
                (offset, *values, sum(bool(error) for _, error in fields.values()))
            )
    sales_df = envelope.accepted(envelope.decode_lenient(messages))
    assert_rows(sales_df.select("topic_offset", *SALE_FIELDS, "defaulted"), expected)


def test_requests_are_rejected_with_all_errors_or_published_unchanged(spark):
    valid_timestamp = '"2025-03-18T11:30:00.5+07:00"'
    bodies = [
        *make_record_variants(valid_timestamp),
        *(make_json_record(f'"{ts}"') for ts in TIMESTAMP_STRINGS),
    ]
    bodies += make_corrupted_variants(make_json_record(valid_timestamp))
    expected_errors, expected_published = [], []
    for request_id, body in enumerate(map(strict_object, bodies)):
        if body is None:
            expected_errors.append((request_id, "body", "unparseable"))
            continue
        field_results = [
            (request_id, name, get_request_field_error(name, body.get(name)))
            for name in SALE_FIELDS
        ]
        expected_errors += [result for result in field_results if result[2]]
        if not any(result[2] for result in field_results):
            body |= {name: float(body[name]) for name in AMOUNT_FIELDS}
            body["timestamp"] = parse_iso_millis(body["timestamp"])
            expected_published.append(
                (request_id, *(body[name] for name in SALE_FIELDS))
            )

    rows = [
        {"request_id": n, "received_at": NOW, "body": body}
        for n, body in enumerate(bodies)
    ]
    validated_df = requests.validate(make_dataframe(spark, rows, REQUEST))
    assert_rows(requests.explode_validation_errors(validated_df), expected_errors)
    round_trip_df = envelope.unwrap_messages(
        requests.to_messages(validated_df), "topic_offset"
    )
    assert sorted(round_trip_df.collect()) == expected_published


def test_published_message_declares_the_standard_schema(spark):
    body = make_json_record('"2025-03-18T11:30:00"', extra="1")
    requests_df = make_dataframe(
        spark, [{"request_id": 1, "received_at": NOW, "body": body}], REQUEST
    )
    published = json.loads(
        requests.to_messages(requests.validate(requests_df)).first().raw
    )
    assert published == {
        "schema": envelope.STANDARD_SCHEMA,
        "payload": make_sale(timestamp=1742297400000),
    }


def test_amount_outside_double_range_is_published_verbatim(spark):
    body = make_json_record(
        '"2025-03-18T11:30:00"', unit_price="1.5e999", total_amount="-2E+400"
    )
    requests_df = make_dataframe(
        spark, [{"request_id": 1, "received_at": NOW, "body": body}], REQUEST
    )
    raw = requests.to_messages(requests.validate(requests_df)).first().raw
    payload = json.loads(raw, parse_float=str)["payload"]
    assert (payload["unit_price"], payload["total_amount"]) == ("1.5e999", "-2E+400")
