"""Tests that invalid UTF-8 bytes are replaced the same way as in Python's decoder."""

import random
from collections import Counter

import pytest

from tests.compare import assert_rows, query_export
from tests.rows import make_hot_sale, make_sale, write_export
from tillflow.plans import federated

# Synthetic test data: truncated, overlong, surrogate and out-of-range sequences, plus a valid U+FFFD.
HEX_BYTE_SEQUENCES = """
    48ff49 e282 f09f8d c0af e080af eda080 edb080 f4908080 f8888080 efbfbd 80 c2 00 f09f8d8e
"""


@pytest.fixture(scope="module")
def corrupted_dir(tmp_path_factory) -> str:
    rng = random.Random(3)
    fragments = [b"", b"a", *map(bytes.fromhex, HEX_BYTE_SEQUENCES.split())]
    values = fragments + [
        b"".join(rng.choices(fragments, k=3))[: rng.randrange(12)] for _ in range(400)
    ]
    tables = {
        "pos_hot_bytes": [make_hot_sale(region=value) for value in values]
        + [make_hot_sale(pos_id=b"\xfe")],
        "pos_history": [
            make_sale(region="\ufffd"),
            make_sale(region=None, total_amount=None),
            make_sale(region=""),
        ],
    }
    return write_export(tmp_path_factory.mktemp("corrupted"), tables)


def decoded(row: tuple) -> tuple:
    return tuple(
        value.decode(errors="replace") if type(value) is bytes else value
        for value in row
    )


@pytest.mark.parametrize("export", ["sample_dir", "corrupted_dir"])
def test_text_view_matches_python_decoder(spark, request, export):
    data_dir = request.getfixturevalue(export)
    expected = []
    for row in query_export(data_dir, "FROM pos_hot_bytes")[1]:
        pairs = zip(row, decoded(row), strict=True)
        is_repaired = any(
            type(raw) is bytes and text.encode() != raw for raw, text in pairs
        )
        expected.append((*decoded(row), is_repaired))
    assert_rows(federated.hot_text_view(spark, data_dir), expected)
    assert_rows(spark.sql(f"SELECT * FROM {federated.HOT_TEXT_VIEW}"), expected)


@pytest.mark.parametrize("export", ["sample_dir", "corrupted_dir"])
def test_revenue_is_grouped_by_decoded_value(spark, request, export):
    data_dir = request.getfixturevalue(export)
    revenue = Counter()
    for table in ("pos_hot_bytes", "pos_history"):
        _, rows = query_export(
            data_dir, f"SELECT region, category, total_amount FROM {table}"
        )
        for region, category, amount in map(decoded, rows):
            revenue[region, category] += float(amount or 0)
    expected = [(*key, total) for key, total in revenue.items()]
    assert_rows(federated.federated_bytes_total(spark, data_dir), expected)
