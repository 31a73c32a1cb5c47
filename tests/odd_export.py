"""A small synthetic export of edge-case rows.

It covers sales on both sides of every boundary the plans use, strings that partition paths and
collations can mangle, nulls in nullable columns, and skew: duplicates of one sale make up a third
of all rows.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.rows import (
    MILLISECOND,
    NOW,
    make_change,
    make_envelope_json,
    make_hot_sale,
    make_message,
    make_sale,
    make_upload,
    extend_standard_schema,
)
from tillflow.functions.times import EPOCH
from tillflow.schemas import SALE_FIELDS, TEXT_FIELDS

_TIME_BOUNDARIES = [
    NOW,
    NOW - timedelta(hours=1),
    NOW - timedelta(days=1),
    NOW - timedelta(days=30),
    NOW - timedelta(days=90),
    datetime(2024, 12, 18, 12),
    datetime(2025, 2, 1),
    datetime(2025, 2, 17),
    datetime(2025, 2, 28, 17),
    datetime(2025, 3, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 17, 9, 15),
    datetime(2025, 3, 18),
    datetime(2025, 3, 18, 4, 45),
    datetime(2025, 3, 19),
]
_TIMES = [
    EPOCH,
    *(
        boundary + offset * MILLISECOND
        for boundary in _TIME_BOUNDARIES
        for offset in (-1, 0, 1)
    ),
]
_DELAYS = [
    timedelta(seconds=seconds) for seconds in (-7, 0, 5, 30, 60, 600, 601, 300_000)
]
_EDGE_CASE_STRINGS = [
    "",
    "other",
    "a/b=c%",
    "__HIVE_DEFAULT_PARTITION__",
    "Đà Nẵng",
    "x" * 300,
]
# Non-BMP characters sort before U+FF5E in UTF-16, but after it by code point.
_PRODUCT_NAMES = [
    "Milk",
    "milk",
    "Milk ",
    "",
    "Café",
    "Café",
    "～",
    "\U0001f95b",
    "007",
]
_PRODUCT_NAMES += ['say "hi"\\\n\t', "true", "[1]", "null", "n" * 5000]
_FIELD_CHOICES = {
    "pos_id": [
        "POS_7",
        "POS_0007",
        "POS_000007",
        "POS_0",
        "POS_123456",
        "POS_٧",
        "POS_7\n",
        "",
    ],
    "product_id": ["SKU_1", "SKU_2", "sku_1", "SKU_404", ""],
    "product_name": _PRODUCT_NAMES,
    "category": [
        "dairy",
        "yogurt",
        "drinking_yogurt",
        "yogurt",
        "Dairy",
        *_EDGE_CASE_STRINGS[:3],
    ],
    "quantity": [0, 1, 2, 3, 255],
    "unit_price": [0.0, 250.0, 750.0, 1250.0, 1750.0, 499.99, -1250.0, 500.0],
    "total_amount": [0.0, 500.0, 1000.0, 2.5, -700.25, 123456.75],
    "region": ["HN", "HN", "HN", "HCM", "HCM", "BD", "hcm", "HN ", *_EDGE_CASE_STRINGS],
    "store_type": ["supermarket", "mini_mart", ""],
    "timestamp": _TIMES,
}


def build_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    sales = [_make_random_sale(rng, f"t{i}") for i in range(400)]
    sales += [
        _make_random_sale(rng, rng.choice(["", "T1", "t1", "t2", "t3"]))
        for _ in range(40)
    ]
    sales += [make_sale("t0", timestamp=NOW - timedelta(minutes=5))] * 220
    rng.shuffle(sales)
    hot_rows = [
        make_hot_sale(
            **row, insert_time=_add_random_delay(rng, row).replace(microsecond=0)
        )
        for row in sales
    ]
    history_rows = [_with_nulls(rng, row, SALE_FIELDS) for row in sales[100:]]
    history_rows += [_make_random_sale(rng, f"t{i}") for i in range(380, 450)]
    history_rows += [
        make_sale(
            "old", quantity=-3, total_amount=1.125, timestamp=EPOCH - 1500 * MILLISECOND
        )
    ]
    return {
        "pos_transactions": hot_rows,
        "pos_history": history_rows,
        "pos_hot_bytes": [
            row | {name: row[name].encode() for name in TEXT_FIELDS} for row in hot_rows
        ],
        "pos_landing": [
            _make_landing_row(rng, i, row) for i, row in enumerate(sales[:300])
        ],
        "pos_messages": _messages(rng, sales),
        "pos_requests": _make_requests(rng, sales),
        "pos_uploads": _make_uploads(rng, sales),
        "pos_changes": _make_changes(rng),
        "offset_samples": _make_offset_samples(rng),
        "query_timings": _make_timings(rng),
        "run_messages": [
            make_message(offset, None) for offset in range(2**33, 2**33 + 40)
        ],
        "run_hot_rows": [
            make_message(2**33 + rng.randrange(50), None) | hot_rows[0]
            for _ in range(40)
        ],
        "run_quarantine": [
            make_message(2**33 + rng.randrange(50), "{") for _ in range(9)
        ],
        "product_catalog": [
            _make_product("SKU_1", "dairy"),
            _make_product("SKU_2", ""),
            _make_product("SKU_3", "x"),
        ],
    }


def _make_random_sale(rng: random.Random, transaction_id: str) -> dict:
    return make_sale(
        transaction_id,
        **{name: rng.choice(values) for name, values in _FIELD_CHOICES.items()},
    )


def _with_nulls(
    rng: random.Random, row: dict, nullable_fields: tuple[str, ...]
) -> dict:
    return row | {name: None for name in nullable_fields if rng.random() < 0.06}


def _add_random_delay(rng: random.Random, row: dict) -> datetime:
    return max(row["timestamp"], datetime(2024, 12, 1)) + rng.choice(_DELAYS)


def _make_landing_row(rng: random.Random, row_index: int, row: dict) -> dict:
    return _with_nulls(rng, row, SALE_FIELDS[:-1]) | {
        "file_id": row_index // 7,
        "row_no": row_index % 7,
        "landed_at": _add_random_delay(rng, row),
        "schema_version": rng.choice([1, 2, 3]),
        "promo_code": rng.choice([None, "", "SPRING"]),
    }


def _messages(rng: random.Random, sales: list[dict]) -> list[dict]:
    valid_json = make_envelope_json(make_sale())
    field_variants = [
        [],
        [{"field": 1, "type": "string"}, 5, {"field": "x"}],
        "[]",
        {"field": "a"},
        None,
    ]
    bodies = [make_envelope_json(row) for row in sales]
    bodies += [
        make_envelope_json(make_sale(), {"fields": fields}) for fields in field_variants
    ]
    bodies += [
        make_envelope_json(make_sale("q", quantity=units))
        for units in (-1, 256, 2**31, "3", 3.0)
    ]
    bodies += [
        make_envelope_json(make_sale("a", total_amount=amount))
        for amount in (1.005, 1e13, None, "1")
    ]
    bodies += [
        make_envelope_json(
            make_sale("p", promo_code=code), extend_standard_schema(**field_types)
        )
        for code in ("SPRING", "", None, 7)
        for field_types in (
            {},
            {"promo_code": "string"},
            {"promo_code": "int32"},
            {"Promo_code": "x"},
        )
    ]
    bodies += [
        None,
        "",
        "{}",
        "[]",
        '{"payload": 1}',
        valid_json + "x",
        *[valid_json[:-1]] * 350,
    ]
    rng.shuffle(bodies)
    offsets = sorted(rng.sample(range(len(bodies) + 30), len(bodies)))
    broker_times = [NOW, NOW, NOW + 999 * MILLISECOND, NOW + timedelta(minutes=1)]
    broker_times.append(datetime(2025, 3, 17))
    return [
        make_message(
            offset,
            body,
            topic_partition=offset // 900,
            broker_time=rng.choice(broker_times),
        )
        for offset, body in zip(offsets, bodies, strict=True)
    ]


def _make_requests(rng: random.Random, sales: list[dict]) -> list[dict]:
    tz_suffixes = ["", "Z", "+07:00", "-03:30", "+7"]
    bodies = [
        json.dumps(
            row | {"timestamp": row["timestamp"].isoformat() + rng.choice(tz_suffixes)}
        )
        for row in sales
    ]
    bodies += [None, "", "{}", "[]", bodies[0][:-1]]
    return [
        {"request_id": request_id, "received_at": NOW, "body": body}
        for request_id, body in enumerate(bodies)
    ]


def _make_uploads(rng: random.Random, sales: list[dict]) -> list[dict]:
    offline_sales = [
        _make_random_sale(rng, f"u{i}") | {"quantity": 70_000} for i in range(40)
    ]
    rows = [
        _with_nulls(rng, row, SALE_FIELDS) for row in [*sales[:90], *offline_sales * 3]
    ]
    return [
        make_upload(
            row_id,
            row,
            upload_id=rng.randrange(6),
            uploaded_at=rng.choice(_TIME_BOUNDARIES[:3]),
        )
        for row_id, row in enumerate(rows)
    ]


def _make_changes(rng: random.Random) -> list[dict]:
    events = []
    for seq in range(120):
        transaction_id = rng.choice(["t0", "", "new", f"t{rng.randrange(12)}"])
        after_row = _with_nulls(
            rng, _make_random_sale(rng, transaction_id), SALE_FIELDS[1:]
        )
        events.append(make_change(seq, rng.choice("cuudx"), **after_row))
    events.append(make_change(500, "u", "t20") | {"after_row": None})
    events.append(make_change(501, "d", "old"))
    return rng.sample(events * 2, 2 * len(events))


def _make_offset_samples(rng: random.Random) -> list[dict]:
    samples = [
        {
            "topic_partition": partition,
            "consumer_group": group,
            "sample_time": NOW + timedelta(minutes=20 * step),
            "end_offset": rng.choice([5000, 5000, 4999, 6500]),
            "committed_offset": rng.choice([None, 0, 0, 4999, 5000, 6000]),
        }
        for partition in range(4)
        for group in ("hot_path", "Hot_path")
        for step in range(12)
    ]
    return samples + samples[::3]


def _make_timings(rng: random.Random) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "query_name": "COUNT",
            "store_path": path,
            "attempt": attempt,
            "elapsed_ms": rng.choice([None, 0.0, 0.0, 2.5, 40.0]),
        }
        for run_id in range(30)
        for path in ("row_store", "raw", "rollup", "elsewhere")
        for attempt in range(1 + run_id % 3)
    ]


def _make_product(product_id: str, category: str) -> dict:
    prices = {"min_price": Decimal(500), "max_price": Decimal(1000)}
    return {
        "product_id": product_id,
        "product_name": "Milk",
        "category": category,
        **prices,
    }
