"""Column expressions that several corpus operators share."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    get,
    greatest,
    lit,
    size,
    transform,
    xxhash64,
)


def coalesce_empty(text: Column | str) -> Column:
    """The text, with null read as empty."""
    return coalesce(text, lit(""))


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression that is merely mentioned inside an array lambda is computed for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: Any, schema: str) -> Column:
    """Nested Python data as one literal, however many entries it has."""
    return from_json(lit(json.dumps(value)), schema)


def window_hashes(tokens: Column, width: int) -> Column:
    """A 64-bit hash of each run of ``width`` tokens, in order.

    Fewer tokens than that make one window, and no tokens make none.
    """

    def hash_runs(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, greatest(size(hashes) - (width - 1), lit(1)))
        return transform(
            starts,
            lambda first, at: xxhash64(
                first, *(get(hashes, at + n) for n in range(1, width))
            ),
        )

    return evaluate_once(transform(tokens, lambda token: xxhash64(token)), hash_runs)


def unique_column_name(rows: DataFrame, stem: str) -> str:
    """A name for a working column that clashes with no column of ``rows``."""
    taken = {column.lower() for column in rows.columns}
    name = f"_{stem}"
    while name in taken:
        name += "_"
    return name
