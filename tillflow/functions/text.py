"""Cleaning of text fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    regexp_extract,
    substr,
    when,
)


def decode_utf8(raw_bytes: str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD instead of failing."""
    return make_valid_utf8(col(raw_bytes).cast("string"))


def has_invalid_utf8(raw_bytes: str) -> Column:
    """Check for invalid UTF-8 sequences that :func:`decode_utf8` would replace."""
    return ~is_valid_utf8(col(raw_bytes).cast("string"))


def normalise_terminal_id(pos_id: Column) -> Column:
    """Normalise IDs like ``POS_7`` and ``POS_000007`` to ``POS_0007``; keep other formats as is."""
    padded = concat(lit("0000"), substr(pos_id, lit(5)))
    number = regexp_extract(padded, r"\A0*(\d{4,})\z", 1)
    return when(pos_id.rlike(r"\APOS_\d+\z"), concat(lit("POS_"), number)).otherwise(
        pos_id
    )


def has_transaction_id(column: str = "transaction_id") -> Column:
    """Check that the transaction ID is neither null nor empty. The result is never null."""
    return col(column).isNotNull() & (col(column) != "")
