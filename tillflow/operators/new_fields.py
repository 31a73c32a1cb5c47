"""Payload fields beyond those of a sale, which senders declare in their messages' schemas."""

from collections.abc import Iterable, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    col,
    inline_outer,
    lit,
    nullif,
    raise_error,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, StructField

from tillflow.operators import envelope
from tillflow.schemas import SALE_FIELDS

# The Kafka Connect types with a column type of their own. Any other is kept as its JSON text.
_COLUMN_TYPES = {
    "string": "string",
    "boolean": "boolean",
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
    "float": "float",
    "double": "double",
}
# Per declared type, the kinds of JSON value that it takes; the default is for whole numbers.
_NUMERIC_TYPE_PATTERN = "BIGINT|DECIMAL|DOUBLE"
_TYPE_PATTERNS = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "float": _NUMERIC_TYPE_PATTERN,
    "double": _NUMERIC_TYPE_PATTERN,
}
# Columns that the decoder, the landing zone and the historical table have already.
_RESERVED_COLUMNS = (
    *SALE_FIELDS,
    *"topic_partition topic_offset broker_time reason field raw year month day hour".split(),
    *"region_key category_key origin batch first_batch through_batch rewrite".split(),
    *"event_month event_date _metadata _declared _payload _merged_id".split(),
)

UNKNOWN_FIELD_MESSAGE = "a message declares a field that has no column yet"


class NewField(NamedTuple):
    """A declared ``field`` and ``type``, and the ``column`` that holds its values."""

    field: str
    type: str
    column: str

    @property
    def stored(self) -> StructField:
        return StructField(
            self.column, DataType.fromDDL(_COLUMN_TYPES.get(self.type, "string"))
        )


def find_new_fields(decoded: DataFrame) -> DataFrame:
    """The new ``field`` and ``type`` pairs of well-formed messages that still have their text."""
    entries = decoded.select("reason", inline_outer(_declared()).alias("name", "type"))
    return entries.filter("reason IS NULL AND name IS NOT NULL").selectExpr(
        "name AS field", "type"
    )


def assign_column_names(declared: Iterable[tuple[str, str]]) -> list[NewField]:
    """Give each field, in order of first appearance, a column.

    That is its own name unless this is taken, in any case or for another type; then ``name_2``.
    """
    taken, fields = set(_RESERVED_COLUMNS), []
    for name, kind in declared:
        numbered = (f"{name}_{n}" if n > 1 else name for n in count(1))
        column = next(each for each in numbered if each and each.lower() not in taken)
        taken.add(column.lower())
        fields.append(NewField(name, kind, column))
    return fields


def with_new_fields(decoded: DataFrame, fields: Sequence[NewField]) -> DataFrame:
    """Decoded messages whose sales have a column per field in the place of their text.

    A value counts only if the message's own schema declares it and it has the declared type.
    A sale that declares any other field fails the query with :data:`UNKNOWN_FIELD`. Refused
    messages pass with their text, whatever they declare.
    """

    def entry(each: NewField) -> Column:
        return struct(lit(each.field).alias("field"), lit(each.type).alias("type"))

    def value(each: NewField) -> Column:
        found = try_element_at("_payload", lit(each.field))
        typed = nullif(to_json(found), lit("null"))
        if each.type in _COLUMN_TYPES:
            has_type = schema_of_variant(found).rlike(
                f"^({_TYPE_PATTERNS.get(each.type, 'BIGINT')})"
            )
            typed = when(has_type, found.try_cast(_COLUMN_TYPES[each.type]))
        return when(array_contains("_declared", entry(each)), typed).alias(each.column)

    unknown = col("_declared")
    if fields:
        unknown = array_except(unknown, array(*map(entry, fields)))
    failure = when(size(unknown) > 0, raise_error(UNKNOWN_FIELD_MESSAGE))
    checked = failure.otherwise(col("timestamp"))
    payload = try_variant_get(
        try_parse_json("raw"), "$.payload", "map<string, variant>"
    )
    is_sale = col("reason").isNull()
    return (
        decoded.withColumn("_declared", when(is_sale, _declared()))
        .withColumn("_payload", when(size("_declared") > 0, payload))
        .withColumns({"timestamp": checked, "raw": when(~is_sale, col("raw"))})
        .select(*decoded.columns, *map(value, fields))
    )


def _declared() -> Column:
    """A message's entries of ``schema.fields`` whose name and type are text and no sale field's."""

    def text_of(entry: Column, member: str) -> Column:
        found = try_variant_get(entry, f"$.{member}", "variant")
        return when(schema_of_variant(found) == "STRING", found.cast("string")).alias(
            member
        )

    listed = nullif(envelope.declared_fields(), lit(envelope.STANDARD_FIELDS_MARKER))
    entries = try_parse_json(listed).try_cast("array<variant>")
    pairs = transform(
        entries, lambda e: struct(text_of(e, "field"), text_of(e, "type"))
    )
    return F.filter(
        pairs, lambda one: ~one["field"].isin(*SALE_FIELDS) & one["type"].isNotNull()
    )
