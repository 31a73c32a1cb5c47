"""Strict RFC 8259 JSON parsing, with an error code for every invalid value.

``from_json`` is fast but permissive: it ignores text after the closing brace, reads ``3`` and
``"3"`` identically into a string column, and returns null for both missing and mistyped values.
It is still used to parse valid documents in a single pass. Only ambiguous values are parsed
again as VARIANT, which is slower but preserves each value's JSON type.

Expressions are SQL strings. A decoder has hundreds of them, and building each as a ``Column``
requires a JVM call, which adds up to seconds.
"""

import secrets
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillflow.schemas import MONEY

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'error')"
)

# The key is random so that producers cannot forge the end-of-input sentinel.
_END_SENTINEL = f"end_{secrets.token_hex(6)}"

# Matches an object, array, boolean or number that from_json has coerced to a string.
_NON_STRING_LITERAL_PATTERN = (
    r'\A(?:[\[{"]|(?:true|false|-?\d[\d.]*+(?:[eE][+-]?\d++)?)\z)'
)


class ValidatedField(NamedTuple):
    """SQL for a field's value and its error code: ``missing``, ``wrong_type`` or ``out_of_range``.

    ``value`` is only meaningful when ``fault`` is null.
    """

    value: str
    fault: str


def is_json_object(json_expr: str) -> str:
    """Return a SQL predicate for whether ``json_expr`` is exactly one JSON object. Never null."""
    return f"exists(array({_parse_with_sentinel(json_expr)}), syntax -> {_is_valid_parse('syntax')})"


def with_parsed_document(df: DataFrame, json_expr: str, fields_ddl: str) -> DataFrame:
    """Parse ``json_expr`` into a ``document`` column with the fields listed in ``fields_ddl``.

    The column is null if the input is not a JSON object. Read its fields with :class:`JsonField`.
    """
    # A type mismatch also marks a record as corrupt, so fall back to a syntax-only check.
    is_object = f"{_is_valid_parse('parsed')} OR {is_json_object(json_expr)}"
    extract_document = f"parsed -> if({is_object}, get(parsed.sealed_items, 0), NULL)"
    # explode blocks predicate pushdown, so Catalyst cannot duplicate the parsing in later filters.
    document = f"explode(transform(array({_parse_with_sentinel(json_expr, fields_ddl)}), {extract_document}))"
    return df.withColumn("document", expr(document))


class JsonField:
    """The field at a dotted ``path`` in the document parsed from column ``source_column``."""

    def __init__(self, source_column: str, path: str):
        self._source = source_column
        self._path = path
        self._value = f"document.{path}"
        as_variant = f"try_variant_get(try_parse_json({source_column}), '$.{path}')"
        variant_type = f"coalesce(schema_of_variant({as_variant}), 'VOID')"
        # Avoid reparsing a malformed document for each of its fields.
        self._kind = (
            f"if({self._value.rpartition('.')[0]} IS NULL, 'VOID', {variant_type})"
        )

    def text(self) -> ValidatedField:
        """Validate that a field declared as ``string`` is a JSON string."""
        error_code = f"""CASE
            WHEN {self._value} IS NULL THEN 'missing'
            WHEN {self._value} >= 'A' AND {self._value} < '[' THEN NULL
            WHEN {self._value} NOT RLIKE r'{_NON_STRING_LITERAL_PATTERN}' THEN NULL
            WHEN {self._kind} != 'STRING' THEN 'wrong_type'
        END"""
        return ValidatedField(self._value, error_code)

    def integer(self, min_value: int, max_value: int) -> ValidatedField:
        """Validate that a ``bigint`` field is in range and has no fraction or exponent."""
        is_integer_literal = (
            rf"get_json_object({self._source}, '$.{self._path}') RLIKE r'\A-?\d+\z'"
        )
        error_code = f"""CASE
            WHEN {self._value} >= {min_value} AND {self._value} <= {max_value} THEN NULL
            WHEN {self._kind} = 'VOID' THEN 'missing'
            WHEN {is_integer_literal} AND {self._kind} != 'STRING' THEN 'out_of_range'
            ELSE 'wrong_type'
        END"""
        return ValidatedField(self._value, error_code)

    def number(self) -> ValidatedField:
        """Validate that a field declared as ``double`` is a JSON number."""
        error_code = f"""CASE
            WHEN {self._value} IS NOT NULL THEN NULL
            WHEN {self._kind} = 'VOID' THEN 'missing'
            ELSE 'wrong_type'
        END"""
        return ValidatedField(self._value, error_code)

    def money(self) -> ValidatedField:
        """Validate like :meth:`number` and round the JSON literal to cents, half away from zero.

        The parsed double is used unless it is within floating-point error of half a cent.
        """
        magnitude = f"abs({self._value})"
        scaled = f"{self._value} * 100"
        schema = MONEY
        for field_name in reversed(self._path.split(".")):
            schema = f"struct<{field_name}: {schema}>"
        rounded_amount = f"""CASE
            WHEN abs({scaled} - rint({scaled})) + {magnitude} * 1e-13 < 5e-1
                THEN CAST(bigint(rint({scaled})) * 0.01 AS {MONEY})
            WHEN {magnitude} < 2e13 THEN from_json({self._source}, '{schema}').{self._path}
        END"""
        overflow_error = f"if({magnitude} >= 9e12 AND {rounded_amount} IS NULL, 'out_of_range', NULL)"
        return ValidatedField(
            rounded_amount, f"coalesce({self.number().fault}, {overflow_error})"
        )


def _parse_with_sentinel(json_expr: str, *fields_ddl: str) -> str:
    """Return SQL that parses ``json_expr`` as the first element of a two-element array.

    The second element is a sentinel, which stays in position only if the input is not truncated
    and has no trailing content.
    """
    wrapped_json = f"""concat('{{"sealed_items":[', {json_expr}, ',{{"{_END_SENTINEL}":true}}]}}')"""
    element_ddl = ", ".join([*fields_ddl, f"{_END_SENTINEL} boolean"])
    return f"from_json({wrapped_json}, 'sealed_items array<struct<{element_ddl}>>, error string', {_STRICT_JSON_OPTIONS})"


def _is_valid_parse(parsed: str) -> str:
    items = f"{parsed}.sealed_items"
    has_sentinel = f"array_size({items}) = 2 AND get({items}, 1).{_END_SENTINEL}"
    return f"({parsed}.error IS NULL AND {has_sentinel} AND get({items}, 0) IS NOT NULL) IS TRUE"
