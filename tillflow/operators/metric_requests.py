"""Declarative requests that dashboards and analysts use to query the sales model."""

import operator
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, tzinfo
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, contains, endswith, lit, startswith

from tillflow.functions.times import (
    ALL_TIME,
    MICROSECOND,
    Period,
    as_utc,
    parse_time_zone,
)

# SQL for each measure over a group's additive totals, which avoids averaging averages.
MEASURES = {
    "revenue": "revenue",
    "units_sold": "units_sold",
    "tx_count": "coalesce(tx_count, 0)",
    "avg_basket": "try_divide(double(revenue), priced_count)",
}
DIMENSIONS = ("region", "category", "store_type", "product_name", "timestamp")
TIME_GRAINS = ("second", "minute", "hour")
DATE_GRAINS = ("day", "week", "month", "quarter", "year")

# The names that clients use in JSON requests, where they differ from the column names.
MODEL_NAME = "PosTransactions"
CLIENT_COLUMN_ALIASES = {
    "unitsSold": "units_sold",
    "transactionCount": "tx_count",
    "avgBasketSize": "avg_basket",
    "storeType": "store_type",
    "productName": "product_name",
}

_FILTER_PREDICATES = {
    "equals": operator.eq,
    "contains": contains,
    "startsWith": startswith,
    "endsWith": endswith,
    "gt": operator.gt,
    "gte": operator.ge,
    "lt": operator.lt,
    "lte": operator.le,
}
_NEGATED_OPERATORS = {"notEquals": "equals", "notContains": "contains"}
_OPERATORS = (*_FILTER_PREDICATES, *_NEGATED_OPERATORS, "set", "notSet")
_JSON_KEYS = (
    "measures",
    "dimensions",
    "timeDimensions",
    "filters",
    "timezone",
    "order",
    "limit",
)


class InvalidRequestError(ValueError):
    """Raised when a request is malformed or uses a name that the model does not define."""


@dataclass(frozen=True)
class Filter:
    """A filter on a dimension or measure that passes rows matching any of ``values``.

    Negated operators pass nulls and rows that match none of the values.
    """

    member: str
    operator: str
    values: Sequence[Any] = ()

    def __post_init__(self):
        _validate_names("member", [self.member], [*DIMENSIONS, *MEASURES])
        _validate_names("operator", [self.operator], _OPERATORS)

    def condition(self) -> Column:
        column = col(self.member)
        if self.operator in ("set", "notSet"):
            return column.isNotNull() if self.operator == "set" else column.isNull()
        predicate = _FILTER_PREDICATES[
            _NEGATED_OPERATORS.get(self.operator, self.operator)
        ]
        conditions = (predicate(column, lit(value)) for value in self.values)
        matches_any = reduce(operator.or_, conditions, lit(False))
        return (
            column.isNull() | ~matches_any
            if self.operator in _NEGATED_OPERATORS
            else matches_any
        )


@dataclass(frozen=True)
class Request:
    """A query for measures grouped by dimensions, over sales in ``period`` that pass ``filters``.

    Setting ``grain`` adds a ``period_start`` column in time zone ``zone``. It is a date for ``day``
    and coarser grains, and weeks start on Monday. ``order`` pairs columns with ``asc`` or ``desc``.
    """

    measures: Sequence[str] = tuple(MEASURES)
    dimensions: Sequence[str] = ()
    grain: str | None = None
    period: Period = ALL_TIME
    filters: Sequence[Filter] = ()
    zone: tzinfo = UTC
    order: Sequence[tuple[str, str]] = ()
    limit: int | None = None

    def __post_init__(self):
        _validate_names("measure", self.measures, MEASURES)
        _validate_names("dimension", self.dimensions, DIMENSIONS)
        _validate_names("grain", [self.grain], [None, *TIME_GRAINS, *DATE_GRAINS])
        _validate_names(
            "column to order by", [name for name, _ in self.order], self.columns
        )
        _validate_names(
            "direction", [direction for _, direction in self.order], ["asc", "desc"]
        )
        if not self.columns or len(set(self.columns)) < len(self.columns):
            raise InvalidRequestError(
                "name at least one measure or dimension, and each only once"
            )

    @classmethod
    def from_dict(cls, request: Mapping[str, Any]) -> "Request":
        """Parse a request in the JSON format that dashboards send. See the README for an example."""
        _validate_names("request key", request, _JSON_KEYS)
        zone = parse_time_zone(request.get("timezone", "+00:00"))
        time_dim, *extra_time_dims = request.get("timeDimensions") or [{}]
        if extra_time_dims:
            raise InvalidRequestError("a request can have only one time dimension")
        _validate_names(
            "time dimension",
            [_resolve_column_name(time_dim.get("dimension", "timestamp"))],
            ["timestamp"],
        )
        grain = time_dim.get("granularity")
        order = [
            (_resolve_column_name(name), direction)
            for name, direction in dict(request.get("order", {})).items()
        ]
        return cls(
            measures=[
                _resolve_column_name(name) for name in request.get("measures", [])
            ],
            dimensions=[
                _resolve_column_name(name) for name in request.get("dimensions", [])
            ],
            grain=grain,
            period=(
                _parse_date_range(time_dim["dateRange"], zone)
                if "dateRange" in time_dim
                else ALL_TIME
            ),
            filters=[
                Filter(
                    _resolve_column_name(spec["member"]),
                    spec["operator"],
                    spec.get("values", ()),
                )
                for spec in request.get("filters", [])
            ],
            zone=zone,
            order=[
                ("period_start" if grain and name == "timestamp" else name, direction)
                for name, direction in order
            ],
            limit=request.get("limit"),
        )

    @property
    def keys(self) -> list[str]:
        """The grouping keys, which uniquely identify each result row."""
        return [*(["period_start"] if self.grain else []), *self.dimensions]

    @property
    def columns(self) -> list[str]:
        return [*self.keys, *self.measures]


def _resolve_column_name(name: str) -> str:
    name = name.removeprefix(f"{MODEL_NAME}.")
    return CLIENT_COLUMN_ALIASES.get(name, name)


def _parse_date_range(bounds: Sequence[str], zone: tzinfo) -> Period:
    """Parse an inclusive range of two ISO dates or timestamps in time zone ``zone``."""
    if isinstance(bounds, str) or len(bounds) != 2:
        raise InvalidRequestError(
            f"a date range is a pair of ISO dates or times, not {bounds!r}"
        )
    first, last = (_parse_period(bound, zone) for bound in bounds)
    return Period(first.start, last.end)


def _parse_period(text: str, zone: tzinfo) -> Period:
    if ":" in text:
        timestamp = as_utc(datetime.fromisoformat(text), zone)
        return Period(timestamp, timestamp + MICROSECOND)
    return Period.dates(date.fromisoformat(text), date.fromisoformat(text), zone)


def _validate_names(kind: str, names: Collection, allowed: Collection) -> None:
    for name in names:
        if name not in allowed:
            raise InvalidRequestError(
                f"unknown {kind} {name!r}; choose from {list(allowed)}"
            )
