"""Time arithmetic on ``timestamp_ntz`` values in UTC.

Spark's ``date_trunc`` and ``unix_millis`` convert through the session time zone, which shifts
timestamps inside a daylight-saving gap. These helpers are independent of the session time zone.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta, tzinfo
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    convert_timezone,
    current_timestamp,
    expr,
    lit,
    month,
    regexp_extract,
    rpad,
    substring,
    timestamp_add,
    timestamp_millis,
    unix_seconds,
    when,
    window,
    year,
)

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def instant(value: datetime) -> Column:
    """Convert a naive UTC datetime to a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def as_utc(value: datetime, zone: tzinfo = UTC) -> datetime:
    """Convert a datetime to naive UTC. Naive input is interpreted as local time in ``zone``."""
    return (
        value.replace(tzinfo=value.tzinfo or zone).astimezone(UTC).replace(tzinfo=None)
    )


def parse_time_zone(name: str) -> tzinfo:
    """A time zone from a name such as ``Asia/Ho_Chi_Minh`` or a fixed offset such as ``+07:00``."""
    return (
        datetime.strptime(name, "%z").tzinfo
        if name.startswith(("+", "-"))
        else ZoneInfo(name)
    )


def to_local_time(column: str, zone: tzinfo) -> Column:
    """Convert a UTC timestamp to local time in ``zone``."""
    offset = zone.utcoffset(None)
    if offset is None:
        return convert_timezone(lit("UTC"), lit(str(zone)), column)
    return col(column) + lit(offset) if offset else col(column)


def floor_time(column: str | Column, unit: str) -> Column:
    """Truncate a timestamp to the second, minute or hour, preserving nulls.

    Built on ``window``, which uses integer arithmetic and is more than twice as fast as
    ``date_trunc``. Spark allows only one such expression per ``select`` or ``groupBy``.
    """
    value = col(column) if isinstance(column, str) else column
    return when(
        value.isNotNull(), window(coalesce(value, instant(EPOCH)), f"1 {unit}").start
    )


def to_utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return col(column).cast("date")


def month_number(column: str) -> Column:
    """Return the month of a timestamp or date column as ``year * 100 + month``."""
    return year(column) * 100 + month(column)


def month_number_of(value: date) -> int:
    """Return the month of a Python date or datetime as ``year * 100 + month``."""
    return value.year * 100 + value.month


def millis_between(start: Column, end: Column) -> Column:
    """Return the number of whole milliseconds from ``start`` to ``end``."""
    return call_function("div", end - start, expr("INTERVAL '0.001' SECOND"))


def to_epoch_millis(value: Column) -> Column:
    """Convert a timestamp to epoch milliseconds, rounded down."""
    # Count from year 1, because integer division would round pre-1970 timestamps up.
    epoch_offset_millis = (EPOCH - datetime.min) // timedelta(milliseconds=1)
    return millis_between(instant(datetime.min), value) - epoch_offset_millis


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC ``timestamp_ntz``."""
    return timestamp_add("MILLISECOND", millis, instant(EPOCH))


def as_event_time(column: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the ``timestamp`` type that Spark watermarks require."""
    return timestamp_millis(to_epoch_millis(col(column)))


def current_second() -> Column:
    """Return the current UTC second. Streams use the batch timestamp, which is stable on replay."""
    return from_epoch_millis(unix_seconds(current_timestamp()) * 1000)


def time_span_aggregates() -> list[Column]:
    """Return the min and max sale timestamp aggregates, as ``first_time`` and ``last_time``."""
    return [
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    ]


# ISO 8601 date and time with an optional fraction and an optional UTC offset.
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"


def iso_to_epoch_millis(text: Column) -> Column:
    """Parse an ISO 8601 string to epoch milliseconds, rounded down, or null if it is invalid.

    Strings without an offset are interpreted as UTC.
    """
    local_time = substring(text, 1, 19).try_cast("timestamp_ntz")
    fraction_millis = rpad(regexp_extract(text, r"\.(\d+)", 1), 3, "0").cast("long")
    sign = substring(text, -6, 1)
    minutes = substring(text, -5, 2).cast("long") * 60 + substring(text, -2, 2).cast(
        "long"
    )
    offset = when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    millis = (
        millis_between(instant(EPOCH), local_time) + fraction_millis - offset * 60_000
    )
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), millis)


@dataclass(frozen=True)
class Period:
    """A half-open UTC interval ``[start, end)``. ``None`` leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def closed(cls, start: datetime, end: datetime) -> "Period":
        """Return a period that includes both endpoints."""
        return cls(start, end + MICROSECOND)

    @classmethod
    def dates(cls, first: date, last: date, zone: tzinfo = UTC) -> "Period":
        """Return the period covering the dates ``first`` to ``last``, inclusive, in ``zone``."""
        bounds = (first, last + timedelta(days=1))
        return cls(*(as_utc(datetime.combine(day, time.min), zone) for day in bounds))

    @classmethod
    def last_days(cls, now: datetime, days: int, zone: tzinfo = UTC) -> "Period":
        """Return the period covering the last ``days`` calendar days, including that of ``now``."""
        today = now.replace(tzinfo=UTC).astimezone(zone).date()
        return cls.dates(today - timedelta(days=days - 1), today, zone)

    @classmethod
    def months(cls, first: int, last: int) -> "Period":
        """Return the period covering the UTC months ``first`` to ``last`` (YYYYMM), inclusive."""
        in_next_month = datetime(*divmod(last, 100), 1) + timedelta(days=31)
        return cls(datetime(*divmod(first, 100), 1), in_next_month.replace(day=1))

    def __contains__(self, timestamp: datetime) -> bool:
        return (self.start or datetime.min) <= timestamp < (self.end or datetime.max)

    def overlaps(self, other: "Period") -> bool:
        """Return whether the two periods overlap."""
        start = max(self.start or datetime.min, other.start or datetime.min)
        return start < min(self.end or datetime.max, other.end or datetime.max)

    def whole_hours(self) -> "Period":
        """Return the period with any partial hour trimmed from either end."""
        hour = timedelta(hours=1)
        start = self.start and self.start + (EPOCH - self.start) % hour
        return Period(start, self.end and self.end - (self.end - EPOCH) % hour)

    @property
    def on_whole_hours(self) -> bool:
        """Whether the period is hour-aligned, so queries can be served from hourly rollups."""
        return self == self.whole_hours()

    def covers(self, column: str) -> Column:
        """Return a filter for this period, using plain comparisons to allow predicate pushdown."""
        predicate = lit(True)
        if self.start is not None:
            predicate &= col(column) >= instant(self.start)
        if self.end is not None:
            predicate &= col(column) < instant(self.end)
        return predicate


ALL_TIME = Period()

# Maps each time partition column to the function that derives its value from a timestamp.
_TIME_PARTITIONS = {"event_month": month_number_of, "event_date": datetime.date}


def during(df: DataFrame, period: Period, column: str = "timestamp") -> DataFrame:
    """Filter to the rows whose timestamp falls within ``period``.

    Spark cannot infer that a month or date column is derived from the timestamp, so if ``df`` has
    one, a matching filter is added to enable partition pruning and row group skipping.
    """
    predicate = period.covers(column)
    for partition_column in sorted(_TIME_PARTITIONS.keys() & set(df.columns)):
        to_partition_value = _TIME_PARTITIONS[partition_column]
        if period.start is not None:
            predicate &= col(partition_column) >= to_partition_value(period.start)
        if period.end is not None:
            predicate &= col(partition_column) <= to_partition_value(
                period.end - MICROSECOND
            )
    return df.filter(predicate)


def is_in_dates(date_expr: str, dates: Collection[date | None]) -> Column:
    """Check whether SQL ``date_expr`` is in ``dates``, where None matches null. Never null."""
    literals = ", ".join(f"DATE '{day}'" for day in sorted(filter(None, dates)))
    predicate = (
        f"{date_expr} IS NOT NULL AND {date_expr} IN ({literals})"
        if literals
        else "false"
    )
    return expr(f"{predicate} OR {date_expr} IS NULL" if None in dates else predicate)
