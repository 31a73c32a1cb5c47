"""SQL functions named after their column-store equivalents, so existing panel queries still run.

They are defined in Spark SQL, so Catalyst inlines them like any other expression.
"""

import re
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_JSON_FIELD_SQL = "get_json_object(document, '$.' || parent || '.' || name)"
_JSON_FIELD_PARAMETERS = "document string, parent string, name string"

# Match quoted text, comments and aliases first, so that clock calls inside them are skipped.
_CLOCK_CALL_PATTERN = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*.*?\*/|\bAS\s+\w+"""
    r"|\b(?P<instant>now\s*\(\s*\)|(?:current_timestamp|localtimestamp)\b(?:\s*\(\s*\))?)"
    r"|\b(?P<date>curdate\s*\(\s*\)|current_date\b(?:\s*\(\s*\))?)",
    re.IGNORECASE | re.DOTALL,
)


def _make_timestamp_sql(hour: str, minute: str, second: str) -> str:
    return f"make_timestamp_ntz(year(t), month(t), day(t), {hour}, {minute}, {second})"


_FUNCTION_DEFINITIONS = {
    "toStartOfDay(t timestamp_ntz)": _make_timestamp_sql("0", "0", "0"),
    "toStartOfHour(t timestamp_ntz)": _make_timestamp_sql("hour(t)", "0", "0"),
    "toStartOfMinute(t timestamp_ntz)": _make_timestamp_sql(
        "hour(t)", "minute(t)", "0"
    ),
    "toDateTime(t timestamp_ntz)": _make_timestamp_sql(
        "hour(t)", "minute(t)", "second(t)"
    ),
    "toDate(t timestamp_ntz)": "CAST(t AS date)",
    "toYYYYMM(t timestamp_ntz)": "year(t) * 100 + month(t)",
    "fromUnixTimestamp64Milli(millis bigint)": f"timestampadd(MILLISECOND, millis, {_EPOCH})",
    "from_utf8(bytes string)": "make_valid_utf8(bytes)",
    f"JSONExtractString({_JSON_FIELD_PARAMETERS})": f"coalesce({_JSON_FIELD_SQL}, '')",
    f"JSONExtractInt({_JSON_FIELD_PARAMETERS})": f"coalesce(try_cast({_JSON_FIELD_SQL} AS bigint), 0)",
    f"JSONExtractUInt({_JSON_FIELD_PARAMETERS})": f"greatest(try_cast({_JSON_FIELD_SQL} AS bigint), 0)",
}


def register(
    spark: SparkSession, now: datetime, time_range: timedelta = timedelta(hours=1)
) -> None:
    """Register the SQL functions in this session.

    ``today()`` is the UTC date of ``now``. ``timeFilter(t)`` checks whether a timestamp is between
    ``rangeStart()`` (``now - time_range``) and ``rangeEnd()`` (``now``), inclusive.
    """
    end, start = (
        f"TIMESTAMP_NTZ '{bound.isoformat()}'" for bound in (now, now - time_range)
    )
    clock_functions = {
        "today()": f"DATE '{now.date()}'",
        "rangeStart()": start,
        "rangeEnd()": end,
        "timeFilter(t timestamp_ntz)": f"t >= {start} AND t <= {end}",
    }
    for signature, body in {**_FUNCTION_DEFINITIONS, **clock_functions}.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def run(spark: SparkSession, statement: str) -> DataFrame:
    """Run a statement with ``now()`` and its synonyms pinned to the registered time.

    Spark's built-in functions cannot be overridden, so their calls are rewritten in the SQL text.
    """

    def replace_clock_call(match: re.Match) -> str:
        return (
            "rangeEnd()"
            if match["instant"]
            else "today()" if match["date"] else match[0]
        )

    return spark.sql(_CLOCK_CALL_PATTERN.sub(replace_clock_call, statement))
