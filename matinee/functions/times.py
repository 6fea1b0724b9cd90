"""Date and timestamp parsing for the feeds, and calendar arithmetic in UTC.

Results are independent of the session time zone, and unparseable strings return null instead of raising.
The functions take column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_seconds, trunc, try_divide, unix_date

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Components of an ISO 8601 string. Spark's built-in cast is too lenient: it parses "1736942" as a year
# and "18:30:00" as a time on the current date.
_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d{2}:\d{2})"


def parse_time(column: str) -> Column:
    """Parse an ISO 8601 string as a timestamp. The offset defaults to UTC and the time to midnight."""
    return expr(rf"""try_cast(CASE
            WHEN {column} RLIKE r'^{_DATE_PATTERN}{_TIME_PATTERN}\z' THEN concat({column}, 'Z')
            WHEN {column} RLIKE r'^{_DATE_PATTERN}{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z' THEN {column}
            WHEN {column} RLIKE r'^{_DATE_PATTERN}\z' THEN concat({column}, 'T00:00:00Z')
        END AS TIMESTAMP_LTZ)""")


def parse_date(column: str) -> Column:
    """Parse an ISO 8601 string as a date, ignoring any time component."""
    return expr(
        rf"try_cast(CASE WHEN {column} RLIKE r'^{_DATE_PATTERN}(?:[T ]|\z)' THEN left({column}, 10) END AS DATE)"
    )


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({column}) / {SECONDS_PER_DAY})))"
    )


def utc_hour(column: str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return expr(
        f"int(pmod(unix_seconds({column}), {SECONDS_PER_DAY}) DIV {SECONDS_PER_HOUR})"
    )


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def time_bucket(column: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned time bucket that contains a timestamp."""
    return expr(f"floor(unix_seconds({column}) / {bucket_seconds})")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def utc_week(column: str) -> Column:
    """Return the Monday on or before a timestamp's UTC date."""
    return week_start(utc_date(column))


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def micros_between(start: str, end: str) -> Column:
    """Return the microseconds from ``start`` to ``end``, as a decimal so that sums cannot overflow."""
    return expr(f"CAST(unix_micros({end}) - unix_micros({start}) AS DECIMAL(20, 0))")


def mean_seconds(total_micros: Column, count: Column) -> Column:
    """Return the mean in seconds of ``count`` durations totaling ``total_micros``, or null if ``count`` is 0."""
    return try_divide(total_micros.cast("double"), count) / MICROS_PER_SECOND
