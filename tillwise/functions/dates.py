"""Date and time parsing, and calendar arithmetic on UTC ``timestamp_ntz`` values."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    extract,
    lit,
    make_dt_interval,
    regexp_replace,
    substring,
    substring_index,
    timestamp_add,
    trunc,
    unix_micros,
    when,
)

# Accepted formats. Spark's cast is far more lenient, so strings are validated against these patterns first.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"\d{1,2}:\d\d(?::\d\d)?"
_ISO_DATETIME_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d(?::?\d\d)?)"
DAY_FIRST_PATTERN = (
    rf"\A(\d{{1,2}})([./-])(\d{{1,2}})\2({_YEAR_PATTERN})( {_TIME_PATTERN})?\z"
)
DAY_FIRST_PADDED_PATTERN = rf"\A\d\d([./-])\d\d\1{_YEAR_PATTERN}(?: {_TIME_PATTERN})?\z"
YEAR_FIRST_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d(?:[ T]{_TIME_PATTERN})?\z"
ISO_UTC_PATTERN = rf"\A{_ISO_DATETIME_PATTERN}Z\z"
ISO_WITH_SECONDS_PATTERN = rf"\A{_ISO_DATETIME_PATTERN}{_TIMEZONE_PATTERN}\z"
ISO_WITHOUT_SECONDS_PATTERN = (
    rf"\A({_YEAR_PATTERN}-\d\d-\d\dT\d\d:\d\d){_TIMEZONE_PATTERN}\z"
)

EPOCH = date(1970, 1, 1)
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; a date is treated as midnight at the start of that day."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def days(num_days: int) -> Column:
    """Return an interval of ``num_days`` 24-hour days."""
    return make_dt_interval(lit(num_days))


def parse_day_first(text: Column) -> Column:
    """Parse ``03.04.2024``, ``3/4/2024``, ``03-04-2024`` or ``2024-04-03``, with an optional time, as 3 April.

    Other formats and invalid dates return null. Month-first parsing is never attempted.
    """
    # Fast path: nearly all dates are zero-padded, and fixed-position substrings take half the time of regexp_replace.
    day, month, year, time_part = (
        substring(text, *span) for span in ((1, 2), (4, 2), (7, 4), (11, 9))
    )
    return (
        when(
            text.rlike(DAY_FIRST_PADDED_PATTERN),
            concat(concat_ws("-", year, month, day), time_part),
        )
        .when(
            text.rlike(DAY_FIRST_PATTERN),
            regexp_replace(text, DAY_FIRST_PATTERN, "$4-$3-$1$5"),
        )
        .when(text.rlike(YEAR_FIRST_PATTERN), text)
        .try_cast("timestamp_ntz")
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 string ending in ``Z`` or an offset to UTC. One without a zone is ambiguous and returns null."""
    with_seconds = when(text.rlike(ISO_WITH_SECONDS_PATTERN), text).when(
        text.rlike(ISO_WITHOUT_SECONDS_PATTERN),
        regexp_replace(text, ISO_WITHOUT_SECONDS_PATTERN, "$1:00$2"),
    )
    # Fast path: most timestamps are already in UTC and parse much faster with the zone suffix stripped.
    parsed_utc = substring_index(text, "Z", 1).try_cast("timestamp_ntz")
    return when(text.rlike(ISO_UTC_PATTERN), parsed_utc).otherwise(
        to_utc_ntz(with_seconds.try_cast("timestamp"))
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a zoned timestamp to ``timestamp_ntz`` in UTC. A cast would use the session time zone instead."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), timestamp_ntz_literal(EPOCH)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact duration from ``start`` to ``end`` in decimal seconds."""
    return (end - start).cast("decimal(18,6)")


def days_between(start: Column, end: Column) -> Column:
    """Return the duration from ``start`` to ``end`` in fractional 24-hour days."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def whole_days_between(start: Column, end: Column) -> Column:
    """Count the full 24-hour periods from ``start`` to ``end``, which can be one fewer than the calendar days."""
    return extract(lit("DAY"), end - start).cast("long")


def period_start(timestamp: Column, period: str) -> Column:
    """Truncate a timestamp to the first day of its ``week`` (a Monday), ``month``, ``quarter`` or ``year``."""
    return trunc(timestamp.cast("date"), period)


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return period_start(timestamp, "month")


def month_label(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return substring(timestamp.cast("date").cast("string"), 1, 7)


def within(timestamp: Column, start: date, end: date) -> Column:
    """Return whether a timestamp is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return (timestamp >= timestamp_ntz_literal(start)) & (
        timestamp < timestamp_ntz_literal(end)
    )


def in_year_of(timestamp: Column, reference_date: date) -> Column:
    """Return whether a timestamp is in the same calendar year as ``reference_date``."""
    return within(
        timestamp, date(reference_date.year, 1, 1), date(reference_date.year + 1, 1, 1)
    )
