"""Helpers for timezone-naive (wall-clock) timestamps.

Schedule times are local to the port and have no time zone. Spark's ``date_trunc``, ``date_format``
and ``timestampdiff`` convert such values through the session time zone, which shifts them near
daylight-saving transitions, so these helpers use only timezone-independent arithmetic.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.text import as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# A port's work day runs from 06:00 to 06:00 so that night shifts are not split across days.
WORK_DAY_START_HOUR = 6

# Formats used by terminals: yyyy-M-d with optional H:mm or H:mm:ss, and yyyy/MM/dd HH:mm.
TIME_FORMATS = (
    r"\d{4}-\d\d?-\d\d?(?: \d\d?:\d\d(?::\d\d)?)?",
    r"\d{4}/\d\d/\d\d \d\d:\d\d",
)

# Stored tables may also contain ISO 8601 strings with a T separator and fractional seconds.
STORED_TIME_FORMATS = (
    *TIME_FORMATS,
    r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?",
)

_PATTERN_FIELD = re.compile("(yyyy|MM|dd|HH|mm|ss)")


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, discarding any time zone."""
    return F.lit(dt.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def parse_time(text: Column | str, formats: tuple[str, ...] = TIME_FORMATS) -> Column:
    """Parse a timestamp that fully matches one of ``formats``; null if unmatched or invalid."""
    is_match = as_column(text).rlike(rf"\A(?!0000)(?:{'|'.join(formats)})\z")
    return F.when(
        is_match, F.replace(text, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz")
    )


def parse_time_with_fallback(text: Column | str, patterns: Sequence[str]) -> Column:
    """Parse with :func:`parse_time`, falling back to each of ``patterns`` in order.

    In a pattern, ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm`` and ``ss`` match fixed-width digit
    fields, and everything else matches literally. The time fields are optional and default to zero.
    """
    return F.coalesce(
        parse_time(text), *(_parse_pattern(text, pattern) for pattern in patterns)
    )


def _parse_pattern(text: Column | str, pattern: str) -> Column:
    fields = _PATTERN_FIELD.findall(pattern)
    if not {"yyyy", "MM", "dd"} <= set(fields):
        raise ValueError(f"The time pattern {pattern!r} lacks yyyy, MM or dd.")
    regex_body = _PATTERN_FIELD.sub(
        lambda match: rf"(\d{{{len(match[0])}}})", re.escape(pattern)
    )
    groups = {field: f"${index}" for index, field in enumerate(fields, start=1)}
    template = _PATTERN_FIELD.sub(
        lambda match: groups.get(match[0], "00"), "yyyy-MM-dd HH:mm:ss"
    )
    regex = rf"\A{regex_body}\z"
    return F.when(
        as_column(text).rlike(regex),
        parse_time(F.regexp_replace(text, regex, template)),
    )


def format_time(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(as_column(time).cast("string"), ".", 1)


def hours(count: Column | int) -> Column:
    """Return an interval of ``count`` hours."""
    return F.make_dt_interval(hours=F.lit(count))


def work_date(time: Column | str, start_hour: int = WORK_DAY_START_HOUR) -> Column:
    """Return the date of the work day containing ``time``."""
    return (as_column(time) - hours(start_hour)).cast("date")


def work_day_start(day: Column | str, start_hour: int = WORK_DAY_START_HOUR) -> Column:
    """Return the start timestamp of the work day ``day``."""
    return as_column(day).cast("timestamp_ntz") + hours(start_hour)


def inclusive_end(time: Column | str) -> Column:
    """Convert an exclusive end timestamp to an inclusive one by subtracting a microsecond."""
    return as_column(time) - F.expr("INTERVAL 1 MICROSECOND")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds as an exact decimal, so sums do not depend on row order."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def seconds_to_hours(seconds: Column) -> Column:
    """Convert seconds to unrounded hours."""
    return seconds.cast("double") / SECONDS_PER_HOUR


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in unrounded hours."""
    return seconds_to_hours(seconds_between(start, end))


def rounded_duration(
    start: Column | str, end: Column | str, unit_seconds: int
) -> Column:
    """Return ``end - start`` in the given unit, rounded half away from zero to two decimals."""
    hundredths = seconds_between(start, end).cast("double") / (unit_seconds / 100)
    return (hundredths + F.signum(hundredths) / 2).cast("long") / 100


def day_number(time: Column | str) -> Column:
    """Convert a date or timestamp to the number of days since 1970-01-01."""
    return F.unix_date(as_column(time).cast("date"))


def hour_number(time: Column | str) -> Column:
    """Convert a timestamp to the number of whole hours since 1970-01-01 00:00."""
    return day_number(time) * 24 + F.hour(time)


def hour_start(index: Column | str) -> Column:
    """Convert an :func:`hour_number` index to the start timestamp of that hour."""
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + hours(as_column(index))


def truncate_to_month(time: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(as_column(time).cast("date"), "month")


def month_number(day: Column | str) -> Column:
    """Return a sequential month index, ``year * 12 + month``."""
    return F.year(day) * 12 + F.month(day)


def month_start(index: Column | str) -> Column:
    """Convert a :func:`month_number` index to the first day of that month."""
    return F.add_months(
        F.lit("1970-01-01").cast("date"), as_column(index) - (1970 * 12 + 1)
    )
