"""Extract metadata from file names such as ``terminal_3_schedule_20260702_10.xlsx``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.times import format_time

SCHEDULE_EXTENSIONS = ("xls", "xlsx", "xml")


def extension(file_name: Column | str) -> Column:
    """Return the lowercase file extension, or an empty string if there is none."""
    return F.lower(F.regexp_extract(file_name, r"\.([^.]*)\z", 1))


def is_schedule_file(file_name: Column | str) -> Column:
    """Check whether the file has a supported schedule extension (case-insensitive)."""
    return extension(file_name).isin(*SCHEDULE_EXTENSIONS)


def extract_terminal_number(file_name: Column | str) -> Column:
    """Extract the first terminal number as a string without leading zeros."""
    return F.nullif(F.regexp_extract(file_name, r"terminal_0*(\d+)_", 1), F.lit(""))


def terminal_no(file_name: Column | str) -> Column:
    """Extract the first terminal number as a long, or null if it is missing or overflows."""
    return extract_terminal_number(file_name).try_cast("long")


def snapshot_time(file_name: Column | str) -> Column:
    """Parse the ``_yyyyMMdd_HH.<extension>`` suffix as a timestamp, or return null if invalid."""
    digits = F.regexp_extract(file_name, r"_(?!0000)(\d{8}_\d\d)\.[^.]+\z", 1)
    timestamp_str = F.regexp_replace(digits, r"(....)(..)(..)_(..)", "$1-$2-$3 $4:00")
    return timestamp_str.try_cast("timestamp_ntz")


def format_snapshot_hour(time: Column | str) -> Column:
    """Format a timestamp as ``yyyyMMdd_HH``."""
    return F.translate(F.substring(format_time(time), 1, 13), " -", "_")


def snapshot_id(terminal_number: Column, time: Column | str) -> Column:
    """Build a snapshot ID from the terminal number and hour, or null if either is null."""
    return F.concat(
        terminal_number.cast("string"), F.lit("_"), format_snapshot_hour(time)
    )


def snapshot_date(id_col: Column | str) -> Column:
    """Extract the calendar date from a snapshot ID, or null if the ID is malformed."""
    year, month, day = (
        F.substring(id_col, *part) for part in ((-11, 4), (-7, 2), (-5, 2))
    )
    return F.concat_ws("-", year, month, day).try_cast("date")
