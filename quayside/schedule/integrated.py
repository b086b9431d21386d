"""The integrated schedule: rows from all terminals in a common schema, keyed by call."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.counts import total_workload
from quayside.functions.keys import business_key, display_name, gold_key, gold_key_type
from quayside.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    STORED_TIME_FORMATS,
    hours,
    parse_time,
    rounded_duration,
    work_date,
    work_day_start,
)
from quayside.operators.ordered import last_per_key

# Two total orderings of a call's rows: by load time and by publication time.
# They differ for late-arriving files.
LOAD_ORDER = ("parsed_at", "snapshot_id", "bronze_row_id", "row_hash")
PUBLISH_ORDER = ("snapshot_time", "bronze_row_id", "row_hash")

_TIMES = ("snapshot_time", "parsed_at", "eta", "etd", "closing")

INTEGRATED_COLUMNS = """
    terminal_id berth vessel_name eta etd closing eta_date eta_work_date discharge loading shift
    total_workload stay_hours stay_days closing_to_eta_hours business_key source_file_name row_hash
    snapshot_id bronze_row_id parsed_at mother_vessel sun_vessel carrier route is_valid error_msg
    gold_key gold_key_type
""".split()

DAY_SCHEDULE_COLUMNS = """
    gold_key terminal_id berth vessel_name vessel_display_name carrier eta etd closing eta_date
    eta_work_date discharge loading shift total_workload stay_hours stay_days closing_to_eta_hours
    is_valid error_msg snapshot_id source_file_name parsed_at business_key gold_key_type
""".split()


def integrate(silver: DataFrame) -> DataFrame:
    """Add work date, workload, durations and keys to silver rows, keeping every row and column.

    Timestamps stored as strings are parsed first; unparseable values become null.
    """
    parsed_times = {
        name: parse_time(F.trim(name), STORED_TIME_FORMATS)
        for name, dtype in silver.dtypes
        if name in _TIMES and dtype == "string"
    }
    keys = {
        "business_key": business_key(),
        "gold_key": gold_key(),
        "gold_key_type": gold_key_type(),
    }
    return (
        silver.withColumns(parsed_times)
        .withColumns(build_measure_columns())
        .withColumns(keys)
    )


def build_measure_columns() -> dict[str, Column]:
    """Build the columns derived solely from a row's timestamps and container counts."""
    return {
        "eta_date": F.col("eta").cast("date"),
        "eta_work_date": work_date("eta"),
        "total_workload": total_workload(),
        "stay_hours": rounded_duration("eta", "etd", SECONDS_PER_HOUR),
        "stay_days": rounded_duration("eta", "etd", SECONDS_PER_DAY),
        "closing_to_eta_hours": rounded_duration("closing", "eta", SECONDS_PER_HOUR),
    }


def get_latest_calls(
    integrated: DataFrame,
    *aggregates: Column,
    order: Sequence[str] = LOAD_ORDER,
    sift: bool = False,
) -> DataFrame:
    """Return the latest row for each call, including calls that are no longer listed.

    Set ``sift`` for a stored table with many snapshots to scan it twice instead of sorting it.
    """
    return last_per_key(integrated, ["gold_key"], order, *aggregates, sift=sift)


def get_day_schedule(integrated: DataFrame, day: date | None = None) -> DataFrame:
    """Return the latest state and display name of calls due on a work day (default: today)."""
    target_date = F.current_date() if day is None else F.lit(day)
    # The date filter prunes stored gold partitions; the ETA range is pushed down to silver scans.
    start = work_day_start(target_date)
    is_due = (F.col("eta") >= start) & (F.col("eta") < start + hours(24))
    calls = get_latest_calls(
        integrated.filter(is_due & (F.col("eta_work_date") == target_date)), sift=True
    )
    return calls.withColumn("vessel_display_name", display_name()).select(
        DAY_SCHEDULE_COLUMNS
    )
