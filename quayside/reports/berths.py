"""Berth conflict and occupancy reports.

Both use a sweep-line algorithm over arrivals and departures to avoid comparing stays pairwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import (
    SECONDS_PER_DAY,
    hours_between,
    seconds_to_hours,
    inclusive_end,
    seconds_between,
    work_date,
    work_day_start,
)
from quayside.operators.ordered import last_per_key, with_running_total
from quayside.operators.ranges import explode_range
from quayside.reports.snapshots import get_latest_snapshots

_BERTH_KEY = ["terminal_id", "berth"]


def _occupies_berth() -> Column:
    return F.expr("berth IS NOT NULL AND etd > eta")


def find_conflicts(integrated_df: DataFrame) -> DataFrame:
    """Find pairs of calls that overlap at the same berth in each terminal's latest snapshot.

    Stays at each berth are numbered in arrival order. A stay overlaps exactly those later stays
    that arrive before it departs. Their numbers form a contiguous range, so only conflicting
    pairs are generated.
    """
    latest_df = get_latest_snapshots(integrated_df).select(
        *_BERTH_KEY, "gold_key", "eta", "etd", "bronze_row_id", "row_hash"
    )
    stay_cols = [*_BERTH_KEY, "gold_key", "eta", "etd"]
    events_df = (
        last_per_key(
            latest_df, ["terminal_id", "gold_key"], ["bronze_row_id", "row_hash"]
        )
        .filter(_occupies_berth())
        .select(
            *stay_cols, F.posexplode(F.array("etd", "eta")).alias("is_arrival", "time")
        )
    )
    # Departures sort first on ties, so back-to-back stays do not count as conflicts.
    arrival_counts_df = with_running_total(
        events_df,
        _BERTH_KEY,
        ["time", "is_arrival", "gold_key"],
        "is_arrival",
        "arrivals",
    )
    stays_df = arrival_counts_df.groupBy(*stay_cols).agg(
        F.min("arrivals").alias("number"), F.max("arrivals").alias("reach")
    )
    later_stays_df = arrival_counts_df.filter(F.col("is_arrival") == 1).select(
        *_BERTH_KEY,
        F.col("arrivals").alias("later_number"),
        F.col("gold_key").alias("later_key"),
        F.col("eta").alias("overlap_start"),
        F.col("etd").alias("later_etd"),
    )
    overlap_end = F.least("etd", "later_etd")
    return (
        explode_range(
            stays_df, F.col("number") + 1, F.col("reach"), "later_number", ["gold_key"]
        )
        .join(later_stays_df, [*_BERTH_KEY, "later_number"])
        .select(
            "terminal_id",
            F.least("gold_key", "later_key").alias("key_a"),
            F.greatest("gold_key", "later_key").alias("key_b"),
            "berth",
            "overlap_start",
            overlap_end.alias("overlap_end"),
            hours_between("overlap_start", overlap_end).alias("overlap_hours"),
        )
    )


def compute_daily_occupancy(calls_df: DataFrame) -> DataFrame:
    """Compute hours booked and hours occupied by at least one call, per berth and work day."""
    first_day = F.unix_date(work_date("eta"))
    last_day = F.unix_date(work_date(inclusive_end("etd")))
    days_df = explode_range(
        calls_df.filter(_occupies_berth()), first_day, last_day, "day", ["gold_key"]
    )
    days_df = days_df.withColumn("work_date", F.date_from_unix_date("day"))
    day_start = work_day_start("work_date")
    arrival_offset = F.greatest(seconds_between(day_start, "eta"), F.lit(0))
    departure_offset = F.least(
        seconds_between(day_start, "etd"), F.lit(SECONDS_PER_DAY)
    )
    berth_day_cols = [*_BERTH_KEY, "work_date"]
    events = F.posexplode(F.array(departure_offset, arrival_offset)).alias(
        "is_arrival", "second"
    )
    net_changes_df = (
        days_df.select(*berth_day_cols, events)
        .groupBy(*berth_day_cols, "second")
        .agg(
            F.sum("is_arrival").alias("arrivals"),
            F.sum(2 * F.col("is_arrival") - 1).alias("net"),
        )
    )

    # An interval's duration is end minus start, so total duration is a signed sum of event offsets.
    offset = F.col("second")
    net_change = F.col("net")
    active_calls = F.col("present")
    vacancy_change = (active_calls - net_change > 0).cast("int") - (
        active_calls > 0
    ).cast("int")
    return (
        with_running_total(net_changes_df, berth_day_cols, ["second"], "net", "present")
        .groupBy(*berth_day_cols)
        .agg(
            F.sum("arrivals").alias("calls"),
            seconds_to_hours(F.sum(-net_change * offset)).alias("booked_hours"),
            seconds_to_hours(F.sum(vacancy_change * offset)).alias("occupied_hours"),
        )
        .withColumn("occupancy", F.col("occupied_hours") / 24)
    )
