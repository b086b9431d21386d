"""Metrics and listings for the operations dashboard.

Arguments are named after the gold tables: ``integrated``, ``history``, ``hourly`` and ``today``.
``calls`` holds the latest state of each call.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.times import hours_between, timestamp_ntz_literal
from quayside.operators.joins import with_group_aggregates
from quayside.operators.ordered import last_per_key, with_position, with_rank
from quayside.schedule.changes import CHANGE_REASONS, OTHER_REASON

DUE_SOON_WINDOW = timedelta(hours=2)

# The history columns that each report needs, for callers that compute the history on the fly.
COUNTER_INPUT_COLUMNS = ("terminal_id", "current_parsed_at", "change_type")
SUMMARY_INPUT_COLUMNS = ("change_type", "change_detail")
RECENT_CHANGES_INPUT_COLUMNS = (
    "current_parsed_at",
    "terminal_id",
    "eta",
    "prev_eta",
    "vessel_name",
    "gold_key",
    "change_type",
    "change_detail",
    "bronze_row_id",
    "row_hash",
)
BOARD_INPUT_COLUMNS = (*RECENT_CHANGES_INPUT_COLUMNS, "current_snapshot_id")


def _is_berthed(now: datetime) -> Column:
    return (F.col("eta") <= timestamp_ntz_literal(now)) & (
        timestamp_ntz_literal(now) < F.col("etd")
    )


def _is_due_soon(now: datetime) -> Column:
    return (timestamp_ntz_literal(now) < F.col("eta")) & (
        F.col("eta") <= timestamp_ntz_literal(now + DUE_SOON_WINDOW)
    )


def is_berthed_or_due_soon(now: datetime) -> Column:
    """Return whether the vessel is berthed at ``now`` or due within ``DUE_SOON_WINDOW``."""
    return _is_berthed(now) | _is_due_soon(now)


def _changed_on(day: date) -> Column:
    return (F.col("change_type") == "CHANGED") & (
        F.col("current_parsed_at").cast("date") == day
    )


def compute_counters(
    integrated: DataFrame,
    calls: DataFrame,
    history: DataFrame,
    now: datetime,
    day: date,
) -> DataFrame:
    """Count calls due on ``day``, berthed or due soon, and the day's changes, per terminal."""
    call_counts = calls.groupBy("terminal_id").agg(
        F.count_if(F.col("eta_work_date") == day).alias("due_today"),
        F.count_if(_is_berthed(now)).alias("alongside_now"),
        F.count_if(_is_due_soon(now)).alias("due_within_2h"),
    )
    changes = history.filter(_changed_on(day)).groupBy("terminal_id")
    return (
        integrated.select("terminal_id")
        .distinct()
        .join(call_counts, "terminal_id", "left")
        .join(changes.agg(F.count("*").alias("changes_today")), "terminal_id", "left")
        .fillna(0)
    )


def estimate_work_status(calls: DataFrame, now: datetime) -> DataFrame:
    """Estimate completed and remaining moves per berthed vessel, assuming a constant work rate."""
    progress = F.try_divide(
        hours_between("eta", timestamp_ntz_literal(now)), hours_between("eta", "etd")
    )
    workload = F.col("total_workload")
    return calls.filter(_is_berthed(now) & (workload > 0)).select(
        "gold_key",
        "terminal_id",
        "berth",
        "vessel_name",
        "eta",
        "etd",
        workload,
        progress.alias("progress"),
        (workload * progress).alias("done_moves"),
        (workload * (1 - progress)).alias("remaining_moves"),
    )


def build_schedule_listing(integrated: DataFrame) -> DataFrame:
    """Number all rows in order of terminal, then ETA. ``integrated`` must be a plain scan."""
    output_columns = [
        "terminal_id",
        "eta",
        "etd",
        "berth",
        "vessel_name",
        "total_workload",
        "gold_key",
        "bronze_row_id",
        "row_hash",
    ]
    # Use the scan position as a tiebreaker so the sort can spread exact duplicates across tasks.
    rows = integrated.select(
        *output_columns, F.monotonically_increasing_id().alias("copy")
    )
    numbered = with_position(
        rows, "terminal_id", "eta", "bronze_row_id", "row_hash", "copy"
    )
    return numbered.select("position", *output_columns)


def list_recent_changes(history: DataFrame) -> DataFrame:
    """Return the full change history, numbered from the most recent load."""
    rows = history.select(*RECENT_CHANGES_INPUT_COLUMNS)
    order = (
        F.desc("current_parsed_at"),
        "terminal_id",
        "eta",
        "bronze_row_id",
        "row_hash",
    )
    return with_position(rows, *order).select("position", *RECENT_CHANGES_INPUT_COLUMNS)


def change_summary(history: DataFrame) -> DataFrame:
    """Count history rows by change type and reason, most frequent first within each type."""
    counts = history.groupBy(*SUMMARY_INPUT_COLUMNS).agg(F.count("*").alias("cnt"))
    # An unpartitioned window is safe: there are at most ten combinations of type and reason.
    window = Window.orderBy("change_type", F.desc("cnt"), "change_detail")
    return counts.withColumn("position", F.row_number().over(window))


def build_priority_board(history: DataFrame, day: date) -> DataFrame:
    """Return each call's highest-priority change on ``day``, ranked within its terminal."""
    reasons_by_priority = F.lit([*CHANGE_REASONS.values(), OTHER_REASON])
    priority = F.array_position(reasons_by_priority, F.col("change_detail")).cast("int")
    changes = history.filter(_changed_on(day)).select(
        *BOARD_INPUT_COLUMNS, priority.alias("priority"), (-priority).alias("urgency")
    )
    most_urgent = last_per_key(
        changes,
        ["gold_key"],
        [
            "urgency",
            "current_parsed_at",
            "current_snapshot_id",
            "bronze_row_id",
            "row_hash",
        ],
        F.count("*").alias("changes_today"),
    ).select(
        "gold_key",
        "terminal_id",
        "vessel_name",
        "change_detail",
        "priority",
        "prev_eta",
        "eta",
        "current_parsed_at",
        "changes_today",
        F.isnull("eta").alias("undated"),
    )
    order = ["priority", "undated", "eta", "gold_key"]
    return with_rank(most_urgent, ["terminal_id"], order, "board_rank").drop("undated")


def aggregate_daily_workload(hourly: DataFrame) -> DataFrame:
    """Aggregate the hourly workload by terminal and calendar day."""
    return hourly.groupBy("terminal_id", "work_date").agg(
        F.count("*").alias("hourly_row_count"),
        F.sum("vessel_count").alias("total_hourly_vessel_count"),
        F.round(F.sum("estimated_hourly_workload"), 2).alias(
            "daily_estimated_workload"
        ),
    )


def find_peak_hours(hourly: DataFrame) -> DataFrame:
    """Find each terminal's daily peak hour (earliest on ties) and compare it to the daily mean."""
    workload = F.col("estimated_hourly_workload")
    hour_stats = F.struct(
        F.col("work_hour").alias("peak_hour"),
        workload.alias("peak_workload"),
        F.col("vessel_count").alias("peak_vessels"),
    )
    daily_stats = hourly.groupBy("terminal_id", "work_date").agg(
        F.min_by(hour_stats, F.struct(-workload, "work_hour")).alias("peak"),
        F.sum(workload).alias("total"),
    )
    return daily_stats.select(
        "terminal_id",
        "work_date",
        "peak.*",
        F.try_divide("peak.peak_workload", "total").alias("peak_share"),
        F.try_divide("peak.peak_workload", F.col("total") / 24).alias("peak_to_mean"),
    )


def _with_port(df: DataFrame, terminals: DataFrame) -> DataFrame:
    """Add ``port_code``; unconfigured terminals get null and are grouped as one port."""
    return df.join(terminals.select("terminal_id", "port_code"), "terminal_id", "left")


def compute_workload_share(today: DataFrame, terminals: DataFrame) -> DataFrame:
    """Compute each terminal's share of its port's daily workload and its rank within the port."""
    per_terminal = (
        today.filter(F.col("total_workload") > 0)
        .groupBy("terminal_id")
        .agg(F.count("*").alias("calls"), F.sum("total_workload").alias("workload"))
    )
    with_port_code = _with_port(per_terminal, terminals).withColumn(
        "falling", -F.col("workload")
    )
    ranked = with_rank(with_port_code, ["port_code"], ["falling"], "port_rank")
    return with_group_aggregates(ranked, ["port_code"], total=F.sum("workload")).select(
        "terminal_id",
        "port_code",
        "calls",
        "workload",
        (F.col("workload") / F.col("total")).alias("share"),
        F.col("port_rank").cast("int"),
    )


def get_top_vessels(
    today: DataFrame, terminals: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the day's top ``limit`` calls by workload for each port."""
    # Spark applies a limit on row_number in every task before the shuffle.
    window = Window.partitionBy("port_code").orderBy(
        F.desc("total_workload"), "eta", "gold_key"
    )
    ranked = _with_port(today.filter(F.col("total_workload") > 0), terminals).select(
        "gold_key",
        "port_code",
        F.row_number().over(window).alias("workload_rank"),
        "terminal_id",
        "vessel_display_name",
        "eta",
        "total_workload",
    )
    return ranked.filter(F.col("workload_rank") <= limit)
