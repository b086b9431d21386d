"""Queries for the operations dashboards."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.screens import publish_screens
from quayside.queries.defaults import (
    DAY,
    NOW,
    load_integrated_schedule,
    build_gold_tables,
)
from quayside.reports import berths, dashboard
from quayside.schedule.changes import (
    build_change_history,
    compact_rows_for_day,
    build_history_for_day,
)
from quayside.schedule.integrated import get_day_schedule, get_latest_calls
from quayside.schedule.workload import hourly_workload
from quayside.sources.inputs import read_input
from quayside.workspace import new_shared_path


def _load_latest_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_calls(load_integrated_schedule(spark, data_dir), sift=True)


def _load_change_history(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return build_change_history(load_integrated_schedule(spark, data_dir), columns)


def _load_day_schedule_and_terminals(
    spark: SparkSession, data_dir: str, day: date
) -> list[DataFrame]:
    day_schedule_df = get_day_schedule(load_integrated_schedule(spark, data_dir), day)
    return [day_schedule_df, read_input(spark, data_dir, "terminals")]


def dashboard_counts(
    spark: SparkSession, data_dir: str, now: datetime = NOW, day: date = DAY
) -> DataFrame:
    """Count each terminal's calls due today, at berth and due soon, plus today's changes."""
    compacted_df = compact_rows_for_day(
        load_integrated_schedule(spark, data_dir), day, ["eta_work_date"]
    )
    history_df = build_history_for_day(
        compacted_df, day, dashboard.COUNTER_INPUT_COLUMNS
    )
    return dashboard.compute_counters(
        compacted_df, get_latest_calls(compacted_df, sift=True), history_df, now, day
    )


def current_work_status(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Estimate the completed and remaining workload for each vessel at berth."""
    return dashboard.estimate_work_status(_load_latest_calls(spark, data_dir), now)


def integrated_schedule_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full integrated schedule with row numbers ordered by terminal and ETA."""
    return dashboard.build_schedule_listing(load_integrated_schedule(spark, data_dir))


def recent_changes_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full change history with row numbers ordered by descending load time."""
    return dashboard.list_recent_changes(
        _load_change_history(spark, data_dir, dashboard.RECENT_CHANGES_INPUT_COLUMNS)
    )


def change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count change history records by type and reason."""
    return dashboard.change_summary(
        _load_change_history(spark, data_dir, dashboard.SUMMARY_INPUT_COLUMNS)
    )


def change_priority_board(
    spark: SparkSession, data_dir: str, day: date = DAY
) -> DataFrame:
    """Rank the calls that changed on ``day`` by their highest-priority change."""
    compacted_df = compact_rows_for_day(
        load_integrated_schedule(spark, data_dir), day, dashboard.BOARD_INPUT_COLUMNS
    )
    return dashboard.build_priority_board(
        build_history_for_day(compacted_df, day, dashboard.BOARD_INPUT_COLUMNS), day
    )


def daily_terminal_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the hourly workload by terminal and calendar day."""
    return dashboard.aggregate_daily_workload(
        hourly_workload(_load_latest_calls(spark, data_dir))
    )


def workload_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak workload hour and peak-to-mean ratio per terminal and day."""
    return dashboard.find_peak_hours(
        hourly_workload(_load_latest_calls(spark, data_dir))
    )


def terminal_workload_share(
    spark: SparkSession, data_dir: str, day: date = DAY
) -> DataFrame:
    """Compute each terminal's share of its port's workload on ``day``."""
    return dashboard.compute_workload_share(
        *_load_day_schedule_and_terminals(spark, data_dir, day)
    )


def top_vessels_by_workload(
    spark: SparkSession, data_dir: str, day: date = DAY, count: int = 10
) -> DataFrame:
    """Return each port's top ``count`` calls by workload on ``day``."""
    return dashboard.get_top_vessels(
        *_load_day_schedule_and_terminals(spark, data_dir, day), count
    )


def berth_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of calls that overlap at the same berth in each terminal's latest snapshot."""
    return berths.find_conflicts(load_integrated_schedule(spark, data_dir))


def berth_occupancy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the planned occupancy in hours per berth and work date."""
    return berths.compute_daily_occupancy(_load_latest_calls(spark, data_dir))


def gold_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2026, 6, 30, 11, 30),
    day: date = date(2026, 6, 30),
) -> DataFrame:
    """Build the gold tables, publish all dashboard reports and return a per-terminal overview."""
    gold = build_gold_tables(spark, data_dir)
    terminals_df = read_input(spark, data_dir, "terminals")
    return publish_screens(
        gold, terminals_df, new_shared_path(spark, "screens"), day, now
    )
