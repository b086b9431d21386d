"""Dashboard job: build the report for each screen using only the stored gold tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.parallel import run_concurrently
from quayside.plans.gold import publish
from quayside.plans.layers import Gold
from quayside.reports import dashboard
from quayside.schedule.integrated import get_day_schedule, get_latest_calls
from quayside.sources.tables import Table
from quayside.workspace import materialize

# Call columns used by the dashboard. Only these and the ordering columns need to be shuffled.
_CALL_INPUT = "gold_key terminal_id berth vessel_name eta etd eta_work_date total_workload".split()
_TODAY_INPUT = "gold_key terminal_id vessel_display_name eta total_workload".split()


def publish_screens(
    gold: Gold,
    terminals: DataFrame,
    folder: str,
    day: date | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Create or replace a table per screen under ``folder``; return each terminal's overview.

    ``now`` defaults to the current time and ``day`` to its date. The call lookup reads only the
    partitions for ``day`` and for work dates with a vessel at berth or due soon as of ``now``.
    """
    now = now or datetime.now()
    day = day or now.date()
    integrated = gold.integrated.read()
    history = gold.history.read()
    dates = {
        day.isoformat(),
        *gold.integrated.dates_of(
            integrated.filter(dashboard.is_berthed_or_due_soon(now))
        ),
    }
    call_records = gold.integrated.read_dates(sorted(dates))
    calls = materialize(get_latest_calls(call_records, sift=True).select(_CALL_INPUT))
    day_schedule = materialize(get_day_schedule(integrated, day).select(_TODAY_INPUT))
    builders = {
        "dashboard_counts": lambda: dashboard.compute_counters(
            integrated, calls, history, now, day
        ),
        "change_priority_board": lambda: dashboard.build_priority_board(history, day),
        "change_summary": lambda: dashboard.change_summary(history),
        "current_work_status": lambda: dashboard.estimate_work_status(calls, now),
        "terminal_workload_share": lambda: dashboard.compute_workload_share(
            day_schedule, terminals
        ),
        "top_vessels_by_workload": lambda: dashboard.get_top_vessels(
            day_schedule, terminals
        ),
        "daily_terminal_workload": lambda: dashboard.aggregate_daily_workload(
            gold.hourly.read()
        ),
    }

    def publish_report(
        name: str, build_report: Callable[[], DataFrame]
    ) -> tuple[str, DataFrame]:
        return name, publish(build_report(), Table(gold.spark, f"{folder}/{name}"))

    screens = run_concurrently(
        gold.spark, *(partial(publish_report, *entry) for entry in builders.items())
    )
    return _build_overview(dict(screens), day)


def _build_overview(screens: Mapping[str, DataFrame], day: date) -> DataFrame:
    """Join each terminal's counters with one key metric from each of five other screens."""
    day_workload = F.when(F.col("work_date") == day, F.col("daily_estimated_workload"))
    metrics = {
        "change_priority_board": F.min_by("gold_key", "board_rank").alias(
            "first_change_key"
        ),
        "current_work_status": F.sum("remaining_moves").alias("remaining_moves"),
        "terminal_workload_share": F.sum("share").alias("share"),
        "top_vessels_by_workload": F.count("*").alias("top_calls"),
        "daily_terminal_workload": F.sum(day_workload).alias(
            "daily_estimated_workload"
        ),
    }
    overview = screens["dashboard_counts"]
    for name, metric in metrics.items():
        overview = overview.join(
            screens[name].groupBy("terminal_id").agg(metric), "terminal_id", "left"
        )
    return overview.fillna(0)
