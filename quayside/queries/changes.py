"""Queries that track changes to vessel calls across snapshots in publication order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.gold import publish, publish_history
from quayside.queries.defaults import (
    AS_OF_TIME,
    load_integrated_schedule,
    build_warehouse,
)
from quayside.reports import calls, snapshots, trace
from quayside.schedule import changes
from quayside.schedule.integrated import PUBLISH_ORDER, integrate
from quayside.sources.inputs import read_input
from quayside.sources.tables import Table
from quayside.workspace import new_shared_path

_PUBLISHED_CHANGE_COLUMNS = """
    bronze_row_id row_hash gold_key snapshot_time prev_snapshot_time terminal_id prev_terminal_id
    berth prev_berth eta prev_eta etd prev_etd change_type change_detail
""".split()


def change_history_by_snapshot_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in publication order so that late-arriving files are sequenced correctly."""
    history_df = changes.detect_changes(
        load_integrated_schedule(spark, data_dir), order=PUBLISH_ORDER
    )
    return history_df.select(_PUBLISHED_CHANGE_COLUMNS)


def field_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every changed field of a call with its old and new value."""
    return changes.detect_field_changes(load_integrated_schedule(spark, data_dir))


def schedule_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the versions of each call with their validity periods (SCD Type 2)."""
    table = Table(spark, new_shared_path(spark, "schedule_versions"))
    return publish(changes.versions(load_integrated_schedule(spark, data_dir)), table)


def business_key_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshots and changes per terminal-scoped business key."""
    return calls.summarise_business_key_activity(
        load_integrated_schedule(spark, data_dir)
    )


def terminal_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls that moved from one terminal to another."""
    return calls.count_terminal_moves(load_integrated_schedule(spark, data_dir))


def schedule_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = AS_OF_TIME
) -> DataFrame:
    """Return a point-in-time view of each terminal's schedule as known at ``moment``."""
    return snapshots.get_snapshots_as_of(
        read_input(spark, data_dir, "silver_schedule"), moment
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the added, removed, changed and unchanged calls per snapshot."""
    return snapshots.diff_snapshots(load_integrated_schedule(spark, data_dir))


def vanished_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls that were removed from the schedule before their ETA."""
    return calls.find_vanished_calls(load_integrated_schedule(spark, data_dir))


def eta_drift_by_voyage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ETA drift and number of ETA revisions per voyage."""
    return calls.compute_eta_drift(read_input(spark, data_dir, "silver_schedule"))


def carrier_schedule_reliability(
    spark: SparkSession, data_dir: str, tolerance_hours: float = 2.0
) -> DataFrame:
    """Compute each carrier's on-time performance against the first published ETA."""
    return calls.compute_carrier_reliability(
        eta_drift_by_voyage(spark, data_dir), tolerance_hours
    )


def call_identity_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link gold keys that identify the same call after a date change or a name being populated."""
    return calls.link_call_keys(load_integrated_schedule(spark, data_dir))


def change_source_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each change in the staged files to its two bronze rows and the cells that differ."""
    warehouse = build_warehouse(spark, data_dir)
    publish_history(integrate(warehouse.silver.rows.read()), warehouse.gold)
    return trace.find_changed_cells(
        warehouse.gold.history.read(), warehouse.bronze.rows.read()
    )
