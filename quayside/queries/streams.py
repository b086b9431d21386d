"""Queries that replay a stored table through a streaming job and return its final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.times import hour_number
from quayside.schedule.workload import RATES
from quayside.sources.inputs import read_input, read_inputs
from quayside.streaming.ingest import LandingIngest, LandingToAlerts, StagedValidation
from quayside.streaming.job import StreamJob
from quayside.streaming.monitors import (
    ChangeAlerts,
    LiveSchedule,
    LiveWorkload,
    SnapshotQuality,
)
from quayside.streaming.replay import replay
from quayside.workspace import new_shared_path


def _replay_silver(
    spark: SparkSession, data_dir: str, kind: type[StreamJob]
) -> DataFrame:
    job = kind(spark, new_shared_path(spark, "stream"))
    return replay(
        job, read_input(spark, data_dir, "silver_schedule"), hour_number("parsed_at")
    )


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landing file once, in arrival order, and return the ingestion ledger."""
    files_df, terminals_df = read_inputs(spark, data_dir, "landing_files", "terminals")
    job = LandingIngest(spark, new_shared_path(spark, "stream"), terminals_df)
    return replay(job, files_df, hour_number("modified_at"))


def stream_staged_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate staged rows as they arrive and return per-file totals across micro-batches."""
    lookup_dfs = read_inputs(
        spark, data_dir, "staged_files", "terminals", "column_maps"
    )
    job = StagedValidation(spark, new_shared_path(spark, "stream"), *lookup_dfs)
    return replay(job, read_input(spark, data_dir, "staged_rows"), F.col("row_no"))


def stream_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a newly loaded row changes a call's location, times or counts."""
    return _replay_silver(spark, data_dir, ChangeAlerts)


def stream_landing_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landing files into silver with lineage and validation, and emit change alerts."""
    files_df, *config_dfs = read_inputs(
        spark, data_dir, "landing_files", "terminals", "column_maps"
    )
    job = LandingToAlerts(spark, new_shared_path(spark, "stream"), *config_dfs)
    alerts_df = replay(job, files_df, hour_number("modified_at"))
    key_cols = ("bronze_row_id", "row_hash", "current_parsed_at")
    return alerts_df.select(*key_cols, *alerts_df.drop(*key_cols).columns)


def stream_latest_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each call's latest published state, handling out-of-order snapshots."""
    return _replay_silver(spark, data_dir, LiveSchedule)


def stream_hourly_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the hourly workload incrementally, replacing each call's previous contribution."""
    hourly_df = _replay_silver(spark, data_dir, LiveWorkload)
    return hourly_df.select(
        "terminal_id", "work_hour", "vessel_count", *RATES, "latest_parsed_at"
    )


def stream_snapshot_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor total, invalid and late row counts per terminal and work day."""
    return _replay_silver(spark, data_dir, SnapshotQuality)
