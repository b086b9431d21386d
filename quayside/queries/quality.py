"""Data quality and completeness queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.queries.defaults import NOW, load_integrated_schedule
from quayside.reports import estimates, quality, snapshots
from quayside.schedule.standard import with_derived_columns
from quayside.sources.inputs import read_input, read_inputs


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "silver_schedule")


def _read_silver_and_batch(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "silver_schedule", "silver_batch")


def validity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, valid and invalid silver row counts."""
    return quality.validity_counts(_read_silver(spark, data_dir))


def error_message_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank validation error messages by frequency."""
    return quality.count_error_messages(_read_silver(spark, data_dir))


def missing_identity_by_terminal(
    spark: SparkSession, data_dir: str, message: str = "no_berth_or_vessel"
) -> DataFrame:
    """Count rows per terminal whose only error is ``message`` (default: no berth or vessel)."""
    return quality.count_error_by_terminal(_read_silver(spark, data_dir), message)


def null_dates_by_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null ETA, ETD and closing timestamps per terminal."""
    return quality.count_null_timestamps(_read_silver(spark, data_dir))


def silver_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of silver timestamps, keys and move counts per terminal."""
    return quality.profile_silver_completeness(
        with_derived_columns(_read_silver(spark, data_dir))
    )


def gold_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile timestamp, vessel name and workload completeness of integrated rows per terminal."""
    return quality.profile_gold_completeness(load_integrated_schedule(spark, data_dir))


def gold_key_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile gold key types and key collisions per terminal."""
    return quality.profile_key_quality(load_integrated_schedule(spark, data_dir))


def silver_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots that were loaded twice or delivered with conflicting content."""
    return quality.audit_duplicates(_read_silver(spark, data_dir))


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each terminal's hourly snapshots."""
    return snapshots.find_gaps(_read_silver(spark, data_dir))


def terminal_freshness(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Compute schedule freshness and ingestion latency per terminal."""
    return snapshots.compute_freshness(
        *read_inputs(spark, data_dir, "silver_schedule", "terminals"), now
    )


def batch_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending batch's snapshots and what overwriting them would delete and insert."""
    return snapshots.compute_batch_overlap(*_read_silver_and_batch(spark, data_dir))


def run_before_after_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare silver and gold per terminal before and after loading the pending batch."""
    return snapshots.compare_before_and_after(*_read_silver_and_batch(spark, data_dir))


def approx_distinct_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct calls and row versions per terminal and overall."""
    return estimates.estimate_distinct_calls(load_integrated_schedule(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys, terminals, carriers and berths that account for at least 1% of all rows."""
    return estimates.find_hot_keys(load_integrated_schedule(spark, data_dir))
