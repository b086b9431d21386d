"""Table names, paths and partitioning for the bronze, silver and gold layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.file_names import snapshot_date
from quayside.functions.times import month_number
from quayside.sources.tables import DatePartitionedTable, Table

# One row per completed snapshot load, with its bronze row count and load time.
LOAD_SCHEMA = "snapshot_id string, bronze_rows long, parsed_at timestamp_ntz"

# One row per delivery that has been fully loaded into bronze.
DELIVERY_SCHEMA = """
    snapshot_id string, file_hash string, terminal_id string, row_count long,
    column_names array<string>
"""

# Bucket months modulo this value to cap the partition count, even if an ETD is off by centuries.
MONTH_SLOTS = 36


def _snapshot_date() -> Column:
    # Derived from the snapshot ID so that a snapshot's old and new rows always share a partition.
    return snapshot_date("snapshot_id")


def _month_slot() -> Column:
    return F.pmod(month_number("work_hour"), MONTH_SLOTS)


def call_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return a table of calls partitioned by work date.

    A ``gold_key`` ends with its work date, so a call never moves between partitions.
    """
    return DatePartitionedTable(spark, path, "eta_work_date")


def with_computed_timestamp(df: DataFrame) -> DataFrame:
    """Add a ``created_at`` column recording when the gold rows were computed."""
    return df.withColumn("created_at", F.localtimestamp())


class Bronze:
    """Bronze tables: append-only raw rows with lineage, plus delivery and header metadata."""

    def __init__(self, spark: SparkSession, folder: str):
        self.rows = DatePartitionedTable(
            spark,
            f"{folder}/bronze_schedule",
            "snapshot_date",
            _snapshot_date,
            evolving=True,
            rebalance=False,
        )
        self.deliveries = Table(spark, f"{folder}/bronze_deliveries")
        self.raw_columns = Table(spark, f"{folder}/bronze_raw_columns")
        self.rejected = Table(spark, f"{folder}/bronze_rejected_files")


class Silver:
    """Silver tables: typed rows, a validation error log, and a log of completed snapshot loads."""

    def __init__(self, spark: SparkSession, folder: str):
        self.rows = DatePartitionedTable(
            spark,
            f"{folder}/silver_schedule",
            "snapshot_date",
            _snapshot_date,
            evolving=True,
            rebalance=False,
        )
        self.error_log = DatePartitionedTable(
            spark, f"{folder}/silver_error_log", "snapshot_date", _snapshot_date
        )
        self.loads = Table(spark, f"{folder}/silver_loads")


class Gold:
    """Gold tables: four for dashboards and four that support incremental refreshes.

    ``calls`` holds the latest state of each call, ``call_spans`` the latest departure per work
    date, ``snapshot_days`` the work dates that have appeared in each snapshot, and ``loads`` the
    silver loads processed so far.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        # No rebalance: a snapshot spans a few days, so each task reading silver has few work dates.
        self.integrated = DatePartitionedTable(
            spark,
            f"{folder}/gold_integrated_schedule",
            "eta_work_date",
            rebalance=False,
        )
        # No rebalance: change detection already repartitions the calls by work date.
        self.history = DatePartitionedTable(
            spark,
            f"{folder}/gold_schedule_change_history",
            "eta_work_date",
            rebalance=False,
        )
        self.hourly = DatePartitionedTable(
            spark, f"{folder}/gold_hourly_terminal_workload", "month_slot", _month_slot
        )
        self.today = Table(spark, f"{folder}/gold_today_terminal_schedule")
        self.calls = call_table(spark, f"{folder}/gold_latest_calls")
        self.call_spans = Table(spark, f"{folder}/gold_call_spans")
        self.snapshot_days = DatePartitionedTable(
            spark, f"{folder}/gold_snapshot_days", "snapshot_date", _snapshot_date
        )
        self.loads = Table(spark, f"{folder}/gold_loads")

    def published(self) -> dict[str, Table]:
        """Return the dashboard tables, keyed by name."""
        tables = (self.integrated, self.history, self.hourly, self.today)
        return {table.name: table for table in tables}
