"""Queries over staged files and the bronze table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.bronze import load_bronze, write_wide_table
from quayside.plans.layers import Bronze
from quayside.queries.defaults import STAGED_RUN_TIME
from quayside.reports import layouts
from quayside.schedule import lineage, wide
from quayside.sources.inputs import read_inputs
from quayside.sources.tables import Table
from quayside.workspace import new_shared_path


def _read_staged(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "staged_files", "staged_rows")


def staging_to_bronze(
    spark: SparkSession, data_dir: str, run_time: datetime = STAGED_RUN_TIME
) -> DataFrame:
    """Load the staged files into a bronze table and return its lineage columns."""
    bronze = Bronze(spark, new_shared_path(spark, "bronze"))
    load_bronze(*_read_staged(spark, data_dir), bronze, run_time)
    lineage_df = bronze.rows.read().select(*lineage.LINEAGE_COLUMNS)
    return lineage_df.withColumn("file_id", F.col("file_id").cast("long"))


def bronze_file_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each staged file's content to detect redelivered and unchanged files."""
    return lineage.detect_redeliveries(*_read_staged(spark, data_dir))


def bronze_column_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all staged rows to one wide table of strings and return a profile of each column."""
    files, rows = _read_staged(spark, data_dir)
    write_wide_table(files, rows, Table(spark, new_shared_path(spark, "wide")))
    return wide.profile_columns(files, rows)


def layout_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each terminal's files and its column mapping."""
    inputs = read_inputs(spark, data_dir, "staged_files", "terminals", "column_maps")
    return layouts.detect_schema_drift(*inputs)


def source_preview(spark: SparkSession, data_dir: str, rows: int = 2) -> DataFrame:
    """Return the first raw rows for each terminal, for manual inspection of its layout."""
    return layouts.preview_raw_rows(*_read_staged(spark, data_dir), rows)
