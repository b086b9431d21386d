"""Silver job (stage 2): load whole snapshots from bronze into silver and its error log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import timestamp_ntz_literal
from quayside.operators.keyset import KeySet
from quayside.operators.parallel import run_concurrently, ensure_min_parallelism
from quayside.plans.layers import DELIVERY_SCHEMA, LOAD_SCHEMA, Bronze, Silver
from quayside.schedule.lineage import LINEAGE_COLUMNS
from quayside.schedule.mapping import map_bronze_rows
from quayside.schedule.standard import (
    silver_rows,
    to_silver_schema,
    with_derived_columns,
)
from quayside.schedule.validation import build_error_log

_SNAPSHOT_COLUMN = "snapshot_id"
_LINEAGE_SCHEMA = ", ".join(f"{name} string" for name in LINEAGE_COLUMNS)


def load_silver(
    bronze: Bronze,
    terminals: DataFrame,
    column_maps: DataFrame,
    silver: Silver,
    run_time: datetime,
    time_formats: Sequence[str] = (),
    again: bool = False,
) -> None:
    """Standardize the snapshots with unprocessed bronze rows and overwrite them in silver.

    With ``again``, all of bronze is reprocessed, e.g. after changing the column mappings or adding
    ``time_formats`` (see :func:`quayside.functions.times.parse_time_with_fallback`).

    Pending snapshots are derived from two small tables: the bronze delivery log and the silver load
    log. The latter is written last, so a run interrupted at any point is safe to retry. Invalid
    rows are kept in silver and also written to the error log.
    """
    deliveries = bronze.deliveries.read(DELIVERY_SCHEMA)
    loads = silver.loads.read(LOAD_SCHEMA)
    # Bronze is append-only, so a snapshot's row count serves as its version.
    versions = deliveries.groupBy(_SNAPSHOT_COLUMN).agg(
        F.sum("row_count").alias("bronze_rows")
    )
    versions_to_load = (
        versions if again else versions.join(loads, versions.columns, "left_anti")
    )
    pending = KeySet(versions_to_load, _SNAPSHOT_COLUMN)
    if pending.count == 0 and silver.loads.exists():
        return

    spark = loads.sparkSession
    dates = bronze.rows.dates_of(pending.rows)

    def standardize_pending() -> DataFrame:
        raw_df = bronze.rows.read_dates(
            dates, spark.createDataFrame([], _LINEAGE_SCHEMA)
        )
        repartitioned_df = ensure_min_parallelism(raw_df, "bronze_row_id")
        mapped_df = map_bronze_rows(
            pending.select_from(deliveries), repartitioned_df, terminals, column_maps
        )
        return silver_rows(mapped_df, timestamp_ntz_literal(run_time), time_formats)

    typed_df, silver_dates, error_log_dates = run_concurrently(
        spark,
        standardize_pending,
        lambda: silver.rows.dates_holding(pending),
        lambda: silver.error_log.dates_holding(pending),
    )
    silver.rows.replace_keys(pending, typed_df, silver_dates)

    stored_df = pending.select_from(silver.rows.read_dates(dates, like=typed_df))
    silver.error_log.replace_keys(pending, build_error_log(stored_df), error_log_dates)
    silver.loads.append(
        pending.rows.withColumn("parsed_at", timestamp_ntz_literal(run_time))
    )


def loaded_snapshots(silver: Silver, run_time: datetime) -> KeySet:
    """Return the snapshots loaded by the run at ``run_time``."""
    loads = silver.loads.read(LOAD_SCHEMA)
    return KeySet(
        loads.filter(F.col("parsed_at") == timestamp_ntz_literal(run_time)),
        _SNAPSHOT_COLUMN,
    )


def import_silver(typed_df: DataFrame, silver: Silver) -> None:
    """Initialize the silver table from already typed rows, overwriting any existing data."""
    silver.rows.replace(to_silver_schema(with_derived_columns(typed_df)))


def batch_snapshots(batch: DataFrame) -> KeySet:
    """Return the batch's snapshot IDs. Raise on null IDs, whose rows could never be replaced."""
    snapshots = KeySet(batch.select(_SNAPSHOT_COLUMN), _SNAPSHOT_COLUMN)
    if snapshots.null_count:
        raise ValueError("The batch has rows without a snapshot_id.")
    return snapshots


def merge_batch(batch: DataFrame, silver: Silver) -> None:
    """Overwrite a typed batch's snapshots in silver, evolving the schema for any new columns."""
    silver.rows.replace_keys(batch_snapshots(batch), with_derived_columns(batch))


def log_errors(batch: DataFrame, silver: Silver) -> None:
    """Replace the error log entries for the batch's snapshots with its invalid rows."""
    silver.error_log.replace_keys(batch_snapshots(batch), build_error_log(batch))


def load_audit(bronze: Bronze, silver: Silver) -> DataFrame:
    """Return delivery and per-table row counts for each bronze snapshot, to reconcile loads."""
    audit = (
        bronze.rows.read(_LINEAGE_SCHEMA)
        .groupBy("snapshot_id", "terminal_id")
        .agg(
            F.count_distinct("file_hash").alias("deliveries"),
            F.count("*").alias("bronze_rows"),
        )
    )
    for name, table in (("silver_rows", silver.rows), ("error_rows", silver.error_log)):
        counts = (
            table.read("snapshot_id string")
            .groupBy(_SNAPSHOT_COLUMN)
            .agg(F.count("*").alias(name))
        )
        audit = audit.join(counts, _SNAPSHOT_COLUMN, "left")
    return audit.fillna(0)
