"""Load staged rows into the bronze table, storing each delivery exactly once."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import format_time, timestamp_ntz_literal
from quayside.operators.blocks import join_in_blocks
from quayside.operators.parallel import run_concurrently
from quayside.plans.layers import DELIVERY_SCHEMA, Bronze
from quayside.schedule import lineage, wide
from quayside.sources.tables import Table
from quayside.workspace import materialize

BRONZE_COLUMNS = (*lineage.LINEAGE_COLUMNS, "data_row_number", "ingested_at")


def load_bronze(
    files: DataFrame, rows: DataFrame, bronze: Bronze, run_time: datetime
) -> None:
    """Append new staged rows to bronze, with lineage and one column per raw header.

    Files with no snapshot hour in their name are recorded as rejected. The load is idempotent:
    reprocessing the same files leaves all tables unchanged.
    """
    run_concurrently(
        files.sparkSession,
        lambda: _append_rows(files, rows, bronze, run_time),
        lambda: _record_rejected(files, bronze),
    )


def write_wide_table(files: DataFrame, rows: DataFrame, table: Table) -> None:
    """Overwrite ``table`` with all staged rows, with one column per raw header and no lineage."""
    key_cols = ["file_id", "row_no"]
    columns = wide.resolve_column_names(files, reserved=key_cols)
    cell_positions = wide.with_cell_positions(files, columns).select(
        "file_id", "cell_places"
    )
    table.replace(
        wide.expand_cells_to_columns(
            join_in_blocks(cell_positions, rows, *key_cols), key_cols, columns
        )
    )


def _append_rows(
    files: DataFrame, rows: DataFrame, bronze: Bronze, run_time: datetime
) -> None:
    """Append the rows of deliveries that are not yet in the delivery log.

    The log is written last, so the next run completes an interrupted append.
    """
    delivery_log = bronze.deliveries.read(DELIVERY_SCHEMA)
    pending = materialize(
        lineage.deliveries(files, rows).join(delivery_log, lineage.DELIVERY_KEY, "anti")
    )
    if bronze.rows.exists() and pending.isEmpty():
        return

    columns = _register_columns(pending, bronze)
    enriched = lineage.with_lineage(
        wide.with_cell_positions(pending, columns), rows
    ).withColumns(
        {
            "file_id": F.col("file_id").cast("string"),
            "data_row_number": F.col("source_row_number"),
            "ingested_at": format_time(timestamp_ntz_literal(run_time)),
        }
    )
    new_rows = _exclude_stored_rows(enriched, pending, bronze)
    bronze.rows.append(wide.expand_cells_to_columns(new_rows, BRONZE_COLUMNS, columns))
    bronze.deliveries.append(pending.select(delivery_log.columns))


def _exclude_stored_rows(
    rows: DataFrame, deliveries: DataFrame, bronze: Bronze
) -> DataFrame:
    """Exclude rows of ``deliveries`` that an interrupted append has already written."""
    if not bronze.rows.exists():
        return rows
    row_keys = rows.select(*lineage.DELIVERY_KEY, "source_row_number")
    stored = bronze.rows.read_dates(bronze.rows.dates_of(deliveries), like=row_keys)
    written = stored.join(deliveries, lineage.DELIVERY_KEY, "left_semi")
    return (
        rows if written.isEmpty() else rows.join(written, written.columns, "left_anti")
    )


def _register_columns(files: DataFrame, bronze: Bronze) -> dict[str, str]:
    """Map each header to a column name and persist new names for later runs."""
    known_names = [row.name for row in bronze.raw_columns.read("name string").collect()]
    columns = wide.resolve_column_names(
        files, (*BRONZE_COLUMNS, bronze.rows.column), known_names
    )
    if new_names := sorted(set(columns.values()) - set(known_names)):
        names_df = files.sparkSession.range(1, numPartitions=1).select(
            F.explode(F.lit(new_names))
        )
        bronze.raw_columns.append(names_df.toDF("name"))
    return columns


def _record_rejected(files: DataFrame, bronze: Bronze) -> None:
    recorded = bronze.rejected.read("file_id string, file_name string")
    bronze.rejected.append(
        lineage.find_invalid_snapshot_files(files).join(
            recorded, recorded.columns, "anti"
        )
    )
