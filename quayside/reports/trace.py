"""Cell-level lineage: trace a gold change back to its previous and current bronze rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.schedule.lineage import parse_raw_cells

_ROW_KEY = ["bronze_row_id", "row_hash"]
_PREV_ROW_KEY = ["prev_bronze_row_id", "prev_row_hash"]


def find_changed_cells(history: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return one row per differing raw column for each change in the stored ``history``.

    Raw values are compared by source header, including unmapped columns; a missing column is null.
    A raw row found in multiple files is attributed to the file whose name sorts first.
    """
    first_source = F.min(F.struct("source_file_name", "downloaded_at", "raw_row_json"))
    raw_rows = bronze.groupBy(_ROW_KEY).agg(first_source)
    changes = history.filter(F.col("change_type") == "CHANGED")
    row_pairs = changes.join(raw_rows.toDF(*_ROW_KEY, "new"), _ROW_KEY).join(
        raw_rows.toDF(*_PREV_ROW_KEY, "old"), _PREV_ROW_KEY
    )
    cell_maps = {
        f"{side}_cells": parse_raw_cells(f"{side}.raw_row_json")
        for side in ("old", "new")
    }
    headers = F.array_union(F.map_keys("old_cells"), F.map_keys("new_cells"))
    return (
        row_pairs.withColumns(cell_maps)
        .withColumn("raw_name", F.explode(headers))
        .select(
            *_ROW_KEY,
            "raw_name",
            "gold_key",
            "change_detail",
            "new.downloaded_at",
            "prev_bronze_row_id",
            "new.source_file_name",
            F.col("old.source_file_name").alias("prev_source_file_name"),
            F.try_element_at("old_cells", "raw_name").alias("old_cell"),
            F.try_element_at("new_cells", "raw_name").alias("new_cell"),
        )
        .filter("old_cell IS DISTINCT FROM new_cell")
    )
