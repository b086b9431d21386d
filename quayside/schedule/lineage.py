"""Bronze lineage: source metadata for each row, and content hashes for change detection.

``files`` is a staging manifest (``file_id``, ``file_name``, ``terminal_id``, ``column_names``) and
``rows`` are its staged rows (``file_id``, ``row_no``, ``cells``). ``file_id`` identifies one
delivery of a file and may be of any orderable type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import file_names
from quayside.functions.raw_json import to_compact_json, to_spaced_json
from quayside.functions.text import zero_pad
from quayside.functions.times import format_time
from quayside.operators.blocks import EMPTY_ARRAY_MD5, join_in_blocks, json_array_md5
from quayside.operators.joins import with_group_aggregates
from quayside.workspace import materialize

LINEAGE_COLUMNS = (
    "file_id",
    "source_row_number",
    "bronze_row_id",
    "terminal_id",
    "snapshot_id",
    "source_file_name",
    "source_file_path",
    "source_sheet_name",
    "downloaded_at",
    "raw_row_json",
    "row_hash",
    "file_hash",
)

# Deduplication key: files that match on these columns count as the same delivery.
DELIVERY_KEY = ["snapshot_id", "file_hash"]


def with_file_hash(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Add each file's ``row_count`` and ``file_hash``, the MD5 of its rows as one JSON array."""
    hashes = json_array_md5(
        files,
        rows,
        "file_id",
        "row_no",
        element=to_compact_json("column_names", "cells"),
    )
    return files.join(hashes, "file_id", "left").select(
        *files.columns,
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        F.coalesce("md5", F.lit(EMPTY_ARRAY_MD5)).alias("file_hash"),
    )


def detect_redeliveries(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Flag files that have the same name and content as an earlier file.

    ``first_file_id`` is the terminal's earliest file with the same content, regardless of name.
    """
    hashed = materialize(with_file_hash(files, rows).drop("column_names"))
    min_id = F.min("file_id")
    report = with_group_aggregates(
        hashed, ["terminal_id", "file_hash"], first_file_id=min_id
    )
    report = with_group_aggregates(
        materialize(report), ["file_name", "file_hash"], first_sent=min_id
    )
    return report.select(
        "file_id",
        "file_name",
        "row_count",
        "file_hash",
        "first_file_id",
        (F.col("first_sent") < F.col("file_id")).alias("is_redelivery"),
    )


def find_invalid_snapshot_files(files: DataFrame) -> DataFrame:
    """Return the files that cannot be loaded because their names have no valid snapshot hour."""
    return files.filter(file_names.snapshot_time("file_name").isNull()).select(
        F.col("file_id").cast("string"),
        "file_name",
        "terminal_id",
        F.lit("bad_stamp").alias("reason"),
    )


def with_snapshot(files: DataFrame) -> DataFrame:
    """Add ``snapshot_time`` and ``snapshot_id``, both null if the file name has no valid hour."""
    time = file_names.snapshot_time("file_name")
    snapshot_id = file_names.snapshot_id(
        F.substring_index("terminal_id", "_", -1), time
    )
    return files.withColumns({"snapshot_time": time, "snapshot_id": snapshot_id})


def deliveries(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Deduplicate loadable files by snapshot and content, keeping the lowest ``file_id``."""
    manifest = files.select("file_id", "file_name", "terminal_id", "column_names")
    valid_files = with_snapshot(manifest).filter(F.isnotnull("snapshot_time"))
    first_file = F.min_by(F.struct("file_id", "file_name", "column_names"), "file_id")
    group_columns = ["terminal_id", "snapshot_time", *DELIVERY_KEY, "row_count"]
    return (
        with_file_hash(valid_files, rows)
        .filter(F.col("row_count") > 0)
        .groupBy(group_columns)
        .agg(first_file.alias("first"))
        .select("first.*", *group_columns)
    )


def with_lineage(delivery_files: DataFrame, rows: DataFrame) -> DataFrame:
    """Join ``delivery_files`` to their staged rows and add the lineage columns."""
    row_id_prefix = F.concat_ws(
        "_",
        F.lit("brz"),
        zero_pad(F.substring_index("terminal_id", "_", -1), 2),
        file_names.format_snapshot_hour("snapshot_time"),
    )
    file_lineage = delivery_files.withColumns(
        {
            "row_id_prefix": row_id_prefix,
            "source_file_name": F.col("file_name"),
            "source_file_path": F.concat_ws(
                "/", F.lit("/raw"), "terminal_id", "file_name"
            ),
            "source_sheet_name": F.lit("Sheet1"),
            "downloaded_at": format_time("snapshot_time"),
        }
    )
    return (
        join_in_blocks(file_lineage, rows, "file_id", "row_no")
        .withColumns(
            {
                "source_row_number": F.col("row_no").cast("string"),
                "bronze_row_id": F.concat_ws(
                    "_", "row_id_prefix", zero_pad("row_no", 4)
                ),
                "raw_row_json": to_spaced_json("column_names", "cells"),
            }
        )
        .withColumn("row_hash", F.md5("raw_row_json"))
        .drop("row_id_prefix")
    )


def get_snapshot_ids(rows: DataFrame) -> DataFrame:
    """Return the distinct snapshot IDs in ``rows``."""
    return rows.select("snapshot_id").distinct()


def parse_raw_cells(raw_row_json: str) -> Column:
    """Parse a bronze row's JSON into a map of header to cell value, in source column order."""
    return F.from_json(raw_row_json, "map<string,string>")


def with_raw_cells(bronze: DataFrame) -> DataFrame:
    """Recover ``column_names`` and ``cells``, in source column order, from stored bronze rows."""
    raw_cells = parse_raw_cells("raw_row_json").alias("raw")
    array_columns = {"column_names": F.map_keys("raw"), "cells": F.map_values("raw")}
    return (
        bronze.select(*LINEAGE_COLUMNS, raw_cells)
        .withColumns(array_columns)
        .drop("raw")
    )
