"""Header rules: identify the data rows and column names of a decoded file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions import file_names
from quayside.operators.parallel import ensure_min_parallelism
from quayside.sources.landing import decode_files, explode_blocks

HEADER_MODES = ("no_header", "header_row", "xml_custom")

# Reason code for non-schedule files, which are skipped rather than rejected.
IGNORED = "ignored"


def validate_files(files: DataFrame, terminals: DataFrame) -> DataFrame:
    """Decode every landed file and apply its terminal's header rule.

    Returns one row per block of rows, each with the file-level validation result. Files that can
    be staged have a null ``reason``, plus ``column_names`` and ``row_count`` set by header mode:

    * ``no_header``: all rows are data, and columns are named ``col_1``, ``col_2`` and so on;
    * ``header_row``: the row at that index is the header, and later rows are data;
    * ``xml_custom``: all rows are data, and the file declares its own column names.
    """
    terminal_number = file_names.extract_terminal_number("file_name")
    files_with_terminal = ensure_min_parallelism(files, "file_name").select(
        "*",
        F.concat(F.lit("terminal_"), terminal_number).alias("terminal_id"),
        terminal_number.try_cast("long").alias("terminal_no"),
    )
    rules = terminals.select("terminal_id", "header_mode", "header_row")

    mode, width = F.col("header_mode"), F.col("width")
    positional_names = F.transform(
        F.array_repeat(F.lit("col_"), width),
        lambda prefix, index: F.concat(prefix, index + 1),
    )
    is_valid_header = F.size(F.array_distinct(F.array_compact("heading"))) == width
    column_names = (
        F.when(mode == "no_header", positional_names)
        .when(mode == "header_row", F.when(is_valid_header, F.col("heading")))
        .when(mode == "xml_custom", F.col("declared_names"))
    )
    header_row_count = F.when(mode == "header_row", F.col("header_row") + 1).otherwise(
        0
    )
    reason = (
        F.when(~file_names.is_schedule_file("file_name"), IGNORED)
        .when(F.isnull("terminal_id"), "no_terminal")
        .when(F.isnull("height"), "unreadable")
        .when(mode.isNull() | ~mode.isin(*HEADER_MODES), "no_rule")
        .when(F.isnull("column_names"), "bad_header")
    )
    row_count = (F.col("height") - header_row_count).cast("long")
    return (
        decode_files(files_with_terminal.join(rules, "terminal_id", "left"))
        .withColumn("column_names", column_names)
        .withColumns(
            {"reason": reason, "heading_rows": header_row_count, "row_count": row_count}
        )
        .drop("header_mode", "header_row", "heading", "declared_names", "height")
    )


def get_file_results(validated: DataFrame) -> DataFrame:
    """Return one validation result per file, without the cell data."""
    return validated.filter(F.col("first_row") == 0).drop("first_row", "rows")


def rejected_files(validated: DataFrame) -> DataFrame:
    """Return the schedule files that cannot be staged, with the reason and any decode error."""
    rejected = get_file_results(validated).filter(F.col("reason") != IGNORED)
    return rejected.select("file_name", "terminal_no", "reason", "decode_error")


def build_manifest_entries(validated: DataFrame) -> DataFrame:
    """Build one manifest entry per accepted file, including files with no data rows."""
    accepted = get_file_results(validated).filter(F.isnull("reason"))
    return accepted.select(
        "file_name",
        "terminal_id",
        "terminal_no",
        "row_count",
        F.size("column_names").alias("col_count"),
        "column_names",
    )


def extract_data_rows(validated: DataFrame, *columns: str) -> DataFrame:
    """Extract the data rows of accepted files as strings, along with their column names."""
    accepted = validated.filter(F.isnull("reason"))
    return explode_blocks(
        accepted, F.col("heading_rows"), "terminal_id", *columns, "column_names"
    )
