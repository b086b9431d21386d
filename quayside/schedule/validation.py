"""Validation rules for schedule rows, and error records for the rows that fail them."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.schedule.mapping import get_source_cell


class Rule(NamedTuple):
    """A SQL condition that detects a violation, and the field to report it against.

    In a condition, ``eta_text`` is the original text and ``eta`` is the parsed value. A
    condition that evaluates to null is not a violation.
    """

    condition: str
    field: str


# Keyed by error code, in reporting order.
RULES = {
    "no_berth_or_vessel": Rule("berth IS NULL AND vessel_name IS NULL", "vessel_name"),
    "eta_missing": Rule("eta_text IS NULL", "eta"),
    "etd_format": Rule("etd_text IS NOT NULL AND etd IS NULL", "etd"),
    "closing_format": Rule("closing_text IS NOT NULL AND closing IS NULL", "closing"),
    "eta_format": Rule("eta_text IS NOT NULL AND eta IS NULL", "eta"),
    "etd_before_eta": Rule("etd < eta", "etd"),
    "closing_after_eta": Rule("closing > eta", "closing"),
    "discharge_negative": Rule("discharge < 0", "discharge"),
    "loading_negative": Rule("loading < 0", "loading"),
    "shift_negative": Rule("shift < 0", "shift"),
}
CODE_SEPARATOR = ", "

ERROR_LOG_COLUMNS = (
    "snapshot_id",
    "terminal_id",
    "bronze_row_id",
    "source_file_name",
    "source_file_path",
    "source_row_number",
    "row_hash",
    "parsed_at",
    "error_msg",
)


def with_validation_result(
    typed_df: DataFrame, rules: Mapping[str, Rule] = RULES
) -> DataFrame:
    """Add ``error_msg`` (the codes of all violated rules) and ``is_valid``. No row is dropped."""
    error_codes = (F.when(F.expr(rule.condition), code) for code, rule in rules.items())
    message = F.nullif(F.concat_ws(CODE_SEPARATOR, *error_codes), F.lit(""))
    return typed_df.withColumn("error_msg", message).withColumn(
        "is_valid", F.isnull("error_msg")
    )


def with_findings(
    validated_df: DataFrame, rules: Mapping[str, Rule] = RULES
) -> DataFrame:
    """Explode validated staged rows into one row per violated ``rule``, with its ``field``.

    ``file_name``, ``raw_name`` and ``cell_text`` show the cell exactly as the terminal sent it;
    the last two are null if its layout has no column for the field.
    """
    field = F.coalesce(
        *(F.when(F.col("rule") == code, rule.field) for code, rule in rules.items())
    )
    return (
        validated_df.withColumn("rule", F.explode(F.split("error_msg", CODE_SEPARATOR)))
        .withColumn("field", field)
        .withColumn("cell", get_source_cell(F.col("field")))
        .select("*", "as_staged.file_name", "cell.raw_name", "cell.cell_text")
        .drop("as_staged", "cell")
    )


def build_error_log(silver: DataFrame) -> DataFrame:
    """Return the invalid rows with the lineage needed to trace them to their source files."""
    return silver.filter(~F.col("is_valid")).select(*ERROR_LOG_COLUMNS)


def build_error_records(silver: DataFrame) -> DataFrame:
    """Return one error record per distinct invalid row.

    ``error_id`` is a hash of the row's key, so tickets that cite it stay valid after reprocessing.
    """
    row_key = F.to_json(F.array("bronze_row_id", "row_hash"))
    distinct_errors = (
        build_error_log(silver).drop("snapshot_id", "source_file_path").distinct()
    )
    return distinct_errors.select(
        "bronze_row_id",
        "row_hash",
        F.concat(F.lit("err_"), F.md5(row_key)).alias("error_id"),
        "terminal_id",
        "source_file_name",
        "source_row_number",
        F.lit("PARSE_ERROR").alias("error_type"),
        F.col("error_msg").alias("error_message"),
        F.col("parsed_at").alias("detected_at"),
    )
