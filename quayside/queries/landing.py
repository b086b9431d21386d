"""Queries over files in the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.staging import Staging, stage_files
from quayside.schedule import headers
from quayside.sources import landing
from quayside.sources.inputs import read_input, read_inputs
from quayside.workspace import new_shared_path


def _load_validated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return headers.validate_files(
        *read_inputs(spark, data_dir, "landing_files", "terminals")
    )


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed schedule files with the terminal and snapshot parsed from each file name."""
    return landing.build_inventory(read_input(spark, data_dir, "landing_files"))


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ``.xls`` files, which actually contain HTML, into rows of string cells."""
    return landing.decode_rows(read_input(spark, data_dir, "landing_files"), "xls")


def xlsx_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first sheet of each workbook into rows of string cells."""
    return landing.decode_rows(read_input(spark, data_dir, "landing_files"), "xlsx")


def xml_dataset_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the XML files into rows using the columns declared in each file."""
    files_df = read_input(spark, data_dir, "landing_files")
    rows_df = landing.decode_rows(files_df, "xml", "declared_names")
    return rows_df.withColumnRenamed("declared_names", "column_names")


def landing_header_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract column names and data rows from decoded files using each terminal's header rule."""
    return headers.extract_data_rows(_load_validated_files(spark, data_dir))


def landing_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record and return the files that fail staging validation, with their rejection reasons."""
    rejected_table = Staging(spark, new_shared_path(spark, "staging")).rejected
    rejected_table.replace(
        headers.rejected_files(_load_validated_files(spark, data_dir))
    )
    return rejected_table.read().select("file_name", "terminal_no", "reason")


def landing_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staging job and return its manifest."""
    files_df, terminals_df = read_inputs(spark, data_dir, "landing_files", "terminals")
    staging = Staging(spark, new_shared_path(spark, "staging"))
    return stage_files(files_df, terminals_df, staging).drop("terminal_id")
