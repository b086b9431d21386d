"""Queries that standardise staged rows and load the silver table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.counts import COUNT_FIELDS
from quayside.functions.keys import vessel_key
from quayside.functions.times import timestamp_ntz_literal
from quayside.plans import silver as jobs
from quayside.plans.bronze import load_bronze
from quayside.plans.layers import Bronze, Silver
from quayside.queries.defaults import STAGED_RUN_TIME, build_warehouse
from quayside.schedule import lineage, standard, validation
from quayside.schedule.mapping import (
    map_staged_rows,
    with_cell_fields,
    with_standard_text,
)
from quayside.sources.inputs import read_input, read_inputs
from quayside.workspace import materialize, new_shared_path

_ROW = ("file_id", "row_no")
_CALENDAR_PARTS = ("eta_date", "eta_work_date", "eta_hour", "eta_dayofweek")

# Timestamp formats that some terminals use but the load does not parse by default.
_FURTHER_TIME_FORMS = (
    "yyyy-MM-ddTHH:mm",
    "yyyy/MM/dd",
    "(yyyy-MM-dd HH:mm)",
    "(yyyy-MM-dd HH:mm:ss)",
    "(yyyy/MM/dd HH:mm)",
)

_REPROCESSED_COLUMNS = """
    bronze_row_id row_hash snapshot_id parsed_at eta etd closing eta_work_date business_key is_valid
    error_msg prev_error_msg
""".split()

_MERGED_COLUMNS = """
    bronze_row_id terminal_id snapshot_id snapshot_time row_hash parsed_at berth vessel_name eta
    etd discharge loading is_valid remark
""".split()


def _read_staged_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(
        spark, data_dir, "staged_files", "staged_rows", "terminals", "column_maps"
    )


def _load_standardised_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return standard.standardise(map_staged_rows(*_read_staged_inputs(spark, data_dir)))


def silver_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each layout's raw columns to the standard fields as cleaned strings."""
    return map_staged_rows(*_read_staged_inputs(spark, data_dir)).drop("as_staged")


def workload_count_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged row's container counts from single-value and compound cells."""
    return _load_standardised_rows(spark, data_dir).select(
        *_ROW, *COUNT_FIELDS, "total_workload"
    )


def schedule_time_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged row's timestamps and derive its work date and date parts."""
    return _load_standardised_rows(spark, data_dir).select(
        *_ROW, *standard.TIME_FIELDS, *_CALENDAR_PARTS
    )


def silver_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all validation rules that each staged row fails."""
    return _load_standardised_rows(spark, data_dir).select(
        *_ROW, "terminal_id", "is_valid", "error_msg"
    )


def validation_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source cell of each validation failure so the terminal can correct it."""
    findings_df = validation.with_findings(_load_standardised_rows(spark, data_dir))
    output_cols = ("terminal_id", "rule", "field", "cell_text", "file_name", "raw_name")
    return findings_df.select(*_ROW, *output_cols)


def silver_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add keys, total workload, date parts and the shore-power flag to typed rows."""
    silver_df = standard.with_derived_columns(
        read_input(spark, data_dir, "silver_schedule")
    )
    derived_cols = (
        "business_key",
        vessel_key().alias("vessel_key"),
        "total_workload",
        "is_amp",
    )
    return silver_df.select(
        "bronze_row_id", "row_hash", *_CALENDAR_PARTS, *derived_cols
    )


def error_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert invalid rows to error records with deterministic IDs."""
    return validation.build_error_records(
        read_input(spark, data_dir, "silver_schedule")
    )


def bronze_to_silver(
    spark: SparkSession, data_dir: str, run_time: datetime = STAGED_RUN_TIME
) -> DataFrame:
    """Load the staged files through bronze into silver and return the loaded snapshots' rows."""
    silver = build_warehouse(spark, data_dir, run_time, seeded=True).silver
    template_df = spark.createDataFrame([], standard.SILVER_SCHEMA)
    return silver.rows.read_keys(
        jobs.loaded_snapshots(silver, run_time), like=template_df
    )


def silver_error_log(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = STAGED_RUN_TIME,
    passes: int = 2,
) -> DataFrame:
    """Log the staged rows that fail validation. Logging is idempotent across passes."""
    files_df, rows_df, terminals_df, column_maps_df = _read_staged_inputs(
        spark, data_dir
    )
    deliveries_df = materialize(lineage.deliveries(files_df, rows_df))
    file_mappings_df = with_cell_fields(deliveries_df, terminals_df, column_maps_df)
    mapped_df = with_standard_text(lineage.with_lineage(file_mappings_df, rows_df))
    validated_df = standard.silver_rows(mapped_df, timestamp_ntz_literal(run_time))
    results_df = materialize(
        validated_df.select(*validation.ERROR_LOG_COLUMNS, "is_valid")
    )
    silver = Silver(spark, new_shared_path(spark, "silver"))
    for _ in range(passes):
        jobs.log_errors(results_df, silver)
    return silver.error_log.read()


def silver_replace_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending batch into silver, replacing whole snapshots, and return the table."""
    existing_df, batch_df = read_inputs(
        spark, data_dir, "silver_schedule", "silver_batch"
    )
    silver = Silver(spark, new_shared_path(spark, "silver"))
    jobs.import_silver(existing_df, silver)
    jobs.merge_batch(batch_df, silver)
    merged_df = silver.rows.read().unionByName(
        batch_df.limit(0), allowMissingColumns=True
    )
    return merged_df.select(_MERGED_COLUMNS)


def load_restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2026, 7, 1, 22),
    second_run: datetime = STAGED_RUN_TIME,
) -> DataFrame:
    """Run two loads, stopping the second after bronze and restarting it, then audit the tables."""
    files_df, rows_df, terminals_df, column_maps_df = _read_staged_inputs(
        spark, data_dir
    )
    base_path = new_shared_path(spark, "load")

    def run_load(
        input_df: DataFrame, run_time: datetime, stop_after_bronze: bool = False
    ) -> None:
        bronze = Bronze(spark, base_path)
        load_bronze(input_df, rows_df, bronze, run_time)
        if not stop_after_bronze:
            jobs.load_silver(
                bronze, terminals_df, column_maps_df, Silver(spark, base_path), run_time
            )

    run_load(
        files_df.filter(F.col("staged_at") < timestamp_ntz_literal(first_run)),
        first_run,
    )
    run_load(files_df, second_run, stop_after_bronze=True)
    run_load(files_df, second_run)
    return jobs.load_audit(Bronze(spark, base_path), Silver(spark, base_path))


def silver_reprocessing(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = datetime(2026, 7, 2, 12),
    time_forms: Sequence[str] = _FURTHER_TIME_FORMS,
) -> DataFrame:
    """Load silver, reprocess it from bronze with extra timestamp formats, and compare results."""
    warehouse = build_warehouse(spark, data_dir)
    silver = warehouse.silver
    join_keys = ["bronze_row_id", "row_hash"]
    timestamp_count = F.size(F.array_compact(F.array(*standard.TIME_FIELDS)))
    previous_df = silver.rows.read().select(
        *join_keys,
        F.col("error_msg").alias("prev_error_msg"),
        timestamp_count.alias("prev_times"),
    )
    baseline_df = materialize(previous_df.distinct())

    config_dfs = read_inputs(spark, data_dir, "terminals", "column_maps")
    jobs.load_silver(
        warehouse.bronze, *config_dfs, silver, run_time, time_forms, again=True
    )
    recovered = (timestamp_count - F.col("prev_times")).alias("times_recovered")
    return (
        silver.rows.read()
        .join(baseline_df, join_keys)
        .select(*_REPROCESSED_COLUMNS, recovered)
    )
