"""Schemas and readers for the input tables, each stored as one Parquet file or directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from quayside.functions.times import STORED_TIME_FORMATS, parse_time
from quayside.operators.parallel import run_concurrently
from quayside.session import prepare_session

_SILVER_DDL = """
    bronze_row_id string, terminal_id string, snapshot_id string, snapshot_time timestamp_ntz,
    source_file_name string, source_file_path string, source_row_number string, row_hash string,
    parsed_at timestamp_ntz, berth string, carrier string, vessel_name string,
    mother_vessel string, sun_vessel string, head_bridge_stern string, route string,
    eta timestamp_ntz, etd timestamp_ntz, closing timestamp_ntz, discharge int, loading int,
    shift int, amp string, status string, is_valid boolean, error_msg string
"""

SCHEMAS = {
    "terminals": """
        terminal_id string, terminal_name string, port_code string, layout_id string,
        header_mode string, header_row int, forecast_grain string
    """,
    "column_maps": "layout_id string, raw_name string, std_name string",
    "landing_files": "file_name string, modified_at timestamp_ntz, content binary",
    "staged_files": """
        file_id long, file_name string, terminal_id string, staged_at timestamp_ntz,
        column_names array<string>
    """,
    "staged_rows": "file_id long, row_no int, cells array<string>",
    "silver_schedule": _SILVER_DDL,
    "silver_batch": f"{_SILVER_DDL}, remark string",
    "port_calls": """
        call_id long, terminal_id string, berth string, carrier string, vessel_name string,
        berthed_at timestamp_ntz, departed_at timestamp_ntz, discharge int, loading int,
        shift int, teu int
    """,
    "volume_reports": """
        report_id long, terminal_id string, report_month date, import_teu long, export_teu long,
        transship_teu long, reported_at timestamp_ntz
    """,
    "freight_index": "week_date date, index_value double",
}


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast the columns in ``schema`` to their declared types, leaving other columns unchanged.

    Timestamps and dates may be stored as strings. Invalid values and missing columns become null.
    """
    stored_types = {field.name.lower(): field.dataType for field in df.schema}
    mismatched = (
        f for f in StructType.fromDDL(schema) if stored_types.get(f.name) != f.dataType
    )
    return df.withColumns(
        {f.name: _cast_field(f, stored_types.get(f.name)) for f in mismatched}
    )


def _cast_field(field: StructField, stored_type: DataType | None) -> Column:
    value = F.lit(None) if stored_type is None else F.col(field.name)
    if stored_type == StringType() and field.dataType in (
        TimestampNTZType(),
        DateType(),
    ):
        value = parse_time(F.trim(value), STORED_TIME_FORMATS)
    return value.try_cast(field.dataType)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of ``<data_dir>/<name>.parquet``, cast to their declared types."""
    prepare_session(spark)
    df = conform_to_schema(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), SCHEMAS[name]
    )
    return df.select(StructType.fromDDL(SCHEMAS[name]).names)


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables concurrently and return them in the order of ``names``."""
    return run_concurrently(
        spark, *(partial(read_input, spark, data_dir, name) for name in names)
    )
