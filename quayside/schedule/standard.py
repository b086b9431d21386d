"""Build silver rows: parse the standard text fields, validate them and add derived columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.counts import (
    COUNT_FIELDS,
    parse_count,
    total_workload,
    split_workload,
)
from quayside.functions.keys import business_key
from quayside.functions.times import parse_time_with_fallback, work_date
from quayside.schedule.validation import with_validation_result
from quayside.sources.inputs import SCHEMAS

TIME_FIELDS = ("eta", "etd", "closing")

SILVER_SCHEMA = f"""
    {SCHEMAS["silver_schedule"]}, eta_work_date date, business_key string, eta_date date,
    total_workload long, eta_hour int, eta_dayofweek int, is_amp int
"""


def with_types(text_df: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Parse container counts and timestamps, also accepting any extra ``time_formats``.

    Unparseable values become null. The original text is kept as ``eta_text``, ``discharge_text``
    and so on. A compound ``workload`` cell, if present, overrides the three separate counts.
    """
    counts = {
        name: F.when(F.isnull("_parts"), parse_count(name)).otherwise(
            parse_count(F.get("_parts", index), signed=False)
        )
        for index, name in enumerate(COUNT_FIELDS)
    }
    timestamps = {
        name: parse_time_with_fallback(name, time_formats) for name in TIME_FIELDS
    }
    text_columns = {
        f"{name}_text": F.col(name) for name in (*TIME_FIELDS, *COUNT_FIELDS)
    }
    return (
        text_df.withColumns({**text_columns, "_parts": split_workload("workload")})
        .withColumns({**counts, **timestamps})
        .drop("_parts", "workload")
    )


def with_derived_columns(typed_df: DataFrame) -> DataFrame:
    """Add the ETA date parts, total workload, business key and shore power (AMP) flag."""
    return typed_df.withColumn("eta_work_date", work_date("eta")).withColumns(
        {
            "eta_date": F.col("eta").cast("date"),
            "eta_hour": F.hour("eta"),
            "eta_dayofweek": F.dayofweek("eta"),
            "business_key": business_key(),
            "total_workload": total_workload(),
            "is_amp": F.coalesce(F.col("amp").isin("Y", "y").cast("int"), F.lit(0)),
        }
    )


def standardise(text_df: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Parse and validate the standard text fields and add derived columns, without a shuffle."""
    return with_derived_columns(
        with_validation_result(with_types(text_df, time_formats))
    )


def to_silver_schema(df: DataFrame, *extras: str) -> DataFrame:
    """Conform to the silver schema's columns, order and types, followed by any ``extras``."""
    schema = StructType(
        [*StructType.fromDDL(SILVER_SCHEMA), *(df.schema[name] for name in extras)]
    )
    return df.select(schema.names).to(schema)


def silver_rows(
    df: DataFrame,
    parsed_at: Column,
    time_formats: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert rows with standard text fields and lineage to silver rows, keeping invalid ones."""
    times = {
        "snapshot_time": F.col("downloaded_at").cast("timestamp_ntz"),
        "parsed_at": parsed_at,
    }
    return to_silver_schema(standardise(df, time_formats).withColumns(times), *keep)
