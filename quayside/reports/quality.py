"""Data quality of silver and integrated rows: validity, completeness, duplicates and weak keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.ordered import with_position


def validity_counts(silver: DataFrame) -> DataFrame:
    """Count total, valid and invalid rows using the ``is_valid`` flag set at load time."""
    return silver.agg(
        F.count("*").alias("total_rows"),
        F.count_if("is_valid").alias("valid_rows"),
        F.count_if(~F.col("is_valid")).alias("invalid_rows"),
    )


def count_error_messages(silver: DataFrame) -> DataFrame:
    """Count invalid rows per error message, ranked by descending frequency."""
    invalid = silver.filter(~F.col("is_valid"))
    counts = invalid.groupBy("error_msg").agg(F.count("*").alias("row_count"))
    ranked = with_position(counts, F.desc("row_count"), F.asc_nulls_last("error_msg"))
    return ranked.withColumn("position", F.col("position").cast("int"))


def count_error_by_terminal(silver: DataFrame, message: str) -> DataFrame:
    """Count the rows per terminal whose error message exactly matches ``message``."""
    matching = silver.filter(F.col("error_msg") == message)
    return matching.groupBy("terminal_id").agg(F.count("*").alias("row_count"))


def count_null_timestamps(silver: DataFrame) -> DataFrame:
    """Count null arrival, departure and cut-off timestamps per terminal."""
    return silver.groupBy("terminal_id").agg(
        *(
            F.count_if(F.isnull(name)).alias(f"null_{name}")
            for name in ("eta", "etd", "closing")
        )
    )


def profile_silver_completeness(silver: DataFrame) -> DataFrame:
    """Count non-null values of each essential field per terminal. Requires the derived columns."""
    return silver.groupBy("terminal_id").agg(
        F.count("*").alias("total_rows"),
        F.count("eta").alias("eta_rows"),
        F.count("etd").alias("etd_rows"),
        F.count("eta_work_date").alias("work_date_rows"),
        F.count("business_key").alias("business_key_rows"),
        F.count("discharge").alias("discharge_rows"),
        F.count("loading").alias("loading_rows"),
    )


def profile_gold_completeness(integrated: DataFrame) -> DataFrame:
    """Count non-null ETAs, ETDs and vessel names, and positive workloads, per terminal."""
    return integrated.groupBy("terminal_id").agg(
        F.count("*").alias("total_rows"),
        F.count("eta").alias("eta_rows"),
        F.count("etd").alias("etd_rows"),
        F.count("vessel_name").alias("vessel_name_rows"),
        F.count_if(F.col("total_workload") > 0).alias("workload_rows"),
    )


def profile_key_quality(integrated: DataFrame) -> DataFrame:
    """Count total, undated and ambiguous keys per terminal and key type.

    A key is ambiguous if it appears in multiple source rows of the same snapshot.
    """
    group_keys = ["terminal_id", "gold_key_type"]
    per_snapshot = integrated.groupBy(
        *group_keys, "gold_key", F.isnull("eta").alias("undated"), "snapshot_id"
    ).agg(
        F.count("*").alias("rows"),
        (F.min("bronze_row_id") != F.max("bronze_row_id")).alias("ambiguous"),
    )
    per_key = per_snapshot.groupBy(*group_keys, "gold_key", "undated").agg(
        F.sum("rows").alias("rows"), F.bool_or("ambiguous").alias("ambiguous")
    )
    per_type = per_key.groupBy(*group_keys).agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("key_count"),
        F.count_if("undated").alias("undated_keys"),
        F.count_if("ambiguous").alias("ambiguous_keys"),
    )
    terminal_rows = F.sum("row_count").over(Window.partitionBy("terminal_id"))
    return per_type.withColumn("row_share", F.col("row_count") / terminal_rows)


def audit_duplicates(silver: DataFrame) -> DataFrame:
    """Find snapshots with duplicate row IDs, counting exact duplicates and content conflicts."""
    per_id = silver.groupBy("snapshot_id", "bronze_row_id").agg(
        F.count("*").alias("rows"), F.count_distinct("row_hash").alias("hashes")
    )
    per_snapshot = per_id.groupBy("snapshot_id").agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("row_ids"),
        F.sum(F.col("rows") - F.col("hashes")).alias("exact_repeats"),
        F.count_if(F.col("hashes") > 1).alias("conflicting_ids"),
    )
    return per_snapshot.filter(F.col("row_count") > F.col("row_ids"))
