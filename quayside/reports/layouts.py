"""Checks of staged files against their expected layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.text import clean_name
from quayside.schedule.mapping import DROP


def detect_schema_drift(
    files: DataFrame, terminals: DataFrame, column_maps: DataFrame
) -> DataFrame:
    """Find columns absent from a terminal's files (``missing``) or column map (``unmapped``)."""
    normalized_name = clean_name("raw_name")
    layouts = column_maps.groupBy("layout_id").agg(
        F.collect_set(normalized_name).alias("known"),
        F.collect_set(F.when(F.col("std_name") != DROP, normalized_name)).alias(
            "needed"
        ),
    )
    # Headers repeat across a terminal's hourly files, so compare each variant only once.
    header_variants = files.groupBy("terminal_id", "column_names").agg(
        F.count("*").alias("files"),
        F.min("staged_at").alias("first"),
        F.max("staged_at").alias("last"),
    )
    actual_columns = F.transform("column_names", clean_name)
    drift_by_kind = F.create_map(
        F.lit("missing"),
        F.array_except("needed", actual_columns),
        F.lit("unmapped"),
        F.array_except(actual_columns, F.coalesce("known", F.array())),
    )
    drift = (
        header_variants.join(
            terminals.join(layouts, "layout_id"), "terminal_id", "left"
        )
        .select("*", F.explode(drift_by_kind).alias("kind", "names"))
        .withColumn("column_name", F.explode("names"))
        .groupBy("terminal_id", "kind", "column_name")
        .agg(
            F.sum("files").alias("file_count"),
            F.min("first").alias("first_staged_at"),
            F.max("last").alias("last_staged_at"),
        )
    )
    file_counts = files.groupBy("terminal_id").agg(F.count("*").alias("terminal_files"))
    return drift.join(file_counts, "terminal_id").select(
        "terminal_id",
        "kind",
        "column_name",
        "file_count",
        "terminal_files",
        "first_staged_at",
        "last_staged_at",
    )


def preview_raw_rows(files: DataFrame, rows: DataFrame, limit: int = 2) -> DataFrame:
    """Return the first ``limit`` raw rows of each terminal's first non-empty file."""
    # Spark applies both limits in every task before the shuffle.
    row_number = F.row_number().over(Window.partitionBy("file_id").orderBy("row_no"))
    file_rank = F.rank().over(
        Window.partitionBy("terminal_id").orderBy("file_name", "file_id")
    )
    return (
        rows.withColumn("nth_row", row_number)
        .filter(F.col("nth_row") <= limit)
        .join(files, "file_id")
        .withColumn("nth_file", file_rank)
        .filter(F.col("nth_file") == 1)
        .select(
            "terminal_id", "row_no", "file_id", "file_name", "column_names", "cells"
        )
    )
