"""Read externally staged files: one Parquet file per source file, with headers as column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import quote_identifier
from quayside.operators.blocks import join_in_blocks

MANIFEST_SCHEMA = """
    entries array<struct<file string, parquet_file string, terminal_no long, columns array<string>>>
"""


def read_staged_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The files that the folder's ``manifest.json`` lists, and their rows, as bronze takes them.

    Columns are united by name and read as text, and each file keeps its own order of them.
    """
    strict_reader = spark.read.options(multiLine=True, mode="FAILFAST")
    manifest_df = strict_reader.json(f"{folder}/manifest.json", MANIFEST_SCHEMA)
    files_df = manifest_df.select(F.inline("entries")).select(
        F.col("parquet_file").alias("file_id"),
        F.col("file").alias("file_name"),
        F.concat(F.lit("terminal_"), "terminal_no").alias("terminal_id"),
        F.col("columns").alias("column_names"),
    )

    merged_df = spark.read.parquet(folder, mergeSchema=True, pathGlobFilter="*.parquet")
    values = F.array(
        *(F.col(quote_identifier(name)).cast("string") for name in merged_df.columns)
    )
    # The file name comes from a URL path, where "+" is literal and must not decode to a space.
    parquet_name = F.url_decode(
        F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    )
    rows_df = merged_df.select(
        parquet_name.alias("file_id"),
        (F.col("_metadata.row_index") + 1).cast("int").alias("row_no"),
        values.alias("united"),
    )

    headers = F.lit(merged_df.columns)
    indices = F.transform(
        "column_names", lambda name: F.array_position(headers, name).cast("int")
    )
    joined_df = join_in_blocks(
        files_df.withColumn("places", indices), rows_df, "file_id", "row_no"
    )
    cells = F.transform("places", lambda index: F.get("united", index - 1))
    return files_df, joined_df.select("file_id", "row_no", cells.alias("cells"))
