"""List the files in the landing folder and decode them in parallel."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.functions import file_names
from quayside.operators.ordered import with_position
from quayside.operators.parallel import ensure_min_parallelism
from quayside.sources import decoders
from quayside.workspace import materialize

# Pickle the decoders by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(decoders)

# A decoded workbook is many times its file size, so limit the row blocks a task holds in memory.
BLOCKS_PER_BATCH = 64

BLOCK_SCHEMA = """
    height int, width int, declared_names array<string>, heading array<string>,
    decode_error string, first_row int, rows array<array<string>>
"""


def read_landed_files(
    spark: SparkSession, landing: str | DataFrame, since: str | None = None
) -> DataFrame:
    """Read ``file_name``, ``modified_at`` and ``content`` from a folder or a DataFrame of files.

    Files modified before ``since`` are not opened.
    """
    is_recent = F.lit(True) if since is None else F.col("modified_at") >= since
    if isinstance(landing, DataFrame):
        return landing.select("file_name", "modified_at", "content").where(is_recent)
    binary_df = spark.read.format("binaryFile").load(landing)
    return (
        to_landing_schema(binary_df).where(is_recent).union(find_empty_files(binary_df))
    )


def to_landing_schema(binary_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's ``binaryFile`` source to the landing schema."""
    return binary_df.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        "content",
    )


def find_empty_files(binary_df: DataFrame) -> DataFrame:
    """Return the empty files that Spark lists but skips, so they can be explicitly rejected.

    File names come from Spark's own listing and never leave the JVM.
    """
    spark = binary_df.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(
        binary_df._jdf.inputFiles()
    ).toList()
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris_df = DataFrame(spark._jsparkSession.createDataset(uris, encoder).toDF(), spark)
    encoded_name = F.replace(
        F.substring_index("value", "/", -1), F.lit("+"), F.lit("%2B")
    )
    names_df = uris_df.select(F.url_decode(encoded_name).alias("file_name"))
    empty_df = names_df.join(to_landing_schema(binary_df), "file_name", "left_anti")
    return empty_df.withColumns(
        {"modified_at": F.lit(None).cast("timestamp"), "content": F.lit(b"")}
    )


def build_inventory(files_df: DataFrame) -> DataFrame:
    """List schedule files in name order, with the terminal and snapshot parsed from each name."""
    metadata_df = files_df.where(file_names.is_schedule_file("file_name")).select(
        "file_name",
        file_names.extension("file_name").alias("extension"),
        F.octet_length("content").cast("long").alias("size_bytes"),
        file_names.terminal_no("file_name").alias("terminal_no"),
        file_names.snapshot_time("file_name").alias("snapshot_time"),
    )
    snapshot_id = file_names.snapshot_id(F.col("terminal_no"), "snapshot_time")
    # Sorting scans its input twice, so materialize first to avoid rereading the file contents.
    return with_position(
        materialize(metadata_df.withColumn("snapshot_id", snapshot_id)), "file_name"
    )


def decode_files(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with the decoded ``BLOCK_SCHEMA`` columns, one record per row block.

    Every file has a block with ``first_row`` 0. ``height`` is null if the file is not a readable
    schedule. ``heading`` is the row selected by the optional ``header_row`` column.
    """
    passthrough_schema = files_df.drop("content").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(BLOCK_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for file, content in zip(
                batch.drop_columns("content").to_pylist(), batch["content"]
            ):
                blocks = decoders.decode(
                    file["extension"], content.as_py(), file.get("header_row")
                )
                yield from ({**file, **block} for block in blocks)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = iter_blocks(batches)
        while chunk := list(islice(blocks, BLOCKS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    with_extension_df = files_df.withColumn(
        "extension", file_names.extension("file_name")
    )
    return with_extension_df.mapInArrow(decode_batches, schema)


def explode_blocks(blocks_df: DataFrame, skip_rows: Column, *columns: str) -> DataFrame:
    """Explode blocks into ``cells`` and ``row_no``, numbered from 1 after ``skip_rows`` rows."""
    row_no = (F.col("first_row") + F.col("place") + 1 - skip_rows).alias("row_no")
    rows_df = blocks_df.select("*", F.posexplode("rows").alias("place", "cells"))
    padding = F.array_repeat(
        F.lit(None).cast("string"), F.col("width") - F.size("cells")
    )
    padded_df = rows_df.select(
        "file_name", row_no, *columns, F.concat("cells", padding).alias("cells")
    )
    return padded_df.where(F.col("row_no") > 0)


def decode_rows(files_df: DataFrame, extension: str, *columns: str) -> DataFrame:
    """Decode all rows of the files with the given extension, without applying header rules."""
    matching_df = files_df.where(file_names.extension("file_name") == extension)
    partitioned_df = ensure_min_parallelism(
        matching_df.select("file_name", "content"), "file_name"
    )
    return explode_blocks(decode_files(partitioned_df), F.lit(0), *columns)
