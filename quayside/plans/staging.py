"""Staging job (stage 1): parse landed files into string rows, a manifest and a rejection log."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.file_names import is_schedule_file
from quayside.operators.keyset import KeySet
from quayside.operators.parallel import run_concurrently
from quayside.schedule import headers
from quayside.sources.landing import read_landed_files
from quayside.sources.tables import Table
from quayside.workspace import materialize

MANIFEST_SCHEMA = """
    file_name string, terminal_id string, terminal_no long, row_count long, col_count int,
    column_names array<string>
"""


class Staging:
    """Staging area for one landing folder.

    The manifest is JSON: one line per file under ``manifest/entries``, and the file count under
    ``manifest/summary``, which is written last. ``seen`` persists across runs and records every
    processed file, with its rejection reason if any.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.rows = Table(spark, f"{folder}/staged_rows")
        self.rejected = Table(spark, f"{folder}/rejected_files")
        self.seen = Table(spark, f"{folder}/seen_files")
        self.entries_path = f"{folder}/manifest/entries"
        self.summary_path = f"{folder}/manifest/summary"

    def manifest(self) -> DataFrame:
        """Read the manifest, which has one entry per staged file."""
        return self.spark.read.json(self.entries_path, MANIFEST_SCHEMA)

    def files_and_rows(self) -> tuple[DataFrame, DataFrame]:
        """Return the manifest and staged rows in the format the bronze job expects.

        File names are unique within a folder, so they serve as ``file_id``.
        """
        files = self.manifest().withColumn("file_id", F.col("file_name"))
        return files, self.rows.read().withColumnRenamed("file_name", "file_id")

    def read_file(self, file_name: str) -> DataFrame:
        """Read one staged file as a DataFrame with ``row_no`` followed by the file's columns."""
        file_filter = F.col("file_name") == file_name
        entry = self.manifest().filter(file_filter).first()
        if entry is None:
            raise KeyError(f"{file_name} is not staged in {self.folder}")
        columns = (
            F.col("cells")[i].alias(name) for i, name in enumerate(entry.column_names)
        )
        return self.rows.read().filter(file_filter).select("row_no", *columns)


def stage_files(
    landing: str | DataFrame, terminals: DataFrame, staging: Staging
) -> DataFrame:
    """Overwrite the staging area from a landing folder or table and return the manifest.

    Each file is decoded once. Files that cannot be staged are recorded without failing the job.
    """
    files = read_landed_files(staging.spark, landing).filter(
        is_schedule_file("file_name")
    )
    validated = materialize(headers.validate_files(files, terminals))
    rows = headers.extract_data_rows(validated).select("file_name", "row_no", "cells")
    entries = headers.build_manifest_entries(validated)
    run_concurrently(
        staging.spark,
        lambda: staging.rows.replace(rows),
        lambda: staging.rejected.replace(headers.rejected_files(validated)),
        lambda: entries.write.json(staging.entries_path, mode="overwrite"),
    )
    summary = staging.manifest().agg(F.count("*").alias("file_count"))
    summary.write.json(staging.summary_path, mode="overwrite")
    return staging.manifest()


@contextmanager
def new_files_staged(
    landing: str | DataFrame,
    terminals: DataFrame,
    staging: Staging,
    again: bool = False,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Stage new or modified files (all files with ``again``) and yield the manifest and rows.

    Files are tracked by name and modification time, and are marked as seen only if the ``with``
    block succeeds. Older files are listed but not opened.
    """
    file_listing = read_landed_files(staging.spark, landing).select(
        "file_name", F.col("modified_at").cast("string")
    )
    seen_files = staging.seen.read("file_name string, modified_at string")
    new_files = KeySet(
        file_listing if again else file_listing.subtract(seen_files), "file_name"
    )
    # Empty files have no known modification time and are returned regardless of the cutoff.
    since = new_files.rows.agg(F.min("modified_at")).first()[0] or date.max.isoformat()
    stage_files(
        new_files.select_from(read_landed_files(staging.spark, landing, since)),
        terminals,
        staging,
    )
    yield staging.files_and_rows()
    rejections = staging.rejected.read("file_name string, reason string")
    staging.seen.append(new_files.rows.join(rejections, "file_name", "left"))
