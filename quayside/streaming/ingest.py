"""Streaming ingestion jobs for landed files and staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from quayside.operators.parallel import run_concurrently
from quayside.schedule import headers, lineage
from quayside.schedule.mapping import with_cell_fields, with_standard_text
from quayside.schedule.standard import silver_rows
from quayside.schedule.validation import ERROR_LOG_COLUMNS
from quayside.sources.landing import to_landing_schema, find_empty_files
from quayside.sources.tables import MicroBatchTable
from quayside.streaming.job import StreamJob
from quayside.streaming.monitors import ChangeAlerts
from quayside.workspace import materialize

_ROW_KEY = ("file_id", "row_no")


class LandingIngest(StreamJob):
    """Decodes files as they land and records each file's load status in a ledger."""

    source = "landing_files"

    def __init__(self, spark: SparkSession, folder: str, terminals: DataFrame):
        super().__init__(spark, folder)
        self.terminals = terminals
        self.rows = MicroBatchTable(spark, f"{folder}/landed_rows")
        self.ledger = MicroBatchTable(spark, f"{folder}/ledger")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.stage(batch_df, batch_id)

    def stage(self, batch_df: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Write a micro-batch and return its loaded files and their rows in the staged format."""
        validated_df = lineage.with_snapshot(
            headers.validate_files(batch_df, self.terminals)
        )
        reason = F.coalesce("reason", F.when(F.isnull("snapshot_id"), "bad_stamp"))
        blocks_df = materialize(
            validated_df.withColumns({"reason": reason, "file_id": F.col("file_name")})
        )

        files_df = headers.get_file_results(blocks_df)
        is_loaded = F.isnull("reason")
        rows_df = headers.extract_data_rows(blocks_df, "file_id", "snapshot_id")
        ledger_df = files_df.select(
            "file_name",
            F.coalesce("reason", F.lit("loaded")).alias("status"),
            *(
                F.when(is_loaded, F.col(name)).alias(name)
                for name in ("snapshot_id", "row_count")
            ),
        )
        stored_df, _ = run_concurrently(
            self.spark,
            lambda: self.rows.write_batch(rows_df, batch_id),
            lambda: self.ledger.write_batch(ledger_df, batch_id),
        )
        return files_df.filter(is_loaded), stored_df.select(*_ROW_KEY, "cells")

    def result(self) -> DataFrame:
        """Return the ledger, with one row per landed file."""
        return self.ledger.read()


class LandingToAlerts(LandingIngest):
    """End-to-end streaming pipeline from landed files to silver rows with lineage and change alerts.

    Each file's ``modified_at`` is used as ``parsed_at`` for its rows. Out-of-order batches are
    rejected before any of their data is written. The output is append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        terminals: DataFrame,
        column_maps: DataFrame,
    ):
        super().__init__(spark, folder, terminals)
        self.typed = SilverBatchOutput(spark, folder, terminals, column_maps)
        self.alerts = ChangeAlerts(spark, folder)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        landed_df = batch_df.withColumn(
            "parsed_at", F.col("modified_at").cast("timestamp_ntz")
        )
        self.alerts.admit(landed_df, batch_id)
        silver_df = self.typed.write(*self.stage(landed_df, batch_id), batch_id)
        self.alerts.raise_alerts(self.alerts.prepare(silver_df), batch_id)

    def result(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self.alerts.result()


class LandingFolderIngest(LandingIngest):
    """Ingests raw files directly from a landing folder."""

    inbox: str

    def read(self, reader: DataStreamReader, input_path: str) -> DataFrame:
        self.inbox = input_path
        schema = "path string, modificationTime timestamp, length long, content binary"
        return to_landing_schema(
            reader.format("binaryFile").schema(schema).load(input_path)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # An empty file triggers a micro-batch like any other, but Spark returns no row for it.
        empty_files_df = find_empty_files(
            self.spark.read.format("binaryFile").load(self.inbox)
        )
        ledger_df = self.ledger.read_before(batch_id, "file_name string")
        super().process(
            batch_df.union(empty_files_df.join(ledger_df, "file_name", "left_anti")),
            batch_id,
        )


class FolderToAlerts(LandingFolderIngest, LandingToAlerts):
    """End-to-end streaming pipeline that reads raw files directly from a landing folder."""


class SilverBatchOutput:
    """Writes a stream's silver rows and error log. Any monitor can consume the silver table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        terminals: DataFrame,
        column_maps: DataFrame,
    ):
        self.settings = terminals, column_maps
        self.silver = MicroBatchTable(spark, f"{folder}/silver_rows")
        self.error_log = MicroBatchTable(spark, f"{folder}/error_log")

    def write(
        self, files_df: DataFrame, rows_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Write staged rows to silver and return them. ``files_df`` must include ``parsed_at``."""
        metadata_df = files_df.select(
            "file_id", "file_name", "terminal_id", "column_names", "parsed_at"
        )
        mapped_files_df = with_cell_fields(
            lineage.with_snapshot(metadata_df), *self.settings
        )
        text_df = with_standard_text(lineage.with_lineage(mapped_files_df, rows_df))
        silver_df = self.silver.write_batch(
            silver_rows(text_df, F.col("parsed_at"), keep=_ROW_KEY), batch_id
        )
        errors_df = silver_df.filter(~F.col("is_valid")).select(
            *ERROR_LOG_COLUMNS, *_ROW_KEY
        )
        self.error_log.write_batch(errors_df, batch_id)
        return silver_df


class StagedValidation(StreamJob):
    """Casts and validates incoming rows for the files in ``files_df``, and logs invalid rows."""

    source = "staged_rows"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        files_df: DataFrame,
        terminals: DataFrame,
        column_maps: DataFrame,
    ):
        super().__init__(spark, folder)
        self.files = files_df.withColumn("parsed_at", F.col("staged_at"))
        self.typed = SilverBatchOutput(spark, folder, terminals, column_maps)

    def read(self, reader: DataStreamReader, input_path: str) -> DataFrame:
        # The landing stream uses the file name as file_id, while other tools use a numeric ID.
        file_id_type = dict(self.files.dtypes)["file_id"]
        staged_reader = reader.schema(
            f"file_id {file_id_type}, row_no int, cells array<string>"
        )
        return staged_reader.parquet(input_path, recursiveFileLookup=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        files_df = self.files.join(
            batch_df.select("file_id").distinct(), "file_id", "left_semi"
        )
        self.typed.write(files_df, batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the silver and error row counts, total workload and ETA range for each file."""
        error_log_df = self.typed.error_log.read()
        error_counts_df = error_log_df.groupBy("file_id").agg(
            F.count("*").alias("error_rows")
        )
        grouped_by_file = self.typed.silver.read().groupBy("file_id", "terminal_id")
        totals_df = grouped_by_file.agg(
            F.count("*").alias("silver_rows"),
            F.sum("total_workload").alias("total_workload"),
            F.min("eta").alias("first_eta"),
            F.max("eta").alias("last_eta"),
        )
        return (
            totals_df.join(error_counts_df, "file_id", "left")
            .fillna(0, ["error_rows"])
            .select(*totals_df.columns[:3], "error_rows", *totals_df.columns[3:])
        )
