"""End-to-end hourly pipeline: landing, staging, bronze, silver, gold."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.bronze import load_bronze
from quayside.plans.incremental import read_snapshot_history, refresh_gold
from quayside.plans.layers import Bronze, Gold, Silver
from quayside.plans.silver import load_silver, loaded_snapshots
from quayside.plans.staging import Staging, new_files_staged


class Warehouse:
    """The staging, bronze, silver and gold layers under one root folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.staging = Staging(spark, f"{folder}/staging")
        self.bronze = Bronze(spark, f"{folder}/bronze")
        self.silver = Silver(spark, f"{folder}/silver")
        self.gold = Gold(spark, f"{folder}/gold")

    def create_views(self) -> None:
        """Register the existing bronze, silver and gold tables as Spark SQL temporary views."""
        upstream_tables = (self.bronze.rows, self.silver.rows, self.silver.error_log)
        for table in (*upstream_tables, *self.gold.published().values()):
            if table.exists():
                table.read().createOrReplaceTempView(table.name)


def hourly_run(
    landing: str | DataFrame,
    terminals: DataFrame,
    column_maps: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    day: date | None = None,
    full: bool = False,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Ingest landed files, refresh gold, and return the change history produced by this run.

    Only new files are staged, and gold is updated only for the affected calls. With ``full``, all
    files are restaged and gold is fully rebuilt. Every step is idempotent, so a failed run can be
    retried with the same ``run_time``.
    """
    with new_files_staged(landing, terminals, warehouse.staging, again=full) as (
        files,
        rows,
    ):
        load_bronze(files, rows, warehouse.bronze, run_time)
    load_silver(
        warehouse.bronze,
        terminals,
        column_maps,
        warehouse.silver,
        run_time,
        time_formats,
    )
    refresh_gold(warehouse.silver, warehouse.gold, day, full)
    return read_snapshot_history(
        loaded_snapshots(warehouse.silver, run_time), warehouse.gold
    )
