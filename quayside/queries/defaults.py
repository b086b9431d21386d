"""Default dates, timestamps and shared inputs for the queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.parallel import run_concurrently
from quayside.plans.bronze import load_bronze
from quayside.plans.gold import rebuild_gold
from quayside.plans.hourly_run import Warehouse
from quayside.plans.layers import Gold
from quayside.plans.silver import import_silver, load_silver
from quayside.schedule.integrated import integrate
from quayside.sources.inputs import read_input, read_inputs
from quayside.workspace import new_shared_path

DAY = date(2026, 7, 1)
NOW = datetime(2026, 7, 1, 9)
AS_OF_TIME = datetime(2026, 6, 28, 12)
STAGED_RUN_TIME = datetime(2026, 7, 2, 9, 30)
LANDED_RUN_TIME = datetime(2026, 7, 3, 6)


def load_integrated_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver input and derive its keys and durations without materialising them."""
    return integrate(read_input(spark, data_dir, "silver_schedule"))


def build_gold_tables(spark: SparkSession, data_dir: str, day: date = DAY) -> Gold:
    """Build new gold tables from the silver input."""
    gold = Gold(spark, new_shared_path(spark, "gold"))
    rebuild_gold(read_input(spark, data_dir, "silver_schedule"), gold, day)
    return gold


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = STAGED_RUN_TIME,
    seeded: bool = False,
) -> Warehouse:
    """Create a warehouse and load the staged files into bronze and silver.

    If ``seeded`` is true, seed the silver layer from the ``silver_schedule`` input first.
    """
    warehouse = Warehouse(spark, new_shared_path(spark, "warehouse"))
    input_names = ("staged_files", "staged_rows", "terminals", "column_maps")
    files_df, rows_df, *config_dfs = read_inputs(spark, data_dir, *input_names)

    def seed_silver() -> None:
        if seeded:
            import_silver(
                read_input(spark, data_dir, "silver_schedule"), warehouse.silver
            )

    run_concurrently(
        spark,
        seed_silver,
        lambda: load_bronze(files_df, rows_df, warehouse.bronze, run_time),
    )
    load_silver(warehouse.bronze, *config_dfs, warehouse.silver, run_time)
    return warehouse
