"""Register warehouse tables in the Spark catalog so that any session can query them.

Each table is registered as a permanent view over its directory. Unlike an external table, the view
needs no partition repair or file cache refresh, so it always returns current data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.hourly_run import Warehouse
from quayside.sources.storage import HadoopStorage
from quayside.sources.tables import Table


def get_published_tables(warehouse: Warehouse) -> dict[str, Table]:
    """Return the published tables, keyed by ``schema.name``."""
    return {
        "bronze.bronze_berth_schedule": warehouse.bronze.rows,
        "silver.silver_berth_schedule": warehouse.silver.rows,
        "silver.silver_error_log": warehouse.silver.error_log,
        **{f"gold.{name}": table for name, table in warehouse.gold.published().items()},
    }


def register_tables(warehouse: Warehouse) -> None:
    """Create or replace a view for each existing published table, creating schemas as needed."""
    spark = warehouse.spark
    base_path = HadoopStorage(spark, warehouse.folder).absolute(warehouse.folder)
    for name, table in get_published_tables(warehouse).items():
        if table.exists():
            schema = name.partition(".")[0]
            # Use a separate location so that dropping the schema does not delete table data.
            sql_args = {"place": f"{base_path}/catalog/{schema}"}
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION :place", sql_args)
            spark.sql(
                f"CREATE OR REPLACE VIEW {name} WITH SCHEMA EVOLUTION AS {table.as_sql()}"
            )


def profile_columns(
    spark: SparkSession, columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the data type, row count and non-null count of each requested column.

    ``columns`` maps each table's ``schema.name`` to the columns to profile.
    """

    def profile_table(name: str, column_names: Sequence[str]) -> DataFrame:
        rows = spark.table(name).select(*column_names)
        schema, table = name.split(".")
        column_stats = (
            F.struct(
                F.lit(schema).alias("table_schema"),
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("row_count"),
                F.count(column).alias("filled_count"),
            )
            for column, data_type in rows.dtypes
        )
        return rows.agg(F.array(*column_stats).alias("entries")).select(
            F.inline("entries")
        )

    return reduce(DataFrame.union, (profile_table(*entry) for entry in columns.items()))
