"""Current-state table with the latest published row per vessel call, maintained by upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.schedule.integrated import PUBLISH_ORDER, integrate, get_latest_calls
from quayside.sources.tables import DatePartitionedTable

STATE_COLUMNS = """
    bronze_row_id row_hash snapshot_time terminal_id berth vessel_name eta etd discharge loading
    shift
""".split()


def upsert_calls(batch: DataFrame, table: DatePartitionedTable, batch_no: int) -> None:
    """Upsert the latest row for each call in ``batch``, creating the table if needed.

    A source row replaces the target row unless it was published earlier, so late-arriving files
    cannot overwrite newer data. Each row records the batch number and action that wrote it.
    """
    rows = integrate(batch).select("gold_key", "eta_work_date", *STATE_COLUMNS)
    source = get_latest_calls(rows, order=PUBLISH_ORDER, sift=True).withColumns(
        {"batch_no": F.lit(batch_no), "action": F.lit("inserted")}
    )
    dates = table.dates_of(rows)
    target = table.read_dates(dates, like=source)
    candidates = source.withColumn("is_source", F.lit(True)).unionByName(
        target.withColumn("is_source", F.lit(False))
    )
    merged = get_latest_calls(
        candidates, F.count("*").alias("sides"), order=["snapshot_time", "is_source"]
    )
    action = F.when(F.expr("is_source AND sides = 2"), "updated").otherwise(
        F.col("action")
    )
    table.replace_dates(
        dates, merged.withColumn("action", action).select(source.columns)
    )


def read_state_after_batch(table: DatePartitionedTable, batch_no: int) -> DataFrame:
    """Return the full table with the action that batch ``batch_no`` applied to each call."""
    action = F.when(F.col("batch_no") == batch_no, F.col("action")).otherwise("kept")
    return table.read().select("gold_key", action.alias("action"), *STATE_COLUMNS)
