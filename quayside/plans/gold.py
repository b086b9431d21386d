"""Gold job (stage 3): rebuild the gold tables from the silver table.

Each ``publish_`` function atomically overwrites one table and returns its contents, read back from
storage.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.parallel import run_concurrently
from quayside.plans.layers import Gold, with_computed_timestamp
from quayside.schedule.changes import HISTORY_COLUMNS, build_history_for_write
from quayside.schedule.integrated import (
    INTEGRATED_COLUMNS,
    get_day_schedule,
    integrate,
    get_latest_calls,
)
from quayside.schedule.workload import hourly_workload
from quayside.sources.tables import Table


def publish(df: DataFrame, table: Table) -> DataFrame:
    """Overwrite ``table`` with ``df`` plus ``created_at``, then read back the input columns."""
    table.replace(with_computed_timestamp(df))
    return table.read(df.schema).select(df.columns)


def publish_integrated(silver_df: DataFrame, gold: Gold) -> DataFrame:
    """Publish all silver rows, enriched with keys and durations."""
    return publish(integrate(silver_df).select(INTEGRATED_COLUMNS), gold.integrated)


def publish_history(integrated: DataFrame, gold: Gold) -> DataFrame:
    """Publish the history of new and changed calls, in load order."""
    return publish(build_history_for_write(integrated), gold.history).select(
        HISTORY_COLUMNS
    )


def publish_calls(integrated: DataFrame, gold: Gold) -> DataFrame:
    """Publish the latest record for each call and rebuild the call spans."""
    calls = publish(
        get_latest_calls(integrated.select(INTEGRATED_COLUMNS), sift=True), gold.calls
    )
    gold.call_spans.replace(call_spans(calls))
    return calls


def call_spans(calls: DataFrame) -> DataFrame:
    """Return the latest ``etd`` for each ``eta_work_date``."""
    return calls.groupBy("eta_work_date").agg(F.max("etd").alias("etd"))


def snapshot_days(integrated: DataFrame) -> DataFrame:
    """Return the distinct work dates in each snapshot."""
    return integrated.select("snapshot_id", "eta_work_date").distinct()


def publish_hourly(calls: DataFrame, gold: Gold) -> DataFrame:
    """Publish the estimated hourly workload and return it sorted by terminal and hour."""
    return publish(hourly_workload(calls), gold.hourly).orderBy(
        "terminal_id", "work_hour"
    )


def publish_today(
    integrated: DataFrame, gold: Gold, day: date | None = None
) -> DataFrame:
    """Publish a work day's calls (default: today) and return them sorted by terminal and ETA."""
    return publish(get_day_schedule(integrated, day), gold.today).orderBy(
        "terminal_id", "eta"
    )


def rebuild_gold(silver_df: DataFrame, gold: Gold, day: date | None = None) -> None:
    """Overwrite all gold tables. Silver is read only once, so they are mutually consistent."""
    integrated = publish_integrated(silver_df, gold)

    def publish_call_tables() -> None:
        calls = publish_calls(integrated, gold)
        run_concurrently(
            gold.spark,
            lambda: publish_hourly(calls, gold),
            lambda: publish_today(calls, gold, day),
        )

    run_concurrently(
        gold.spark,
        lambda: publish_history(integrated, gold),
        lambda: gold.snapshot_days.replace(snapshot_days(integrated)),
        publish_call_tables,
    )


def summarize_gold(gold: Gold) -> DataFrame:
    """Return the row count, distinct call count and time range per dashboard table and terminal."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        has_gold_key = "gold_key" in df.columns
        time_col = "eta" if has_gold_key else "work_hour"
        key_count = (
            F.count_distinct("gold_key") if has_gold_key else F.lit(None).cast("long")
        )
        return df.groupBy(F.lit(name).alias("table_name"), "terminal_id").agg(
            F.count("*").alias("row_count"),
            key_count.alias("key_count"),
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
        )

    summaries = (
        summarize_table(name, table.read()) for name, table in gold.published().items()
    )
    return reduce(DataFrame.union, summaries)


def summarize_gold_by_date(gold: Gold) -> DataFrame:
    """Summarize each dashboard table by terminal, work date and change type.

    Returns the row count, total workload and latest load time for each group.
    """

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        def first_existing_col(*candidates: str) -> Column:
            return F.col(
                next(col_name for col_name in candidates if col_name in df.columns)
            )

        day = F.coalesce(
            first_existing_col("eta_work_date", "work_date").cast("string"),
            F.lit("UNKNOWN_DATE"),
        )
        detail = (
            F.col("change_detail") if "change_detail" in df.columns else F.lit("all")
        )
        workload = first_existing_col(
            "total_workload", "estimated_hourly_workload"
        ).cast("decimal(24, 2)")
        loaded_at = first_existing_col(
            "parsed_at", "current_parsed_at", "latest_parsed_at"
        )
        group_keys = {"table_name": F.lit(name), "row_date": day, "detail": detail}
        grouped = df.withColumns(group_keys).groupBy(
            "table_name", "terminal_id", "row_date", "detail"
        )
        return grouped.agg(
            F.count("*").alias("row_count"),
            F.sum(workload).cast("double").alias("workload"),
            F.max(loaded_at).alias("last_parsed_at"),
        )

    summaries = (
        summarize_table(name, table.read()) for name, table in gold.published().items()
    )
    return reduce(DataFrame.union, summaries)
