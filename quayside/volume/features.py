"""Feature table for the volume models, with one row per terminal and reported month."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.counts import COUNT_FIELDS, total_workload
from quayside.functions.times import (
    seconds_to_hours,
    truncate_to_month,
    seconds_between,
)
from quayside.volume.history import TERMINAL_MONTH_KEY, deduplicate_calls

# Operational metrics, which are only available after the month ends.
OPERATING_FEATURES = (
    "berth_occupancy",
    "vessel_count",
    "avg_stay_hours",
    "shift_ratio",
    "transship_ratio",
)
FEATURES = (*OPERATING_FEATURES, "freight_index", "month_sin", "month_cos")


def build_feature_table(
    monthly_df: DataFrame, port_calls_df: DataFrame, freight_df: DataFrame
) -> DataFrame:
    """Enrich monthly volume with operational metrics, the freight index and seasonality features.

    Each call is attributed entirely to the month in which it berthed.
    """
    stay_seconds = seconds_between("berthed_at", "departed_at")
    shift_ratio = F.try_divide(F.sum(F.zeroifnull("shift")), F.sum(total_workload()))
    operations_df = (
        deduplicate_calls(port_calls_df, "departed_at", *COUNT_FIELDS)
        .withColumn("stay", F.when(stay_seconds > 0, stay_seconds))
        .groupBy("terminal_id", truncate_to_month("berthed_at").alias("month"))
        .agg(
            F.count("*").alias("calls"),
            F.count("stay").alias("stays"),
            seconds_to_hours(F.sum("stay")).alias("hours"),
            shift_ratio.alias("shift_ratio"),
        )
    )
    berth_counts_df = port_calls_df.groupBy("terminal_id").agg(
        F.count_distinct("berth").alias("berths")
    )

    berth_hours = F.dayofmonth(F.last_day("month")) * 24 * F.col("berths")
    angle = F.month("month") * (math.tau / 12)
    return (
        _with_freight_index(monthly_df, freight_df)
        .join(operations_df, TERMINAL_MONTH_KEY, "left")
        .join(berth_counts_df, "terminal_id", "left")
        .select(
            *TERMINAL_MONTH_KEY,
            "total_teu",
            "transship_ratio",
            F.zeroifnull("calls").alias("vessel_count"),
            F.try_divide("hours", "stays").alias("avg_stay_hours"),
            F.try_divide(F.zeroifnull("hours"), berth_hours).alias("berth_occupancy"),
            "shift_ratio",
            "freight_index",
            F.round(F.sin(angle), 6).alias("month_sin"),
            F.round(F.cos(angle), 6).alias("month_cos"),
        )
    )


def _with_freight_index(monthly_df: DataFrame, freight_df: DataFrame) -> DataFrame:
    """Add the monthly mean of the weekly freight index, forward-filling missing months."""
    monthly_rates_df = (
        freight_df.filter(F.isnotnull("index_value"))
        .groupBy(truncate_to_month("week_date").alias("since"))
        .agg(F.avg("index_value").alias("mean"))
    )
    # The array stays small: one entry per calendar month, regardless of the number of terminals.
    rates = monthly_rates_df.agg(
        F.sort_array(F.collect_list(F.struct("since", "mean")))
    ).scalar()
    rates_to_date = F.filter("rates", lambda rate: rate["since"] <= F.col("month"))
    return (
        monthly_df.withColumn("rates", rates)
        .withColumn("freight_index", F.try_element_at(rates_to_date, F.lit(-1))["mean"])
        .drop("rates")
    )
