"""Historical container volume from terminal reports and aggregated port calls."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.times import truncate_to_month
from quayside.operators.ordered import last_per_key

TERMINAL_MONTH_KEY = ["terminal_id", "month"]

# Two-week buckets are counted from 1970-01-01.
BUCKET_DAYS = 14


def get_monthly_volume(reports_df: DataFrame) -> DataFrame:
    """Return the latest report per terminal and month. Nulls are not filled from older reports."""
    latest_df = last_per_key(
        reports_df.withColumn("month", truncate_to_month("report_month")),
        TERMINAL_MONTH_KEY,
        ["reported_at", "report_id"],
        F.count("*").alias("report_count"),
    )
    total = F.expr("import_teu + export_teu + transship_teu")
    return latest_df.select(
        *TERMINAL_MONTH_KEY,
        "import_teu",
        "export_teu",
        "transship_teu",
        total.alias("total_teu"),
        F.try_divide("transship_teu", total).alias("transship_ratio"),
        "report_count",
    )


def aggregate_yearly_volume(monthly_df: DataFrame) -> DataFrame:
    """Sum volume per terminal and year, with year-over-year growth for months present in both."""
    month_window = Window.partitionBy("terminal_id", F.month("month")).orderBy("year")
    prior_year_teu = F.max("total_teu").over(month_window.rangeBetween(-1, -1))
    comparable_teu = F.sum(F.when(F.isnotnull("year_before"), F.col("total_teu")))
    return (
        monthly_df.filter(F.isnotnull("total_teu"))
        .withColumn("year", F.year("month"))
        .withColumn("year_before", prior_year_teu)
        .groupBy("terminal_id", "year")
        .agg(
            F.count("*").cast("int").alias("months"),
            F.sum("total_teu").alias("total_teu"),
            F.sum("transship_teu").alias("transship_teu"),
            F.count("year_before").cast("int").alias("compared_months"),
            (F.try_divide(comparable_teu, F.sum("year_before")) - 1).alias("growth"),
        )
    )


def deduplicate_calls(port_calls_df: DataFrame, *columns: str) -> DataFrame:
    """Select distinct rows of ``call_id``, ``terminal_id``, ``berthed_at`` and ``columns``."""
    return port_calls_df.select(
        "call_id", "terminal_id", "berthed_at", *columns
    ).distinct()


def reconcile_volume(
    monthly_df: DataFrame, port_calls_df: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Reconcile reported volume with monthly call totals; relative ``tolerance`` is inclusive."""
    call_totals_df = (
        deduplicate_calls(port_calls_df.filter(F.isnotnull("berthed_at")), "teu")
        .groupBy("terminal_id", truncate_to_month("berthed_at").alias("month"))
        .agg(F.sum("teu").alias("call_teu"))
    )
    reported_df = monthly_df.select(
        *TERMINAL_MONTH_KEY, F.col("total_teu").alias("reported_teu")
    )
    difference = F.col("reported_teu") - F.col("call_teu")
    match_status = (
        F.when(F.isnull("reported_teu"), "no_report")
        .when(F.isnull("call_teu"), "no_calls")
        .when(
            F.abs(difference) <= F.abs("reported_teu") * Decimal(str(tolerance)),
            "match",
        )
        .otherwise("mismatch")
    )
    joined_df = reported_df.join(call_totals_df, TERMINAL_MONTH_KEY, "full")
    return joined_df.withColumns({"difference": difference, "verdict": match_status})


def get_bucket_index(timestamp: Column) -> Column:
    """Return the index of the two-week bucket containing a date or timestamp."""
    return F.floor(F.unix_date(timestamp.cast("date")) / BUCKET_DAYS).cast("int")


def aggregate_bucket_volume(
    port_calls_df: DataFrame, terminals_df: DataFrame
) -> DataFrame:
    """Sum volume per two-week ``bucket`` for terminals with a biweekly forecast grain."""
    biweekly_terminals_df = terminals_df.filter(F.col("forecast_grain") == "biweek")
    valid_calls_df = port_calls_df.dropna(subset=["berthed_at", "teu"]).join(
        biweekly_terminals_df, "terminal_id", "semi"
    )
    return (
        deduplicate_calls(valid_calls_df, "teu")
        .groupBy("terminal_id", get_bucket_index(F.col("berthed_at")).alias("bucket"))
        .agg(F.sum("teu").alias("bucket_teu"))
    )


def split_by_month(buckets_df: DataFrame) -> DataFrame:
    """Explode buckets to one row per overlapping month, prorating ``share_teu`` by ``days``."""
    start = F.date_from_unix_date(F.col("bucket") * BUCKET_DAYS)
    end = F.date_add(start, BUCKET_DAYS - 1)
    month = F.explode(
        F.array_distinct(F.array(truncate_to_month(start), truncate_to_month(end)))
    )
    days = F.datediff(F.least(end, F.last_day("month")), F.greatest(start, "month")) + 1
    return (
        buckets_df.select("*", start.alias("bucket_start"), month.alias("month"))
        .withColumn("days", days)
        .withColumn("share_teu", F.col("bucket_teu") * F.col("days") / BUCKET_DAYS)
    )


def aggregate_buckets_to_months(buckets_df: DataFrame) -> DataFrame:
    """Aggregate two-week buckets to calendar months, preserving each terminal's total."""
    return (
        split_by_month(buckets_df)
        .groupBy(TERMINAL_MONTH_KEY)
        .agg(
            F.count("*").cast("int").alias("buckets"),
            F.sum("days").cast("int").alias("covered_days"),
            F.sum("share_teu").alias("teu"),
        )
    )
