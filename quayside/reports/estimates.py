"""Low-cost summaries of very large tables, each using a single scan with partial aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.keys import carrier_or_unknown
from quayside.functions.times import hours_between

# Theta sketches of 2**13 hashes are exact up to that cardinality, with about 1.1% error above it.
SKETCH_SIZE_BITS = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

HOT_KEY_FIELDS = ("gold_key", "terminal_id", "carrier", "berth")


def estimate_distinct_calls(integrated: DataFrame) -> DataFrame:
    """Estimate distinct calls and row versions per terminal, and overall by merging sketches."""
    sketch_columns = {"calls": "gold_key", "versions": "row_hash"}
    terminal_sketches = integrated.groupBy(
        F.lit("terminal").alias("scope"), "terminal_id"
    ).agg(
        F.count("*").alias("row_count"),
        *(
            F.theta_sketch_agg(F.xxhash64(column), SKETCH_SIZE_BITS).alias(name)
            for name, column in sketch_columns.items()
        ),
    )
    scopes = F.array(
        F.struct("scope", "terminal_id"),
        F.struct(F.lit("all").alias("scope"), F.lit("ALL").alias("terminal_id")),
    )
    return (
        terminal_sketches.select(F.inline(scopes), "row_count", *sketch_columns)
        .groupBy("scope", "terminal_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.theta_sketch_estimate(
                    F.theta_union_agg(name, SKETCH_SIZE_BITS)
                ).alias(name)
                for name in sketch_columns
            ),
        )
    )


def estimate_stay_quantiles(port_calls: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of hours at berth per carrier."""
    stays = (
        port_calls.filter(F.col("departed_at") > F.col("berthed_at"))
        .select(
            "call_id",
            carrier_or_unknown().alias("carrier"),
            hours_between("berthed_at", "departed_at").alias("hours"),
        )
        .distinct()
    )
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "hours", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return stays.groupBy("carrier").agg(
        F.count("*").alias("calls"),
        *(quantiles[index].alias(f"p{p}_hours") for index, p in enumerate(percentiles)),
    )


def find_hot_keys(
    integrated: DataFrame,
    fields: Sequence[str] = HOT_KEY_FIELDS,
    min_percent: float = 1,
) -> DataFrame:
    """Find the values of ``fields`` that occur in at least ``min_percent`` percent of all rows.

    Counts are exact: partial aggregation reduces a hot key to one count per task before the
    shuffle, which is cheaper than a frequent-items sketch plus a second scan to verify candidates.
    """
    total_rows = integrated.agg(F.count("*")).scalar()
    return (
        integrated.unpivot([], list(fields), "field", "value")
        .filter(F.isnotnull("value"))
        .groupBy("field", "value")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", total_rows)
        .filter(F.col("estimated_rows") * 100 >= F.col("total_rows") * min_percent)
    )
