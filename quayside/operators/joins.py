"""Skew-tolerant, null-safe many-to-one joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.slices import min_slice_rows
from quayside.workspace import materialize

# Caps the broadcast size. Any key outside the top N holds less than 1/N of the rows.
MAX_HOT_KEYS = 10_000


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregated ``lookup`` table with one row per key.

    Adaptive query execution (AQE) splits a skewed key only if both sides come directly from a
    shuffle. Wrapping the join key in a struct stops Spark from reusing the aggregate's
    partitioning, which would disable that optimization.
    """
    join_key = F.struct(*on)
    keyed_lookup = lookup.withColumn("_key", join_key).drop(*on)
    return rows.join(keyed_lookup, join_key == F.col("_key"), how).drop("_key")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Add per-key ``aggregates`` to each row, like a window partitioned by ``keys``.

    Hot keys use a broadcast join, so their rows are never shuffled. Other keys use a regular join.
    ``rows`` is scanned multiple times, so it should be cheap to read.
    """
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    group_stats = materialize(
        rows.groupBy(*keys).agg(*agg_exprs, F.count("*").alias("_size"))
    )
    groups = group_stats.drop("_size")
    skewed = group_stats.filter(F.col("_size") > min_slice_rows(rows.sparkSession))
    if skewed.isEmpty():
        return lookup_join(rows, groups, keys)

    hot_keys = F.broadcast(
        skewed.orderBy(F.desc("_size"), *keys).limit(MAX_HOT_KEYS).drop("_size")
    )
    remaining_rows = lookup_join(rows, hot_keys, keys, "left_anti")
    return lookup_join(rows, hot_keys, keys).union(
        lookup_join(remaining_rows, groups, keys)
    )
