"""Snapshot-level reports. A snapshot is one terminal's schedule at a given hour.

Window functions here run over one row per terminal and hour, so partition size depends on the
time range rather than on the number of rows a terminal publishes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.times import (
    hour_number,
    hour_start,
    hours_between,
    timestamp_ntz_literal,
)
from quayside.operators.joins import lookup_join, with_group_aggregates
from quayside.schedule.changes import detect_changes
from quayside.schedule.integrated import LOAD_ORDER, integrate
from quayside.schedule.lineage import get_snapshot_ids

# A snapshot is late if it is loaded after the next one is due.
LATE_AFTER_HOURS = 1


def build_timeline(silver: DataFrame) -> DataFrame:
    """Return each terminal's distinct snapshot times with their ``next_snapshot_time``."""
    window = Window.partitionBy("terminal_id").orderBy("snapshot_time")
    snapshot_times = silver.select("terminal_id", "snapshot_time").distinct()
    return snapshot_times.withColumn(
        "next_snapshot_time", F.lead("snapshot_time").over(window)
    )


def find_gaps(silver: DataFrame) -> DataFrame:
    """Find gaps in hourly snapshots between a terminal's first hour and the table's latest."""
    snapshot_hours = silver.select(
        "terminal_id", hour_number("snapshot_time").alias("hour")
    ).distinct()
    latest_hour = snapshot_hours.agg(F.max("hour")).scalar()
    next_hour = F.lead("hour").over(Window.partitionBy("terminal_id").orderBy("hour"))
    return (
        snapshot_hours.withColumn("resumed", next_hour)
        .withColumn("last_missing", F.coalesce(F.col("resumed") - 1, latest_hour))
        .filter(F.col("last_missing") > F.col("hour"))
        .select(
            "terminal_id",
            hour_start(F.col("hour") + 1).alias("gap_start"),
            hour_start("last_missing").alias("gap_end"),
            (F.col("last_missing") - F.col("hour")).cast("long").alias("missing_hours"),
            F.isnull("resumed").alias("is_open"),
        )
    )


def compute_freshness(
    silver: DataFrame, terminals: DataFrame, now: datetime
) -> DataFrame:
    """Compute the latest snapshot's age and load delay statistics per terminal.

    Delay is measured from the snapshot time to its first load. Only data available as of ``now``
    is counted. Terminals with no snapshots by then are still included.
    """
    delay = hours_between("snapshot_time", "loaded_at")
    freshness = (
        _filter_known_at(silver, now)
        .groupBy("terminal_id", "snapshot_time")
        .agg(F.min("parsed_at").alias("loaded_at"))
        .groupBy("terminal_id")
        .agg(
            F.max("snapshot_time").alias("newest_snapshot"),
            hours_between(F.max("snapshot_time"), timestamp_ntz_literal(now)).alias(
                "age_hours"
            ),
            F.count("*").alias("snapshots"),
            F.count_if(delay > LATE_AFTER_HOURS).alias("late_snapshots"),
            F.avg(delay).alias("mean_delay_hours"),
            F.max(delay).alias("max_delay_hours"),
        )
    )
    all_terminals = terminals.select("terminal_id").join(
        freshness, "terminal_id", "full"
    )
    return all_terminals.fillna(0, ["snapshots", "late_snapshots"])


def _filter_known_at(silver: DataFrame, as_of: datetime) -> DataFrame:
    as_of_ts = timestamp_ntz_literal(as_of)
    return silver.filter(
        (F.col("snapshot_time") <= as_of_ts) & (F.col("parsed_at") <= as_of_ts)
    )


def get_snapshots_as_of(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Return each terminal's latest snapshot that was both published and loaded by ``as_of``."""
    as_of_ts = timestamp_ntz_literal(as_of)
    return (
        get_latest_snapshots(_filter_known_at(silver, as_of))
        .select(
            "bronze_row_id",
            "row_hash",
            "terminal_id",
            "snapshot_time",
            hours_between("snapshot_time", as_of_ts).alias("age_hours"),
            "berth",
            "vessel_name",
            "mother_vessel",
            "eta",
            "etd",
            "is_valid",
        )
        .distinct()
    )


def get_latest_snapshots(silver: DataFrame) -> DataFrame:
    """Return the rows of each terminal's latest snapshot."""
    with_latest_time = with_group_aggregates(
        silver, ["terminal_id"], newest=F.max("snapshot_time")
    )
    return with_latest_time.filter(F.col("snapshot_time") == F.col("newest")).drop(
        "newest"
    )


def diff_snapshots(integrated: DataFrame) -> DataFrame:
    """Count calls added, removed, changed and unchanged since the terminal's previous snapshot.

    Avoids a self-join by tracking when each call and row hash last appeared at its terminal. A
    call is retained if it appeared in the previous snapshot; the counts are derived from that.
    """

    def lag_by_snapshot(column: str, *partition_keys: str) -> Column:
        window = Window.partitionBy("terminal_id", *partition_keys).orderBy(
            "snapshot_time"
        )
        return F.lag(column).over(window)

    snapshot_keys = ["terminal_id", "snapshot_time"]
    # The collected array has at most one entry per hour, regardless of the row count.
    hash_occurrences = (
        integrated.groupBy("terminal_id", "gold_key", "row_hash")
        .agg(F.sort_array(F.collect_set("snapshot_time")).alias("times"))
        .select("*", F.posexplode("times").alias("place", "snapshot_time"))
        .withColumn("seen_before", F.get("times", F.col("place") - 1))
    )
    hashes_match = F.expr("known = hashes AND all_seen_since = listed_before")
    calls = (
        hash_occurrences.groupBy(*snapshot_keys, "gold_key")
        .agg(
            F.count("*").alias("hashes"),
            F.count("seen_before").alias("known"),
            F.min("seen_before").alias("all_seen_since"),
        )
        .withColumn("listed_before", lag_by_snapshot("snapshot_time", "gold_key"))
        .withColumn(
            "same",
            hashes_match & (F.col("hashes") == lag_by_snapshot("hashes", "gold_key")),
        )
    )
    counts = (
        calls.groupBy(*snapshot_keys, "listed_before")
        .agg(F.count("*").alias("calls"), F.count_if("same").alias("same"))
        .groupBy(*snapshot_keys)
        .agg(
            F.sum("calls").alias("total"),
            F.max(F.struct("listed_before", "calls", "same")).alias("recent"),
        )
        .withColumn("prev_snapshot_time", lag_by_snapshot("snapshot_time"))
    )
    overlap = F.when(
        F.col("recent.listed_before") == F.col("prev_snapshot_time"), F.col("recent")
    )
    retained = F.zeroifnull(overlap["calls"])
    unchanged = F.zeroifnull(overlap["same"])
    return counts.select(
        *snapshot_keys,
        "prev_snapshot_time",
        (F.col("total") - retained).alias("added"),
        (F.zeroifnull(lag_by_snapshot("total")) - retained).alias("removed"),
        (retained - unchanged).alias("changed"),
        unchanged.alias("unchanged"),
    )


def compute_batch_overlap(silver: DataFrame, batch: DataFrame) -> DataFrame:
    """Report what overwriting the batch's snapshots would delete and add, as a dry run."""

    def tag_source(df: DataFrame, in_batch: bool) -> DataFrame:
        return df.select("snapshot_id", "row_hash", F.lit(in_batch).alias("in_batch"))

    existing = lookup_join(
        silver, get_snapshot_ids(batch), ["snapshot_id"], "left_semi"
    )
    per_hash = (
        tag_source(batch, True)
        .union(tag_source(existing, False))
        .groupBy("snapshot_id", "row_hash")
        .agg(
            F.count_if("in_batch").alias("new"),
            F.count_if(~F.col("in_batch")).alias("old"),
        )
    )
    return per_hash.groupBy("snapshot_id").agg(
        F.when(F.sum("old") == 0, "insert").otherwise("replace").alias("action"),
        F.sum("new").alias("batch_rows"),
        F.sum("old").alias("existing_rows"),
        F.count_if(F.col("old") == 0).alias("hashes_added"),
        F.count_if(F.col("new") == 0).alias("hashes_removed"),
    )


def compare_before_and_after(silver: DataFrame, batch: DataFrame) -> DataFrame:
    """Count rows, snapshots, calls and changes per terminal before and after loading ``batch``."""

    def sum_by_state(name: str, value: Column) -> list[Column]:
        return [
            F.sum(F.when(F.col("state") == state, value).otherwise(0)).alias(
                f"{name}_{state}"
            )
            for state in ("before", "after")
        ]

    tagged = _tag_before_and_after(silver, batch)
    sizes = (
        tagged.groupBy("state", "terminal_id", "snapshot_id")
        .count()
        .groupBy("terminal_id")
        .agg(
            *sum_by_state("rows", F.col("count")), *sum_by_state("snapshots", F.lit(1))
        )
    )
    exists_before = F.col("seen_before") > 0
    exists_after = F.col("seen_after") > 0
    key_counts = (
        tagged.groupBy("terminal_id", "gold_key")
        .agg(*sum_by_state("seen", F.lit(1)))
        .groupBy("terminal_id")
        .agg(
            F.count_if(exists_before).alias("keys_before"),
            F.count_if(exists_after).alias("keys_after"),
            F.count_if(~exists_before).alias("keys_added"),
            F.count_if(~exists_after).alias("keys_removed"),
        )
    )
    change_counts = (
        detect_changes(
            tagged, carry=["terminal_id"], keys=["state", "gold_key"], reasons={}
        )
        .groupBy("terminal_id")
        .agg(*sum_by_state("changes", (F.col("change_type") == "CHANGED").cast("int")))
    )
    return (
        sizes.join(key_counts, "terminal_id")
        .join(change_counts, "terminal_id", "left")
        .fillna(0)
        .select(
            *sizes.columns,
            *key_counts.columns[1:3],
            *change_counts.columns[1:],
            *key_counts.columns[3:],
        )
    )


def _tag_before_and_after(silver: DataFrame, batch: DataFrame) -> DataFrame:
    """Emit each keyed row once per table ``state`` (before or after the load) that contains it."""
    columns = ["terminal_id", "gold_key", *LOAD_ORDER]
    replaced = get_snapshot_ids(batch).withColumn("states", F.lit(["before"]))
    states = F.explode(F.coalesce("states", F.lit(["before", "after"]))).alias("state")
    existing = lookup_join(integrate(silver), replaced, ["snapshot_id"], "left").select(
        *columns, states
    )
    return existing.union(integrate(batch).select(*columns, F.lit("after")))
