"""Call and voyage changes across snapshots: terminal moves, cancellations, delays and renames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.keys import (
    STRONG_KEY_TYPES,
    call_identity,
    carrier_or_unknown,
    has_strong_key,
)
from quayside.functions.text import non_blank
from quayside.functions.times import hours_between, work_date
from quayside.operators.components import component_roots
from quayside.operators.joins import with_group_aggregates
from quayside.operators.ordered import with_previous, with_running_total
from quayside.reports.snapshots import build_timeline
from quayside.schedule.integrated import PUBLISH_ORDER, get_latest_calls
from quayside.workspace import materialize


def summarise_business_key_activity(integrated_df: DataFrame) -> DataFrame:
    """Return each business key's first and last seen times and snapshot, change and call counts."""
    listings_df = integrated_df.select(
        "business_key", "gold_key", "snapshot_id", *PUBLISH_ORDER
    )
    is_changed = F.col("prev_row_hash") != F.col("row_hash")
    return (
        with_previous(listings_df, ["business_key"], PUBLISH_ORDER, ["row_hash"])
        .groupBy("business_key")
        .agg(
            F.count_distinct("snapshot_id").alias("snapshots"),
            F.min("snapshot_time").alias("first_seen"),
            F.max("snapshot_time").alias("last_seen"),
            F.count_if(is_changed).alias("changes"),
            F.max(F.when(is_changed, F.col("snapshot_time"))).alias("last_changed"),
            F.count_distinct("gold_key").alias("gold_keys"),
        )
    )


def count_terminal_moves(integrated_df: DataFrame) -> DataFrame:
    """Count call moves per origin and destination terminal.

    Snapshot times at which multiple terminals list a call are skipped. This avoids spurious
    back-and-forth moves when a terminal is slow to remove a stale listing.
    """
    single_terminal_df = (
        integrated_df.filter(has_strong_key())
        .groupBy("gold_key", "snapshot_time")
        .agg(
            F.min("terminal_id").alias("to_terminal"),
            F.max("terminal_id").alias("other"),
        )
        .filter(F.col("to_terminal") == F.col("other"))
    )
    call_window = Window.partitionBy("gold_key").orderBy("snapshot_time")
    return (
        single_terminal_df.withColumn(
            "from_terminal", F.lag("to_terminal").over(call_window)
        )
        .filter(F.col("from_terminal") != F.col("to_terminal"))
        .groupBy("from_terminal", "to_terminal")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("gold_key").alias("calls"),
            F.max("snapshot_time").alias("last_move"),
        )
    )


def find_vanished_calls(integrated_df: DataFrame) -> DataFrame:
    """Find calls that were removed from the schedule before their ETA.

    ``rescheduled`` is true if the same vessel was listed later under another work date.
    """
    listings_df = integrated_df.filter(has_strong_key()).select(
        "gold_key",
        call_identity().alias("identity"),
        "terminal_id",
        "vessel_name",
        "eta",
        *PUBLISH_ORDER,
    )
    # Window partitions stay small: an identity has at most one key per calendar day.
    identity_last_seen = F.max("snapshot_time").over(Window.partitionBy("identity"))
    return (
        get_latest_calls(listings_df, order=PUBLISH_ORDER, sift=True)
        .withColumn("rescheduled", identity_last_seen > F.col("snapshot_time"))
        .join(build_timeline(integrated_df), ["terminal_id", "snapshot_time"])
        .filter(F.col("eta") > F.col("next_snapshot_time"))
        .select(
            "gold_key",
            "terminal_id",
            "vessel_name",
            "eta",
            F.col("snapshot_time").alias("last_seen"),
            F.col("next_snapshot_time").alias("missing_since"),
            "rescheduled",
        )
    )


def compute_eta_drift(silver_df: DataFrame) -> DataFrame:
    """Compute each voyage's ETA drift and revision count across work days and terminals."""
    etas_df = silver_df.select(
        non_blank("mother_vessel").alias("voyage"), "carrier", "eta", *PUBLISH_ORDER
    ).filter(F.isnotnull("voyage") & F.isnotnull("eta"))
    voyages_df = (
        with_previous(etas_df, ["voyage"], PUBLISH_ORDER, ["eta"])
        .groupBy("voyage")
        .agg(
            F.max(F.when(F.col("is_first"), F.col("eta"))).alias("first_eta"),
            F.max_by(F.struct("carrier", "eta"), F.struct(*PUBLISH_ORDER)).alias(
                "last"
            ),
            F.min("snapshot_time").alias("first_seen"),
            F.max("snapshot_time").alias("last_seen"),
            F.count_if(F.col("prev_eta") != F.col("eta")).alias("revisions"),
            F.max(F.abs(hours_between("prev_eta", "eta"))).alias("largest_step"),
            F.count_distinct(work_date("eta")).alias("work_dates"),
        )
    )
    return voyages_df.select(
        "voyage",
        "last.carrier",
        "first_eta",
        F.col("last.eta").alias("last_eta"),
        "first_seen",
        "last_seen",
        "revisions",
        hours_between("first_eta", "last.eta").alias("drift_hours"),
        F.coalesce("largest_step", F.lit(0.0)).alias("largest_step_hours"),
        "work_dates",
    )


def compute_carrier_reliability(
    drift_df: DataFrame, tolerance_hours: float = 2.0
) -> DataFrame:
    """Compute schedule reliability per carrier from the output of :func:`compute_eta_drift`.

    Only voyages that were announced in advance and have arrived are included. The median is exact
    and is derived from a cumulative histogram of drift values, which avoids collecting a dominant
    carrier's voyages in a single partition.
    """
    arrived_df = drift_df.filter("first_seen < first_eta AND last_eta <= last_seen")
    histogram_df = arrived_df.groupBy(
        carrier_or_unknown().alias("carrier"), "drift_hours"
    ).agg(F.count("*").alias("voyages"), F.sum("revisions").alias("revisions"))
    cumulative_df = with_running_total(
        histogram_df, ["carrier"], ["drift_hours"], "voyages", "so_far"
    )

    drift_hours = F.col("drift_hours")
    voyages = F.col("voyages")
    on_time_count = F.sum(
        F.when(F.abs(drift_hours) <= tolerance_hours, voyages).otherwise(0)
    )
    lower_median = F.min(F.when(2 * F.col("so_far") >= F.col("total"), drift_hours))
    upper_median = F.min(F.when(2 * F.col("so_far") > F.col("total"), drift_hours))
    voyage_count = F.sum(voyages)
    return (
        with_group_aggregates(cumulative_df, ["carrier"], total=F.sum("voyages"))
        .groupBy("carrier")
        .agg(
            voyage_count.alias("voyages"),
            on_time_count.alias("on_time"),
            (on_time_count / voyage_count).alias("on_time_share"),
            (F.sum("revisions") / voyage_count).alias("mean_revisions"),
            (F.sum(F.abs(drift_hours) * voyages) / voyage_count).alias(
                "mean_abs_drift_hours"
            ),
            ((lower_median + upper_median) / 2).alias("median_drift_hours"),
        )
    )


def link_call_keys(integrated_df: DataFrame) -> DataFrame:
    """Group the keys that share a vessel name or voyage number on the same or adjacent days.

    Keys that share a name over consecutive days belong to one group, so each is linked to the
    minimum key in that run of days instead of to every other key. Connected components then
    resolves transitive links across different names.
    """
    names = F.posexplode(F.array(*map(non_blank, STRONG_KEY_TYPES))).alias(
        "field", "name"
    )
    key_names_df = materialize(
        integrated_df.filter(has_strong_key() & F.isnotnull("eta_work_date"))
        .select("gold_key", "eta_work_date", names)
        .filter(F.isnotnull("name"))
        .distinct()
    )

    # Window partitions stay small: the input has one row per name and calendar day.
    name_day_cols = ["field", "name", "eta_work_date"]
    day_rank = F.row_number().over(
        Window.partitionBy("field", "name").orderBy("eta_work_date")
    )
    hubs_df = (
        key_names_df.groupBy(*name_day_cols)
        .agg(F.min("gold_key").alias("least"))
        .withColumn("run", F.unix_date("eta_work_date") - day_rank)
        .withColumn(
            "hub", F.min("least").over(Window.partitionBy("field", "name", "run"))
        )
    )
    roots_df = component_roots(
        key_names_df.join(hubs_df, name_day_cols), "gold_key", "hub"
    )

    members_df = materialize(
        key_names_df.select("gold_key", "eta_work_date")
        .distinct()
        .join(roots_df.withColumnRenamed("node", "gold_key"), "gold_key", "left")
        .select(
            "gold_key",
            "eta_work_date",
            F.coalesce("root", "gold_key").alias("call_group"),
        )
    )
    return with_group_aggregates(
        members_df,
        ["call_group"],
        group_size=F.count("*"),
        first_work_date=F.min("eta_work_date"),
        last_work_date=F.max("eta_work_date"),
    ).drop("eta_work_date")
