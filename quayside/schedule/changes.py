"""Change detection: compare each record of a call with its previous record."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.keys import has_strong_key
from quayside.functions.times import format_time
from quayside.operators.ordered import last_per_key, with_previous
from quayside.schedule.integrated import (
    LOAD_ORDER,
    PUBLISH_ORDER,
    build_measure_columns,
)
from quayside.schedule.standard import TIME_FIELDS
from quayside.workspace import materialize

# Tracked fields and their change reasons, highest priority first.
CHANGE_REASONS = {
    "terminal_id": "terminal_change",
    "berth": "berth_change",
    "eta": "ETA_change",
    "etd": "ETD_change",
    "closing": "closing_change",
    "discharge": "discharge_change",
    "loading": "loading_change",
    "shift": "shift_change",
}
WATCHED_FIELDS = tuple(CHANGE_REASONS)
NEW_REASON = "new_schedule"
OTHER_REASON = "else_change"

HISTORY_COLUMNS = """
    bronze_row_id row_hash terminal_id prev_terminal_id berth prev_berth vessel_name eta prev_eta
    etd prev_etd closing prev_closing eta_date eta_work_date discharge prev_discharge loading
    prev_loading shift prev_shift total_workload stay_hours stay_days closing_to_eta_hours is_valid
    error_msg prev_snapshot_id current_snapshot_id prev_parsed_at current_parsed_at
    source_file_name business_key gold_key gold_key_type change_type change_detail
""".split()

# The stored history also references the previous row, so that a change can be traced to bronze.
STORED_HISTORY_COLUMNS = [*HISTORY_COLUMNS, "prev_bronze_row_id", "prev_row_hash"]

FIELD_CHANGE_COLUMNS = """
    bronze_row_id row_hash field gold_key snapshot_time old_value new_value priority fields_changed
""".split()

_HISTORY_NAMES = {
    "snapshot_id": "current_snapshot_id",
    "parsed_at": "current_parsed_at",
}


def _differs(field: str) -> Column:
    return F.expr(f"prev_{field} IS DISTINCT FROM {field}")


def detect_changes(
    integrated: DataFrame,
    carry: Sequence[str] = (),
    order: Sequence[str] = LOAD_ORDER,
    keys: Sequence[str] = ("gold_key",),
    reasons: Mapping[str, str] = CHANGE_REASONS,
    dated_by: str | None = None,
) -> DataFrame:
    """Return each call's first row (``NEW``) and every row where its hash changes (``CHANGED``).

    ``change_detail`` is the highest-priority match in ``reasons``. The result contains ``keys``,
    the pass-through columns in ``carry``, and the ordering and tracked columns with their ``prev_``
    values. Set ``dated_by`` to a date column in ``carry`` to limit each partition to a few dates.
    """
    lag_columns = list(dict.fromkeys([*order, "row_hash", *reasons]))
    rows = integrated.select(*dict.fromkeys([*keys, *lag_columns, *carry]))
    is_first = F.col("is_first")
    change_detail = F.coalesce(
        F.when(is_first, NEW_REASON),
        *(F.when(_differs(field), reason) for field, reason in reasons.items()),
        F.lit(OTHER_REASON),
    )
    change_type = F.when(is_first, "NEW").otherwise("CHANGED")
    return (
        with_previous(rows, keys, order, lag_columns, dated_by)
        .filter(is_first | _differs("row_hash"))
        .withColumns({"change_type": change_type, "change_detail": change_detail})
        .drop("is_first")
    )


def build_change_history(
    integrated: DataFrame,
    columns: Sequence[str] = HISTORY_COLUMNS,
    dated_by: str | None = None,
) -> DataFrame:
    """Build the change history in load order. Selecting fewer ``columns`` prunes the scan."""
    # Most rows are unchanged, so compute measures after filtering to avoid shuffling them.
    measures = build_measure_columns()
    carry = [
        name for name in columns if name in integrated.columns and name not in measures
    ]
    if dated_by:
        carry.append(dated_by)
    changes = detect_changes(integrated, carry, dated_by=dated_by).withColumns(measures)
    return changes.withColumnsRenamed(_HISTORY_NAMES).select(*columns)


def build_history_for_write(integrated: DataFrame) -> DataFrame:
    """Build the history with all stored columns and only a few work dates per partition."""
    return build_change_history(
        integrated, STORED_HISTORY_COLUMNS, dated_by="eta_work_date"
    )


def compact_rows_for_day(
    integrated: DataFrame, day: date, columns: Sequence[str]
) -> DataFrame:
    """Keep rows loaded on ``day``, plus the latest per call and terminal before and after it.

    This is enough to derive the calendar day's changes, each call's latest state and all terminals,
    so later steps do not rescan ``integrated``. Keeps ``columns`` and the change detection columns.
    """
    required_columns = {"gold_key", *LOAD_ORDER, *WATCHED_FIELDS, *columns}
    rows = integrated.select(
        *(name for name in integrated.columns if name in required_columns)
    )
    load_date = F.col("parsed_at").cast("date")
    other_days = rows.filter(~load_date.eqNullSafe(day)).withColumn(
        "is_later", load_date > day
    )
    latest = last_per_key(
        other_days, ["gold_key", "terminal_id", "is_later"], LOAD_ORDER, sift=True
    )
    return materialize(
        latest.drop("is_later").unionByName(rows.filter(load_date == day))
    )


def build_history_for_day(
    compacted: DataFrame, day: date, columns: Sequence[str]
) -> DataFrame:
    """Build the history loaded on ``day`` from :func:`compact_rows_for_day` output for that day."""
    history = build_change_history(compacted, sorted({*columns, "current_parsed_at"}))
    return history.filter(F.col("current_parsed_at").cast("date") == day).select(
        *columns
    )


def detect_field_changes(integrated: DataFrame) -> DataFrame:
    """Return each tracked field change between publications, with old and new values as strings.

    Row hashes are not compared, so a file whose rows were only renumbered produces no changes.
    """

    def format_value(column: str, field: str) -> Column:
        return (
            format_time(column)
            if field in TIME_FIELDS
            else F.col(column).cast("string")
        )

    def build_diff(priority: int, field: str) -> Column:
        entry = F.struct(
            F.lit(field).alias("field"),
            format_value(f"prev_{field}", field).alias("old_value"),
            format_value(field, field).alias("new_value"),
            F.lit(priority).alias("priority"),
        )
        return F.when(_differs(field), entry)

    rows = integrated.filter(has_strong_key()).select(
        "gold_key", *PUBLISH_ORDER, *WATCHED_FIELDS
    )
    differences = F.array(
        *(build_diff(*item) for item in enumerate(WATCHED_FIELDS, start=1))
    )
    has_changes = F.greatest(*map(_differs, WATCHED_FIELDS))
    return (
        with_previous(rows, ["gold_key"], PUBLISH_ORDER, WATCHED_FIELDS)
        .filter(~F.col("is_first") & has_changes)
        .withColumn("differences", F.array_compact(differences))
        .withColumn("fields_changed", F.size("differences"))
        .select("*", F.inline_outer("differences"))
        .select(FIELD_CHANGE_COLUMNS)
    )


def versions(integrated: DataFrame) -> DataFrame:
    """Collapse a call's hourly records into SCD Type 2 versions, each valid until the next."""
    rows = integrated.filter(has_strong_key()).select(
        "gold_key", *PUBLISH_ORDER, *WATCHED_FIELDS
    )
    # Deduplicate to one row per key and publication hour, which bounds the window size.
    hourly = last_per_key(
        rows, ["gold_key", "snapshot_time"], ["bronze_row_id", "row_hash"]
    )

    time_window = Window.partitionBy("gold_key").orderBy("snapshot_time")
    version_window = Window.partitionBy("gold_key").orderBy("version_no")
    state = F.struct(*WATCHED_FIELDS)
    return (
        hourly.withColumn("opens", ~state.eqNullSafe(F.lag(state).over(time_window)))
        .withColumn("version_no", F.count_if("opens").over(time_window).cast("int"))
        .groupBy("gold_key", "version_no", *WATCHED_FIELDS)
        .agg(
            F.min("snapshot_time").alias("valid_from"),
            F.max("snapshot_time").alias("last_seen"),
            F.count("*").alias("snapshots"),
        )
        .select(
            "gold_key",
            "version_no",
            *WATCHED_FIELDS,
            "valid_from",
            F.lead("valid_from").over(version_window).alias("valid_to"),
            "last_seen",
            "snapshots",
        )
    )
