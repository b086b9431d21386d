"""Incrementally refresh the gold tables for the calls affected by new snapshots.

Only the partitions containing those calls are read, and the result matches a full rebuild.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import day_number
from quayside.operators.keyset import KeySet
from quayside.operators.parallel import run_concurrently
from quayside.operators.ranges import explode_range
from quayside.plans.gold import call_spans, publish_today, rebuild_gold, snapshot_days
from quayside.plans.layers import LOAD_SCHEMA, Gold, Silver, with_computed_timestamp
from quayside.plans.silver import batch_snapshots
from quayside.schedule.changes import build_history_for_write
from quayside.schedule.integrated import INTEGRATED_COLUMNS, integrate, get_latest_calls
from quayside.schedule.standard import SILVER_SCHEMA, with_derived_columns
from quayside.schedule.validation import build_error_log
from quayside.schedule.workload import call_hours, hourly_workload
from quayside.workspace import materialize

_HOUR = ("terminal_id", "work_hour")
_SPAN_SCHEMA = "eta_work_date date, etd timestamp_ntz"


def refresh_gold(
    silver: Silver, gold: Gold, day: date | None = None, full: bool = False
) -> None:
    """Update gold with the snapshots loaded into silver since the last refresh.

    An initial or ``full`` refresh rebuilds all tables. The load log is cleared during a rebuild
    and otherwise written last, so the next refresh completes an interrupted one.
    """
    loads = silver.loads.read(LOAD_SCHEMA)
    processed_loads = gold.loads.read(LOAD_SCHEMA)
    if full or processed_loads.isEmpty() or not gold.snapshot_days.exists():
        if gold.loads.exists():
            gold.loads.replace(loads.limit(0))
        rebuild_gold(silver.rows.read(), gold, day)
        gold.loads.replace(loads)
        return

    snapshots = KeySet(
        loads.join(processed_loads, loads.columns, "left_anti"), "snapshot_id"
    )
    if snapshots.count == 0:
        _refresh_today(gold, day)
        return

    template_df = gold.spark.createDataFrame([], SILVER_SCHEMA)
    added = integrate(silver.rows.read_keys(snapshots, like=template_df)).select(
        INTEGRATED_COLUMNS
    )
    existing_keys = KeySet(
        gold.snapshot_days.read_keys(snapshots, snapshot_days(added)), "snapshot_id"
    )
    _update_gold(
        snapshots,
        gold.integrated.read_keys(existing_keys, like=added),
        added,
        gold,
        day,
    )
    gold.loads.append(snapshots.rows)


def read_snapshot_history(snapshots: KeySet, gold: Gold) -> DataFrame:
    """Read the change history rows produced by the given snapshots."""
    work_dates = gold.snapshot_days.read_keys(snapshots)
    renamed = work_dates.withColumnRenamed("snapshot_id", "current_snapshot_id")
    return gold.history.read_keys(KeySet(renamed, "current_snapshot_id"))


def apply_batch(
    batch: DataFrame, silver: Silver, gold: Gold, day: date | None = None
) -> None:
    """Replace the batch's snapshots in silver, the integrated table and its downstream tables.

    Silver records which calls the replaced rows belonged to, so it is written last to make an
    interrupted run safe to retry.
    """
    snapshots = batch_snapshots(batch)
    if gold.integrated.exists():
        replaced = integrate(silver.rows.read_keys(snapshots, like=batch))
        _update_gold(
            snapshots, replaced, integrate(batch).select(INTEGRATED_COLUMNS), gold, day
        )
    if silver.error_log.exists():
        silver.error_log.replace_keys(snapshots, build_error_log(batch))
    silver.rows.replace_keys(snapshots, with_derived_columns(batch))


def _update_gold(
    snapshots: KeySet,
    replaced: DataFrame,
    added: DataFrame,
    gold: Gold,
    day: date | None,
) -> None:
    """Recompute the calls affected by the ``replaced`` and ``added`` rows of ``snapshots``."""
    replaced = materialize(
        replaced.select("gold_key", "eta_work_date", "snapshot_id").distinct()
    )
    calls = _keys_with_work_dates("gold_key", replaced, added)

    # A typical hourly run only appends newer rows, so each call's latest row is enough prior state.
    existing = gold.calls.read_keys(calls, like=added)
    is_append_only = (
        gold.calls.exists() and replaced.isEmpty() and _is_loaded_after(added, existing)
    )
    if is_append_only:
        combined = materialize(existing.unionByName(added))
    else:
        # Skip materializing: this can be most of the integrated table, which is overwritten last.
        existing = snapshots.remove_from(gold.integrated.read_keys(calls, like=added))
        combined = existing.unionByName(added)

    def update_history() -> None:
        history = build_history_for_write(combined)
        if is_append_only:
            renamed = added.withColumnRenamed("snapshot_id", "current_snapshot_id")
            new_keys = _keys_with_work_dates("current_snapshot_id", renamed)
            gold.history.replace_keys(
                new_keys, with_computed_timestamp(new_keys.select_from(history))
            )
        else:
            gold.history.replace_keys(calls, with_computed_timestamp(history))

    def update_latest_calls() -> None:
        update_calls(
            calls,
            materialize(get_latest_calls(combined, sift=not is_append_only)),
            gold,
        )

    updates = {
        gold.snapshot_days: lambda: gold.snapshot_days.append(snapshot_days(added)),
        gold.history: update_history,
        gold.calls: update_latest_calls,
    }
    run_concurrently(
        gold.spark, *(update for table, update in updates.items() if table.exists())
    )
    if gold.today.exists():
        _refresh_today(gold, day)
    if gold.integrated.exists():
        gold.integrated.replace_keys(
            _keys_with_work_dates("snapshot_id", replaced, added),
            with_computed_timestamp(added),
        )


def _keys_with_work_dates(key: str, *integrated_dfs: DataFrame) -> KeySet:
    """Return the ``key`` values in the given DataFrames, with their work date partitions."""
    key_dfs = (df.select(key, "eta_work_date") for df in integrated_dfs)
    return KeySet(reduce(DataFrame.union, key_dfs), key)


def _is_loaded_after(added: DataFrame, existing: DataFrame) -> bool:
    return existing.filter(
        F.col("parsed_at") >= added.agg(F.min("parsed_at")).scalar()
    ).isEmpty()


def _refresh_today(gold: Gold, day: date | None) -> None:
    day = day or gold.spark.sql("SELECT current_date()").first()[0]
    publish_today(gold.calls.read_dates([day.isoformat()]), gold, day)


def update_calls(calls: KeySet, current: DataFrame, gold: Gold) -> None:
    """Upsert ``current`` as the latest rows of ``calls`` and recompute the affected workload hours.

    Keys in ``calls`` with no row in ``current`` are deleted. The hourly table is written before
    the calls table, which is the only record of the hours those calls previously covered.
    """
    spans = (gold.call_spans if gold.call_spans.exists() else gold.calls).read(
        _SPAN_SCHEMA
    )
    gold.call_spans.replace(
        call_spans(spans.unionByName(current.select(spans.columns)))
    )
    if not gold.calls.exists():
        gold.hourly.replace(with_computed_timestamp(hourly_workload(current)))
        gold.calls.replace(with_computed_timestamp(current))
        return

    previous = gold.calls.read_keys(calls, like=current)
    changed = (
        previous.unionByName(current)
        .groupBy(current.columns)
        .count()
        .filter("count = 1")
    )
    stale_hours = KeySet(call_hours(changed).select(*_HOUR), *_HOUR)

    candidate_calls = gold.calls.read_dates(
        _overlapping_work_dates(stale_hours.rows, gold), like=current
    )
    recomputed = hourly_workload(
        calls.remove_from(candidate_calls).unionByName(current), wanted=stale_hours.rows
    )
    gold.hourly.replace_keys(stale_hours, with_computed_timestamp(recomputed))
    gold.calls.replace_keys(calls, with_computed_timestamp(current))


def _overlapping_work_dates(hours: DataFrame, gold: Gold) -> list[str]:
    """Return the work dates whose calls may be at berth during any of the given ``hours``."""
    spans = gold.call_spans.read(_SPAN_SCHEMA)
    span_days = explode_range(
        spans, day_number("eta_work_date"), day_number("etd"), "day"
    )
    target_days = hours.select(day_number("work_hour").alias("day")).distinct()
    return gold.calls.dates_of(span_days.join(target_days, "day", "left_semi"))
