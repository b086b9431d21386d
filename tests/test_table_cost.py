"""Tests for the shuffle, sort and I/O cost of writing and rewriting large tables."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from quayside.operators import keyset
from quayside.plans import gold as jobs
from quayside.plans import screens
from quayside.plans.layers import Gold, Silver, with_computed_timestamp
from quayside.plans.silver import import_silver, merge_batch
from quayside.queries.silver import bronze_to_silver
from quayside.schedule.changes import build_change_history
from quayside.schedule.integrated import INTEGRATED_COLUMNS, integrate
from quayside.sources.inputs import SCHEMAS
from quayside.sources.tables import Table
from quayside.workspace import materialize
from tests.compare import assert_same_rows, collect_sorted, get_physical_plan

SHUFFLE_PATTERN = re.compile(r"^\(\d+\) Exchange", re.MULTILINE)


def make_call_snapshots_df(spark, hours: range, berth: str = "B1") -> DataFrame:
    """Build one snapshot row per hour for a single vessel call."""
    call = {"terminal_id": "terminal_1", "route": "R", "eta": datetime(2026, 7, 1, 9)}
    rows = [
        {**call, "berth": berth, "snapshot_id": f"1_20260701_{hour:02d}"}
        for hour in hours
    ]
    return spark.createDataFrame(rows, SCHEMAS["silver_schedule"])


def capture_write_plans(table: Table) -> list[str]:
    """Return a list that collects the physical plan of each subsequent write to ``table``."""
    plans, original_writer = [], table._writer

    def writer_spy(df: DataFrame):
        plans.append(get_physical_plan(df))
        return original_writer(df)

    table._writer = writer_spy
    return plans


def test_silver_and_integrated_writes_do_not_shuffle(spark, tmp_path):
    silver = Silver(spark, str(tmp_path))
    gold = Gold(spark, str(tmp_path))
    write_plans = [
        capture_write_plans(silver.rows),
        capture_write_plans(gold.integrated),
    ]
    import_silver(make_call_snapshots_df(spark, range(3)), silver)
    assert jobs.publish_integrated(silver.rows.read(), gold).count() == 3
    assert [SHUFFLE_PATTERN.findall(plan) for (plan,) in write_plans] == [[], []]


@pytest.mark.parametrize("chosen, codec", [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_compression_defaults_to_zstd_unless_configured(spark, tmp_path, chosen, codec):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    Table(session, str(tmp_path / "table")).replace(session.range(3, numPartitions=1))
    (file,) = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == codec


def test_integrated_upsert_does_not_shuffle_unchanged_rows(spark, tmp_path):
    gold = Gold(spark, str(tmp_path))
    jobs.publish_integrated(make_call_snapshots_df(spark, range(3)), gold)
    write_plans = capture_write_plans(gold.integrated)
    corrected_df = with_computed_timestamp(
        integrate(make_call_snapshots_df(spark, range(1), "B2")).select(
            INTEGRATED_COLUMNS
        )
    )
    gold.integrated.replace_keys(
        keyset.KeySet(corrected_df, "snapshot_id"), corrected_df
    )
    assert collect_sorted(gold.integrated.read().select("berth")) == [
        ("B1",),
        ("B1",),
        ("B2",),
    ]
    assert [SHUFFLE_PATTERN.findall(plan) for plan in write_plans] == [[]]


def test_silver_merge_does_not_shuffle_when_keys_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyset, "MAX_BROADCAST_BYTES", 320)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    silver = Silver(session, str(tmp_path))
    import_silver(make_call_snapshots_df(session, range(24)), silver)
    write_plans = capture_write_plans(silver.rows)
    merge_batch(make_call_snapshots_df(session, range(20), "B2"), silver)
    assert collect_sorted(silver.rows.read().groupBy("berth").count()) == [
        ("B1", 4),
        ("B2", 20),
    ]
    assert [SHUFFLE_PATTERN.findall(plan) for plan in write_plans] == [[]]


def test_load_reads_back_only_its_snapshot_date_partitions(spark, small_dir):
    loaded_df = bronze_to_silver(spark, small_dir)
    scanned_dates = {
        re.search("snapshot_date=([^/]+)", file)[1] for file in loaded_df.inputFiles()
    }
    snapshot_dates_df = loaded_df.selectExpr("string(date(snapshot_time))").distinct()
    assert scanned_dates and scanned_dates == {
        day for (day,) in snapshot_dates_df.collect()
    }


def test_integrated_write_enables_concurrent_writers_to_avoid_sort(spark, tmp_path):
    session = spark.newSession()
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    session.conf.unset(max_writers_key)
    gold = Gold(session, str(tmp_path))
    write_plans = capture_write_plans(gold.integrated)
    assert (
        jobs.publish_integrated(make_call_snapshots_df(session, range(3)), gold).count()
        == 3
    )
    assert int(session.conf.get(max_writers_key)) > 1
    assert not re.search("Sort|Exchange", *write_plans)


def test_history_write_shuffles_once_and_produces_few_balanced_files(crowded, tmp_path):
    base_eta = datetime(2026, 7, 1, 9)
    etas = [
        None,
        *(base_eta + timedelta(days) for days in range(10)),
        *[base_eta] * 200,
    ]
    rows = [
        {
            "route": f"R{call_id}",
            "eta": eta,
            "bronze_row_id": f"{hour:03d}_{call_id}",
            "row_hash": str(hour // 2),
        }
        for call_id, eta in enumerate(etas)
        for hour in range(3 if eta else 120)
    ]
    integrated_df = integrate(crowded.createDataFrame(rows, SCHEMAS["silver_schedule"]))
    gold = Gold(crowded, str(tmp_path))
    write_plans = capture_write_plans(gold.history)
    assert_same_rows(
        jobs.publish_history(integrated_df, gold), build_change_history(integrated_df)
    )

    # The only additional shuffles allowed are for the slice boundaries of hot keys.
    assert [
        len(SHUFFLE_PATTERN.findall(plan)) - plan.count("partitioning(_key")
        for plan in write_plans
    ] == [1]
    file_row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert (
        len(file_row_counts) < len(set(etas)) + crowded.sparkContext.defaultParallelism
    )
    assert max(file_row_counts) < 0.7 * sum(file_row_counts)


def test_publish_screens_prunes_unused_columns(spark, tmp_path, monkeypatch):
    gold = Gold(spark, str(tmp_path / "gold"))
    now = datetime(2026, 7, 1, 8)
    jobs.rebuild_gold(make_call_snapshots_df(spark, range(3)), gold, now.date())
    read_schemas = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        read_schemas.extend(re.findall("ReadSchema: .*", get_physical_plan(df)))
        return materialize(df)

    monkeypatch.setattr(screens, "materialize", materialize_spy)
    terminals_df = spark.createDataFrame([], SCHEMAS["terminals"])
    overview_df = screens.publish_screens(
        gold, terminals_df, str(tmp_path / "screens"), now=now
    )
    assert collect_sorted(overview_df.select("due_today", "due_within_2h")) == [(1, 1)]
    assert read_schemas and not re.search(
        "source_file_name|business_key|closing", " ".join(read_schemas)
    )
