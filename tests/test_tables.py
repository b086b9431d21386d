"""Tests for table storage and the shared working directory."""

from __future__ import annotations

from contextlib import suppress
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quayside import workspace
from quayside.operators.keyset import KeySet
from quayside.sources.storage import HadoopStorage
from quayside.sources.tables import MicroBatchTable, DatePartitionedTable
from tests.compare import collect_sorted

MONDAY = date(2026, 6, 29)
TUESDAY = date(2026, 6, 30)
SCHEMA = "key string, value int, day date"
INITIAL_ROWS = [
    ("a", 1, MONDAY),
    ("a", 1, MONDAY),
    ("b", 2, MONDAY),
    ("c", 3, TUESDAY),
    ("d", 4, None),
]


@pytest.fixture
def table(spark, tmp_path) -> DatePartitionedTable:
    partitioned_table = DatePartitionedTable(spark, str(tmp_path / "table"), "day")
    partitioned_table.replace(spark.createDataFrame(INITIAL_ROWS, SCHEMA))
    return partitioned_table


def data_files(table: DatePartitionedTable) -> set[Path]:
    return set(Path(table.path).rglob("*.parquet"))


def crash_after_renames(
    patch: pytest.MonkeyPatch, table: DatePartitionedTable, max_renames: int
) -> None:
    """Fail after ``max_renames`` renames, for this table only: other tests' queries may be running."""
    original_rename = HadoopStorage.rename
    remaining_renames = iter(range(max_renames))

    def rename_or_fail(storage: HadoopStorage, source: str, target: str) -> None:
        if Path(source).is_relative_to(Path(table.path).parent):
            next(remaining_renames)
        original_rename(storage, source, target)

    patch.setattr(HadoopStorage, "rename", rename_or_fail)


def test_replace_keys_preserves_other_keys_and_partitions(spark, table):
    other_partition_files = {
        file for file in data_files(table) if str(MONDAY) not in str(file)
    }
    updates_df = spark.createDataFrame([("a", 9, MONDAY)], SCHEMA)
    for _ in range(2):
        table.replace_keys(KeySet(updates_df, "key"), updates_df)
        assert collect_sorted(table.read()) == collect_sorted(
            [("a", 9, MONDAY), *INITIAL_ROWS[2:]]
        )
    assert other_partition_files < data_files(table)


def test_replace_keys_appends_new_keys_without_rewriting_files(spark, table):
    files_before = data_files(table)
    new_df = spark.createDataFrame([("e", 5, MONDAY)], SCHEMA)
    table.replace_keys(KeySet(new_df, "key"), new_df)
    assert collect_sorted(table.read()) == collect_sorted(
        [*INITIAL_ROWS, ("e", 5, MONDAY)]
    )
    assert files_before < data_files(table)


@pytest.mark.parametrize("renames", [1, 2, 3, 4, 99])
def test_replace_keys_recovers_from_crash_and_rewrites_only_updated_partition(
    spark, table, monkeypatch, renames
):
    other_partition_files = {
        file for file in data_files(table) if str(MONDAY) not in str(file)
    }
    incoming_rows = [("a", 9, MONDAY), ("e", 5, TUESDAY), ("f", 6, date(2026, 7, 1))]
    updates_df = spark.createDataFrame(incoming_rows, SCHEMA)
    with monkeypatch.context() as patch, suppress(StopIteration):
        crash_after_renames(patch, table, renames)
        table.replace_keys(KeySet(updates_df, "key"), updates_df)
    assert collect_sorted(table.read()) == collect_sorted(
        [*incoming_rows, *INITIAL_ROWS[2:]]
    )
    assert other_partition_files < data_files(table)


def test_deleting_last_row_empties_partition(spark, table):
    deletes_df = spark.createDataFrame(INITIAL_ROWS[3:], SCHEMA)
    table.replace_keys(KeySet(deletes_df, "key"), deletes_df.limit(0))
    assert collect_sorted(table.read()) == collect_sorted(INITIAL_ROWS[:3])


def test_schema_evolution_adds_columns(spark, table):
    table.evolving = True
    updates_df = spark.createDataFrame(
        [("c", 7, TUESDAY, "late")], f"{SCHEMA}, note string"
    )
    table.replace_keys(KeySet(updates_df.select("key", "day"), "key"), updates_df)
    notes_df = table.read().select("key", "note").distinct()
    assert collect_sorted(notes_df) == [
        ("a", None),
        ("b", None),
        ("c", "late"),
        ("d", None),
    ]


def test_empty_table_preserves_schema(spark, table):
    table.replace(spark.createDataFrame([], SCHEMA))
    assert table.read().dtypes == [("key", "string"), ("value", "int"), ("day", "date")]
    assert table.read().isEmpty()


@pytest.mark.parametrize("dates", [None, [str(MONDAY), str(TUESDAY)]])
def test_failed_write_preserves_existing_rows(spark, table, dates):
    replace = (
        table.replace if dates is None else lambda df: table.replace_dates(dates, df)
    )
    table.rebalance = False
    new_df = spark.createDataFrame([("a", 0, MONDAY), ("z", 9, TUESDAY)], SCHEMA)
    with pytest.raises(Exception, match="made-up fault"):
        replace(new_df.filter("assert_true(value > 0, 'made-up fault') IS NULL"))
    assert collect_sorted(spark.read.parquet(table.path)) == collect_sorted(
        INITIAL_ROWS
    )
    replace(new_df)
    assert collect_sorted(table.read().dropna()) == collect_sorted(new_df)


@pytest.mark.parametrize(
    ("dates", "renames"),
    [
        (None, 1),
        (None, 2),
        *(([str(MONDAY), str(TUESDAY)], count) for count in (1, 2, 3)),
    ],
)
def test_table_recovers_from_crash_between_renames(
    spark, table, monkeypatch, dates, renames
):
    new_df = spark.createDataFrame([("z", 9, TUESDAY)], SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        crash_after_renames(patch, table, renames)
        table.replace(new_df) if dates is None else table.replace_dates(dates, new_df)
    assert collect_sorted(
        DatePartitionedTable(spark, table.path, "day").read().dropna()
    ) == collect_sorted(new_df)


def test_exists_ignores_temporary_output_of_aborted_write(spark, tmp_path):
    (tmp_path / "_temporary" / "0").mkdir(parents=True)
    assert not DatePartitionedTable(spark, str(tmp_path), "day").exists()


def test_replayed_micro_batch_overwrites_previous_attempt(spark, tmp_path):
    batch_table = MicroBatchTable(spark, str(tmp_path))
    for batch_id, size in ((0, 2), (1, 5), (1, 3)):
        batch_table.write_batch(spark.range(size), batch_id)
    assert collect_sorted(batch_table.read()) == [(0,), (0,), (1,), (1,), (2,)]


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = workspace.materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
    assert materialized_df.count() == 3
    assert workspace.new_shared_path(spark, "work").startswith(
        f"{checkpoint_dir}/work-"
    )


def test_materialized_dataframe_supports_self_union(spark):
    non_nullable_df = spark.range(3).select(F.col("id").alias("key"))
    nullable_df = spark.createDataFrame([(1,), (None,)], "key long")
    materialized_df = workspace.materialize(
        non_nullable_df.union(nullable_df).filter("key > 0")
    )
    counts_df = (
        materialized_df.union(materialized_df)
        .groupBy("key")
        .count()
        .filter("count > 2")
    )
    assert collect_sorted(counts_df) == [(1, 4)]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "k8s://https://master:6443"]
)
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.ensure_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
