"""Tests that skew-resistant operators match their standard equivalents and split hot keys."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayside.operators import keyset, ordered
from quayside.operators.blocks import BLOCK_ROWS, join_in_blocks, json_array_md5
from quayside.operators.components import component_roots
from quayside.operators.joins import lookup_join, with_group_aggregates
from quayside.operators.parallel import run_concurrently, ensure_min_parallelism
from quayside.operators.ranges import BLOCK_SIZE, explode_range
from quayside.operators.slices import find_cuts
from quayside.workspace import materialize
from tests.compare import (
    assert_same_rows,
    collect_sorted,
    get_physical_plan,
    collect_tuples,
)

ORDER = ["time", "tag"]


@pytest.fixture(scope="module")
def skewed(crowded) -> DataFrame:
    """Skewed data: half hot key, a quarter null keys, with nulls and ties in the sort columns."""
    rng = random.Random(0)
    row_keys = {
        (
            rng.choice(("hot", "hot", None, f"cold {rng.randrange(200)}")),
            rng.choice((None, *range(2000))),
            rng.choice((None, "a", "b")),
        )
        for _ in range(6000)
    }
    rows = [(*row_key, rng.randint(-5, 5)) for row_key in sorted(row_keys, key=repr)]
    return crowded.createDataFrame(
        rows, "key string, time int, tag string, amount int"
    ).cache()


@pytest.fixture
def uncoalesced(crowded) -> Iterator[None]:
    """Disable AQE coalescing so tiny test partitions stay separate, as full-size ones would."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    crowded.conf.set(config_key, "false")
    yield
    crowded.conf.unset(config_key)


def window_by_key() -> WindowSpec:
    return Window.partitionBy("key").orderBy(*ORDER)


def max_partition_fraction(df: DataFrame) -> float:
    sizes = [
        size for _, size in collect_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def test_with_previous_matches_window_lag(skewed):
    prev_amount = F.lag("amount").over(window_by_key())
    row_number = F.row_number().over(window_by_key())
    expected = skewed.withColumns(
        {"prev_amount": prev_amount, "is_first": row_number == 1}
    )
    assert_same_rows(
        ordered.with_previous(skewed, ["key"], ORDER, ["amount"]), expected
    )


def test_with_previous_deduplicates_heavily_duplicated_input(skewed):
    single_row_df = skewed.filter("key = 'hot' AND time > 900").orderBy(*ORDER).limit(1)
    duplicates_df = single_row_df.withColumn(
        "n", F.explode(F.sequence(F.lit(1), F.lit(9000)))
    ).drop("n")
    assert_same_rows(
        ordered.with_previous(
            skewed.union(duplicates_df).union(skewed), ["key"], ORDER, ["amount"]
        ),
        ordered.with_previous(skewed, ["key"], ORDER, ["amount"]),
    )


def test_with_previous_splits_hot_key_across_partitions(skewed, uncoalesced):
    hot_key_df = skewed.filter("key = 'hot'")
    assert (
        max_partition_fraction(
            ordered.with_previous(hot_key_df, ["key"], ORDER, ["amount"])
        )
        < 0.4
    )


def test_find_cuts_splits_only_hot_keys(skewed):
    assert find_cuts(skewed.filter("key LIKE 'cold%'"), ["key"], ORDER) is None
    assert {row.key for row in find_cuts(skewed, ["key"], ORDER).rows.collect()} == {
        "hot",
        None,
    }


def test_with_rank_matches_window_rank_with_ties(skewed):
    expected_rank = (
        F.rank().over(Window.partitionBy("key").orderBy("time")).cast("long")
    )
    ranked_df = ordered.with_rank(skewed, ["key"], ["time"], "rank")
    assert_same_rows(ranked_df, skewed.withColumn("rank", expected_rank))


def test_with_running_total_matches_window_sum(skewed):
    assert_same_rows(
        ordered.with_running_total(skewed, ["key"], ORDER, "amount", "total"),
        skewed.withColumn("total", F.sum("amount").over(window_by_key())),
    )


def test_with_position_numbers_rows_consecutively_in_sort_order(skewed, uncoalesced):
    sort_cols = (F.desc("key"), *ORDER)
    expected = [
        (*row, position)
        for position, row in enumerate(
            collect_tuples(skewed.orderBy(*sort_cols)), start=1
        )
    ]
    numbered_df = ordered.with_position(skewed, *sort_cols)
    assert collect_sorted(numbered_df) == collect_sorted(expected)
    assert max_partition_fraction(numbered_df) < 0.3


def test_last_per_key_reduces_rows_before_shuffle(skewed):
    expected = collect_sorted(
        {row[0]: row for row in collect_tuples(skewed.orderBy(*ORDER))}.values()
    )
    latest_df = ordered.last_per_key(skewed, ["key"], ORDER)
    with_counts_df = ordered.last_per_key(
        skewed, ["key"], ORDER, F.count("*").alias("rows")
    )
    assert (
        collect_sorted(latest_df)
        == collect_sorted(with_counts_df.drop("rows"))
        == expected
    )
    assert "row_number(), 1, Partial" in get_physical_plan(latest_df)
    assert "partial_max_by" in get_physical_plan(with_counts_df)


def test_group_aggregates_match_window_aggregates(skewed):
    aggregates = {"rows": F.count("*"), "newest": F.max("time")}
    window_cols = {
        name: expr.over(Window.partitionBy("key")) for name, expr in aggregates.items()
    }
    assert_same_rows(
        with_group_aggregates(skewed, ["key"], **aggregates),
        skewed.withColumns(window_cols),
    )


@pytest.fixture
def lopsided(spark) -> DataFrame:
    """Skewed data with half the rows on one key, in a session with auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.range(80_000, numPartitions=16).selectExpr(
        "id", "id % 2 * (id % 500) AS key"
    )


def test_group_aggregates_keep_hot_key_distributed(lopsided):
    totals_df = with_group_aggregates(lopsided, ["key"], total=F.sum("id"))
    assert max_partition_fraction(materialize(totals_df)) < 0.3


def test_aqe_splits_skewed_lookup_join_against_aggregate(lopsided):
    conf = lopsided.sparkSession.conf
    conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    totals_df = lookup_join(
        lopsided, lopsided.groupBy("key").agg(F.sum("id").alias("total")), ["key"]
    )
    assert max_partition_fraction(materialize(totals_df)) < 0.3


def test_operators_accept_empty_input(skewed):
    empty_df = skewed.filter("false")
    assert ordered.with_previous(empty_df, ["key"], ORDER, ["amount"]).isEmpty()
    assert ordered.with_rank(empty_df, ["key"], ORDER, "rank").isEmpty()
    assert ordered.with_position(empty_df, *ORDER).isEmpty()
    assert component_roots(empty_df, "time", "amount").isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [0, keyset.MAX_BROADCAST_BYTES])
def test_join_and_hash_handle_groups_spanning_blocks(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(keyset, "MAX_BROADCAST_BYTES", broadcast_bytes)
    numbers_by_group = {
        "short": [2, -1, 7],
        "at the edge": [BLOCK_ROWS - 1, BLOCK_ROWS],
        "far apart": [3 * BLOCK_ROWS, 2**31 - 1],
        "long": list(range(5 * BLOCK_ROWS, 0, -1)),
    }
    pairs = [
        (name, number)
        for name, numbers in numbers_by_group.items()
        for number in numbers
    ]
    df = spark.createDataFrame(pairs, "name string, number int")
    groups_df = spark.createDataFrame(
        [(name, "é") for name in [*numbers_by_group, "empty"]], ["name", "mark"]
    )

    joined_df = join_in_blocks(groups_df, df, "name", "number")
    assert collect_sorted(joined_df) == collect_sorted((*pair, "é") for pair in pairs)

    def compute_md5(numbers: list[int]) -> str:
        return hashlib.md5(
            f"[{','.join(f'é{n}' for n in sorted(numbers))}]".encode()
        ).hexdigest()

    hashed_df = json_array_md5(
        groups_df, df, "name", "number", F.concat("mark", "number")
    )
    assert collect_sorted(hashed_df) == collect_sorted(
        (name, len(numbers), compute_md5(numbers))
        for name, numbers in numbers_by_group.items()
    )


def test_component_roots_match_min_label_propagation(spark):
    rng = random.Random(2)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (7, 7),
        (400, 400),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]

    labels = {node: node for edge in edges for node in edge}
    while any(labels[left] != labels[right] for left, right in edges):
        for left, right in edges:
            labels[left] = labels[right] = min(labels[left], labels[right])

    roots_df = component_roots(spark.createDataFrame(edges, "a int, b int"), "a", "b")
    assert collect_sorted(roots_df) == collect_sorted(
        (node, root) for node, root in labels.items() if node != root
    )


def test_explode_range_handles_multi_block_and_empty_ranges(spark):
    ranges = [(-2, 2 * BLOCK_SIZE), (5, 5), (3, 2), (None, 4)]
    df = spark.createDataFrame(ranges, "first int, last int")
    exploded_df = explode_range(df, F.col("first"), F.col("last"), "n")
    assert collect_sorted(exploded_df) == collect_sorted(
        (a, b, n) for a, b in ranges[:3] for n in range(a, b + 1)
    )


@pytest.mark.parametrize("limit, is_broadcast", [(10_000, True), (10, False)])
def test_key_set_is_broadcast_only_within_size_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(keyset, "MAX_BROADCAST_BYTES", limit)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(6)
    keys = keyset.KeySet(
        session.createDataFrame([(1,), (1,), (4,), (None,)], "id long"), "id"
    )

    assert (keys.count, keys.null_count) == (3, 1)
    assert collect_sorted(keys.select_from(df)) == [(1,), (4,)]
    assert collect_sorted(keys.remove_from(df)) == [(0,), (2,), (3,), (5,)]
    assert ("Broadcast" in get_physical_plan(keys.select_from(df))) == is_broadcast


def test_ensure_min_parallelism_repartitions_only_when_needed(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(100, numPartitions=2 * parallelism)
    assert ensure_min_parallelism(df, "id") is df
    assert (
        ensure_min_parallelism(df.coalesce(1), "id").rdd.getNumPartitions()
        == parallelism
    )


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
