"""Compare estimates with exact results, including at sizes where sketches become approximate."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import DataFrame

from quayside.queries import gold_sql, quality, volume
from quayside.reports import estimates
from tests.compare import collect_sorted, connect_duckdb, collect_tuples


def assert_quantiles(
    actual_df: DataFrame, stays_by_carrier: dict[str, list[float]]
) -> None:
    rows = collect_tuples(actual_df)
    assert {row[0]: row[1] for row in rows} == {
        name: len(stays) for name, stays in stays_by_carrier.items()
    }
    for carrier, count, *values in rows:
        sorted_stays = stays_by_carrier[carrier]
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = bisect_left(sorted_stays, value) + 1
            max_rank = bisect_right(sorted_stays, value)
            assert min_rank <= max_rank, "not a stay that occurs"
            assert (
                max(min_rank - quantile * count, quantile * count - max_rank)
                <= 0.005 * count + 1
            )


def test_distinct_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    exact_sql = f"""
        SELECT if(terminal_id IS NULL, 'all', 'terminal'), coalesce(terminal_id, 'ALL'), count(*),
               count(DISTINCT gold_key), count(DISTINCT row_hash)
        FROM ({gold_sql.INTEGRATED}) GROUP BY ROLLUP (terminal_id)
    """
    expected = connect_duckdb(awkward_dir).sql(exact_sql).fetchall()
    assert collect_sorted(
        quality.approx_distinct_calls(spark, awkward_dir)
    ) == collect_sorted(expected)


def test_distinct_counts_are_within_five_percent_at_high_cardinality(spark):
    df = spark.range(400_000).selectExpr(
        "string(id % 2) AS terminal_id",
        "string(id DIV 4) AS gold_key",
        "string(id) AS row_hash",
    )
    for _, _, row_count, call_count, version_count in collect_tuples(
        estimates.estimate_distinct_calls(df)
    ):
        assert call_count == pytest.approx(100_000, rel=0.05)
        assert version_count == pytest.approx(row_count, rel=0.05)


def test_stay_quantiles_deduplicate_calls(spark, awkward_dir):
    exact_sql = """
        SELECT coalesce(carrier, 'UNKNOWN'), list_sort(list(epoch(departed_at - berthed_at) / 3600))
        FROM (SELECT DISTINCT * FROM port_calls) WHERE departed_at > berthed_at GROUP BY 1
    """
    stays_by_carrier = dict(connect_duckdb(awkward_dir).sql(exact_sql).fetchall())
    assert_quantiles(volume.approx_stay_quantiles(spark, awkward_dir), stays_by_carrier)


def test_quantile_rank_error_is_within_half_percent_for_large_carrier(spark):
    calls_df = spark.range(1, 100_001).selectExpr(
        "id AS call_id",
        "'OAK' AS carrier",
        "TIMESTAMP_NTZ '2026-01-01' AS berthed_at",
        "TIMESTAMP_NTZ '2026-01-01' + INTERVAL 1 SECOND * (id * 7919 % 100003) AS departed_at",
    )
    stay_hours = sorted(call_id * 7919 % 100003 / 3600 for call_id in range(1, 100_001))
    assert_quantiles(estimates.estimate_stay_quantiles(calls_df), {"OAK": stay_hours})
