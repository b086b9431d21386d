"""Tests for key sets that are too large to broadcast."""

from __future__ import annotations

import pytest

from quayside.operators import keyset
from tests.compare import collect_sorted, get_physical_plan


@pytest.mark.parametrize("size, is_shuffled", [(400, False), (20_000, True)])
def test_large_key_set_filters_exactly_and_shuffles_only_as_fallback(
    spark, monkeypatch, size, is_shuffled
):
    monkeypatch.setattr(keyset, "MAX_BROADCAST_BYTES", 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [(label, key) for key in (None, *range(size)) for label in "aab"]
    df = session.createDataFrame(rows, "copy string, id int")
    target_ids = range(300)
    keys_df = session.createDataFrame(
        [(key,) for key in (None, *target_ids)], "id long"
    )
    key_set = keyset.KeySet(keys_df, "id")

    matched_df = key_set.select_from(df)
    unmatched_df = key_set.remove_from(df)
    assert [
        ") Exchange" in get_physical_plan(result_df)
        for result_df in (matched_df, unmatched_df)
    ] == [is_shuffled] * 2
    assert collect_sorted(matched_df) == collect_sorted(
        row for row in rows if row[1] in target_ids
    )
    assert collect_sorted(unmatched_df) == collect_sorted(
        row for row in rows if row[1] not in target_ids
    )
    assert collect_sorted(
        key_set.select_from(df.toDF("copy", "other"), "other")
    ) == collect_sorted(matched_df)
