"""Tests for partitioning the training data of the volume models."""

from __future__ import annotations

import pytest

from quayside.volume.ensemble import get_training_partition_count


@pytest.mark.parametrize(
    "examples, partitions", [(0, 1), (900_000, 37), (9_000_000, 48), (54_000_000, 109)]
)
def test_partition_count_scales_with_training_set_size(examples, partitions):
    assert get_training_partition_count(examples) == partitions
