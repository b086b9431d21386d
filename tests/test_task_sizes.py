"""Tests that tasks stay small in a session created with Spark's default configuration."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession
from quayside.session import SETTINGS
from quayside.sources.tables import Table

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def plain(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for config_key in filter(session.conf.isModifiable, SETTINGS):
        session.conf.unset(config_key)
    return session


def test_max_partition_bytes_is_lowered_but_never_raised(plain, tmp_path):
    Table(plain, str(tmp_path))
    assert plain.conf.get(SPLIT_SETTING) == str(16 * 2**20)
    plain.conf.set(SPLIT_SETTING, "1MB")
    Table(plain, str(tmp_path))
    assert plain.conf.get(SPLIT_SETTING) == "1MB"


def test_huge_method_limit_defaults_to_jit_limit_unless_configured(plain, tmp_path):
    config_key = "spark.sql.codegen.hugeMethodLimit"
    Table(plain, str(tmp_path))
    assert plain.conf.get(config_key) == "8000"
    plain.conf.set(config_key, "20000")
    Table(plain, str(tmp_path))
    assert plain.conf.get(config_key) == "20000"
