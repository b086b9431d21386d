"""Registry of all built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.queries import (
    bronze,
    changes,
    dashboard,
    gold,
    landing,
    quality,
    silver,
    streams,
    volume,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        landing,
        bronze,
        silver,
        gold,
        quality,
        dashboard,
        changes,
        streams,
        volume,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
