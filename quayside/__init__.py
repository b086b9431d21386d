"""Berth schedule analytics on Spark.

Container terminals publish hourly berth schedules, each in its own layout. This package ingests
and standardises those files, tracks vessel calls across snapshots, allocates each call's workload
to its hours at berth, and forecasts container volume.
"""

__version__ = "0.1.0"
