"""Streaming jobs over silver rows: change alerts, live schedule, live workload and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.times import hours, work_date, work_day_start
from quayside.operators.joins import lookup_join
from quayside.operators.keyset import KeySet
from quayside.plans.incremental import update_calls
from quayside.plans.layers import Gold, call_table
from quayside.reports.snapshots import LATE_AFTER_HOURS
from quayside.schedule.changes import (
    CHANGE_REASONS,
    WATCHED_FIELDS,
    build_change_history,
)
from quayside.schedule.integrated import (
    LOAD_ORDER,
    PUBLISH_ORDER,
    integrate,
    get_latest_calls,
)
from quayside.schedule.workload import WORKLOAD_INPUT
from quayside.sources.tables import MicroBatchTable, DatePartitionedTable, Table
from quayside.streaming.job import StreamJob
from quayside.workspace import materialize


class ChangeAlerts(StreamJob):
    """Raises an alert when a row changes a watched field of its call.

    Micro-batches must arrive in ascending ``parsed_at`` order, with equal timestamps in the same
    batch; out-of-order batches are rejected. State holds each call's latest row and its latest row
    from before the newest batch, so a replayed batch is compared against the same prior state.
    """

    source = "silver_schedule"

    ALERT_COLUMNS = """
        bronze_row_id row_hash gold_key change_detail current_parsed_at terminal_id
        prev_terminal_id berth prev_berth eta prev_eta etd prev_etd
    """.split()

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.alerts = MicroBatchTable(spark, f"{folder}/alerts")
        self.last_rows = call_table(spark, f"{folder}/last_rows")
        self.progress = Table(spark, f"{folder}/progress")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return integrate(stream_df).select(
            "gold_key", "eta_work_date", *LOAD_ORDER, *WATCHED_FIELDS
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(batch_df)
        self.admit(materialized_df, batch_id)
        self.raise_alerts(materialized_df, batch_id)

    def raise_alerts(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write alerts for changes within a prepared batch and against the prior state.

        ``batch_df`` is scanned several times, so it must be cheap to read.
        """
        new_df = batch_df.withColumn("batch", F.lit(batch_id))
        dates = self.last_rows.dates_of(new_df)
        state_df = self.last_rows.read_dates(dates, like=new_df)
        prev_df = get_latest_calls(state_df.filter(F.col("batch") < batch_id))
        prev_order_df = prev_df.select("gold_key", F.struct(*LOAD_ORDER).alias("last"))
        if (
            lookup_join(new_df, prev_order_df, ["gold_key"])
            .filter(F.struct(*LOAD_ORDER) < F.col("last"))
            .take(1)
        ):
            raise ValueError(
                "The batch is out of order: an earlier one has rows of the same time."
            )

        changes_df = build_change_history(
            new_df.unionByName(prev_df), [*self.ALERT_COLUMNS, "batch"]
        )
        is_watched = F.col("change_detail").isin(*CHANGE_REASONS.values())
        alerts_df = changes_df.filter(is_watched & (F.col("batch") == batch_id)).drop(
            "batch"
        )
        self.alerts.write_batch(alerts_df, batch_id)
        self.last_rows.replace_dates(
            dates, prev_df.unionByName(get_latest_calls(new_df, sift=True))
        )

    def admit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Record the ``parsed_at`` high-water mark, or raise if the batch is out of order."""
        progress_df = self.progress.read("batch long, parsed_at timestamp_ntz")
        high_water_df = progress_df.filter(F.col("batch") < batch_id).agg(
            F.max("batch"), F.max("parsed_at")
        )
        high_water_df = high_water_df.toDF(*progress_df.columns)
        if batch_df.filter(
            F.col("parsed_at") < high_water_df.select("parsed_at").scalar()
        ).take(1):
            raise ValueError(
                "The batch is out of order: it is older than one already processed."
            )
        self.progress.replace(
            high_water_df.union(batch_df.agg(F.lit(batch_id), F.max("parsed_at")))
        )

    def result(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self.alerts.read()


class LiveSchedule(StreamJob):
    """Maintains the latest published row for each call, regardless of arrival order.

    The merge uses only max and min aggregates, so replaying a batch is idempotent.
    """

    source = "silver_schedule"

    STATE_COLUMNS = """
        gold_key bronze_row_id row_hash snapshot_time first_seen terminal_id berth vessel_name eta
        etd status
    """.split()

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.calls = call_table(spark, f"{folder}/live_schedule")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        integrated_df = integrate(stream_df).withColumn(
            "first_seen", F.col("snapshot_time")
        )
        return integrated_df.select(*self.STATE_COLUMNS, "eta_work_date")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(self._merge(batch_df, sift=True))
        dates = self.calls.dates_of(updates_df)
        existing_df = self.calls.read_dates(dates, like=updates_df)
        self.calls.replace_dates(dates, self._merge(updates_df.union(existing_df)))

    @staticmethod
    def _merge(df: DataFrame, sift: bool = False) -> DataFrame:
        min_first_seen = F.min("first_seen").alias("earliest")
        merged_df = get_latest_calls(df, min_first_seen, order=PUBLISH_ORDER, sift=sift)
        return merged_df.withColumn("first_seen", F.col("earliest")).select(df.columns)

    def result(self) -> DataFrame:
        """Return the current schedule, with one row per call."""
        return self.calls.read().select(self.STATE_COLUMNS)


class LiveWorkload(StreamJob):
    """Maintains the hourly workload table, retracting each updated call's previous contribution."""

    source = "silver_schedule"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.gold = Gold(spark, folder)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return integrate(stream_df).select(WORKLOAD_INPUT)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = KeySet(get_latest_calls(batch_df, sift=True), "gold_key")
        latest_df = get_latest_calls(
            keys.rows.unionByName(self.gold.calls.read_keys(keys, batch_df))
        )
        update_calls(keys, materialize(latest_df), self.gold)

    def result(self) -> DataFrame:
        """Return one row for each terminal and hour that has workload."""
        return self.gold.hourly.read()


class SnapshotQuality(StreamJob):
    """Counts deduplicated total, invalid and late rows per terminal and work day.

    Processed rows are stored by work day, and counts are recomputed from them for the days a batch
    affects, so duplicate rows and replayed batches are never double-counted.
    """

    source = "silver_schedule"

    IDENTITY = ("bronze_row_id", "row_hash")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = DatePartitionedTable(
            spark, f"{folder}/rows_seen", "work_date", rebalance=False
        )
        self.counts = DatePartitionedTable(
            spark, f"{folder}/window_counts", "work_date"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        deadline = F.col("snapshot_time") + hours(LATE_AFTER_HOURS)
        return stream_df.select(
            *self.IDENTITY,
            "terminal_id",
            "snapshot_time",
            "is_valid",
            F.isnull("eta").alias("lacks_eta"),
            (F.col("parsed_at") > deadline).alias("is_late"),
            work_date("snapshot_time").alias("work_date"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = materialize(batch_df.distinct())
        dates = self.seen.dates_of(deduped_df)
        existing_df = self.seen.read_dates(dates, like=deduped_df)
        self.seen.append(deduped_df.join(existing_df, list(self.IDENTITY), "left_anti"))

        grouped_by_day = self.seen.read_dates(dates, like=deduped_df).groupBy(
            "terminal_id",
            work_day_start("work_date").alias("window_start"),
            "work_date",
        )
        counts_df = grouped_by_day.agg(
            F.count("*").alias("row_count"),
            F.count_if(~F.col("is_valid")).alias("invalid_rows"),
            F.count_if("lacks_eta").alias("null_eta_rows"),
            F.count_if("is_late").alias("late_rows"),
            F.max("snapshot_time").alias("last_snapshot"),
        )
        self.counts.replace_dates(dates, counts_df)

    def result(self) -> DataFrame:
        """Return the quality metrics, with one row per terminal and work day."""
        return self.counts.read().drop("work_date")
