"""Model retraining with champion/challenger selection for each terminal."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.times import month_start
from quayside.operators.parallel import run_concurrently
from quayside.plans.layers import with_computed_timestamp
from quayside.sources.tables import DatePartitionedTable, Table
from quayside.volume.ensemble import Ensemble
from quayside.volume.forecast import (
    HELD_OUT_MONTHS,
    VolumeHistory,
    backtest,
    forecast_monthly_volume,
    compute_terminal_errors,
)
from quayside.volume.origins import MONTHS

_TRIAL, _SERVED = "trial", "served"


class ModelRegistry:
    """Saved model versions and their scores.

    A version name combines the last training month with a hash of the training data. Each version
    has two variants: the trial model holds out the most recent months for evaluation, and the
    served model is trained on the full history.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.versions = Table(spark, f"{folder}/model_versions")
        self.scores = DatePartitionedTable(spark, f"{folder}/model_scores", "scored_in")
        self._at_hand: dict[tuple[str, str], Ensemble] = {}

    def retrain(self, history: VolumeHistory) -> DataFrame:
        """Register a challenger and evaluate it against the champions on the held-out months.

        Returns errors per terminal and version; ``in_use`` marks the best, with ties going to the
        newer version. A rerun overwrites the month's scores and reuses the version unless the data
        has changed.
        """
        challenger = self._register(history)
        month = month_start(F.lit(history.latest))
        candidates = {challenger}
        if self.scores.exists():
            candidates.update(self._versions(self._choices(F.col("scored_in") < month)))

        errors = (
            compute_terminal_errors(backtest(history, ensemble)).withColumn(
                "version", F.lit(version)
            )
            for version, ensemble in self._load(candidates, _TRIAL).items()
        )
        rank_window = Window.partitionBy("terminal_id").orderBy(
            "terminal_mae", F.desc("version")
        )
        scores = reduce(DataFrame.union, errors).withColumns(
            {"in_use": F.row_number().over(rank_window) == 1, "scored_in": month}
        )
        self.scores.replace_dates([f"{_month_name(history)}-01"], scores)
        return self.scores.read().filter(F.col("scored_in") == month)

    def forecast(self, history: VolumeHistory) -> DataFrame:
        """Forecast each terminal with its champion, or the latest version if never scored."""
        champions = self._choices(F.lit(True))
        latest_version = (
            self.versions.read().agg(F.max_by("version", "saved_at")).first()[0]
        )
        served_models = self._load(
            {latest_version, *self._versions(champions)}, _SERVED
        )
        forecasts = (
            forecast_monthly_volume(history, ensemble).withColumn(
                "version", F.lit(version)
            )
            for version, ensemble in served_models.items()
        )
        champion_lookup = champions.withColumnRenamed("version", "chosen")
        return (
            reduce(DataFrame.union, forecasts)
            .join(champion_lookup, "terminal_id", "left")
            .filter(F.col("version") == F.coalesce("chosen", F.lit(latest_version)))
            .drop("chosen")
        )

    def put_to_use(self, history: VolumeHistory, table: Table) -> DataFrame:
        """Retrain, write each terminal's champion forecast to ``table``, and return the scores."""
        scores = self.retrain(history)
        table.replace(with_computed_timestamp(self.forecast(history)))
        return scores

    def _register(self, history: VolumeHistory) -> str:
        version = _version_name(history)
        if version not in self._paths():
            # Save the models first so that an interrupted run never registers a partial version.
            path = f"{self.folder}/models/{version}-{uuid.uuid4().hex}"
            ensembles = run_concurrently(
                self.spark, history.rewind(HELD_OUT_MONTHS).train, history.train
            )
            for variant, ensemble in zip((_TRIAL, _SERVED), ensembles):
                ensemble.save(f"{path}/{variant}")
                self._at_hand[version, variant] = ensemble
            entry = {
                "version": F.lit(version),
                "path": F.lit(path),
                "saved_at": F.localtimestamp(),
            }
            self.versions.append(
                self.spark.range(1, numPartitions=1).withColumns(entry).drop("id")
            )
        return version

    def _paths(self) -> dict[str, str]:
        """Return the storage path of each version (one entry per retraining)."""
        if not self.versions.exists():
            return {}
        return dict(self.versions.read().select("version", "path").collect())

    def _load(self, versions: set[str], variant: str) -> dict[str, Ensemble]:
        for version in versions:
            if (version, variant) not in self._at_hand:
                path = f"{self._paths()[version]}/{variant}"
                self._at_hand[version, variant] = Ensemble.load(path, MONTHS)
        return {
            version: self._at_hand[version, variant] for version in sorted(versions)
        }

    def _choices(self, condition: Column) -> DataFrame:
        """Return each terminal's most recent champion among the scores matching ``condition``."""
        champions = self.scores.read().filter(F.col("in_use") & condition)
        return champions.groupBy("terminal_id").agg(
            F.max_by("version", "scored_in").alias("version")
        )

    @staticmethod
    def _versions(champions: DataFrame) -> set[str]:
        return {row.version for row in champions.select("version").distinct().collect()}


def _version_name(history: VolumeHistory) -> str:
    # Round so that floating-point summation noise is not mistaken for a data change.
    rounded_cols = (
        F.round(name, 6) for name in ("volume", "rate", *history.grain.indicators)
    )
    data_hash = F.zeroifnull(
        F.bit_xor(F.xxhash64("terminal_id", "step", *rounded_cols))
    )
    return (
        f"{_month_name(history)}-{history.series.agg(data_hash).first()[0] % 2**32:08x}"
    )


def _month_name(history: VolumeHistory) -> str:
    year, month = divmod(max(history.latest - 1, 12), 12)
    return f"{year:04d}-{month + 1:02d}"
