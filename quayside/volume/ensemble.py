"""An averaging ensemble of MLlib boosted trees and ridge regression, shared by all terminals.

Both models predict a future step's volume relative to the level at the forecast origin. Each horizon
is predicted directly, so errors do not compound. Training uses each step's actual freight rate so
that market swings are not mistaken for growth; forecasting uses the last known rate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.parallel import run_concurrently
from quayside.volume.origins import Grain, build_training_examples, predictors
from quayside.workspace import materialize

TREE_SETTINGS = {
    "maxIter": 12,
    "maxDepth": 3,
    "stepSize": 0.15,
    "minInstancesPerNode": 50,
    "seed": 0,
}
RIDGE_SETTINGS = {"regParam": 0.002, "elasticNetParam": 0.0}

# Each level of each tree needs an all-to-all shuffle, so small partitions only help while there are
# few of them. Past that limit, partitions grow to full size before more are added.
EXAMPLES_PER_PARTITION = 25_000
MAX_SMALL_PARTITIONS = 48
EXAMPLES_PER_FULL_PARTITION = 500_000
MAX_TRAINING_PARTITIONS = 4000

_BASE_MODELS = ("trees", "ridge")


def get_training_partition_count(num_rows: int) -> int:
    """Return a partition count that ignores cluster size, so training is reproducible anywhere."""
    base_count = min(num_rows // EXAMPLES_PER_PARTITION + 1, MAX_SMALL_PARTITIONS)
    return min(
        max(base_count, num_rows // EXAMPLES_PER_FULL_PARTITION + 1),
        MAX_TRAINING_PARTITIONS,
    )


@dataclass(frozen=True)
class Ensemble:
    """Fitted models for one grain. An empty pipeline predicts no change from the origin's level."""

    grain: Grain
    model: PipelineModel

    @classmethod
    def fit(cls, series_df: DataFrame, origins_df: DataFrame, grain: Grain) -> Ensemble:
        """Train on every step of ``series_df`` paired with each prior origin in ``origins_df``."""
        valid_origins_df = origins_df.filter(F.col("level") > 0)
        relative_change = F.try_divide("volume", "level") - 1

        # Trees sample rows to choose splits, so fix the row order to make training deterministic.
        key_cols = ["terminal_id", "origin", "step"]
        examples_df = materialize(
            build_training_examples(series_df, valid_origins_df, grain.horizon)
            .withColumn("rate", F.col("actual_rate"))
            .select(*key_cols, *predictors(grain), relative_change.alias("label"))
            .repartition(
                get_training_partition_count(valid_origins_df.count() * grain.horizon),
                *key_cols,
            )
            .sortWithinPartitions(*key_cols)
            .drop(*key_cols)
        )
        if examples_df.isEmpty():
            return cls(grain, PipelineModel([]))

        assembler = VectorAssembler(inputCols=grain.predictors, outputCol="features")
        training_df = assembler.transform(examples_df).select("features", "label")
        base_models = run_concurrently(
            series_df.sparkSession,
            lambda: GBTRegressor(predictionCol="trees", **TREE_SETTINGS).fit(
                training_df
            ),
            lambda: LinearRegression(predictionCol="ridge", **RIDGE_SETTINGS).fit(
                training_df
            ),
        )
        return cls(grain, PipelineModel([assembler, *base_models]))

    @classmethod
    def load(cls, path: str, grain: Grain) -> Ensemble:
        """Load models written by :meth:`save`."""
        return cls(grain, PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the models to a new directory."""
        self.model.save(path)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add non-negative ``trees_teu`` and ``ridge_teu``, and their mean ``forecast_teu``."""
        scored_df = self.model.transform(df.select("*", *predictors(self.grain)))
        if not self.model.stages:
            scored_df = scored_df.withColumns(dict.fromkeys(_BASE_MODELS, F.lit(0.0)))
        volume_exprs = (
            f"round(greatest(level, 0) * greatest(1 + {model_name}, 0), 2) AS {model_name}_teu"
            for model_name in _BASE_MODELS
        )
        predictions_df = scored_df.selectExpr(*df.columns, *volume_exprs)
        return predictions_df.withColumn(
            "forecast_teu", F.expr("(trees_teu + ridge_teu) / 2")
        )
