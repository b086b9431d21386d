"""Volume job: publish monthly history, features, forecasts, feature importance and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.parallel import run_concurrently
from quayside.plans.gold import publish
from quayside.plans.retraining import ModelRegistry
from quayside.sources.tables import Table
from quayside.volume.explain import compute_feature_importance
from quayside.volume.features import build_feature_table
from quayside.volume.forecast import (
    VolumeHistory,
    backtest,
    forecast_biweekly_volume,
    merge_forecasts,
    forecast_monthly_volume,
    compute_terminal_errors,
)
from quayside.volume.history import get_monthly_volume


class VolumeTables:
    """Gold tables for container volume."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.monthly = Table(spark, f"{folder}/gold_monthly_container")
        self.features = Table(spark, f"{folder}/gold_ml_feature_table")
        self.forecast = Table(spark, f"{folder}/gold_forecast_output")
        self.biweekly = Table(spark, f"{folder}/gold_biweekly_forecast")
        self.by_grain = Table(spark, f"{folder}/gold_terminal_forecast")
        self.influence = Table(spark, f"{folder}/gold_explainable_ai_metrics")
        self.backtest = Table(spark, f"{folder}/gold_forecast_backtest")
        self.errors = Table(spark, f"{folder}/gold_forecast_errors")


def publish_backtest(history: VolumeHistory, tables: VolumeTables) -> DataFrame:
    """Publish the backtest predictions and per-terminal errors, and return them joined."""
    predictions = publish(backtest(history), tables.backtest)
    return predictions.join(
        publish(compute_terminal_errors(predictions), tables.errors), "terminal_id"
    )


def publish_forecasts(
    history: VolumeHistory,
    port_calls: DataFrame,
    terminals: DataFrame,
    tables: VolumeTables,
) -> DataFrame:
    """Publish the monthly, biweekly and merged per-terminal forecasts from one forecast origin."""
    forecasts = run_concurrently(
        tables.spark,
        lambda: publish(forecast_monthly_volume(history), tables.forecast),
        lambda: publish(
            forecast_biweekly_volume(port_calls, terminals, history.latest),
            tables.biweekly,
        ),
    )
    return publish(merge_forecasts(*forecasts), tables.by_grain)


def retrain_volume(registry: ModelRegistry, tables: VolumeTables) -> DataFrame:
    """Retrain on the stored features, refresh the affected forecast tables, and return scores."""
    scores = registry.put_to_use(
        VolumeHistory.monthly(tables.features.read()), tables.forecast
    )
    publish(
        merge_forecasts(tables.forecast.read(), tables.biweekly.read()), tables.by_grain
    )
    return scores


def rebuild_volume(
    reports: DataFrame,
    port_calls: DataFrame,
    freight: DataFrame,
    terminals: DataFrame,
    tables: VolumeTables,
) -> None:
    """Overwrite all volume tables."""
    monthly = publish(get_monthly_volume(reports), tables.monthly)
    features = publish(
        build_feature_table(monthly, port_calls, freight), tables.features
    )
    history = VolumeHistory.monthly(features)
    run_concurrently(
        tables.spark,
        lambda: publish_forecasts(history, port_calls, terminals, tables),
        lambda: publish(compute_feature_importance(features), tables.influence),
        lambda: publish_backtest(history, tables),
    )
