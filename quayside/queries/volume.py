"""Container volume queries: history, features, model explainability and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.gold import publish
from quayside.plans.retraining import ModelRegistry
from quayside.plans.volume import VolumeTables, publish_backtest, publish_forecasts
from quayside.reports.estimates import estimate_stay_quantiles
from quayside.sources.inputs import read_input, read_inputs
from quayside.volume import explain, forecast, history
from quayside.volume.features import build_feature_table
from quayside.workspace import new_shared_path


def _create_volume_tables(spark: SparkSession) -> VolumeTables:
    return VolumeTables(spark, new_shared_path(spark, "volume"))


def _load_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.get_monthly_volume(read_input(spark, data_dir, "volume_reports"))


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    input_dfs = read_inputs(spark, data_dir, "port_calls", "freight_index")
    return build_feature_table(_load_monthly_volume(spark, data_dir), *input_dfs)


def _load_volume_history(spark: SparkSession, data_dir: str) -> forecast.VolumeHistory:
    return forecast.VolumeHistory.monthly(_load_features(spark, data_dir))


def gold_monthly_container(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the volume per terminal and month, from the latest revision of each report."""
    return publish(
        _load_monthly_volume(spark, data_dir), _create_volume_tables(spark).monthly
    )


def yearly_container_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume per terminal and year, with like-for-like growth."""
    return history.aggregate_yearly_volume(_load_monthly_volume(spark, data_dir))


def volume_cross_check(
    spark: SparkSession, data_dir: str, tolerance: float = 0.05
) -> DataFrame:
    """Reconcile reported monthly volumes against the totals from completed calls."""
    port_calls_df = read_input(spark, data_dir, "port_calls")
    return history.reconcile_volume(
        _load_monthly_volume(spark, data_dir), port_calls_df, tolerance
    )


def biweekly_to_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate short histories into two-week buckets, then roll the buckets up to months."""
    buckets_df = history.aggregate_bucket_volume(
        *read_inputs(spark, data_dir, "port_calls", "terminals")
    )
    return history.aggregate_buckets_to_months(buckets_df)


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of berth stay duration per carrier."""
    return estimate_stay_quantiles(read_input(spark, data_dir, "port_calls"))


def gold_ml_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ML feature table: volume, operations, freight rate and seasonality."""
    return publish(
        _load_features(spark, data_dir), _create_volume_tables(spark).features
    )


def ridge_volume_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression of monthly volume per terminal and return the coefficients."""
    return explain.compute_ridge_coefficients(_load_features(spark, data_dir))


def gold_explainable_ai_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each feature's importance and correlation with volume, per terminal."""
    importance_df = explain.compute_feature_importance(_load_features(spark, data_dir))
    return publish(importance_df, _create_volume_tables(spark).influence)


def gold_forecast_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each terminal's monthly volume forecast over an 18-month horizon."""
    forecast_df = forecast.forecast_monthly_volume(
        _load_volume_history(spark, data_dir)
    )
    return publish(forecast_df, _create_volume_tables(spark).forecast)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the ensemble on the last six months and publish its error per terminal."""
    return publish_backtest(
        _load_volume_history(spark, data_dir), _create_volume_tables(spark)
    )


def forecast_intervals(
    spark: SparkSession, data_dir: str, coverage: float = 0.8
) -> DataFrame:
    """Compute prediction intervals for monthly forecasts and evaluate them on held-out months."""
    return forecast.backtest_prediction_intervals(
        _load_volume_history(spark, data_dir), coverage
    )


def yearly_volume_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine reported and forecast months into an expected volume per terminal and year."""
    volume_history = _load_volume_history(spark, data_dir)
    return forecast.build_yearly_outlook(
        volume_history, forecast.forecast_monthly_volume(volume_history)
    )


def biweekly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast biweekly volume for terminals with short histories and roll it up to months."""
    return forecast.forecast_biweekly_volume(
        *read_inputs(spark, data_dir, "port_calls", "terminals")
    )


def terminal_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one monthly forecast per terminal, using the model for its forecast grain."""
    input_dfs = read_inputs(spark, data_dir, "port_calls", "terminals")
    return publish_forecasts(
        _load_volume_history(spark, data_dir), *input_dfs, _create_volume_tables(spark)
    )


def forecast_retraining(
    spark: SparkSession, data_dir: str, months_between: int = 12
) -> DataFrame:
    """Train at an earlier cutoff, retrain on current data, and promote the best model per terminal.

    Return one row per terminal and model version with its current error metrics. The active
    version also includes its total forecast for the next twelve months.
    """
    volume_history = _load_volume_history(spark, data_dir)
    registry = ModelRegistry(spark, new_shared_path(spark, "registry"))
    registry.retrain(volume_history.rewind(months_between))
    forecast_table = _create_volume_tables(spark).forecast
    scores_df = registry.put_to_use(volume_history, forecast_table)
    next_year_df = (
        forecast_table.read()
        .filter(F.col("horizon") <= 12)
        .groupBy("terminal_id", "version")
        .agg(F.round(F.sum("forecast_teu"), 3).alias("next_year_teu"))
    )
    return scores_df.join(next_year_df, ["terminal_id", "version"], "left")
