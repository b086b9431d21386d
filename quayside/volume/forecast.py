"""Volume forecasts, backtests and prediction intervals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.times import month_number, month_start
from quayside.operators.ordered import last_per_key
from quayside.operators.ranges import explode_range
from quayside.volume.ensemble import Ensemble
from quayside.volume.history import (
    TERMINAL_MONTH_KEY,
    get_bucket_index,
    aggregate_bucket_volume,
    split_by_month,
)
from quayside.volume.origins import (
    FORTNIGHTS,
    MONTHS,
    Grain,
    origins,
    build_training_examples,
)
from quayside.workspace import materialize

# Terminals with fewer reported steps than this are not forecast.
MIN_STEPS = 12
HELD_OUT_MONTHS = 6


@dataclass(frozen=True)
class VolumeHistory:
    """Time series and forecast origin features for all terminals, up to step ``latest``."""

    series: DataFrame
    origins: DataFrame
    grain: Grain
    latest: int

    @classmethod
    def of(cls, steps_df: DataFrame, grain: Grain) -> VolumeHistory:
        """Build a history from a time series. Rows with null ``volume`` only affect ``latest``."""
        materialized_df = materialize(
            steps_df.withColumn("volume", F.col("volume").cast("double"))
        )
        series_df = materialized_df.filter(F.isnotnull("volume"))
        latest_step = materialized_df.agg(F.max("step")).first()[0] or 0
        return cls(
            series_df, materialize(origins(series_df, grain)), grain, latest_step
        )

    @classmethod
    def monthly(cls, features_df: DataFrame) -> VolumeHistory:
        """Build a monthly history from the feature table."""
        steps_df = features_df.select(
            "terminal_id",
            month_number("month").alias("step"),
            F.col("total_teu").alias("volume"),
            F.log("freight_index").alias("rate"),
            *MONTHS.indicators,
        )
        return cls.of(steps_df, MONTHS)

    def rewind(self, num_steps: int) -> VolumeHistory:
        """Return the history without its last ``num_steps`` steps."""
        cutoff_step = self.latest - num_steps
        series_df = self.series.filter(F.col("step") <= cutoff_step)
        origins_df = self.origins.filter(F.col("origin") <= cutoff_step)
        return VolumeHistory(series_df, origins_df, self.grain, cutoff_step)

    def train(self) -> Ensemble:
        """Fit the ensemble on the full history."""
        return Ensemble.fit(self.series, self.origins, self.grain)

    def present(self) -> DataFrame:
        """Return the latest origin of each terminal with at least ``MIN_STEPS`` observations."""
        eligible_df = self.origins.filter(F.col("known") >= MIN_STEPS)
        return last_per_key(eligible_df, ["terminal_id"], ["origin"])

    def future(self) -> DataFrame:
        """Return prediction inputs for every step in the forecast horizon."""
        first_step = self.latest + 1
        last_step = self.latest + self.grain.horizon
        return explode_range(
            self.present(), F.lit(first_step), F.lit(last_step), "step"
        )

    def held_out(self, num_steps: int) -> DataFrame:
        """Return the last ``num_steps`` steps with pre-cutoff features and actual ``volume``."""
        train_history = self.rewind(num_steps)
        actuals_df = self.series.select("terminal_id", "step", "volume")
        return train_history.present().join(
            actuals_df.filter(F.col("step") > train_history.latest), "terminal_id"
        )


def forecast_monthly_volume(
    history: VolumeHistory, ensemble: Ensemble | None = None
) -> DataFrame:
    """Forecast 18 months of volume per terminal, training an ensemble if none is given."""
    return (
        (ensemble or history.train())
        .predict(history.future())
        .select(
            "terminal_id",
            month_start("step").alias("month"),
            (F.col("step") - history.latest).alias("horizon"),
            "trees_teu",
            "ridge_teu",
            "forecast_teu",
        )
    )


def _get_actuals_columns() -> list[Column]:
    return [
        F.col("terminal_id"),
        month_start("step").alias("month"),
        F.col("volume").cast("long").alias("actual_teu"),
    ]


def backtest(
    history: VolumeHistory,
    ensemble: Ensemble | None = None,
    holdout_months: int = HELD_OUT_MONTHS,
) -> DataFrame:
    """Forecast the last ``holdout_months`` from earlier data, with a historical mean baseline."""
    train_history = history.rewind(holdout_months)
    baselines_df = train_history.series.groupBy("terminal_id").agg(
        F.avg("volume").alias("baseline_teu")
    )
    predictions_df = (ensemble or train_history.train()).predict(
        history.held_out(holdout_months)
    )
    comparison_df = predictions_df.join(baselines_df, "terminal_id")
    return comparison_df.select(*_get_actuals_columns(), "baseline_teu", "forecast_teu")


def compute_terminal_errors(backtest_df: DataFrame) -> DataFrame:
    """Compute MAE, RMSE and MAPE per terminal, since an overall average can mask poor forecasts."""
    error = F.abs(F.col("forecast_teu") - F.col("actual_teu"))
    return backtest_df.groupBy("terminal_id").agg(
        F.avg(error).alias("terminal_mae"),
        F.sqrt(F.avg(error * error)).alias("terminal_rmse"),
        F.avg(F.when(F.col("actual_teu") > 0, error / F.col("actual_teu"))).alias(
            "terminal_mape"
        ),
    )


def backtest_prediction_intervals(
    history: VolumeHistory, coverage: float = 0.8, holdout_months: int = HELD_OUT_MONTHS
) -> DataFrame:
    """Evaluate prediction intervals with the target ``coverage`` on the last ``holdout_months``.

    The half-width is the ``coverage`` quantile of the ensemble's absolute errors over all eligible
    training origins, up to the same horizon, scaled by each terminal's forecast and volatility.
    Calibrating on many origins prevents one unusual season from determining the width.
    """
    train_history = history.rewind(holdout_months)
    ensemble = train_history.train()
    forecast = F.col("forecast_teu")
    volume = F.col("volume")
    scale = forecast * F.col("volatility")

    origins_df = train_history.origins.filter(F.col("known") >= MIN_STEPS)
    calibration_df = ensemble.predict(
        build_training_examples(train_history.series, origins_df, holdout_months)
    )
    quantile = _compute_error_quantile(
        calibration_df, F.try_divide(F.abs(volume - forecast), scale), coverage
    )
    lower = F.greatest(forecast - scale * quantile, F.lit(0.0))
    upper = forecast + scale * quantile
    return ensemble.predict(history.held_out(holdout_months)).select(
        *_get_actuals_columns(),
        forecast,
        lower.alias("lower_teu"),
        upper.alias("upper_teu"),
        volume.between(lower, upper).alias("covered"),
    )


def _compute_error_quantile(df: DataFrame, error: Column, probability: float) -> float:
    """Compute an error quantile that, unlike an approximate sketch, is independent of row order.

    Errors are rounded to three decimals on a log scale to keep cardinality low.
    """
    binned_df = df.select(F.round(F.log1p(error), 3).alias("step")).dropna()
    return binned_df.agg(
        F.coalesce(F.expm1(F.percentile("step", probability)), F.lit(1.0))
    ).first()[0]


def build_yearly_outlook(history: VolumeHistory, forecast_df: DataFrame) -> DataFrame:
    """Sum reported and forecast volume for each terminal and year that the forecast overlaps."""
    yearly_actuals_df = history.series.groupBy(
        "terminal_id", F.year(month_start("step")).alias("year")
    ).agg(
        F.count("*").cast("int").alias("actual_months"),
        F.sum(F.col("volume").cast("long")).alias("actual_teu"),
    )
    yearly_forecast_df = forecast_df.groupBy(
        "terminal_id", F.year("month").alias("year")
    ).agg(
        F.count("*").cast("int").alias("forecast_months"),
        F.sum("forecast_teu").alias("forecast_teu"),
    )
    return (
        yearly_forecast_df.join(yearly_actuals_df, ["terminal_id", "year"], "left")
        .fillna(0)
        .selectExpr(
            *yearly_actuals_df.columns,
            "forecast_months",
            "forecast_teu",
            "actual_teu + forecast_teu AS outlook_teu",
            "actual_months + forecast_months = 12 AS is_complete",
        )
    )


def forecast_biweekly_volume(
    port_calls_df: DataFrame, terminals_df: DataFrame, origin: int | None = None
) -> DataFrame:
    """Forecast short, volatile series in two-week steps and aggregate them to 18 monthly totals.

    Halving the step size doubles the observations available for a new terminal. The forecast
    starts after month number ``origin``, which defaults to the month of the latest call.
    """
    buckets_df = aggregate_bucket_volume(port_calls_df, terminals_df)
    null_rate = F.lit(None).cast("double")
    steps_df = buckets_df.toDF("terminal_id", "step", "volume").withColumn(
        "rate", null_rate
    )
    history = VolumeHistory.of(steps_df, FORTNIGHTS)

    if origin is None:
        origin = port_calls_df.agg(F.max(month_number("berthed_at"))).first()[0]
    first_day = month_start(F.lit(origin).cast("int") + 1)
    last_day = F.last_day(F.add_months(first_day, MONTHS.horizon - 1))
    future_df = explode_range(
        history.present(),
        get_bucket_index(first_day),
        get_bucket_index(last_day),
        "step",
    )
    predictions_df = (
        history.train().predict(future_df).select("terminal_id", "step", "forecast_teu")
    )
    month_teu = F.sum("share_teu").over(Window.partitionBy(TERMINAL_MONTH_KEY))
    return (
        split_by_month(predictions_df.toDF(*buckets_df.columns))
        .filter(F.col("month").between(first_day, last_day))
        .select(
            *TERMINAL_MONTH_KEY,
            "bucket_start",
            "days",
            "bucket_teu",
            month_teu.alias("month_teu"),
        )
    )


def merge_forecasts(monthly_df: DataFrame, biweekly_df: DataFrame) -> DataFrame:
    """Return one forecast per terminal and month, preferring a terminal's biweekly forecast."""
    biweekly_totals_df = biweekly_df.groupBy(TERMINAL_MONTH_KEY).agg(
        F.lit("biweek").alias("forecast_grain"),
        F.max("month_teu").alias("forecast_teu"),
    )
    monthly_only_df = monthly_df.join(biweekly_totals_df, "terminal_id", "left_anti")
    return biweekly_totals_df.union(
        monthly_only_df.select(*TERMINAL_MONTH_KEY, F.lit("month"), "forecast_teu")
    )
