"""Tests for the volume models, using exact solutions where available and holdout accuracy otherwise."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.parallel import run_concurrently
from quayside.plans.retraining import ModelRegistry
from quayside.plans.volume import VolumeTables, publish_forecasts
from quayside.queries import volume, volume_sql
from quayside.sources.inputs import SCHEMAS
from quayside.volume import explain, forecast
from quayside.volume.features import FEATURES, OPERATING_FEATURES
from tests.compare import assert_same_rows, collect_sorted, connect_duckdb

INDICATORS = (*OPERATING_FEATURES, "freight_index")

MODEL_QUERIES = (
    volume.ridge_volume_coefficients,
    volume.gold_explainable_ai_metrics,
    volume.gold_forecast_output,
    volume.yearly_volume_outlook,
    volume.forecast_backtest,
    volume.forecast_intervals,
    volume.biweekly_volume_forecast,
    volume.terminal_volume_forecast,
    volume.forecast_retraining,
)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def results(spark, medium_dir) -> dict:
    tasks = (
        lambda query=query: to_pandas(query(spark, medium_dir))
        for query in MODEL_QUERIES
    )
    return dict(zip(MODEL_QUERIES, run_concurrently(spark, *tasks)))


@pytest.fixture(scope="module")
def labelled(medium_dir) -> pd.DataFrame:
    """Return feature rows with non-null volume, adding ``age`` in months before the table's latest month."""
    features = (
        connect_duckdb(medium_dir)
        .sql(volume_sql.GOLD_ML_FEATURE_TABLE)
        .to_arrow_table()
        .to_pandas()
    )
    features["trend"] = [12 * month.year + month.month for month in features["month"]]
    features["age"] = features["trend"].max() - features["trend"]
    return features.dropna(subset="total_teu").sort_values("month")


@pytest.fixture(scope="module")
def made_up(spark) -> DataFrame:
    """Build synthetic features for growing seasonal terminals, plus a constant, an idle and a new one."""
    rng = random.Random(0)
    rows = []
    for month_index in range(48):
        month = date(2022 + month_index // 12, month_index % 12 + 1, 1)
        seasonal_terms = (
            math.sin(month.month * math.tau / 12),
            math.cos(month.month * math.tau / 12),
        )
        multiplier = 1 + 0.2 * seasonal_terms[0] + 0.004 * month_index
        volumes = {
            f"t{n}": round(n * 1000 * multiplier * rng.gauss(1, 0.02))
            for n in range(1, 9)
        }
        volumes |= {"constant": 500, "idle": 0, "new": 70 if month_index > 40 else None}
        null_indicators = [None] * len(INDICATORS)
        rows += (
            (terminal_id, month, teu, *null_indicators, *seasonal_terms)
            for terminal_id, teu in volumes.items()
        )
    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    return spark.createDataFrame(
        rows, f"terminal_id string, month date, total_teu long, {feature_schema}"
    )


def filter_terminals_with_full_year(features: pd.DataFrame) -> pd.DataFrame:
    return features.groupby("terminal_id").filter(lambda group: len(group) >= 12)


def test_ridge_coefficients_equal_augmented_least_squares(results, labelled):
    terms, expected = [*FEATURES, "trend"], {}
    for terminal_id, group in filter_terminals_with_full_year(
        labelled.dropna(subset=terms)
    ).groupby("terminal_id"):
        x = group[terms].astype(float)
        y = group["total_teu"]
        augmented_x = np.vstack(
            [((x - x.mean()) / x.std(ddof=0)).fillna(0), np.eye(len(terms))]
        )
        weights = np.linalg.lstsq(
            augmented_x, np.pad(y - y.mean(), (0, len(terms))), rcond=None
        )[0]
        coefficients = zip([*terms, "intercept"], [*weights, y.mean()])
        expected |= {
            (terminal_id, term, len(group)): value for term, value in coefficients
        }
    result = results[volume.ridge_volume_coefficients].set_index(
        ["terminal_id", "term", "months"]
    )
    assert result["coefficient"].to_dict() == pytest.approx(
        expected, rel=1e-7, abs=1e-7
    )


def test_feature_correlations_match_pearson_and_importances_sum_to_one(
    results, labelled
):
    result = results[volume.gold_explainable_ai_metrics].sort_values("importance_rank")
    assert set(result["terminal_id"]) == set(
        filter_terminals_with_full_year(labelled)["terminal_id"]
    )
    for terminal_id, metrics in result.groupby("terminal_id"):
        terminal_rows = labelled[labelled["terminal_id"] == terminal_id]
        feature_values = terminal_rows[metrics["feature"]].astype(float)
        pearson = feature_values.corrwith(terminal_rows["total_teu"])
        assert list(metrics["correlation"]) == pytest.approx(list(pearson))
        assert list(metrics["months"]) == list(feature_values.count())
        assert list(metrics["importance_rank"]) == list(range(1, 9))
        assert metrics["importance"].is_monotonic_decreasing
        assert metrics["importance"].sum() == pytest.approx(1)


def test_feature_importance_detects_seasonality_and_is_uniform_for_constant_volume(
    made_up,
):
    result = to_pandas(explain.compute_feature_importance(made_up)).set_index(
        ["terminal_id", "feature"]
    )
    assert result.loc[("t5", "month_sin"), "importance"] > 0.8
    assert list(result.loc["constant", "importance"]) == [1 / 8] * 8
    assert result.loc["constant", "correlation"].isna().all()
    assert "new" not in result.index


def test_forecasts_cover_eighteen_months_and_stay_near_recent_mean(results, labelled):
    result = results[volume.gold_forecast_output].sort_values("month")
    recent_means = (
        filter_terminals_with_full_year(labelled)
        .groupby("terminal_id")["total_teu"]
        .agg(lambda v: v[-12:].mean())
    )
    horizons = result.groupby("terminal_id")["horizon"].agg(list).to_dict()
    assert horizons == dict.fromkeys(recent_means.index, list(range(1, 19)))
    assert (result[["trees_teu", "ridge_teu"]] >= 0).all(axis=None)
    assert np.allclose(
        result["forecast_teu"], (result["trees_teu"] + result["ridge_teu"]) / 2
    )
    next_year_means = (
        result[result["horizon"] <= 12].groupby("terminal_id")["forecast_teu"].mean()
    )
    assert (next_year_means / recent_means).between(0.75, 1.25).mean() >= 0.9


def test_yearly_outlook_equals_actuals_plus_forecast(results, labelled):
    def sum_by_year(monthly_df: pd.DataFrame, column: str) -> pd.Series:
        grouped = monthly_df.groupby(
            ["terminal_id", pd.to_datetime(monthly_df["month"]).dt.year]
        )
        return grouped[column].sum().reindex(outlook.index, fill_value=0)

    outlook = results[volume.yearly_volume_outlook].set_index(["terminal_id", "year"])
    yearly_forecast = sum_by_year(results[volume.gold_forecast_output], "forecast_teu")
    assert np.allclose(
        outlook["outlook_teu"],
        sum_by_year(labelled, "total_teu") + yearly_forecast,
        rtol=1e-12,
    )
    assert set(outlook.groupby("terminal_id")["forecast_months"].sum()) == {18}
    assert outlook["is_complete"].equals(
        outlook.eval("actual_months + forecast_months == 12")
    )


def test_ensemble_outperforms_mean_baseline_on_holdout(results, labelled):
    result = results[volume.forecast_backtest].set_index(["terminal_id", "month"])
    train_means = (
        filter_terminals_with_full_year(labelled[labelled["age"] >= 6])
        .groupby("terminal_id")["total_teu"]
        .mean()
    )
    holdout = labelled[
        (labelled["age"] < 6) & labelled["terminal_id"].isin(train_means.index)
    ]
    actuals = holdout.set_index(["terminal_id", "month"])["total_teu"]
    assert result["actual_teu"].to_dict() == actuals.to_dict()

    per_terminal = result.groupby("terminal_id").first()
    abs_errors = (result["forecast_teu"] - result["actual_teu"]).abs()
    assert np.allclose(per_terminal["baseline_teu"], train_means)
    assert np.allclose(
        per_terminal["terminal_mae"], abs_errors.groupby("terminal_id").mean()
    )
    mse = (abs_errors**2).groupby("terminal_id").mean()
    assert np.allclose(per_terminal["terminal_rmse"] ** 2, mse)
    assert (
        abs_errors.sum()
        <= 0.5 * (result["baseline_teu"] - result["actual_teu"]).abs().sum()
    )


def test_prediction_intervals_meet_coverage_and_width_bounds(results):
    result = results[volume.forecast_intervals]
    assert len(result) == len(results[volume.forecast_backtest]) >= 50
    assert (
        result["forecast_teu"].between(result["lower_teu"], result["upper_teu"]).all()
    )
    assert result["covered"].equals(result.eval("lower_teu <= actual_teu <= upper_teu"))
    assert 0.7 <= result["covered"].mean() <= 0.9
    assert (result["upper_teu"] - result["lower_teu"]).sum() <= 0.4 * result[
        "actual_teu"
    ].sum()


def test_biweekly_forecasts_cover_full_months_and_stay_near_recent_mean(
    results, medium_dir
):
    result = results[volume.biweekly_volume_forecast]
    for (_, month), group in result.groupby(["terminal_id", "month"]):
        assert group["days"].sum() == pd.Timestamp(month).days_in_month
        assert np.allclose(
            group["month_teu"], (group["bucket_teu"] * group["days"]).sum() / 14
        )
    assert set(result.groupby("terminal_id")["month"].nunique()) == {18}

    recent_means_sql = """
        SELECT terminal_id, list_avg(list(teu ORDER BY bucket DESC)[:26])
        FROM (SELECT terminal_id, floor(epoch(berthed_at) / 86400 / 14) AS bucket, sum(teu) AS teu
              FROM (SELECT DISTINCT * FROM port_calls) JOIN terminals USING (terminal_id)
              WHERE forecast_grain = 'biweek' AND teu IS NOT NULL AND berthed_at IS NOT NULL
              GROUP BY ALL)
        GROUP BY terminal_id HAVING count(*) >= 12
    """
    recent_means = pd.Series(
        dict(connect_duckdb(medium_dir).sql(recent_means_sql).fetchall())
    )
    buckets = result.groupby(["terminal_id", "bucket_start"])["bucket_teu"].max()
    next_year_means = buckets.groupby("terminal_id").agg(lambda v: v[:26].mean())
    assert (next_year_means / recent_means).between(0.7, 1.3).all()


def test_each_terminal_uses_its_configured_forecast_grain(results):
    def get_monthly_values(query, column: str) -> dict:
        return results[query].set_index(["terminal_id", "month"])[column].to_dict()

    expected = get_monthly_values(volume.gold_forecast_output, "forecast_teu")
    expected |= get_monthly_values(volume.biweekly_volume_forecast, "month_teu")
    assert len(results[volume.terminal_volume_forecast]) == len(expected)
    assert get_monthly_values(
        volume.terminal_volume_forecast, "forecast_teu"
    ) == pytest.approx(expected)


def test_each_terminal_uses_model_version_with_lowest_mae(results):
    result = results[volume.forecast_retraining]
    active_versions = result[result["in_use"]].set_index("terminal_id").sort_index()
    assert result["version"].nunique() == 2
    assert active_versions["terminal_mae"].equals(
        result.groupby("terminal_id")["terminal_mae"].min()
    )
    assert result["next_year_teu"].notna().equals(result["in_use"])


def test_backtest_does_not_leak_holdout_data(spark, made_up):
    is_holdout = F.col("month") >= date(2025, 7, 1)
    perturbed_df = made_up.withColumns(
        {
            name: F.when(is_holdout, 9).otherwise(F.col(name))
            for name in ("total_teu", *INDICATORS)
        }
    )

    def run_backtest(features: DataFrame) -> pd.DataFrame:
        result = to_pandas(forecast.backtest(forecast.VolumeHistory.monthly(features)))
        return result.set_index(["terminal_id", "month"]).sort_index()

    original, perturbed = run_concurrently(
        spark, lambda: run_backtest(made_up), lambda: run_backtest(perturbed_df)
    )
    assert original["forecast_teu"].equals(perturbed["forecast_teu"])
    assert (
        original.loc["t1":"t8"].eval("forecast_teu / actual_teu") - 1
    ).abs().mean() < 0.05
    assert set(original.loc["idle", "forecast_teu"]) == {0}


def test_freight_rate_cycle_is_not_extrapolated_as_trend(made_up):
    # The freight rate triples over three years and then reverts; volume tracks the rate.
    elapsed_months = F.months_between("month", F.lit(date(2022, 1, 1)))
    freight_rate = 1000 + 2000 * F.greatest(
        F.least(elapsed_months / 36, (41 - elapsed_months) / 5), F.lit(0)
    )
    volumes = F.round(F.col("total_teu") * F.pow(freight_rate / 1000, 0.2)).cast("long")
    cyclical_df = made_up.where("terminal_id LIKE 't_'").withColumns(
        {"freight_index": freight_rate, "total_teu": volumes}
    )
    result = to_pandas(forecast.backtest(forecast.VolumeHistory.monthly(cyclical_df)))
    assert result["forecast_teu"].sum() == pytest.approx(
        result["actual_teu"].sum(), rel=0.05
    )


def test_all_zero_history_produces_zero_forecast(made_up):
    history = forecast.VolumeHistory.monthly(made_up.where("terminal_id = 'idle'"))
    assert (
        collect_sorted(forecast.forecast_monthly_volume(history).select("forecast_teu"))
        == [(0.0,)] * 18
    )


def test_saved_model_version_is_reused_across_runs(spark, made_up, tmp_path):
    history = forecast.VolumeHistory.monthly(made_up)
    first_registry = ModelRegistry(spark, str(tmp_path))
    second_registry = ModelRegistry(spark, str(tmp_path))
    scores = first_registry.retrain(history).toArrow()
    assert_same_rows(second_registry.retrain(history), scores)
    assert_same_rows(
        second_registry.forecast(history), first_registry.forecast(history)
    )
    assert collect_sorted(
        second_registry.versions.read().select(F.left("version", F.lit(7)))
    ) == [("2025-12",)]
    assert_same_rows(
        second_registry.forecast(history).drop("version"),
        forecast.forecast_monthly_volume(history),
    )

    revised_df = made_up.withColumn(
        "total_teu", F.expr("total_teu + if(month = '2023-01-01', 9, 0)")
    )
    second_registry.retrain(forecast.VolumeHistory.monthly(revised_df))
    assert second_registry.versions.read().select("version").distinct().count() == 2


def test_exponential_growth_is_extrapolated_to_end_of_horizon(made_up):
    base_teu = F.substring("terminal_id", 2, 1).cast("int") * 1000
    expected_teu = base_teu * F.pow(
        F.lit(1.06), F.months_between("month", F.lit(date(2022, 1, 1)))
    )
    growth_df = made_up.where("terminal_id LIKE 't_'").withColumn(
        "total_teu", F.round(expected_teu)
    )
    final_month_df = forecast.forecast_monthly_volume(
        forecast.VolumeHistory.monthly(growth_df)
    ).where("horizon = 18")
    assert (
        collect_sorted(final_month_df.select(F.col("forecast_teu") / expected_teu))
        == [(pytest.approx(1, abs=0.1),)] * 8
    )


def test_both_grains_forecast_the_same_months_when_reports_lag_calls(
    spark, made_up, tmp_path
):
    berth_times = (datetime(2026, 1, 20) - timedelta(weeks=week) for week in range(40))
    rows = [
        {"call_id": call_id, "terminal_id": "t1", "berthed_at": berthed_at, "teu": 100}
        for call_id, berthed_at in enumerate(berth_times)
    ]
    calls = spark.createDataFrame(rows, SCHEMAS["port_calls"])
    terminals = spark.createDataFrame(
        [("t1", "biweek")], ["terminal_id", "forecast_grain"]
    )
    history = forecast.VolumeHistory.monthly(
        made_up.where("terminal_id IN ('t1', 't2')")
    )
    result = publish_forecasts(
        history, calls, terminals, VolumeTables(spark, str(tmp_path))
    )
    assert collect_sorted(
        result.groupBy("forecast_grain").agg(F.min("month"), F.max("month"))
    ) == [(grain, date(2026, 1, 1), date(2027, 6, 1)) for grain in ("biweek", "month")]
