"""Per-terminal ridge regression for analysing the drivers of volume.

Each terminal is fitted independently with ``applyInArrow``. A terminal has one row per calendar
month, so group size does not grow with data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.times import month_number
from quayside.volume.features import FEATURES
from quayside.workspace import materialize

MIN_MONTHS = 12
RIDGE_PENALTY = 1.0


def fit_ridge(
    monthly_df: DataFrame, terms: Sequence[str], penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Regress ``total_teu`` on standardised ``terms`` per terminal with at least ``MIN_MONTHS``.

    Returns one row per terminal and term, plus the unpenalised ``intercept``. Missing values are
    imputed with the term's mean, and constant terms get a coefficient of 0.
    """

    def fit_terminal(table: pa.Table) -> pa.Table:
        volume = table["total_teu"].to_numpy().astype(float)
        x = np.zeros((len(volume), len(terms)))
        for i, term in enumerate(terms):
            values = table[term].to_numpy().astype(float)
            finite = np.isfinite(values)
            if finite.any() and np.ptp(values[finite]) > 0:
                x[finite, i] = (values[finite] - values[finite].mean()) / values[
                    finite
                ].std()
        gram = x.T @ x + penalty * np.eye(len(terms))
        weights = np.linalg.solve(gram, x.T @ (volume - volume.mean()))
        base_row = {
            "terminal_id": table["terminal_id"][0].as_py(),
            "months": len(volume),
        }
        coefs = zip([*terms, "intercept"], [*weights, volume.mean()])
        return pa.Table.from_pylist(
            [{**base_row, "term": t, "coefficient": c} for t, c in coefs]
        )

    coefficients_df = (
        monthly_df.select("terminal_id", "total_teu", *terms)
        .groupBy("terminal_id")
        .applyInArrow(
            fit_terminal,
            "terminal_id string, term string, coefficient double, months long",
        )
    )
    return coefficients_df.filter(F.col("months") >= MIN_MONTHS)


def compute_ridge_coefficients(features_df: DataFrame) -> DataFrame:
    """Fit per-terminal coefficients for all features and a trend, excluding months with nulls."""
    complete_df = features_df.dropna(subset=["total_teu", *FEATURES])
    return fit_ridge(
        complete_df.withColumn("trend", month_number("month")), [*FEATURES, "trend"]
    )


def compute_feature_importance(features_df: DataFrame) -> DataFrame:
    """Compute each feature's Pearson correlation with volume and its importance, per terminal.

    Importance is the feature's share of the absolute standardised coefficients.
    """
    labelled_df = materialize(features_df.filter(F.isnotnull("total_teu")))
    has_variance = F.expr("min(value) < max(value) AND min(total_teu) < max(total_teu)")
    pearson = F.try_divide(
        F.covar_pop("value", "total_teu"),
        F.stddev_pop("value") * F.stddev_pop("total_teu"),
    )
    correlations_df = (
        labelled_df.unpivot(
            ["terminal_id", "total_teu"], list(FEATURES), "feature", "value"
        )
        .filter(F.isnotnull("value"))
        .groupBy("terminal_id", "feature")
        .agg(
            F.count("*").alias("months"),
            F.when((F.count("*") >= 3) & has_variance, pearson).alias("correlation"),
        )
    )

    terminal_window = Window.partitionBy("terminal_id")
    share = F.try_divide(
        F.abs("coefficient"), F.sum(F.abs("coefficient")).over(terminal_window)
    )
    # Round so that floating-point error does not break ties between equally important features.
    importance = F.round(F.coalesce(share, F.lit(1 / len(FEATURES))), 10)
    rank = F.row_number().over(terminal_window.orderBy(F.desc("importance"), "feature"))
    return (
        fit_ridge(labelled_df, FEATURES)
        .filter(F.col("term") != "intercept")
        .select(
            "terminal_id",
            F.col("term").alias("feature"),
            importance.alias("importance"),
        )
        .withColumn("importance_rank", rank)
        .join(correlations_df, ["terminal_id", "feature"], "left")
        .fillna(0, ["months"])
        .select(*correlations_df.columns, "importance", "importance_rank")
    )
