"""Build forecasting examples that pair the features at a forecast origin with a target step.

A series has ``terminal_id``, an integer ``step``, a non-null ``volume``, a nullable log freight
``rate``, and any indicator columns. Every row is a forecast origin whose features use only that row
and earlier ones. All predictors are relative to the terminal's own level, so a single model can be
trained across terminals of different sizes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayside.operators.ranges import explode_range
from quayside.volume.features import OPERATING_FEATURES
from quayside.volume.history import BUCKET_DAYS

# Regression terms for volume: trend, annual seasonality, a February indicator (short month and
# lunar new year), and the freight rate.
TERMS = ("years", "sin", "cos", "february", "rate")

# L2 penalty. Shrinks coefficients towards zero for short histories, where terms are collinear.
_PENALTY = 0.3


@dataclass(frozen=True)
class Grain:
    """Time grain of a series: its step frequency, forecast horizon and indicator columns.

    ``middle`` is the offset of step 0's midpoint from the start of a year, in steps.
    """

    steps_per_year: float
    middle: float
    horizon: int
    indicators: tuple[str, ...] = ()

    @property
    def year(self) -> int:
        return round(self.steps_per_year)

    @property
    def predictors(self) -> list[str]:
        return [
            *(f"{term}_change" for term in TERMS),
            "own_change",
            "surprise",
            *self.indicators,
        ]

    def calendar(self) -> dict[str, Column]:
        """Return the trend and seasonality terms, which depend only on ``step``."""
        years = (F.col("step") + self.middle) / self.steps_per_year
        return {
            "years": years,
            "sin": F.sin(years * math.tau),
            "cos": F.cos(years * math.tau),
            "february": (F.pmod(F.floor(years * 12), 12) == 1).cast("double"),
        }


MONTHS = Grain(12, middle=-0.5, horizon=18, indicators=OPERATING_FEATURES)
FORTNIGHTS = Grain(365.2425 / BUCKET_DAYS, middle=0.5, horizon=40)


def origins(series_df: DataFrame, grain: Grain) -> DataFrame:
    """Compute point-in-time features per terminal and step, renaming ``step`` to ``origin``.

    ``level`` is the trailing one-year mean volume, ``known`` the cumulative observation count,
    ``volatility`` the mean absolute step change relative to mean volume, and ``weights`` the
    terminal's ridge coefficients for ``TERMS``. Each terminal's window has one row per step.
    """
    terminal_window = Window.partitionBy("terminal_id").orderBy("step")
    expanding_window = terminal_window.rowsBetween(Window.unboundedPreceding, 0)
    year_window = terminal_window.rowsBetween(1 - grain.year, 0)
    quarter_window = terminal_window.rowsBetween(1 - grain.year // 4, 0)

    abs_change = F.abs(F.col("volume") - F.lag("volume").over(terminal_window))
    rolling_columns = ("volume", *TERMS, *grain.indicators)
    origins_df = series_df.withColumns({**grain.calendar(), "jump": abs_change}).select(
        "terminal_id",
        F.col("step").alias("origin"),
        "rate",
        F.count("*").over(expanding_window).alias("known"),
        F.try_divide(
            F.avg("jump").over(expanding_window), F.avg("volume").over(expanding_window)
        ).alias("volatility"),
        _fit_ridge_coefficients(expanding_window).alias("weights"),
        *(
            F.avg(name).over(year_window).alias(f"year_{name}")
            for name in rolling_columns
        ),
        *(
            F.avg(name).over(quarter_window).alias(f"quarter_{name}")
            for name in rolling_columns
        ),
    )
    return origins_df.withColumnRenamed("year_volume", "level")


def _fit_ridge_coefficients(window: WindowSpec) -> Column:
    """Regress volume on ``TERMS``, summing cross-products in Spark and batch-solving in NumPy."""
    num_terms, penalty = len(TERMS), _PENALTY

    @F.pandas_udf("array<double>")
    def solve(cross_products: pd.Series) -> pd.Series:
        row_idx, col_idx = np.triu_indices(num_terms + 1)
        gram = np.zeros((len(cross_products), num_terms + 1, num_terms + 1))
        gram[:, row_idx, col_idx] = gram[:, col_idx, row_idx] = np.nan_to_num(
            np.stack(cross_products)
        )
        inverse = np.linalg.pinv(
            gram[:, :num_terms, :num_terms] + penalty * np.eye(num_terms)
        )
        return pd.Series(list((inverse @ gram[:, :num_terms, num_terms:])[:, :, 0]))

    pairs = combinations_with_replacement((*TERMS, "volume"), 2)
    return solve(F.array(*(F.regr_sxy(*pair).over(window) for pair in pairs)))


def build_training_examples(
    series_df: DataFrame, origins_df: DataFrame, horizon: int
) -> DataFrame:
    """Pair each origin with every ``step`` within ``horizon`` that has an observed ``volume``.

    ``rate`` is the rate at the origin; ``actual_rate`` is the rate at the target step.
    """
    examples_df = explode_range(
        origins_df, F.col("origin") + 1, F.col("origin") + horizon, "step"
    )
    actuals_df = series_df.select(
        "terminal_id", "step", "volume", F.col("rate").alias("actual_rate")
    )
    return examples_df.join(actuals_df, ["terminal_id", "step"])


def predictors(grain: Grain) -> list[Column]:
    """Build the ``grain.predictors`` columns for an origin with a target ``step`` and its ``rate``.

    The predictors are each term's change from its trailing-year mean to the target step, the volume
    change predicted by the per-terminal regression, that regression's residual over the last
    quarter, and each indicator's recent change. The last two decay exponentially with the forecast
    horizon. Nulls are treated as zero change.
    """

    def predict_change(changes: list[Column]) -> Column:
        return sum(F.col("weights")[i] * change for i, change in enumerate(changes))

    def subtract_year_mean(term: str, value: Column) -> Column:
        return F.zeroifnull(value - F.col(f"year_{term}"))

    target_terms = {**grain.calendar(), "rate": F.col("rate")}
    target_changes = [subtract_year_mean(term, target_terms[term]) for term in TERMS]
    recent_changes = [
        subtract_year_mean(term, F.col(f"quarter_{term}")) for term in TERMS
    ]
    ratios = [
        F.try_divide(F.col("quarter_volume") - predict_change(recent_changes), "level"),
        *(F.try_divide(f"quarter_{name}", f"year_{name}") for name in grain.indicators),
    ]
    decay = F.exp((F.col("origin") - F.col("step")) / grain.steps_per_year)
    values = [
        *target_changes,
        F.zeroifnull(F.try_divide(predict_change(target_changes), "level")),
        *(F.zeroifnull((ratio - 1) * decay) for ratio in ratios),
    ]
    return [
        value.alias(name) for value, name in zip(values, grain.predictors, strict=True)
    ]
