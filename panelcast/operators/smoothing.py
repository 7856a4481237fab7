"""Simple exponential smoothing with a per-series grid search over the smoothing factor."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.statistics import round_statistic


def fit_exponential_smoothing(
    df: DataFrame, keys: Sequence[str], series: str, alphas: Sequence[float]
) -> DataFrame:
    """For each key, return the ``alpha`` with the lowest one-step-ahead error, its ``mse`` and the next ``forecast``.

    The level is initialized to the first value of the ``series`` array. It serves as the prediction for each
    subsequent value and is then updated with smoothing factor ``alpha``. Ties are broken by the smallest ``alpha``.
    A series with a single value has a null ``mse``.
    """
    alpha = F.col("alpha")
    num_steps = F.size(series) - 1

    def update_state(state: Column, value: Column) -> Column:
        residual = value - state["level"]
        level = alpha * value + (1 - alpha) * state["level"]
        return F.struct(
            level.alias("level"),
            (state["squares"] + residual * residual).alias("squares"),
        )

    def finalize_fit(state: Column) -> Column:
        mse = round_statistic(F.try_divide(state["squares"], num_steps))
        return F.struct(
            mse.alias("mse"), alpha, round_statistic(state["level"]).alias("forecast")
        )

    initial_state = F.struct(
        F.get(series, 0).cast("double").alias("level"), F.lit(0.0).alias("squares")
    )
    fit = F.aggregate(
        F.slice(series, 2, num_steps), initial_state, update_state, finalize_fit
    )
    alpha_grid = df.select(*keys, series, F.explode(F.lit(list(alphas))).alias("alpha"))
    return (
        alpha_grid.groupBy(*keys)
        .agg(F.min(fit).alias("_best"))
        .select(*keys, "_best.*")
    )
