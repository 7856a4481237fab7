"""Per-group ridge regression, fitted in a single pass over the data."""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from panelcast.functions.statistics import dot
from panelcast.operators.comoments import compute_comoments
from panelcast.sources.readers import create_local_dataframe


def fit_ridge(
    train_df: DataFrame,
    group_col: str,
    features: Column,
    label_col: str,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit one ridge model per group and return its ``row_cnt``, ``intercept`` and ``weights``.

    Intended for a small number of groups, such as backtest folds. Each model minimises the mean squared error plus
    ``penalty`` times the sum of squared weights, on the unscaled ``features`` array. The intercept is not penalised.
    The solution is closed-form, so it does not depend on a seed.
    """
    values = F.array_append(
        features.cast("array<double>"), F.col(label_col).cast("double")
    )
    models = [
        {
            group_col: moments.group,
            "row_cnt": moments.row_cnt,
            **_solve(moments, penalty),
        }
        for moments in compute_comoments(train_df, values, F.col(group_col)).collect()
    ]
    schema = f"{group_col} int, row_cnt bigint, intercept double, weights array<double>"
    return create_local_dataframe(train_df.sparkSession, models, schema)


def ridge_prediction(features: Column) -> Column:
    """Return the prediction expression for rows already joined with their group's model."""
    return F.col("intercept") + dot(features, F.col("weights"))


def _solve(moments: Row, penalty: float) -> dict:
    means = np.array(moments.means)
    covariance = (
        np.reshape(moments.products, (len(means), len(means))) / moments.row_cnt
    )
    weights = np.linalg.solve(
        covariance[:-1, :-1] + penalty * np.eye(len(means) - 1), covariance[:-1, -1]
    )
    return {
        "intercept": float(means[-1] - means[:-1] @ weights),
        "weights": weights.tolist(),
    }
