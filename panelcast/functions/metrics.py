"""Forecast error metrics, built as plain aggregates so one pass can score any number of groups and predictors."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def abs_pct_error(label: str, prediction: str) -> Column:
    """Return ``|(label - prediction) / label|`` as a fraction, or null where the label is 0."""
    return F.abs(F.try_divide(_error(label, prediction), F.col(label)))


def mape(label: str, prediction: str) -> Column:
    """Aggregate function: return the mean absolute percentage error over rows with a nonzero label."""
    return F.avg(abs_pct_error(label, prediction))


def mse(label: str, prediction: str) -> Column:
    """Aggregate function: return the mean squared error."""
    return F.avg(_error(label, prediction) ** 2)


def _error(label: str, prediction: str) -> Column:
    return F.col(label).cast("double") - F.col(prediction)
