"""Correlation and chi-square expressions that return null instead of raising when the result is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statistics are reported and ranked at this precision, so that floating-point noise cannot reorder ties.
DECIMALS = 9

_FIXED_POINT_SCALE = 1e6
_MAX_FIXED_POINT_AMOUNT = 1e9


def round_statistic(value: Column) -> Column:
    """Round a statistic to the reporting precision."""
    return F.round(value, DECIMALS)


def to_fixed_point_parts(amount: Column) -> tuple[Column, Column]:
    """Split an amount into fixed-point units (millionths) and a remainder, to be summed separately.

    With up to six decimal places the remainder is 0, so the sum is exact and independent of row order.
    """
    units = F.when(
        F.abs(amount) < _MAX_FIXED_POINT_AMOUNT, F.rint(amount * _FIXED_POINT_SCALE)
    ).otherwise(0.0)
    return units, amount - units / _FIXED_POINT_SCALE


def from_fixed_point_parts(units: Column, remainder: Column) -> Column:
    return units / _FIXED_POINT_SCALE + remainder


def array_sum(values: Column) -> Column:
    """Return the sum of an array as a double, or null if any element is null."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def dot(first: Column, second: Column) -> Column:
    """Return the dot product of two equal-length arrays."""
    return array_sum(F.zip_with(first, second, lambda a, b: a * b))


def pearson(x: Column, y: Column) -> Column:
    """Aggregate function: return the Pearson correlation of two non-null columns, or null if either is constant."""
    return F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail p-value of a chi-square ``statistic`` with ``dof`` degrees of freedom.

    Spark SQL has no distribution functions, so this calls Commons Math, which ships with Spark for MLlib.
    """
    gamma_class = F.lit("org.apache.commons.math3.special.Gamma")
    p_value = F.java_method(
        gamma_class, F.lit("regularizedGammaQ"), dof / 2, statistic / 2
    )
    return F.when(statistic.isNotNull() & dof.isNotNull(), p_value.cast("double"))


def uniform_test(counts: Column) -> Column:
    """Return the chi-square ``(statistic, dof)`` of an array of counts against a uniform distribution."""
    return goodness_of_fit_test(counts, F.array_repeat(F.lit(1), F.size(counts)))


def goodness_of_fit_test(counts: Column, weights: Column) -> Column:
    """Return the chi-square ``(statistic, dof)`` of ``counts`` against ``weights`` rescaled to the same total."""
    return _paired_test(counts, weights, _chi_square_statistic(counts, weights))


def independence_test(first: Column, second: Column) -> Column:
    """Return the chi-square ``(statistic, dof)`` of the contingency table whose rows are the two arrays.

    The statistic is null if any row or column of the table sums to 0.
    """
    pooled = F.zip_with(first, second, lambda a, b: a + b)
    return _paired_test(
        first,
        second,
        _chi_square_statistic(first, pooled) + _chi_square_statistic(second, pooled),
    )


def _chi_square_statistic(counts: Column, weights: Column) -> Column:
    expected_counts = F.transform(
        weights,
        lambda weight: F.try_divide(weight * array_sum(counts), array_sum(weights)),
    )
    return array_sum(
        F.zip_with(
            counts,
            expected_counts,
            lambda obs, exp: F.try_divide((obs - exp) ** 2, exp),
        )
    )


def _paired_test(first: Column, second: Column, statistic: Column) -> Column:
    is_defined = (F.size(first) > 1) & (F.size(first) == F.size(second))
    return F.when(
        is_defined,
        F.struct(statistic.alias("statistic"), (F.size(first) - 1).alias("dof")),
    )
