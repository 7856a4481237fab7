"""Flags and sort keys for categorical string columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def category_flag(category: Column, values: Sequence[str]) -> Column:
    """Return 1 if the category exactly matches one of ``values``, else 0 (including for null)."""
    return F.when(category.isin(*values), 1).otherwise(0)


def numeric_sort_key(digits: Column) -> Column:
    """Return a key that sorts digit strings of any length numerically, then lexicographically (``0211``, ``211``)."""
    significant_digits = F.ltrim(digits, F.lit("0"))
    return F.struct(
        F.length(significant_digits).alias("size"),
        significant_digits.alias("number"),
        digits.alias("text"),
    )
