"""Consecutive, Monday-based week indexes that reduce calendar arithmetic to integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1970-01-01 was a Thursday, three days after the start of its week.
_EPOCH_WEEKDAY = 3


def week_index(day: Column) -> Column:
    """Return the number of weeks between the week of 1970-01-01 and the week of ``day``."""
    return F.floor((F.unix_date(day) + _EPOCH_WEEKDAY) / 7).cast("int")


def week_start(index: Column) -> Column:
    """Return the Monday of the week with the given :func:`week_index`."""
    return F.date_from_unix_date(index * 7 - _EPOCH_WEEKDAY)


def iso_year(day: Column) -> Column:
    """Return the ISO week-numbering year of ``day``."""
    return F.extract(F.lit("YEAROFWEEK"), day)
