"""Parsing rules for incidents and service requests, shared by batch and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions import weeks
from panelcast.functions.categories import category_flag
from panelcast.functions.parsing import (
    may_parse_as,
    parse_date,
    parse_day_of_time,
    parse_flag,
    parse_int,
    parse_leading_month,
    parse_time,
    reads_true,
)
from panelcast.operators.projection import (
    has_no_null,
    select_non_null,
    with_columns_once,
)
from panelcast.sources.schemas import INCIDENTS

# The offense types that count as violent.
VIOLENT_TYPES = ("HOMICIDE", "ROBBERY", "CRIMINAL SEXUAL ASSAULT", "ASSAULT")

# A weekly cell is one week of one time series.
SERIES_KEYS = ("beat", "violent")
YEAR_WEEK = ("year", "week")
CELL_KEYS = (*SERIES_KEYS, *YEAR_WEEK)

# Raw columns needed to derive an incident's cell keys and a request's week.
CELL_INPUT_COLUMNS = ("beat", "primary_type", "incident_year", "occurred_at")
REQUEST_INPUT_COLUMNS = ("request_number", "received_date")

_PARSERS = {"timestamp_ntz": parse_time, "boolean": parse_flag, "int": parse_int}


def with_parsed_fields(incidents: DataFrame) -> DataFrame:
    """Parse the timestamp, boolean and integer columns. Unparseable values become null."""
    types = {
        name: dtype
        for name, dtype in INCIDENTS.parsed_types.items()
        if name in incidents.columns
    }
    return incidents.withColumns(
        {name: _PARSERS[dtype](F.col(name)) for name, dtype in types.items()}
    )


def stated_month(incidents: DataFrame) -> Column:
    """Return the leading month of the raw timestamp, even if the rest is malformed. The typed table stores it."""
    return (
        F.col("stated_month")
        if "stated_month" in incidents.columns
        else parse_leading_month(F.col("occurred_at"))
    )


def stored_year() -> Column:
    """Parse ``incident_year``, which does not always match the year of ``occurred_at``."""
    return parse_int(F.col("incident_year"))


def occurred_time() -> Column:
    return parse_time(F.col("occurred_at"))


def occurred_day() -> Column:
    return parse_day_of_time(F.col("occurred_at"))


def received_day() -> Column:
    return parse_date(F.col("received_date"))


def violent_flag() -> Column:
    return category_flag(F.col("primary_type"), VIOLENT_TYPES)


def filter_by_years(incidents: DataFrame, years: Sequence[int]) -> DataFrame:
    """Filter to incidents whose stored year is in ``years``, adding it as the ``year`` column."""
    candidates = incidents.filter(may_parse_as(F.col("incident_year"), years))
    return with_columns_once(candidates, year=stored_year()).filter(
        F.col("year").isin(*years)
    )


def select_arrests(incidents: DataFrame) -> DataFrame:
    """Return the stored ``year`` and the ``time`` of each incident that resulted in an arrest."""
    return select_non_null(
        incidents.filter(reads_true(F.col("arrest"))),
        year=stored_year(),
        time=occurred_time(),
    )


def select_incident_cells(incidents: DataFrame, iso_year: bool = False) -> DataFrame:
    """Return the ``CELL_KEYS`` of each incident, dropping rows with a null key.

    By default the ISO week number is paired with the stored year, so late December can share a cell with early
    January of the same year. Set ``iso_year`` to use the ISO week-numbering year instead.
    """
    return select_non_null(incidents, "beat", **_cell_key_columns(iso_year))


def with_cell(incidents: DataFrame) -> DataFrame:
    """Add a ``cell`` struct with the keys from :func:`select_incident_cells`, or null if any key is null."""
    with_keys = with_columns_once(incidents, **_cell_key_columns(iso_year=False))
    return with_keys.select(
        *incidents.columns,
        F.when(has_no_null(CELL_KEYS), F.struct(*CELL_KEYS)).alias("cell")
    )


def select_dated_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Select ``request_number``, ``columns`` and the parsed ``day``, dropping rows where any of them is null."""
    return select_non_null(requests, "request_number", *columns, day=received_day())


def year_and_week(date_col: str, iso_year: bool = False) -> list[Column]:
    """Return the ``YEAR_WEEK`` columns for a date: its calendar or ISO year, and its ISO week number."""
    year = weeks.iso_year(F.col(date_col)) if iso_year else F.year(date_col)
    return [year.alias("year"), F.weekofyear(date_col).alias("week")]


def _cell_key_columns(iso_year: bool) -> dict[str, Column]:
    year = weeks.iso_year(occurred_day()) if iso_year else stored_year()
    return {
        "violent": violent_flag(),
        "year": year,
        "week": F.weekofyear(occurred_day()),
    }
