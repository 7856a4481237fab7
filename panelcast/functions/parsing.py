"""Strict parsers for string values in the source exports.

Each parser returns null for malformed input. None of them raises, and none depends on the session's
ANSI mode or time zone. Values are validated against patterns because Spark's casts are more permissive
than the export formats, accepting ``1f`` or ``0x1p3`` as a number, for example.

Non-string columns, such as those in tables written by the load jobs, pass through without being parsed.
"""

import sys
from collections.abc import Callable, Sequence
from functools import reduce, wraps
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = r"[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}"
_DATE = rf"\A{_DAY}\z"
_TIME = rf"\A{_DAY} (?:0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm]\z"
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER_CHARACTERS = ".-0123456789+eE "
# No exponent, and too few digits to overflow a double.
_PLAIN_DECIMALS = r"\A[-.0-9]{0,308}+\z"
_TRUE = r"(?i)\A *+(?:true|t|yes|y|1) *+\z"
_FALSE = r"(?i)\A *+(?:false|f|no|n|0) *+\z"
_MAX_SUBSTRING_TESTS = 8
_MONTHS = [f"{month:02d}" for month in range(1, 13)]

Reader = Callable[[Column], Column]


def _if_string_type(value: Column, if_string: Column, otherwise: Column) -> Column:
    """Branch on whether ``value`` is a string. Catalyst resolves the type at plan time and prunes the unused branch."""
    return F.when(F.typeof(value) == "string", if_string).otherwise(otherwise)


def _string_parser(result_type: str) -> Callable[[Reader], Reader]:
    """Return a decorator that applies a parser to string columns and casts other columns to ``result_type``."""

    def decorator(parser: Reader) -> Reader:
        return wraps(parser)(
            lambda value: _if_string_type(
                value, parser(value.cast("string")), value.try_cast(result_type)
            )
        )

    return decorator


@_string_parser("date")
def parse_date(text: Column) -> Column:
    """Parse ``MM/dd/yyyy`` as a date."""
    return F.when(text.rlike(_DATE), _to_iso_date(text).try_cast("date"))


@_string_parser("timestamp_ntz")
def parse_time(text: Column) -> Column:
    """Parse ``MM/dd/yyyy hh:mm:ss AM`` as a timestamp without time zone; 12 AM is hour 0."""
    pm_offset = F.when(text.substr(21, 1).isin("P", "p"), 12).otherwise(0)
    hour = text.substr(12, 2).try_cast("int") % 12 + pm_offset
    iso_time = F.concat(
        _to_iso_date(text), F.lit(" "), hour.cast("string"), text.substr(14, 6)
    )
    return F.when(text.rlike(_TIME), iso_time.try_cast("timestamp_ntz"))


@_string_parser("date")
def parse_day_of_time(text: Column) -> Column:
    """Parse the date from a string in :func:`parse_time` format, without the cost of building the timestamp."""
    return F.when(text.rlike(_TIME), _to_iso_date(text).try_cast("date"))


def parse_leading_month(text: Column) -> Column:
    """Parse the first two characters as a month from ``01`` to ``12``, ignoring the rest."""
    month = text.cast("string").substr(1, 2)
    return _if_string_type(
        text,
        F.when(month.isin(_MONTHS), month.try_cast("int")),
        F.month(text.try_cast("date")),
    )


@_string_parser("int")
def parse_int(text: Column) -> Column:
    """Parse an optional sign and digits as a 32-bit integer, ignoring surrounding spaces."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def may_parse_as(text: Column, values: Sequence[int]) -> Column:
    """Match every string that :func:`parse_int` parses as one of ``values``, allowing a few false positives.

    Unlike a filter on the parsed value, this predicate is pushed down to the Parquet scan, which skips row groups
    with no dictionary match. For long value lists, the last digit is dropped to keep the predicate cheap.
    """
    substrings = {str(abs(value)) for value in values}
    if len(substrings) > _MAX_SUBSTRING_TESTS:
        substrings = {digits[:-1] for digits in substrings}
    contains_any = reduce(
        or_,
        (text.cast("string").contains(digits) for digits in sorted(substrings)),
        F.lit(False),
    )
    return _if_string_type(text, contains_any, text.try_cast("int").isin(*values))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal with optional sign and exponent as a double, ignoring surrounding spaces."""
    return _finite_or_null(_parse_double(text))


def parse_numbers(columns: Sequence[str], truncated: bool = False) -> Column:
    """Apply :func:`parse_number`, and optionally :func:`truncate`, to many columns and return a single array.

    Nearly every row contains only short, plain decimals, so one regex match on the concatenated values enables a fast
    path of direct casts. Validating each column in a separate expression would also make the generated Java method too
    long for the JIT compiler, and the scan three times as slow.
    """
    cast_template = (
        "try_cast(try_cast(`{}` AS DOUBLE) AS INT)"
        if truncated
        else "try_cast(`{}` AS DOUBLE)"
    )
    fast_path = F.expr(
        f"array({', '.join(cast_template.format(name) for name in columns)})"
    )
    columns_sql = ", ".join(f"`{name}`" for name in columns)
    validated = F.transform(
        F.transform(F.expr(f"array({columns_sql})"), _parse_double),
        truncate if truncated else _finite_or_null,
    )
    all_plain_decimals = _if_string_type(
        F.col(columns[0]),
        F.expr(f"concat({columns_sql})").rlike(_PLAIN_DECIMALS),
        F.lit(False),
    )
    return F.when(all_plain_decimals, fast_path).otherwise(validated)


def truncate(number: Column) -> Column:
    """Truncate a number toward zero, returning null on 32-bit integer overflow."""
    return number.try_cast("int")


@_string_parser("boolean")
def parse_flag(text: Column) -> Column:
    """Parse ``true t yes y 1`` and ``false f no n 0`` as a boolean, ignoring case and surrounding spaces."""
    return F.when(text.rlike(_FALSE), False).when(reads_true(text), True)


@_string_parser("boolean")
def reads_true(text: Column) -> Column:
    """Check whether :func:`parse_flag` parses the string as true."""
    return text.rlike(_TRUE)


def is_digits(text: Column, max_length: int | None = None) -> Column:
    """Check whether the string is non-empty and contains only the digits 0-9."""
    return text.rlike(rf"\A[0-9]{{1,{max_length or ''}}}+\z")


def _to_iso_date(text: Column) -> Column:
    return F.concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))


@_string_parser("double")
def _parse_double(text: Column) -> Column:
    return F.when(
        F.ltrim(text, F.lit(_NUMBER_CHARACTERS)) == "", text.try_cast("double")
    )


def _finite_or_null(number: Column) -> Column:
    return F.when(number.between(-sys.float_info.max, sys.float_info.max), number)
