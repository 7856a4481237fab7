"""Test column expressions. All malformed inputs are synthetic."""

import csv
import math
import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.functions import parsing, weeks
from panelcast.functions.categories import category_flag, numeric_sort_key
from panelcast.functions.csv_lines import get_field, is_well_formed, split_fields
from panelcast.functions.metrics import mape, mse
from panelcast.functions.statistics import chi_square_p_value
from panelcast.session import temporary_settings
from panelcast.sources.readers import create_local_dataframe
from tests import samples

PARSER_CASES = {
    parsing.parse_time: {
        "07/04/2019 11:30:00 PM": datetime(2019, 7, 4, 23, 30),
        "07/04/2019 12:00:01 am": datetime(2019, 7, 4, 0, 0, 1),
        "07/04/2019 12:59:59 pM": datetime(2019, 7, 4, 12, 59, 59),
        "03/10/2019 02:30:00 AM": datetime(2019, 3, 10, 2, 30),
        "02/29/2019 01:00:00 AM": None,
        "07/04/2019 00:30:00 AM": None,
        "07/04/2019 13:30:00 PM": None,
        "07/04/2019 11:30:60 PM": None,
        "07/04/2019 11:30:00 PM ": None,
        "07/04/2019": None,
    },
    parsing.parse_date: {
        "02/29/2016": date(2016, 2, 29),
        "02/30/2016": None,
        "2/3/2016": None,
        "bad": None,
    },
    parsing.parse_leading_month: {
        "12": 12,
        "02/30/2016": 2,
        "13/01/2016": None,
        "1/2/2016": None,
        "00": None,
    },
    parsing.parse_int: {
        " +07 ": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "3.0": None,
        "7\t": None,
        "-": None,
    },
    parsing.parse_number: {
        " -3.9 ": -3.9,
        ".5": 0.5,
        "5.": 5.0,
        "1e3": 1e3,
        "1e999": None,
        "NaN": None,
        "1d": None,
    },
    parsing.parse_flag: {
        " TRUE ": True,
        "y": True,
        "1": True,
        "No": False,
        "f": False,
        "pending": None,
        "10": None,
    },
}


def evaluate(spark, expression, values, value_type="string") -> list:
    df = create_local_dataframe(
        spark, ({"value": value} for value in values), f"value {value_type}"
    )
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


def split(spark, lines) -> list:
    df = samples.make_df_from_tuples(spark, "line string", zip(lines)).withColumn(
        "fields", split_fields(F.col("line"), 3)
    )
    field_values = F.array(*(get_field("fields", position) for position in range(3)))
    return [
        row[0]
        for row in df.select(
            F.when(F.col("fields").isNotNull(), field_values)
        ).collect()
    ]


def reference_parse_number(text: str) -> float | None:
    match = re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text)
    return float(text) if match and math.isfinite(float(text)) else None


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", PARSER_CASES, ids=lambda reader: reader.__name__)
def test_parsers_accept_only_their_expected_format(spark, reader, ansi):
    cases = {**PARSER_CASES[reader], "": None, None: None}
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(zip(cases, evaluate(spark, reader, cases))) == cases


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text("0123456789.-", max_size=12) | st.text("019.-+eE fx", max_size=6),
        min_size=100,
        max_size=200,
    )
)
def test_single_and_multi_column_number_parsers_match_reference(spark, raw_values):
    raw_values = [*raw_values, "9" * 400, "-3.9", "2147483647.9", "2147483648"]
    expected_floats = [reference_parse_number(text) for text in raw_values]
    expected_ints = [
        None if n is None or not -(2**31) <= int(n) < 2**31 else int(n)
        for n in expected_floats
    ]
    assert evaluate(spark, parsing.parse_number, raw_values) == expected_floats
    assert (
        evaluate(spark, lambda _: parsing.parse_numbers(["value"])[0], raw_values)
        == expected_floats
    )
    assert (
        evaluate(
            spark,
            lambda _: parsing.parse_numbers(["value"], truncated=True)[0],
            raw_values,
        )
        == expected_ints
    )


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a ,"\\#\t\n\r\0é😀', max_size=5), min_size=3, max_size=3),
        min_size=50,
        max_size=100,
    )
)
def test_csv_fields_round_trip(spark, records):
    assert split(spark, map(samples.csv_line, records)) == [
        [text or None for text in record] for record in records
    ]


def test_only_well_formed_lines_are_split(spark):
    valid_lines = ['1,"a,b",', ",,", '"","""",x', " a , b , c "]
    malformed_lines = [
        "",
        "1,2",
        "1,2,3,4",
        '1,"2,3',
        '1,2"2,3',
        '1,"2"2,3',
        '1, "2",3',
    ]
    fields = split(spark, valid_lines + malformed_lines)
    assert [[text or "" for text in row] for row in fields[: len(valid_lines)]] == list(
        csv.reader(valid_lines)
    )
    assert fields[len(valid_lines) :] == [None] * len(malformed_lines)


def test_is_well_formed_handles_million_character_field(spark):
    field = '"' + 'a""' * 350_000
    assert evaluate(
        spark, lambda line: is_well_formed(line, 2), [f'{field}",x', f"{field},x"]
    ) == [True, False]


def test_weeks_start_on_monday_before_and_after_unix_epoch(spark):
    days = [
        date(2018, 1, 1),
        date(2018, 12, 31),
        date(2016, 1, 1),
        date(1969, 12, 28),
        date(1900, 3, 1),
    ]
    week_starts = evaluate(
        spark, lambda day: weeks.week_start(weeks.week_index(day)), days, "date"
    )
    assert week_starts == [
        date.fromordinal(day.toordinal() - day.weekday()) for day in days
    ]
    assert evaluate(spark, weeks.iso_year, days, "date") == [
        day.isocalendar().year for day in days
    ]


def test_digit_strings_sort_numerically_then_lexicographically(spark):
    expected = ["0", "00", "9", "0211", "211", "1011", "9" * 50]
    df = create_local_dataframe(
        spark, ({"beat": beat} for beat in reversed(expected)), "beat string"
    )
    assert [
        row.beat for row in df.orderBy(numeric_sort_key(F.col("beat"))).collect()
    ] == expected


def test_category_flag_requires_exact_match(spark):
    flags = evaluate(
        spark,
        lambda column: category_flag(column, ["ROBBERY"]),
        ["ROBBERY", "robbery", "ROBBERY ", None],
    )
    assert flags == [1, 0, 0, 0]


def test_chi_square_p_value_matches_closed_forms(spark):
    statistics = [0.0, 0.001, 1.0, 3.841, 40.0, 1e9]
    p_values_dof1, p_values_dof2 = (
        evaluate(
            spark, lambda x: chi_square_p_value(x, F.lit(dof)), statistics, "double"
        )
        for dof in (1, 2)
    )
    assert p_values_dof1 == pytest.approx(
        [math.erfc(math.sqrt(x / 2)) for x in statistics], rel=1e-10
    )
    assert p_values_dof2 == pytest.approx(
        [math.exp(-x / 2) for x in statistics], rel=1e-10
    )


def test_mape_skips_zero_labels(spark):
    rows = [{"y": 10, "guess": 8}, {"y": -5, "guess": -10}, {"y": 0, "guess": 3}]
    metrics = (
        create_local_dataframe(spark, rows, "y int, guess int")
        .agg(mape("y", "guess"), mse("y", "guess"))
        .first()
    )
    assert tuple(metrics) == pytest.approx((0.6, 38 / 3))
