"""Parsing and validation rules for trade bars, shared by batch and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.parsing import parse_int, parse_number
from panelcast.operators.projection import drop_null_rows, with_columns_once
from panelcast.sources.schemas import SIGNALS, TRADE_BARS

# Number of consecutive bars of a trade per block. The last bar in a block is its closing bar.
BLOCK_SIZE = 10

MEASURES = ("profit", *SIGNALS)


def bar_year() -> Column:
    return parse_int(F.col("time_stamp").substr(1, 4))


def bar_month() -> Column:
    return parse_int(F.col("time_stamp").substr(6, 2))


def bar_day() -> Column:
    """Parse the leading ``yyyy-MM-dd`` of ``time_stamp``, returning null if it is not a valid date."""
    day = F.col("time_stamp").substr(1, 10)
    return F.when(
        day.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), day.try_cast("date")
    )


def signal_columns(array_col: str) -> list[str]:
    """Return SQL expressions that expand an array of signals into one column per signal."""
    return [
        f"get({array_col}, {position}) AS {name}"
        for position, name in enumerate(SIGNALS)
    ]


def with_numeric_profit(bars: DataFrame) -> DataFrame:
    """Parse ``bar_num`` and ``profit`` as numbers. Unparseable values become null."""
    return with_columns_once(
        bars, bar_num=parse_int(F.col("bar_num")), profit=parse_number(F.col("profit"))
    )


def is_typed_bar_table(bars: DataFrame) -> bool:
    """Return whether ``bars`` is the typed table, which holds only valid bars and is partitioned by ``period``."""
    return "period" in bars.columns and dict(bars.dtypes)["profit"] == "double"


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Parse ``bar_num`` and ``profit`` as numbers, dropping bars where parsing fails or any column is null.

    Duplicates are retained. ``profit_text`` holds the raw profit value.
    """
    with_profit_text = bars.withColumn("profit_text", F.col("profit").cast("string"))
    if is_typed_bar_table(bars):
        return with_profit_text
    return drop_null_rows(
        with_numeric_profit(drop_null_rows(with_profit_text, TRADE_BARS.columns)),
        ["bar_num", "profit"],
    )


def build_profit_series(bars: DataFrame) -> DataFrame:
    """Return ``(trade_id, bar_num, profit)`` from :func:`filter_valid_bars`, deduplicated to each bar's max profit."""
    return (
        filter_valid_bars(bars)
        .groupBy("trade_id", "bar_num")
        .agg(F.max("profit").alias("profit"))
    )
