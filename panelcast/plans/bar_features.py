"""Trade bar features for the profit model, and summary statistics for blocks, trades and signals."""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import query
from panelcast.functions.parsing import parse_number, parse_numbers, truncate
from panelcast.functions.statistics import round_statistic
from panelcast.operators.blocks import (
    SUMMARY_COLUMNS,
    attach_previous_block,
    block_index,
    block_totals,
    summarize_closed_blocks,
)
from panelcast.operators.comoments import compute_comoments
from panelcast.operators.projection import drop_null_rows, with_columns_once
from panelcast.operators.sequences import (
    RangeAggregate,
    path_summaries,
    with_range_aggregates,
)
from panelcast.operators.sketches import quantile_cuts
from panelcast.plans.bars import (
    BLOCK_SIZE,
    MEASURES,
    bar_month,
    bar_year,
    is_typed_bar_table,
    filter_valid_bars,
    build_profit_series,
    signal_columns,
)
from panelcast.sources.readers import load
from panelcast.sources.schemas import SIGNALS, TRADE_BARS
from panelcast.sources.workspace import new_temp_path
from panelcast.sources.writers import write_table

# Number of bins a random forest uses to discretize each feature.
FOREST_BINS = 32


def aggregate_block_profits(
    valid_bars: DataFrame, size: int = BLOCK_SIZE, with_text: bool = False
) -> DataFrame:
    """Compute mergeable profit aggregates per block of valid bars, optionally with the lexicographic min and max."""
    text_aggs = [
        F.min("profit_text").alias("text_min"),
        F.max("profit_text").alias("text_max"),
    ]
    return block_totals(
        valid_bars,
        ["trade_id"],
        "bar_num",
        "profit",
        size,
        text_aggs if with_text else (),
    )


def summarize_blocks(
    bars: DataFrame, size: int = BLOCK_SIZE, with_text: bool = False
) -> DataFrame:
    """Compute the last, mean, min and max profit of every block that has a valid closing bar.

    ``with_text`` adds ``text_min`` and ``text_max``, the lexicographic min and max of the raw profit strings.
    """
    summaries = summarize_closed_blocks(
        aggregate_block_profits(filter_valid_bars(bars), size, with_text)
    )
    text_cols = ["text_min", "text_max"] if with_text else []
    return summaries.select(
        "trade_id",
        "block_index",
        F.col("row_cnt").alias("bar_cnt"),
        *SUMMARY_COLUMNS,
        *text_cols,
    )


def parsed_bars(
    valid_bars: DataFrame,
    size: int = BLOCK_SIZE,
    truncated: bool = True,
    years: range | None = None,
) -> DataFrame:
    """Parse ``year`` and ``month`` for all valid bars, and a ``signals`` array for those eligible as model input.

    A bar is eligible if it follows its trade's first block and falls within ``years``. Other bars get null
    ``signals`` to avoid the parsing cost.
    """
    is_eligible = F.col("bar_num") > size
    if years is not None:
        is_eligible &= F.col("year").between(years.start, years.stop - 1)
    with_dates = with_columns_once(valid_bars, year=bar_year(), month=bar_month())
    parsed = with_columns_once(
        with_dates, signals=F.when(is_eligible, parse_numbers(SIGNALS, truncated))
    )
    return parsed.select(
        "trade_id", "bar_num", "year", "month", "signals", "profit", "profit_text"
    )


def build_base_features(parsed: DataFrame, size: int = BLOCK_SIZE) -> DataFrame:
    """Build row-level features for the eligible bars in the output of :func:`parsed_bars`."""
    eligible = drop_null_rows(parsed, ["signals"]).withColumn(
        "block_index", block_index(F.col("bar_num"), size)
    )
    return eligible.select(
        "trade_id", "block_index", "bar_num", "year", "month", "signals", "profit"
    )


def join_previous_block_summary(
    base_features: DataFrame, summaries: DataFrame, truncated: bool = True
) -> DataFrame:
    """Join the previous block's summary to :func:`build_base_features` output and expand the signals into columns."""
    profit_cols = [*SUMMARY_COLUMNS, "profit"]
    passthrough_cols = [
        name
        for name in base_features.columns
        if name not in ("block_index", "signals", "profit")
    ]
    joined = attach_previous_block(base_features, summaries, ["trade_id"])
    features = joined.selectExpr(
        *passthrough_cols, *signal_columns("signals"), *profit_cols
    )
    return (
        features.withColumns({name: truncate(F.col(name)) for name in profit_cols})
        if truncated
        else features
    )


def build_profit_features(
    bars: DataFrame,
    size: int = BLOCK_SIZE,
    truncated: bool = True,
    extremes: Literal["numeric", "text"] = "numeric",
    years: range | None = None,
) -> DataFrame:
    """Return each bar after its trade's first block, with its signals and the previous block's profit summary.

    The summary is null if that block's closing bar is missing. ``truncated`` truncates all amounts to integers after
    aggregation. ``extremes="text"`` selects ``p_min`` and ``p_max`` lexicographically, for comparison with legacy
    results computed on untyped columns. ``years`` filters the bars but not their summaries, since a block may begin
    in an earlier year.

    Raw input is validated and parsed once, then materialized as a table in the shared directory. The summaries read
    three columns from that table.
    """
    valid = filter_valid_bars(bars)
    with_text = extremes == "text"
    if is_typed_bar_table(bars):
        if with_text:
            raise ValueError(
                "The typed bars no longer have their profits as text; use the raw bars."
            )
        inputs = parsed_bars(
            valid if years is None else valid.filter(_year_partition_filter(years)),
            size,
            truncated,
            years,
        )
    else:
        parsed = parsed_bars(valid, size, truncated, years).drop(
            *([] if with_text else ["profit_text"])
        )
        valid = inputs = write_table(
            parsed, new_temp_path(bars.sparkSession, "parsed-bars")
        )

    summaries = summarize_closed_blocks(
        aggregate_block_profits(valid, size, with_text=with_text)
    )
    if with_text:
        summaries = summaries.withColumns(
            {
                f"p_{stat}": parse_number(F.col(f"text_{stat}"))
                for stat in ("min", "max")
            }
        )
    return join_previous_block_summary(
        build_base_features(inputs, size), summaries, truncated
    )


def _year_partition_filter(years: range) -> Column:
    """Build a partition pruning predicate for the typed bar table, retaining partitions with an unknown year."""
    year = F.col("period").substr(1, 4).try_cast("int")
    return year.isNull() | year.between(years.start, years.stop - 1)


def build_trailing_features(bars: DataFrame, size: int = BLOCK_SIZE) -> DataFrame:
    """Return each bar numbered above ``size``, with rolling profit statistics over the prior ``size`` bar numbers."""
    aggregates = {
        "history_cnt": F.count("profit"),
        "p_last": F.last("profit"),
        "p_mean": F.avg("profit"),
        "p_min": F.min("profit"),
        "p_max": F.max("profit"),
    }
    specs = {
        name: RangeAggregate(aggregate, -size, -1)
        for name, aggregate in aggregates.items()
    }
    return with_range_aggregates(
        build_profit_series(bars), ["trade_id"], "bar_num", specs
    ).filter(F.col("bar_num") > size)


def summarize_trades(bars: DataFrame) -> DataFrame:
    """Compute each trade's final, min and max profit, first peak bar and maximum drawdown."""
    return path_summaries(
        build_profit_series(bars), ["trade_id"], "bar_num", "profit"
    ).selectExpr(
        "trade_id",
        "length AS bar_cnt",
        "final AS final_profit",
        "low AS min_profit",
        "high AS max_profit",
        "peak_at AS peak_bar",
        "drawdown AS max_drawdown",
    )


def compute_signal_correlations(bars: DataFrame) -> DataFrame:
    """Compute pairwise correlations among profit and the signals, excluding bars with nulls or unparseable measures."""
    parsed = with_columns_once(
        drop_null_rows(bars, TRADE_BARS.columns), values=parse_numbers(MEASURES)
    )
    valid = parsed.filter(~F.exists("values", lambda value: value.isNull()))
    # A global aggregation returns one row even when there are no valid bars.
    comoments = compute_comoments(valid, F.col("values")).agg(
        F.zeroifnull(F.sum("row_cnt")).alias("row_cnt"),
        F.first("products").alias("products"),
    )

    def get_comoment(row: str, column: str) -> Column:
        return F.get("products", F.col(row) * len(MEASURES) + F.col(column))

    measure_names = F.lit(list(MEASURES))
    corr = F.try_divide(
        get_comoment("a", "b"),
        F.sqrt(get_comoment("a", "a")) * F.sqrt(get_comoment("b", "b")),
    )
    return (
        comoments.select("*", F.posexplode(measure_names).alias("a", "column_a"))
        .select("*", F.posexplode(measure_names).alias("b", "column_b"))
        .filter("column_a < column_b")
        .select("column_a", "column_b", "row_cnt", round_statistic(corr).alias("corr"))
    )


def compute_measure_quantiles(
    bars: DataFrame, num_bins: int = FOREST_BINS
) -> DataFrame:
    """Compute approximate quantiles that split the valid values of profit and each signal into ``num_bins`` bins."""
    values = bars.select(
        F.posexplode(parse_numbers(MEASURES)).alias("measure", "value")
    )
    name = F.get(F.lit(list(MEASURES)), "measure").alias("column_name")
    return quantile_cuts(values, ["measure"], "value", num_bins).select(
        name, "cut_no", "value_cnt", "cut_value"
    )


@query
def bar_block_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the last, mean, min and max profit of every closed ten-bar block, plus the lexicographic min and max."""
    return summarize_blocks(load(spark, data_dir, TRADE_BARS), with_text=True)


@query
def bar_profit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the profit model's feature table: each bar after the tenth, with its signals and previous block summary."""
    return build_profit_features(load(spark, data_dir, TRADE_BARS))


@query
def bar_text_extreme_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the profit model's feature table with lexicographic block min and max, to reconcile with legacy results."""
    return build_profit_features(load(spark, data_dir, TRADE_BARS), extremes="text")


@query
def bar_trailing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build more recent profit features from a trailing ten-bar window instead of the previous fixed block."""
    return build_trailing_features(load(spark, data_dir, TRADE_BARS))


@query
def trade_profit_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trade's final, min and max profit, first peak bar and maximum drawdown."""
    return summarize_trades(load(spark, data_dir, TRADE_BARS))


@query
def bar_signal_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the signals and profit to identify redundant and informative features."""
    return compute_signal_correlations(load(spark, data_dir, TRADE_BARS))


@query
def approx_bar_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles that split profit and each signal into 32 equal-frequency bins."""
    return compute_measure_quantiles(load(spark, data_dir, TRADE_BARS))
