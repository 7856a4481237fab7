"""Daily portfolio P&L, and backtests of stop-loss and take-profit exit rules."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.catalog import job, query
from panelcast.functions.parsing import truncate
from panelcast.functions.statistics import to_fixed_point_parts, from_fixed_point_parts
from panelcast.models.splits import Fold, build_fold_table, half_year_folds
from panelcast.operators.projection import select_non_null
from panelcast.operators.ranking import top_k_per_group
from panelcast.plans.bars import bar_day, bar_month, bar_year, filter_valid_bars
from panelcast.plans.profit_folds import FOLD_KEY, FOLD_YEARS
from panelcast.sources.readers import load, read_table
from panelcast.sources.schemas import TRADE_BARS
from panelcast.sources.workspace import checkpoint, new_temp_path
from panelcast.sources.writers import write_ordered_csv, write_table

# Candidate stop-loss and take-profit thresholds.
EXIT_LEVELS = (5, 10, 20, 40)

_RULE_KEYS = ("stop_loss", "take_profit")
_PNL_DECIMALS = 4


def compute_daily_pnl(bars: DataFrame) -> DataFrame:
    """Compute the open trade count, daily P&L, cumulative P&L and drawdown for each day that has a bar.

    Each trade is marked at the last bar of its most recent day. Summing per-trade deltas avoids forward-filling closed
    trades. Both windows hold at most one row per calendar day.
    """
    dated_bars = select_non_null(
        filter_valid_bars(bars), "trade_id", "bar_num", "profit", book_date=bar_day()
    )
    marks = dated_bars.groupBy("trade_id", "book_date").agg(
        F.max(F.struct("bar_num", "profit"))["profit"].alias("mark")
    )
    trade_window = Window.partitionBy("trade_id").orderBy("book_date")
    units, remainder = (
        part - F.lag(part, 1, 0.0).over(trade_window)
        for part in to_fixed_point_parts(F.col("mark"))
    )
    deltas = {
        "units": units,
        "remainder": remainder,
        "opened": F.lag("book_date").over(trade_window).isNull().cast("int"),
        "closed": F.lead("book_date").over(trade_window).isNull().cast("int"),
    }
    daily_deltas = (
        marks.withColumns(deltas)
        .groupBy("book_date")
        .agg(*(F.sum(name).alias(name) for name in deltas))
    )

    running_window = Window.orderBy("book_date")
    cumulative_pnl = from_fixed_point_parts(
        F.sum("units").over(running_window), F.sum("remainder").over(running_window)
    )
    pnl_columns = {
        "day_profit": from_fixed_point_parts(F.col("units"), F.col("remainder")),
        "total_profit": F.col("total"),
        "drawdown": F.greatest(F.max("total").over(running_window), F.lit(0.0))
        - F.col("total"),
    }
    return daily_deltas.withColumn("total", cumulative_pnl).select(
        "book_date",
        (
            F.sum(F.col("opened") - F.col("closed")).over(running_window)
            + F.col("closed")
        ).alias("open_trades"),
        *(
            F.round(amount, _PNL_DECIMALS).alias(name)
            for name, amount in pnl_columns.items()
        ),
    )


def simulate_trade_exits(
    bars: DataFrame, levels: Sequence[int] = EXIT_LEVELS
) -> DataFrame:
    """Return each trade's ``final_profit`` and simulated ``exits`` for every stop-loss/take-profit pair of ``levels``.

    A trade exits at the first bar whose truncated profit hits either threshold, or at its last bar if none does. It is
    training data for the fold of the half-year it ends in, and test data for the fold whose test month it starts in.
    """
    date_parts = {"year": bar_year(), "month": bar_month()}
    dated_bars = select_non_null(
        filter_valid_bars(bars),
        "trade_id",
        "bar_num",
        profit=truncate(F.col("profit")),
        **date_parts,
    )
    month_index = 12 * F.col("year") + F.col("month") - 1
    deduplicated_bars = (
        dated_bars.filter(F.col("month").between(1, 12))
        .groupBy("trade_id", "bar_num")
        .agg(
            F.max("profit").alias("profit"),
            F.min(month_index).alias("start"),
            F.max(month_index).alias("end"),
        )
    )

    bar = F.struct(
        F.col("bar_num").alias("exit_bar"), F.col("profit").alias("exit_profit")
    )
    profit = F.col("profit")
    exits = []
    for stop_loss, take_profit in product(levels, repeat=2):
        # Rules share these aggregates, so Spark computes two per level rather than one per rule.
        exit_bar = F.least(
            F.min(F.when(profit <= -stop_loss, bar)),
            F.min(F.when(profit >= take_profit, bar)),
            F.max(bar),
        )
        exits.append(
            exit_bar.withField("stop_loss", F.lit(stop_loss)).withField(
                "take_profit", F.lit(take_profit)
            )
        )
    return deduplicated_bars.groupBy("trade_id").agg(
        _half_year(F.max("end")).alias("trained_fold"),
        F.when(F.min("start") % 6 == 0, _half_year(F.min("start")) - 1).alias(
            "tested_fold"
        ),
        F.max(bar)["exit_profit"].alias("final_profit"),
        F.array(*exits).alias("exits"),
    )


def select_best_exit_rules(
    trades: DataFrame, folds: Sequence[Fold], levels: Sequence[int] = EXIT_LEVELS
) -> DataFrame:
    """Select each fold's best rule by training profit from :func:`simulate_trade_exits`. Tighter levels win ties."""
    rule_totals = (
        trades.select(F.col("trained_fold").alias("fold"), F.inline("exits"))
        .groupBy("fold", *_RULE_KEYS)
        .agg(
            F.count("*").alias("train_trades"),
            F.sum("exit_profit").alias("train_profit"),
        )
    )
    best_rules = top_k_per_group(
        rule_totals, ["fold"], [F.desc("train_profit"), *_RULE_KEYS], 1
    ).drop("rank")
    empty_fold_defaults = {
        **dict.fromkeys(_RULE_KEYS, min(levels)),
        "train_trades": 0,
        "train_profit": 0,
    }
    return (
        build_fold_table(trades.sparkSession, folds)
        .join(best_rules, "fold", "left")
        .fillna(empty_fold_defaults)
    )


def _half_year(month_index: Column) -> Column:
    return F.floor(month_index / 6).cast("int")


@job
def backtest_exit_rules(
    spark: SparkSession,
    bars_path: str,
    output_path: str,
    input_format: str | None = None,
    years: range = FOLD_YEARS,
) -> DataFrame:
    """Backtest each half-year's best exit rule on the next month's trades, and write ``exits`` and ``folds``."""
    trades = checkpoint(
        simulate_trade_exits(read_table(spark, bars_path, TRADE_BARS, input_format))
    )
    rules = checkpoint(select_best_exit_rules(trades, half_year_folds(years)))
    candidate_exits = trades.select(
        F.col("tested_fold").alias("fold"),
        "trade_id",
        "final_profit",
        F.inline("exits"),
    )
    selected_exits = candidate_exits.join(
        F.broadcast(rules.select("fold", *_RULE_KEYS, *FOLD_KEY)), ["fold", *_RULE_KEYS]
    )
    exits = write_table(selected_exits.drop("fold"), f"{output_path}/exits")

    aggregations = {
        "test_trades": F.count("*"),
        "test_profit": F.sum("exit_profit"),
        "hold_profit": F.sum("final_profit"),
    }
    test_metrics = exits.groupBy(*FOLD_KEY).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    folds = rules.join(test_metrics, list(FOLD_KEY), "left").fillna(
        0, list(aggregations)
    )
    columns = [
        *FOLD_KEY,
        "train_trades",
        "test_trades",
        *_RULE_KEYS,
        "train_profit",
        "test_profit",
        "hold_profit",
    ]
    folds = checkpoint(folds.select(*columns))
    write_ordered_csv(folds, f"{output_path}/folds", FOLD_KEY)
    return folds


@query
def daily_trade_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the portfolio's open trades, daily P&L, cumulative P&L and drawdown by day."""
    return compute_daily_pnl(load(spark, data_dir, TRADE_BARS))


@query
def profit_exit_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each half-year's best stop-loss and take-profit levels with holding the next month's trades to the end."""
    return backtest_exit_rules(
        spark, TRADE_BARS.path(data_dir), new_temp_path(spark, "exit-rules")
    )
