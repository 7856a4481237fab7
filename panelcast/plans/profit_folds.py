"""Profit backtest folds, with sizes, feature drift and baseline models computed for all folds at once."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import job, query
from panelcast.functions.metrics import mape, mse
from panelcast.functions.statistics import round_statistic
from panelcast.models.ridge import fit_ridge, ridge_prediction
from panelcast.models.splits import (
    Fold,
    assign_folds,
    build_fold_table,
    half_year_folds,
    with_half_year,
)
from panelcast.operators.blocks import SUMMARY_COLUMNS
from panelcast.operators.projection import drop_null_rows
from panelcast.plans.bar_features import build_profit_features
from panelcast.plans.bars import BLOCK_SIZE
from panelcast.sources.readers import load, read_table
from panelcast.sources.schemas import SIGNALS, TRADE_BARS
from panelcast.sources.workspace import checkpoint, new_temp_path, scratch_folder
from panelcast.sources.writers import write_csv, write_ordered_csv, write_table

# The backtest trains on each half of these years, and predicts profit from these columns.
FOLD_YEARS = range(2008, 2016)
FOLDS = half_year_folds(FOLD_YEARS)
FEATURE_COLUMNS = (*SIGNALS, *SUMMARY_COLUMNS)

FOLD_KEY = ("train_year", "train_month")


def build_model_rows(bars: DataFrame, years: range | None = None) -> DataFrame:
    """Build profit features, drop rows with nulls and add ``half``. A block summary may predate its row's half-year."""
    return with_half_year(drop_null_rows(build_profit_features(bars, years=years)))


def build_fold_rows(bars: DataFrame, years: range = FOLD_YEARS) -> DataFrame:
    """Run :func:`build_model_rows` for only the years that the folds of ``years`` train or test on."""
    return build_model_rows(bars, range(years.start, years.stop + 1))


def years_before(year: int) -> range:
    """Return all years before ``year`` that fit in a timestamp's four-character year field."""
    return range(-999, year)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the output of :func:`build_model_rows` as a temporary table for repeated reads.

    The table is partitioned by half-year, so each fit reads only its own months and never recomputes the feature joins.
    """
    with scratch_folder(rows.sparkSession, "profit-rows") as staging_dir:
        yield write_table(rows, staging_dir, partition_by=["half"])


def compute_fold_sizes(rows: DataFrame, folds: Sequence[Fold] = FOLDS) -> DataFrame:
    """Count rows and trades in each fold's training and test sets, plus trades in both, which risk data leakage."""
    per_trade = (
        assign_folds(rows, folds)
        .groupBy("fold", "trade_id")
        .agg(
            F.count_if(~F.col("is_test")).alias("train"),
            F.count_if("is_test").alias("test"),
        )
    )
    in_train = F.col("train") > 0
    in_test = F.col("test") > 0
    sizes = per_trade.groupBy("fold").agg(
        F.sum("train").alias("train_rows"),
        F.sum("test").alias("test_rows"),
        F.count_if(in_train).alias("train_trades"),
        F.count_if(in_test).alias("test_trades"),
        F.count_if(in_train & in_test).alias("shared_trades"),
    )
    return _join_to_folds(sizes, folds).fillna(0)


def compute_feature_drift(rows: DataFrame, folds: Sequence[Fold] = FOLDS) -> DataFrame:
    """Compute the train-to-test mean shift per fold and column, in training standard deviations."""
    column_names = [*FEATURE_COLUMNS, "profit"]
    exploded = assign_folds(rows, folds).selectExpr(
        "fold", "is_test", f"posexplode(array({', '.join(column_names)}))"
    )
    split_stats = exploded.groupBy("fold", "pos", "is_test").agg(
        F.avg("col").alias("mean"), F.stddev_samp("col").alias("sd")
    )
    is_test = F.col("is_test")
    feature_stats = split_stats.groupBy("fold", "pos").agg(
        F.max(F.when(~is_test, F.col("mean"))).alias("train_mean"),
        F.max(F.when(is_test, F.col("mean"))).alias("test_mean"),
        F.max(F.when(~is_test, F.col("sd"))).alias("train_sd"),
    )
    fold_features = build_fold_table(rows.sparkSession, folds).select(
        "*", F.posexplode(F.lit(column_names)).alias("pos", "feature")
    )
    drift = fold_features.join(feature_stats, ["fold", "pos"], "left").withColumn(
        "shift",
        F.try_divide(F.col("test_mean") - F.col("train_mean"), F.col("train_sd")),
    )
    rounded_stats = (
        round_statistic(F.col(name)).alias(name)
        for name in ("train_mean", "test_mean", "train_sd", "shift")
    )
    return drift.select(*FOLD_KEY, "feature", *rounded_stats)


def evaluate_last_value_baseline(
    rows: DataFrame, folds: Sequence[Fold] = FOLDS
) -> DataFrame:
    """Compute each fold's MAPE for a naive baseline that predicts the previous block's last profit."""
    errors = (
        assign_folds(rows, folds, tests_only=True)
        .groupBy("fold")
        .agg(
            F.count_if(F.col("profit") != 0).alias("scored_rows"),
            mape("profit", "p_last").alias("mape"),
        )
    )
    return (
        _join_to_folds(errors, folds)
        .select(*FOLD_KEY, "scored_rows", "mape")
        .fillna({"scored_rows": 0})
    )


def evaluate_summary_staleness(
    rows: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Evaluate the previous block's last and mean profit as predictors, grouped by ``bars_since_close``."""
    return rows.groupBy(
        ((F.col("bar_num") - 1) % block_size + 1).alias("bars_since_close")
    ).agg(
        F.count("*").alias("row_cnt"),
        mse("profit", "p_last").alias("last_mse"),
        mse("profit", "p_mean").alias("mean_mse"),
        mape("profit", "p_last").alias("last_mape"),
        mape("profit", "p_mean").alias("mean_mape"),
    )


def evaluate_ridge(
    rows: DataFrame, folds: Sequence[Fold] = FOLDS, penalty: float = 1.0
) -> DataFrame:
    """Evaluate a ridge regression on each fold. One pass fits all folds, and a second scores them."""
    features = F.expr(f"array({', '.join(FEATURE_COLUMNS)})")
    with staged(rows) as table:
        models = fit_ridge(
            assign_folds(table, folds).filter("NOT is_test"),
            "fold",
            features,
            "profit",
            penalty,
        )
        errors = checkpoint(
            assign_folds(table, folds, tests_only=True)
            .join(F.broadcast(models), "fold", "left")
            .withColumn("prediction", ridge_prediction(features))
            .groupBy("fold")
            .agg(
                F.count("*").alias("test_rows"),
                mse("profit", "prediction").alias("mse"),
                mape("profit", "prediction").alias("mape"),
            )
        )
    results = _join_to_folds(
        models.selectExpr("fold", "row_cnt AS train_rows").join(errors, "fold", "full"),
        folds,
    )
    return results.select(*FOLD_KEY, "train_rows", "test_rows", "mse", "mape").fillna(
        0, ["train_rows", "test_rows"]
    )


def summarize_mape(fold_errors: DataFrame) -> DataFrame:
    """Return one row with the unweighted mean, minimum and maximum ``mape`` across folds, ignoring nulls."""
    return fold_errors.selectExpr(
        "avg(mape) AS avg_mape", "min(mape) AS min_mape", "max(mape) AS max_mape"
    )


def write_backtest(fold_errors: DataFrame, output_path: str) -> None:
    """Overwrite the CSV tables ``folds`` and ``summary``, with headers. They are separate as their schemas differ."""
    write_ordered_csv(fold_errors, f"{output_path}/folds", FOLD_KEY)
    write_csv(summarize_mape(fold_errors), f"{output_path}/summary")


def _join_to_folds(metrics: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    return (
        build_fold_table(metrics.sparkSession, folds)
        .join(metrics, "fold", "left")
        .drop("fold")
    )


@job
def backtest_last_value(
    spark: SparkSession,
    bars_path: str,
    output_path: str,
    input_format: str | None = None,
    years: range = FOLD_YEARS,
) -> DataFrame:
    """Backtest the baseline that predicts the previous block's last profit, and write ``folds`` and ``summary``."""
    rows = build_fold_rows(
        read_table(spark, bars_path, TRADE_BARS, input_format), years
    )
    errors = checkpoint(evaluate_last_value_baseline(rows, half_year_folds(years)))
    write_backtest(errors, output_path)
    summary = summarize_mape(errors).select(F.struct("*")).scalar()
    return errors.withColumn("summary", summary).select(*errors.columns, "summary.*")


@query
def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the 16 walk-forward folds, and the number of trades that span their training and test months."""
    return compute_fold_sizes(build_fold_rows(load(spark, data_dir, TRADE_BARS)))


@query
def fold_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature and label drift between each fold's training months and its test month."""
    return compute_feature_drift(build_fold_rows(load(spark, data_dir, TRADE_BARS)))


@query
def profit_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold MAPE of the last-value profit baseline, with the mean, minimum and maximum across folds."""
    return backtest_last_value(
        spark, TRADE_BARS.path(data_dir), new_temp_path(spark, "last-value-backtest")
    )


@query
def block_summary_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decay in the predictive accuracy of a block's profit summary over the next ten bars, for tuning block size."""
    return evaluate_summary_staleness(
        build_model_rows(load(spark, data_dir, TRADE_BARS))
    )


@query
def profit_ridge_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward error metrics of a ridge profit model, a deterministic baseline for the forest."""
    return evaluate_ridge(build_fold_rows(load(spark, data_dir, TRADE_BARS)))
