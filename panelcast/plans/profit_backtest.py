"""Walk-forward backtests of tree ensembles that predict each bar's profit."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import job, query
from panelcast.functions.metrics import abs_pct_error
from panelcast.models.splits import (
    FOLD_LABEL_SCHEMA,
    Fold,
    half_year_folds,
    split_at_year,
)
from panelcast.models.trees import Labels, TreeEnsemble
from panelcast.plans.profit_folds import (
    FOLD_KEY,
    FOLD_YEARS,
    FOLDS,
    FEATURE_COLUMNS,
    build_fold_rows,
    build_model_rows,
    staged,
    write_backtest,
    years_before,
)
from panelcast.session import map_concurrently
from panelcast.sources.filesystem import is_write_complete, compute_listing_digest
from panelcast.sources.readers import create_local_dataframe, load, read_table
from panelcast.sources.schemas import TRADE_BARS
from panelcast.sources.workspace import new_temp_path
from panelcast.sources.writers import write_parquet, write_table

PROFIT_FOREST = TreeEnsemble("profit", FEATURE_COLUMNS)
CANDIDATE_MODELS = {
    "boosted": replace(PROFIT_FOREST, boosted=True),
    "forest": PROFIT_FOREST,
}

_ERRORS_SCHEMA = "test_rows bigint, baseline_mse double, mse double, mape double"
_EXPANDING_RESULT_SCHEMA = f"test_year int, test_month int, train_rows bigint, {_ERRORS_SCHEMA}, half int, basis string"


class _MonthlyDataset:
    """Staged model rows with monthly label statistics, computed in a single pass and shared by all folds.

    Months are selected with one of the predicates of a :class:`~panelcast.models.splits.Fold`.
    """

    def __init__(self, table: DataFrame):
        self._table = table
        monthly_stats = (
            table.groupBy("half", "month").agg(*Labels.aggregates("profit")).collect()
        )
        self._labels = {
            (half, month): Labels(*stats) for half, month, *stats in monthly_stats
        }

    def rows(self, predicate: Callable) -> DataFrame:
        return self._table.filter(predicate(F.col("half"), F.col("month")))

    def labels(self, predicate: Callable) -> Labels:
        return Labels.combined(
            [
                label_stats
                for month_key, label_stats in self._labels.items()
                if predicate(*month_key)
            ]
        )

    def score(
        self, fold: Fold, ensemble: TreeEnsemble, train_predicate: Callable
    ) -> dict:
        """Return a fold's row counts and error metrics, skipping training if the test set is empty."""
        label_stats = self.labels(train_predicate)
        if self.labels(fold.tests_on).row_cnt == 0:
            return {
                **fold.labels,
                "train_rows": label_stats.row_cnt,
                "test_rows": 0,
                "scored_rows": 0,
            }
        return {
            **fold.labels,
            **ensemble.trial(
                self.rows(train_predicate), self.rows(fold.tests_on), label_stats
            ),
        }


def walk_forward(
    rows: DataFrame,
    folds: Sequence[Fold] = FOLDS,
    ensemble: TreeEnsemble = PROFIT_FOREST,
) -> DataFrame:
    """Fit a model per fold and return its MAPE and that of the training-mean baseline (null for an empty fold)."""
    spark = rows.sparkSession
    with staged(rows) as table:
        dataset = _MonthlyDataset(table)
        scores = map_concurrently(
            spark, lambda fold: dataset.score(fold, ensemble, fold.trains_on), folds
        )
    counts_schema = "train_rows bigint, test_rows bigint, scored_rows bigint"
    return create_local_dataframe(
        spark,
        scores,
        f"{FOLD_LABEL_SCHEMA}, {counts_schema}, mape double, baseline_mape double",
    )


def compare_models(rows: DataFrame, folds: Sequence[Fold] = FOLDS) -> DataFrame:
    """Evaluate each of the ``CANDIDATE_MODELS`` on the same folds."""
    spark = rows.sparkSession
    with staged(rows) as table:
        dataset = _MonthlyDataset(table)

        def evaluate_trial(trial: tuple[str, Fold]) -> dict:
            model_name, fold = trial
            return {
                "model": model_name,
                **dataset.score(fold, CANDIDATE_MODELS[model_name], fold.trains_on),
            }

        scores = map_concurrently(
            spark, evaluate_trial, product(CANDIDATE_MODELS, folds)
        )
    return create_local_dataframe(
        spark,
        scores,
        f"train_year int, train_month string, model string, {_ERRORS_SCHEMA}",
    )


def tune_forest(
    rows: DataFrame,
    validation_year: int = 2014,
    depths: Sequence[int] = (3, 5, 8),
    tree_cnts: Sequence[int] = (20, 50),
) -> DataFrame:
    """Grid-search depth and tree count, training on the years before ``validation_year`` and validating on that year.

    The lowest validation MSE is selected, with ties broken by lower depth, then fewer trees. Only the selected model
    is evaluated on the test set, which covers the later years.
    """
    spark = rows.sparkSession
    depths, tree_cnts = sorted(depths), sorted(tree_cnts)
    param_grid = [
        {"max_depth": depth, "tree_cnt": tree_cnt}
        for depth in depths
        for tree_cnt in tree_cnts
    ]
    ensembles = [replace(PROFIT_FOREST, tree_cnt=tree_cnt) for tree_cnt in tree_cnts]
    with staged(rows) as table:
        train, validation, test = split_at_year(table, validation_year)
        forests_by_size = map_concurrently(
            spark, lambda ensemble: ensemble.fit_depths(train, depths), ensembles
        )
        forests = [
            forest
            for forests_at_depth in zip(*forests_by_size)
            for forest in forests_at_depth
        ]
        scores = map_concurrently(
            spark, lambda forest: forest.evaluate(validation), forests
        )
        scored_indexes = [
            index for index, score in enumerate(scores) if score["mse"] is not None
        ]
        best_index = min(
            scored_indexes, key=lambda index: scores[index]["mse"], default=None
        )
        test_score = (
            {"test_rows": test.count()}
            if best_index is None
            else forests[best_index].evaluate(test)
        )

    results = [
        {
            **params,
            "train_rows": score["train_rows"],
            "validation_rows": score["test_rows"],
            "test_rows": test_score["test_rows"],
            "baseline_mse": score["baseline_mse"],
            "validation_mse": score["mse"],
            "chosen": index == best_index,
            "test_mse": test_score["mse"] if index == best_index else None,
        }
        for index, (params, score) in enumerate(zip(param_grid, scores))
    ]
    return create_local_dataframe(
        spark,
        results,
        "max_depth int, tree_cnt int, train_rows bigint, validation_rows bigint, test_rows bigint, "
        "baseline_mse double, validation_mse double, chosen boolean, test_mse double",
    )


@job
def backtest_profit(
    spark: SparkSession,
    bars_path: str,
    output_path: str,
    input_format: str | None = None,
    years: range = FOLD_YEARS,
) -> DataFrame:
    """Train a forest per half-year, test it on the following month, and write ``folds`` and ``summary`` as CSV."""
    rows = build_fold_rows(
        read_table(spark, bars_path, TRADE_BARS, input_format), years
    )
    errors = walk_forward(rows, half_year_folds(years))
    write_backtest(errors, output_path)
    return errors


@job
def predict_tested_bars(
    spark: SparkSession,
    bars_path: str,
    output_path: str,
    input_format: str | None = None,
    years: range = FOLD_YEARS,
) -> DataFrame:
    """Save each fold's forest under ``models`` and write its test-month ``predictions``, partitioned by fold."""
    with staged(
        build_fold_rows(read_table(spark, bars_path, TRADE_BARS, input_format), years)
    ) as table:
        dataset = _MonthlyDataset(table)

        def predict_fold(fold: Fold) -> DataFrame:
            forest = PROFIT_FOREST.fit(
                dataset.rows(fold.trains_on), dataset.labels(fold.trains_on)
            )
            forest.save(f"{output_path}/models/{fold.name}")
            scored = forest.score(dataset.rows(fold.tests_on)).filter(
                F.lit(forest.model is not None)
            )
            fold_columns = (F.lit(fold.labels[name]).alias(name) for name in FOLD_KEY)
            return scored.select(
                *fold_columns, "trade_id", "bar_num", "profit", "baseline", "prediction"
            )

        predictions = reduce(
            DataFrame.unionByName,
            map_concurrently(spark, predict_fold, half_year_folds(years)),
        )
        predictions = predictions.withColumn(
            "abs_pct_error", abs_pct_error("profit", "prediction")
        )
        return write_table(
            predictions, f"{output_path}/predictions", FOLD_KEY, rebalance=False
        )


@job
def backtest_expanding(
    spark: SparkSession,
    bars_path: str,
    output_path: str,
    input_format: str | None = None,
    years: range = FOLD_YEARS,
) -> DataFrame:
    """Run a resumable expanding-window backtest, writing each fold's result as it completes.

    A rerun with the same output path fits only the folds that have no result yet. Each result stores a fingerprint of
    the input files and the forest configuration, and is recomputed if either has changed.
    """
    fingerprint = (
        f"{PROFIT_FOREST} on the files {compute_listing_digest(spark, bars_path)}"
    )
    fold_paths = {fold: f"{output_path}/{fold.name}" for fold in half_year_folds(years)}

    def read_results() -> DataFrame:
        completed_paths = [
            path for path in fold_paths.values() if is_write_complete(spark, path)
        ]
        return (
            spark.read.schema(_EXPANDING_RESULT_SCHEMA)
            .parquet(*completed_paths)
            .filter(F.col("basis") == fingerprint)
        )

    completed_folds = {Fold(result.half) for result in read_results().collect()}
    if pending_folds := [fold for fold in fold_paths if fold not in completed_folds]:
        bars = read_table(spark, bars_path, TRADE_BARS, input_format)
        with staged(build_model_rows(bars, years_before(years.stop + 1))) as table:
            dataset = _MonthlyDataset(table)

            def run_fold(fold: Fold) -> None:
                result = {
                    **dataset.score(fold, PROFIT_FOREST, fold.comes_after),
                    "half": fold.half,
                    "basis": fingerprint,
                }
                write_parquet(
                    create_local_dataframe(spark, [result], _EXPANDING_RESULT_SCHEMA),
                    fold_paths[fold],
                )

            # Later folds are the largest, so start them first to avoid a straggler.
            map_concurrently(spark, run_fold, reversed(pending_folds))
    return read_results().drop("half", "basis")


@query
def profit_walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAPE of a profit forest trained on each half-year and tested on the following month."""
    return backtest_profit(
        spark, TRADE_BARS.path(data_dir), new_temp_path(spark, "profit-backtest")
    )


@query
def profit_bar_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-sample prediction and absolute percentage error for every bar in the backtest's test sets."""
    return predict_tested_bars(
        spark, TRADE_BARS.path(data_dir), new_temp_path(spark, "bar-predictions")
    )


@query
def profit_expanding_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics of a resumable profit backtest in which every fold trains on all earlier months."""
    return backtest_expanding(
        spark, TRADE_BARS.path(data_dir), new_temp_path(spark, "expanding-backtest")
    )


@query
def profit_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison of the random forest and gradient-boosted trees on the same walk-forward folds."""
    return compare_models(build_fold_rows(load(spark, data_dir, TRADE_BARS)))


@query
def profit_forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search over the profit forest's depth and tree count, validated on 2014 and tested on later years."""
    return tune_forest(build_model_rows(load(spark, data_dir, TRADE_BARS)))
