from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from panelcast.models.splits import half_year_folds
from panelcast.models.trees import TreeEnsemble, load_model, predict
from panelcast.plans import profit_backtest, profit_folds
from panelcast.plans.importance import forest_feature_importance
from panelcast.plans.profit_folds import FOLDS, FEATURE_COLUMNS, build_model_rows
from panelcast.plans.weekly_features import CATEGORIES, NUMERIC_FEATURES
from panelcast.sources.readers import load
from panelcast.sources.schemas import TRADE_BARS
from tests import samples
from tests.comparing import (
    assert_same_rows,
    run_named_statement,
    read_output_lines,
    collect_sorted_tuples,
)
from tests.samples import bar, make_df_from_tuples

# The last of these folds has training rows but no test rows.
LATE_YEARS = range(2014, 2016)
LATE_FOLDS = half_year_folds(LATE_YEARS)


def load_complete_rows(data_dir: str) -> list[dict]:
    return [
        row
        for row in run_named_statement(data_dir, "bar_profit_features")
        if None not in row.values()
    ]


def split_train_test(rows: list[dict], labels: dict) -> tuple[list[dict], list[dict]]:
    start_month, end_month = map(int, labels["train_month"].split("-"))
    train = [
        row
        for row in rows
        if row["year"] == labels["train_year"]
        and start_month <= row["month"] <= end_month
    ]
    test_period = (labels["train_year"] + end_month // 12, end_month % 12 + 1)
    return train, [row for row in rows if (row["year"], row["month"]) == test_period]


def errors(test: list[dict], predictions) -> dict:
    residuals = [
        (row["profit"] - float(prediction), row["profit"])
        for row, prediction in zip(test, predictions)
    ]
    abs_pct_errors = [
        abs(residual / profit) for residual, profit in residuals if profit
    ]
    return {
        "mse": fmean(residual**2 for residual, _ in residuals) if residuals else None,
        "mape": fmean(abs_pct_errors) if abs_pct_errors else None,
    }


def baseline_errors(train: list[dict], test: list[dict]) -> dict:
    return errors(
        test, [fmean(row["profit"] for row in train)] * len(test) if train else []
    )


@pytest.fixture(scope="module")
def rows(generated_dir) -> list[dict]:
    return load_complete_rows(generated_dir)


def test_walk_forward_forests_beat_mean_baseline_on_average(spark, generated_dir, rows):
    folds = profit_backtest.profit_walk_forward_backtest(spark, generated_dir).collect()
    assert [fold[:4] for fold in folds] == [
        tuple(fold.labels.values()) for fold in FOLDS
    ]
    for fold in folds:
        train, test = split_train_test(rows, fold.asDict())
        assert fold[4:7] == (
            len(train),
            len(test),
            sum(row["profit"] != 0 for row in test),
        )
        assert fold.baseline_mape == pytest.approx(baseline_errors(train, test)["mape"])
        assert (fold.mape is None) == (fold.baseline_mape is None)
    scored_folds = [fold for fold in folds if fold.mape is not None]
    assert fmean(fold.mape for fold in scored_folds) < fmean(
        fold.baseline_mape for fold in scored_folds
    )


def test_backtest_reads_csv_and_writes_folds_and_summary_separately(spark, tmp_path):
    # The test bar's previous block closes in June, so its summary crosses the train/test boundary.
    bars = [
        bar(1, 10, 3, "2015-06"),
        bar(1, 11, 4, "2015-06"),
        bar(1, 12, 8, "2015-07"),
    ]
    path = samples.write_export(tmp_path / "bars.csv", TRADE_BARS, bars)
    for _ in range(2):
        profit_backtest.backtest_profit(
            spark, path, str(tmp_path), years=range(2015, 2016)
        )
    assert read_output_lines(tmp_path / "folds") == [
        "train_year,train_month,test_year,test_month,train_rows,test_rows,scored_rows,mape,baseline_mape",
        "2015,1-6,2015,7,1,1,1,0.5,0.5",
        "2015,7-12,2016,1,1,0,0,,",
    ]
    assert read_output_lines(tmp_path / "summary") == [
        "avg_mape,min_mape,max_mape",
        "0.5,0.5,0.5",
    ]


def test_mape_summary_weights_folds_equally_and_skips_empty_folds(spark):
    folds_df = make_df_from_tuples(
        spark, "scored_rows int, mape double", [(1000, 0.5), (1, 1.5), (0, None)]
    )
    assert collect_sorted_tuples(profit_folds.summarize_mape(folds_df)) == [
        (1.0, 0.5, 1.5)
    ]


def test_mape_summary_matches_recorded_backtest(spark):
    # MAPE for each year's two folds, recorded from a real backtest. The last fold had no test rows.
    mapes_by_year = {
        2008: (0.9750909250057289, 0.9846612290154159),
        2009: (1.0375420068053312, 0.9955778480124622),
        2010: (0.9126767899611419, 1.0933623240869301),
        2011: (0.9207545734699569, 0.8507700374780873),
        2012: (0.87910962336064, 0.9491358568428547),
        2013: (0.9045355553775817, 0.7929050559017237),
        2014: (0.6419880001118556, 0.9887827332950133),
        2015: (0.9892291542298944, None),
    }
    folds_df = make_df_from_tuples(
        spark,
        "mape double",
        [(mape,) for pair in mapes_by_year.values() for mape in pair],
    )
    expected = (0.9277414475303077, 0.6419880001118556, 1.0933623240869301)
    assert tuple(profit_folds.summarize_mape(folds_df).first()) == pytest.approx(
        expected, abs=1e-15
    )


def test_rerun_with_changed_input_discards_stale_results_and_models(spark, tmp_path):
    original_bars = [
        bar(1, 10, 3, "2015-06"),
        bar(1, 11, 4, "2015-06"),
        bar(1, 12, 8, "2015-07"),
    ]
    for bars, train_rows in ((original_bars, [1, 2]), (original_bars[::2], [0, 1])):
        path = samples.write_parquet(tmp_path / "bars.parquet", TRADE_BARS, bars)
        results_df = profit_backtest.backtest_expanding(
            spark, path, str(tmp_path / "folds"), years=range(2015, 2016)
        )
        assert [
            row.train_rows for row in results_df.orderBy("test_year").collect()
        ] == train_rows
        profit_backtest.predict_tested_bars(
            spark, path, str(tmp_path), years=range(2015, 2016)
        )
    assert (
        predict(load_model(str(tmp_path / "models" / "2015-H1")), spark.range(1))
        .first()
        .prediction
        is None
    )


@pytest.mark.parametrize("data", ["generated_dir", "awkward_dir", "empty_dir"])
def test_ridge_errors_match_direct_least_squares_fit(spark, request, data):
    data_dir = request.getfixturevalue(data)
    complete_rows = load_complete_rows(data_dir)
    expected = []
    for fold in FOLDS:
        train, test = split_train_test(complete_rows, fold.labels)
        design_matrix = [
            [1, *(row[name] for name in FEATURE_COLUMNS)] for row in train + test
        ]
        predictions = []
        if train and test:
            penalties = np.sqrt(len(train)) * np.eye(len(FEATURE_COLUMNS) + 1)[1:]
            targets = [row["profit"] for row in train] + [0] * len(FEATURE_COLUMNS)
            weights = np.linalg.lstsq(
                np.vstack([design_matrix[: len(train)], penalties]), targets
            )[0]
            predictions = np.array(design_matrix[len(train) :]) @ weights
        key = {name: fold.labels[name] for name in profit_folds.FOLD_KEY}
        expected.append(
            {
                **key,
                "train_rows": len(train),
                "test_rows": len(test),
                **errors(test, predictions),
            }
        )
    assert_same_rows(profit_folds.profit_ridge_backtest(spark, data_dir), expected)


def test_each_fold_predicts_all_test_bars_and_saves_its_model(
    spark, tmp_path, generated_dir, rows
):
    path = TRADE_BARS.path(generated_dir)
    predictions = profit_backtest.predict_tested_bars(
        spark, path, str(tmp_path), years=LATE_YEARS
    ).collect()
    for fold in LATE_FOLDS:
        train, test = split_train_test(rows, fold.labels)
        profits = [row["profit"] for row in train]
        fold_predictions = [
            row
            for row in predictions
            if row[:2] == (fold.labels["train_year"], fold.labels["train_month"])
        ]
        assert sorted(row[2:5] for row in fold_predictions) == sorted(
            (r["trade_id"], r["bar_num"], r["profit"]) for r in test
        )
        for row in fold_predictions:
            assert min(profits) <= row.prediction <= max(profits)
            assert row.baseline == pytest.approx(fmean(profits))
            assert row.abs_pct_error == pytest.approx(
                errors([row], [row.prediction])["mape"]
            )
    model_metrics, baseline_metrics = (
        errors(predictions, [row[name] for row in predictions])
        for name in ("prediction", "baseline")
    )
    assert model_metrics["mse"] < baseline_metrics["mse"] / 2
    assert load_model(str(tmp_path / "models" / "2014-H2")).stages[
        -2
    ].numFeatures == len(FEATURE_COLUMNS)
    assert (tmp_path / "predictions" / "train_year=2014" / "train_month=7-12").is_dir()


def test_forest_and_boosted_trees_beat_mean_baseline(spark, generated_dir, rows):
    scores = profit_backtest.compare_models(
        build_model_rows(load(spark, generated_dir, TRADE_BARS)), LATE_FOLDS
    ).collect()
    assert len(scores) == 2 * len(LATE_FOLDS)
    for score in scores:
        assert score.baseline_mse == pytest.approx(
            baseline_errors(*split_train_test(rows, score.asDict()))["mse"]
        )
    for model in ("forest", "boosted"):
        model_scores = [
            score for score in scores if score.model == model and score.test_rows
        ]
        assert (
            fmean(score.mse for score in model_scores)
            < fmean(score.baseline_mse for score in model_scores) / 2
        )


def test_tuning_reports_test_mse_only_for_forest_with_lowest_validation_mse(
    spark, generated_dir, rows
):
    trials = profit_backtest.profit_forest_tuning(spark, generated_dir).collect()
    assert [trial[:2] for trial in trials] == [
        (depth, tree_cnt) for depth in (3, 5, 8) for tree_cnt in (20, 50)
    ]
    years = [row["year"] for row in rows]
    split_sizes = (
        sum(year < 2014 for year in years),
        years.count(2014),
        sum(year > 2014 for year in years),
    )
    best = min(trials, key=lambda trial: trial.validation_mse)
    assert best.validation_mse < best.baseline_mse / 2
    for trial in trials:
        assert trial[2:5] == split_sizes
        assert trial.chosen == (trial is best) == (trial.test_mse is not None)


def test_tuning_fits_only_deepest_forest_per_tree_count(spark, monkeypatch):
    fitted_params = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(estimator, train_df):
        fitted_params.append((estimator.getMaxDepth(), estimator.getNumTrees()))
        return original_fit(estimator, train_df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    columns = (
        f"hash(id, '{name}') % 9 AS {name}" for name in ("profit", *FEATURE_COLUMNS)
    )
    df = spark.range(300, numPartitions=1).selectExpr(
        "2 * (2013 + id % 3) AS half", *columns
    )
    trials = profit_backtest.tune_forest(df, depths=(3, 1), tree_cnts=(4, 2)).collect()
    assert sorted(fitted_params) == [(3, 2), (3, 4)]
    assert [trial[:2] for trial in trials] == [(1, 2), (1, 4), (3, 2), (3, 4)]
    for trial in trials:
        forest = TreeEnsemble(
            "profit",
            FEATURE_COLUMNS,
            tree_cnt=trial.tree_cnt,
            max_depth=trial.max_depth,
        )
        expected_metrics = forest.trial(
            df.filter("half = 2 * 2013"), df.filter("half = 2 * 2014")
        )
        assert trial.validation_mse == pytest.approx(expected_metrics["mse"], rel=1e-12)


def test_restarted_expanding_backtest_fits_only_unfinished_folds(
    spark, tmp_path, monkeypatch, generated_dir, rows
):
    train_by_fold = {
        fold: [
            row
            for row in rows
            if (row["year"], row["month"]) < tuple(fold.labels.values())[2:]
        ]
        for fold in LATE_FOLDS
    }
    failing_size = len(train_by_fold[LATE_FOLDS[1]])
    fitted_sizes = []
    original_trial = TreeEnsemble.trial

    def fit_or_fail_once(ensemble, train, test, labels):
        size = train.count()
        fitted_sizes.append(size)
        if size == failing_size and fitted_sizes.count(size) == 1:
            raise TimeoutError
        return original_trial(ensemble, train, test, labels)

    def run_backtest():
        bars_path = TRADE_BARS.path(generated_dir)
        return profit_backtest.backtest_expanding(
            spark, bars_path, str(tmp_path), years=LATE_YEARS
        )

    monkeypatch.setattr(TreeEnsemble, "trial", fit_or_fail_once)
    with pytest.raises(TimeoutError):
        run_backtest()
    results = collect_sorted_tuples(run_backtest())
    assert collect_sorted_tuples(run_backtest()) == results
    # The last fold has no test rows, so it is never fitted.
    assert sorted(fitted_sizes) == sorted(
        [failing_size, *(len(train_by_fold[fold]) for fold in LATE_FOLDS[:-1])]
    )

    for result, (fold, train) in zip(results, train_by_fold.items(), strict=True):
        test = split_train_test(rows, fold.labels)[1]
        baseline = pytest.approx(baseline_errors(train, test)["mse"])
        assert result[:5] == (
            fold.labels["test_year"],
            fold.labels["test_month"],
            len(train),
            len(test),
            baseline,
        )
    assert (
        fmean(result[5] for result in results[:-1])
        < fmean(result[4] for result in results[:-1]) / 2
    )


def test_feature_importances_cover_all_features_and_sum_to_one(spark, generated_dir):
    ranking = forest_feature_importance(spark, generated_dir).orderBy("rank").collect()
    for model, features in {
        "weekly": (*CATEGORIES, *NUMERIC_FEATURES),
        "profit": FEATURE_COLUMNS,
    }.items():
        model_ranking = [row for row in ranking if row.model == model]
        importances = [row.importance for row in model_ranking]
        assert sorted(row.feature for row in model_ranking) == sorted(features)
        assert importances == sorted(importances, reverse=True)
        assert sum(importances) == pytest.approx(1)
    assert next(row.feature for row in ranking if row.model == "profit").startswith(
        "p_"
    )


def test_empty_input_returns_all_folds_with_null_metrics(spark, empty_dir):
    walk_forward_df = profit_backtest.profit_walk_forward_backtest(spark, empty_dir)
    assert (
        collect_sorted_tuples(walk_forward_df, "train_rows", "mape") == [(0, None)] * 16
    )
    assert (
        collect_sorted_tuples(
            profit_backtest.profit_expanding_backtest(spark, empty_dir),
            "train_rows",
            "mse",
        )
        == [(0, None)] * 16
    )
    assert (
        collect_sorted_tuples(
            profit_backtest.profit_model_comparison(spark, empty_dir),
            "test_rows",
            "mse",
        )
        == [(0, None)] * 32
    )
    assert (
        collect_sorted_tuples(
            profit_backtest.profit_forest_tuning(spark, empty_dir), "chosen", "test_mse"
        )
        == [(False, None)] * 6
    )
    assert profit_backtest.profit_bar_predictions(spark, empty_dir).isEmpty()
    assert forest_feature_importance(spark, empty_dir).isEmpty()
