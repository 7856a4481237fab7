"""Test the exit rule backtest, signal PCA and arrest model."""

from datetime import datetime
from statistics import fmean

import numpy as np
import pytest

from panelcast.plans import arrest_model, signal_components, trading
from panelcast.sources.schemas import INCIDENTS, SIGNALS, TRADE_BARS
from tests import samples
from tests.comparing import (
    run_named_statement,
    read_output_lines,
    collect_sorted_tuples,
)
from tests.samples import bar, incident


def test_best_exit_rule_from_half_year_is_applied_to_next_month(spark, tmp_path):
    # The June trade yields 12 only with a stop-loss greater than 5 and a take-profit of at most 10.
    trade_profits = {
        (1, "2015-06"): [-5.9, 12, 3],
        (2, "2015-07"): [-9, 5.5, 30],
        (3, "2015-07"): [1, -2],
    }
    bars = [
        bar(trade_id, bar_num, profit, month)
        for (trade_id, month), profits in trade_profits.items()
        for bar_num, profit in enumerate(profits, 1)
    ]
    path = samples.write_parquet(tmp_path / "bars.parquet", TRADE_BARS, bars)
    trading.backtest_exit_rules(spark, path, str(tmp_path), years=range(2014, 2016))
    assert read_output_lines(tmp_path / "folds")[2:4] == [
        "2014,7-12,0,0,5,5,0,0,0",
        "2015,1-6,1,2,10,5,12,3,28",
    ]
    exits = spark.read.parquet(str(tmp_path / "exits"))
    assert collect_sorted_tuples(exits, "trade_id", "exit_bar", "exit_profit") == [
        (2, 2, 5),
        (3, 2, -2),
    ]


@pytest.mark.parametrize("data", ["generated_dir", "awkward_dir"])
def test_principal_components_are_eigenvectors_of_signal_covariance(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    rows = [
        [row[name] for name in SIGNALS]
        for row in run_named_statement(data_dir, "read_bars")
        if row["complete"]
    ]
    signals = np.array([row for row in rows if None not in row])
    variances = np.linalg.eigvalsh(np.cov(signals.T))[::-1]

    components = (
        signal_components.reduce_signals(
            spark, TRADE_BARS.path(data_dir), str(tmp_path)
        )
        .orderBy("component")
        .collect()
    )
    loadings = np.array([row.loadings for row in components])
    assert {row.row_cnt for row in components} == {len(signals)}
    assert [row.variance_share for row in components] == pytest.approx(
        variances / variances.sum(), abs=1e-6
    )
    assert np.allclose(loadings @ loadings.T, np.eye(len(SIGNALS)))
    assert np.allclose(
        loadings @ np.cov(signals.T),
        variances[:, None] * loadings,
        atol=1e-9 * variances[0],
    )

    num_components = next(
        row.component for row in components if row.cumulative_share >= 0.99
    )
    scores = np.array(
        [row.scores for row in spark.read.parquet(str(tmp_path / "scores")).collect()]
    )
    assert scores.shape == (len(signals), num_components) and scores.var(
        axis=0, ddof=1
    ) == pytest.approx(variances[:num_components])


@pytest.mark.parametrize(
    "bar_cnt, shares", [(0, []), (1, []), (2, [(None,)] * len(SIGNALS))]
)
def test_explained_variance_is_undefined_for_too_few_or_constant_bars(
    spark, tmp_path, bar_cnt, shares
):
    data_dir = samples.write_data_dir(tmp_path, trade_bars=[bar(1, 1, 0)] * bar_cnt)
    assert (
        collect_sorted_tuples(
            signal_components.bar_signal_components(spark, data_dir), "variance_share"
        )
        == shares
    )


def test_saved_arrest_model_outperforms_arrest_rate_baseline(
    spark, tmp_path, generated_dir
):
    valid_rows = [
        row
        for row in run_named_statement(generated_dir, "read_incidents")
        if None not in (row["arrested"], row["occurred"], row["year"])
    ]
    scores = arrest_model.predict_arrests(
        spark, INCIDENTS.path(generated_dir), str(tmp_path)
    ).collect()
    test_rows = [
        (row["incident_id"], row["year"], row["arrested"])
        for row in valid_rows
        if row["year"] > 2017
    ]
    assert sorted(row[:3] for row in scores) == sorted(test_rows)
    assert scores[0].baseline == pytest.approx(
        fmean(row["arrested"] for row in valid_rows if row["year"] <= 2017)
    )
    model_mse, baseline_mse = (
        fmean((row.arrest - row[name]) ** 2 for row in scores)
        for name in ("probability", "baseline")
    )
    assert model_mse < 0.9 * baseline_mse
    assert (
        read_output_lines(tmp_path / "errors")[0]
        == "year,row_cnt,arrest_share,mean_probability,mse,baseline_mse"
    )


@pytest.mark.parametrize(
    "flags, expected", [([], None), (["false"], 0), (["true", "Y"], 1)]
)
def test_unseen_categories_are_scored_with_empty_or_single_class_training_data(
    spark, flags, expected
):
    def build_examples(rows: list[dict]):
        return arrest_model.build_arrest_examples(
            samples.make_df(spark, INCIDENTS, rows)
        )

    model = arrest_model.fit_arrest_model(
        build_examples(
            [incident(1, datetime(2010, 1, 1), arrest=flag) for flag in flags]
        )
    )
    scores = arrest_model.score_arrests(
        model,
        build_examples([incident(2, beat=None, primary_type="NEW", domestic="?")]),
    )
    assert collect_sorted_tuples(scores, "baseline", "probability") == [
        (expected, expected)
    ]
