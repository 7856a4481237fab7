"""Test profit features on worked examples and check the error bounds of approximate bar quantiles."""

from bisect import bisect_left, bisect_right

import pytest

from panelcast.plans.bar_features import approx_bar_quantiles, build_profit_features
from panelcast.plans.bars import MEASURES
from panelcast.sources.schemas import TRADE_BARS
from tests import samples
from tests.comparing import run_named_statement, collect_sorted_tuples
from tests.samples import bar

SUMMARY_COLUMNS = ("p_last", "p_mean", "p_min", "p_max")


def build_features(spark, bars, **options):
    return build_profit_features(samples.make_df(spark, TRADE_BARS, bars), **options)


def test_features_aggregate_previous_block_in_numeric_order(spark):
    bars = [bar(1, bar_num, bar_num) for bar_num in sorted(range(1, 21), key=str)]
    assert collect_sorted_tuples(
        build_features(spark, bars), "bar_num", *SUMMARY_COLUMNS
    ) == [(bar_num, 10, 5, 1, 10) for bar_num in range(11, 21)]
    assert set(
        collect_sorted_tuples(
            build_features(spark, bars, truncated=False), "p_mean", "var12"
        )
    ) == {(5.5, 1.5)}


def test_min_max_use_numeric_order_unless_text_order_is_requested(spark):
    bars = [
        bar(1, bar_num, profit)
        for bar_num, profit in zip(range(7, 12), [9, 10, -1, -20, -3.9])
    ]
    assert collect_sorted_tuples(
        build_features(spark, bars), "p_min", "p_max", "profit"
    ) == [(-20, 10, -3)]
    assert collect_sorted_tuples(
        build_features(spark, bars, extremes="text"), "p_min", "p_max"
    ) == [(-1, 9)]


def test_dropped_closing_bar_nulls_summary_for_next_block_only(spark):
    bars = [
        bar(1, bar_num, 1, side=None if bar_num == 10 else "long")
        for bar_num in range(1, 31)
    ]
    assert collect_sorted_tuples(build_features(spark, bars), "bar_num", "p_last") == [
        (n, 1 if n > 20 else None) for n in range(11, 31)
    ]


def test_duplicate_closing_bar_does_not_fan_out_rows(spark):
    bars = [bar(1, 10, 2), bar(1, 10, 6), bar(1, 11, 0), bar(1, 12, 0), bar(1, 12, 0)]
    assert collect_sorted_tuples(
        build_features(spark, bars), "bar_num", *SUMMARY_COLUMNS
    ) == [(bar_num, 6, 4, 2, 6) for bar_num in (11, 12, 12)]


def test_summaries_have_no_leakage_from_current_or_future_blocks(spark):
    baseline_bars, perturbed_bars = (
        [bar(1, n, n if n <= 10 else later_profit) for n in range(1, 31)]
        for later_profit in (1, 999)
    )
    second_block_dfs = [
        build_features(spark, bars).filter("bar_num <= 20")
        for bars in (baseline_bars, perturbed_bars)
    ]
    assert collect_sorted_tuples(
        second_block_dfs[0], "bar_num", *SUMMARY_COLUMNS
    ) == collect_sorted_tuples(second_block_dfs[1], "bar_num", *SUMMARY_COLUMNS)


@pytest.mark.parametrize("data", ["generated_dir", "awkward_dir", "empty_dir"])
def test_approx_quantiles_are_input_values_within_rank_error_bounds(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    bars = run_named_statement(data_dir, "read_bars")
    values_by_measure = {
        name: sorted(row[name] for row in bars if row[name] is not None)
        for name in MEASURES
    }
    quantiles = collect_sorted_tuples(approx_bar_quantiles(spark, data_dir))
    assert [quantile[:3] for quantile in quantiles] == [
        (name, cut_no, len(values))
        for name, values in values_by_measure.items()
        if values
        for cut_no in range(1, 32)
    ]
    for name, cut_no, count, value in quantiles:
        lower_rank = bisect_left(values_by_measure[name], value)
        upper_rank = bisect_right(values_by_measure[name], value)
        tolerance = 0.001 + 1 / count
        assert lower_rank < upper_rank
        assert (
            lower_rank / count - tolerance
            <= cut_no / 32
            <= upper_rank / count + tolerance
        )
