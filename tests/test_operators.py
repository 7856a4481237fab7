"""Compare operators with brute-force results, using small tiles, segments and partitions to test their boundaries."""

import random
import subprocess
import sys
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from panelcast.operators import similarity
from panelcast.operators.blocks import (
    block_totals,
    summarize_closed_blocks,
    combine_block_totals,
)
from panelcast.operators.comoments import compute_comoments
from panelcast.operators.components import with_components
from panelcast.operators.correlation import pair_correlations, shifted_correlations
from panelcast.operators.panel import add_lags_and_target, densify
from panelcast.operators.ranking import number_rows
from panelcast.operators.sequences import (
    RangeAggregate,
    path_summaries,
    with_range_aggregates,
)
from panelcast.operators.similarity import (
    build_sparse_series,
    find_correlated_pairs,
    find_top_k_correlated,
)
from panelcast.operators.smoothing import fit_exponential_smoothing
from panelcast.session import temporary_settings
from tests.comparing import assert_same_rows, records, collect_sorted_tuples
from tests.samples import make_df_from_tuples


@pytest.fixture
def many_partitions(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def draw():
    return random.Random(3)


def pearson(x, y) -> float:
    return round(float(np.corrcoef(x, y)[0, 1]), 9)


def test_row_numbers_are_consecutive_across_partitions_with_many_ties(
    spark, many_partitions
):
    df = spark.range(500, numPartitions=5).withColumn(
        "score", F.expr("if(id % 3 = 0, id % 7, 4)")
    )
    sorted_rows = sorted(collect_sorted_tuples(df), key=lambda row: (-row[1], row[0]))
    numbered_df = number_rows(df, [F.desc("score"), "id"], "rank")
    assert collect_sorted_tuples(numbered_df, "rank", "id", "score") == [
        (rank, *row) for rank, row in enumerate(sorted_rows, start=1)
    ]


def test_row_numbers_are_stable_after_executor_data_loss(spark, many_partitions):
    numbered_df = number_rows(
        spark.range(5000).selectExpr("xxhash64(id) AS value"), ["value"], "rank"
    )
    before = collect_sorted_tuples(numbered_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert collect_sorted_tuples(numbered_df) == before


def test_densify_fills_gaps_and_keeps_keys_with_no_rows_in_range(spark):
    counts_df = make_df_from_tuples(
        spark,
        "key string, at int, n bigint",
        [("a", 4, 7), ("a", 2, 5), ("a", 9, 1), ("b", None, 3)],
    )
    dense_df = densify(counts_df, ["key"], "at", "n", range(1, 6))
    observed_counts = {("a", 2): 5, ("a", 4): 7}
    assert collect_sorted_tuples(dense_df) == [
        (key, period, observed_counts.get((key, period), 0))
        for key in "ab"
        for period in range(1, 6)
    ]


def test_lags_and_target_use_row_offsets(spark):
    panel_df = make_df_from_tuples(
        spark,
        "key string, at int, n int",
        [("a", 1, 10), ("a", 5, 20), ("a", 6, 30), ("b", 2, 1)],
    )
    lagged_df = add_lags_and_target(
        panel_df, ["key"], ["at"], "n", lags=1, target="later", horizon=2
    )
    assert collect_sorted_tuples(lagged_df, "n", "lag1", "later") == [
        (1, None, None),
        (10, None, 30),
        (20, 10, None),
        (30, 20, None),
    ]


def test_tiled_correlations_cover_all_pairs_of_nonconstant_series(spark, draw):
    series = {member: [draw.randrange(3) for _ in range(4)] for member in range(40)} | {
        40: [2, 2, 2, 2]
    }
    df = make_df_from_tuples(spark, "member int, series array<bigint>", series.items())
    nonconstant_members = [
        member for member, values in series.items() if len(set(values)) > 1
    ]
    pairs = combinations(nonconstant_members, 2)
    expected = [
        {"member_a": a, "member_b": b, "corr": pearson(series[a], series[b])}
        for a, b in pairs
    ]
    assert_same_rows(
        pair_correlations(df, "member", "series", 4, F.col("member"), tile_size=6),
        expected,
    )


def test_correlated_pairs_threshold_is_inclusive(spark, draw):
    series = {member: [draw.randrange(3) for _ in range(3)] for member in range(40)}
    cells = [
        (member, period, n)
        for member, values in series.items()
        for period, n in [*enumerate(values), (7, 1)]
        if n
    ]
    sparse_df = build_sparse_series(
        make_df_from_tuples(spark, "member int, at int, n bigint", cells),
        ["member"],
        "at",
        "n",
        range(3),
    )
    nonconstant_members = [
        member for member, values in series.items() if len(set(values)) > 1
    ]
    expected = [
        (a, b, corr)
        for a, b in combinations(nonconstant_members, 2)
        if (corr := pearson(series[a], series[b])) >= 0.5
    ]
    assert any(corr == 0.5 for _, _, corr in expected)
    assert (
        collect_sorted_tuples(
            find_correlated_pairs(
                sparse_df, "member", range(3), at_least=0.5, tile_size=6
            )
        )
        == expected
    )


@pytest.mark.parametrize("tile_size", [1, 7, 1000])
def test_top_k_correlations_are_exact_for_any_tile_size(spark, draw, tile_size):
    group_sizes = {"crowded": 45, "pair": 2, "alone": 1}
    series = {
        (group, f"{draw.choice('aéｚ😀')}{index}"): [
            draw.randrange(3) for _ in range(3)
        ]
        + [3, 0]
        for group, size in group_sizes.items()
        for index in range(size)
    }
    cells = [
        (*key, period, n)
        for key, values in series.items()
        for period, n in enumerate(values)
        if n
    ]
    counts_df = make_df_from_tuples(
        spark, "area string, name string, at int, n bigint", cells
    )
    sparse_df = build_sparse_series(counts_df, ["area", "name"], "at", "n", range(5))
    top_k_df = find_top_k_correlated(
        sparse_df, "name", range(5), k=3, groups=["area"], tile_size=tile_size
    )

    expected = []
    for (group, name), values in series.items():
        candidates = [
            (-pearson(values, series[key]), key[1])
            for key in series
            if key[0] == group and key[1] != name
        ]
        for rank, (negated_corr, partner) in enumerate(sorted(candidates)[:3], start=1):
            base_row = {
                "area": group,
                "name": name,
                "total": sum(values),
                "candidate_cnt": len(candidates),
            }
            expected.append(
                {**base_row, "partner": partner, "corr": -negated_corr, "rank": rank}
            )
    assert_same_rows(top_k_df, expected)


def test_shifts_beyond_series_length_have_no_pairs(spark):
    df = make_df_from_tuples(
        spark, "key int, series array<bigint>", [(1, [1, 3, 2, 5])]
    )
    shifted_df = shifted_correlations(df, ["key"], "series", "series", range(1, 6))
    lag1_corr = pearson([1, 3, 2], [3, 2, 5])
    assert collect_sorted_tuples(shifted_df.drop("key")) == [
        (1, 3, lag1_corr),
        (2, 2, 1.0),
        (3, 1, None),
        (4, 0, None),
        (5, 0, None),
    ]


def test_smoothing_selects_smallest_alpha_on_ties(spark):
    df = make_df_from_tuples(
        spark,
        "key int, series array<bigint>",
        [(1, [4]), (2, [0, 0, 8]), (3, [0, 8, 8])],
    )
    fits_df = fit_exponential_smoothing(df, ["key"], "series", [0.75, 0.25])
    expected = [(1, 0.25, None, 4.0), (2, 0.25, 32.0, 2.0), (3, 0.75, 34.0, 7.5)]
    assert collect_sorted_tuples(fits_df, "key", "alpha", "mse", "forecast") == expected


@pytest.mark.parametrize("segment_length", [2, 16, 2**16])
def test_sequence_results_are_independent_of_segment_length(
    spark, draw, segment_length
):
    positions = [-(2**31), 2**31 - 1, *draw.sample(range(-40, 120), 90)]
    series = {pos: float(draw.randrange(-9, 10)) for pos in sorted(positions)}
    df = make_df_from_tuples(
        spark,
        "key int, at int, value double",
        [(1, *point) for point in series.items()],
    )

    aggregates = {
        "back": RangeAggregate(F.count("value"), -10, -1),
        "ahead": RangeAggregate(F.max("value"), 0, 3),
    }
    assert collect_sorted_tuples(
        with_range_aggregates(df, ["key"], "at", aggregates, segment_length),
        "at",
        "back",
        "ahead",
    ) == [
        (
            pos,
            sum(pos - 10 <= other < pos for other in series),
            max(series[other] for other in series if pos <= other <= pos + 3),
        )
        for pos in series
    ]

    values = list(series.values())
    drawdown = max(peak - value for peak, value in zip(accumulate(values, max), values))
    summary = (
        1,
        len(series),
        values[-1],
        min(values),
        max(values),
        max(series, key=series.get),
        drawdown,
    )
    assert collect_sorted_tuples(
        path_summaries(df, ["key"], "at", "value", segment_length)
    ) == [summary]


def test_block_mean_avoids_floating_point_summation_error(spark):
    rows = [(1, pos, 0.1 if pos < 10 else 9.1) for pos in range(10, 0, -1)]
    df = make_df_from_tuples(spark, "key int, at int, value double", rows)
    assert df.coalesce(1).agg(F.avg("value")).first()[0] < 1
    assert (
        summarize_closed_blocks(
            block_totals(df.coalesce(1), ["key"], "at", "value", 10)
        )
        .first()
        .p_mean
        == 1
    )


def test_combined_partial_block_totals_match_full_aggregation(spark, draw):
    rows = [
        (
            draw.randrange(2),
            draw.randrange(-12, 35),
            draw.choice([0.1, -2.7, 1e-9, 4e12]),
        )
        for _ in range(200)
    ]
    input_dfs = [
        make_df_from_tuples(spark, "key int, at int, value double", batch)
        for batch in (rows, rows[:70], rows[70:])
    ]
    full_df, first_df, second_df = (
        block_totals(df, ["key"], "at", "value", 10) for df in input_dfs
    )
    combined_df = summarize_closed_blocks(
        combine_block_totals(first_df.union(second_df), ["key"])
    )
    assert_same_rows(
        combined_df,
        records(summarize_closed_blocks(full_df).select(*combined_df.columns)),
    )


def test_comoments_are_numerically_stable_for_large_means_and_exact_for_constants(
    spark,
):
    matrix = np.random.default_rng(1).normal(size=(300, 3)) * [1, 5, 0] + [1e8, -3, 0.1]
    df = make_df_from_tuples(
        spark,
        "side int, values array<double>",
        [(i % 2, row) for i, row in enumerate(matrix.tolist())],
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        results = compute_comoments(
            df.repartition(5), F.col("values"), F.col("side")
        ).collect()
    assert sorted((result.group, result.row_cnt) for result in results) == [
        (0, 150),
        (1, 150),
    ]
    for result in results:
        group_matrix = matrix[result.group :: 2]
        assert result.means == pytest.approx(group_matrix.mean(axis=0), rel=1e-12)
        assert result.products == pytest.approx(
            np.cov(group_matrix.T, ddof=0).ravel() * 150, abs=1e-4
        )
        assert result.products[-1] == 0


def test_connected_components_span_long_chains_across_partitions(
    spark, draw, many_partitions
):
    nodes = draw.sample(range(2**40), 500)
    chain = nodes[:250]
    ordered_chain = sorted(nodes[250:400])
    star = nodes[400:490]
    isolated_nodes = nodes[490:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(ordered_chain, ordered_chain[1:]),
        *((star[0], leaf) for leaf in star),
    ]
    components_df = with_components(
        make_df_from_tuples(spark, "node bigint", zip(nodes)),
        "node",
        make_df_from_tuples(spark, "a bigint, b bigint", edges + edges[:9]),
    )
    expected_components = [
        chain,
        ordered_chain,
        star,
        *([node] for node in isolated_nodes),
    ]
    assert dict(collect_sorted_tuples(components_df)) == {
        node: min(component) for component in expected_components for node in component
    }


def test_task_function_unpickles_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['panelcast'] = None; pickle.load(sys.stdin.buffer)"
    pickled_task = cloudpickle.dumps(similarity._search_tile_pair)
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_task,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )
