import math
import random
from dataclasses import replace
from threading import Barrier

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from panelcast.models.clustering import refine_clusters, fit_stable_clusters
from panelcast.models.encoding import (
    FEATURES_COLUMN,
    category_indexes,
    build_feature_encoder,
    nonzero_entries,
)
from panelcast.models.memory import cache_room, reserved_cache
from panelcast.models.splits import half_year_folds, is_training_row
from panelcast.models.trees import TreeEnsemble, load_model, predict
from panelcast.plans.profiles import beat_hour_clusters
from panelcast.session import PARALLELISM_SETTING, map_concurrently, temporary_settings
from tests.comparing import run_duckdb_query, collect_sorted_tuples, with_statements
from tests.samples import make_df_from_tuples

SCHEMA = "kind string, x int, y int"
FOREST = TreeEnsemble("y", numbers=("x",), categories=("kind",))


def assert_clusters_converged(
    rows: list, key_col: str, vector_col: str, k: int
) -> None:
    """Assert that cluster IDs are ordered by minimum key and every point is assigned to its nearest centroid."""
    clusters = [
        [row for row in rows if row.cluster_id == cluster_id] for cluster_id in range(k)
    ]
    assert sum(map(len, clusters)) == len(rows)
    min_keys = [min(row[key_col] for row in cluster) for cluster in clusters]
    assert min_keys == sorted(min_keys)
    centroids = [
        np.mean([row[vector_col] for row in cluster], axis=0) for cluster in clusters
    ]
    for row in rows:
        distances = [math.dist(row[vector_col], centroid) for centroid in centroids]
        assert row.distance == pytest.approx(distances[row.cluster_id], abs=1e-9)
        assert row.distance <= min(distances) + 1e-9


def test_feature_encoder_matches_category_indexes(spark):
    train_df = make_df_from_tuples(
        spark,
        SCHEMA,
        [(kind, 0, 0) for kind in ["2", "10", "", "ｚ", "😀", "often", "often"]],
    )
    unseen_df = make_df_from_tuples(spark, SCHEMA, [("new", 7, 0)])
    encoded_df = (
        build_feature_encoder(["kind"], ["x"])
        .fit(train_df)
        .transform(train_df.union(unseen_df))
    )
    entries = dict(
        collect_sorted_tuples(
            encoded_df.select(
                "kind", nonzero_entries(F.col(FEATURES_COLUMN)).alias("entries")
            )
        )
    )
    indexes = dict(
        collect_sorted_tuples(
            category_indexes(train_df, ["kind"]), "category", "category_index"
        )
    )
    assert indexes == {"often": 0, "": 1, "10": 2, "2": 3, "ｚ": 4, "😀": 5}
    assert entries == {kind: [(index, 1.0)] for kind, index in indexes.items()} | {
        "new": [(6, 1.0), (7, 7.0)]
    }


def test_holdout_split_depends_on_seed_not_partitioning(spark):
    def collect_training_ids(num_partitions: int, seed: int) -> list:
        return collect_sorted_tuples(
            spark.range(4000, numPartitions=num_partitions).filter(
                is_training_row(["id"], 0.75, seed)
            )
        )

    assert (
        collect_training_ids(1, 10)
        == collect_training_ids(4, 10)
        != collect_training_ids(4, 11)
    )
    assert len(collect_training_ids(1, 10)) == pytest.approx(
        3000, abs=2 * math.sqrt(4000)
    )


def test_folds_train_on_a_half_year_and_test_on_the_next_month():
    labels = [
        tuple(fold.labels.values()) for fold in half_year_folds(range(2008, 2016))
    ]
    assert len(labels) == 16
    assert labels[:2] == [(2008, "1-6", 2008, 7), (2008, "7-12", 2009, 1)]
    assert labels[-1] == (2015, "7-12", 2016, 1)


def test_forest_learns_synthetic_signal_and_predicts_identically_after_reload(
    spark, tmp_path
):
    train_df = spark.range(12_000, numPartitions=1).selectExpr(
        "string(id % 3) kind", "id % 10 x", "id % 10 * 5 + id % 7 y"
    )
    test_df = make_df_from_tuples(
        spark, SCHEMA, [("unseen", x, 5 * x + 3) for x in range(10)]
    )
    signal_only_metrics = (
        TreeEnsemble("y", numbers=("x",)).fit(train_df).evaluate(test_df)
    )
    assert signal_only_metrics["mse"] < signal_only_metrics["baseline_mse"] / 10

    # With the category one-hot encoded, four of the five features are noise, so most nodes never sample the signal.
    fitted = FOREST.fit(train_df)
    metrics = fitted.evaluate(test_df)
    assert metrics["mse"] < metrics["baseline_mse"] / 2
    evaluator = RegressionEvaluator(labelCol="y", metricName="mse")
    assert metrics["mse"] == pytest.approx(evaluator.evaluate(fitted.score(test_df)))
    assert fitted.importances(train_df) == pytest.approx({"kind": 0, "x": 1}, abs=0.06)
    assert collect_sorted_tuples(
        predict(load_model(fitted.save(str(tmp_path / "m"))), test_df)
    ) == collect_sorted_tuples(predict(fitted.model, test_df))
    assert FOREST.fit(train_df).evaluate(test_df) == pytest.approx(metrics)


@pytest.mark.parametrize(
    "labels", [[5], [5, 5], [5, 6, 7], range(-30, -6), range(5, 30)]
)
def test_forest_predicts_within_label_range_on_tiny_datasets(spark, tmp_path, labels):
    df = make_df_from_tuples(
        spark, SCHEMA, [(str(label), label, label) for label in labels]
    )
    fitted = FOREST.fit(df)
    model = (
        load_model(fitted.save(str(tmp_path / "m")))
        if len(labels) == 1
        else fitted.model
    )
    assert model.stages[-2].getBootstrap()
    assert all(
        min(labels) <= row.prediction <= max(labels)
        for row in predict(model, df).collect()
    )


def test_seeded_forest_is_deterministic_across_layouts_and_thread_counts(spark):
    df = spark.range(12_000, numPartitions=1).selectExpr(
        "string(id % 3) kind", "id % 997 x", "hash(id) % 9 y"
    )
    layouts = [df, df.repartition(7).sortWithinPartitions("y").select("y", "x", "kind")]
    predictions = []
    for threads in ("1", "8"):
        with temporary_settings(spark, {PARALLELISM_SETTING: threads}):
            predictions += map_concurrently(
                spark,
                lambda train_df: collect_sorted_tuples(FOREST.fit(train_df).score(df)),
                layouts,
            )
    assert all(other == predictions[0] for other in predictions)


@pytest.mark.parametrize(
    "ensemble", [FOREST, replace(FOREST, boosted=True, tree_cnt=2)]
)
def test_fit_depths_matches_fitting_each_depth_separately(spark, ensemble):
    df = spark.range(6_000, numPartitions=1).selectExpr(
        "string(id % 3) kind", "id % 97 x", "hash(id) % 9 + x y"
    )
    depths = [3, 6, 0]
    for depth, joint_fit in zip(depths, ensemble.fit_depths(df, depths), strict=True):
        separate_fit = replace(ensemble, max_depth=depth).fit(df)
        assert joint_fit.spec == separate_fit.spec
        assert joint_fit.model.stages[-2].getMaxDepth() == depth
        assert collect_sorted_tuples(joint_fit.score(df)) == collect_sorted_tuples(
            separate_fit.score(df)
        )
        assert joint_fit.importances(df) == pytest.approx(separate_fit.importances(df))


def test_forests_train_sequentially_when_cache_memory_is_insufficient(
    spark, monkeypatch
):
    df = spark.range(1_000, numPartitions=1).selectExpr(
        "string(id % 3) kind", "id % 97 x", "hash(id) % 9 y"
    )
    events = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(estimator, train_df):
        assert train_df.storageLevel.useDisk and not train_df.storageLevel.useMemory
        events.append("start")
        forest = original_fit(estimator, train_df)
        events.append("end")
        return forest

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    monkeypatch.setattr("panelcast.models.memory.cache_room", lambda _: 300_000)
    map_concurrently(
        spark, lambda tree_cnt: replace(FOREST, tree_cnt=tree_cnt).fit(df), [20, 21, 50]
    )
    assert events == ["start", "end"] * 3


def test_cache_reservations_are_concurrent_within_capacity_and_released_on_failure(
    spark,
):
    capacity = cache_room(spark)
    barrier = Barrier(2, timeout=30)
    assert capacity > 0
    with pytest.raises(TimeoutError), reserved_cache(spark, capacity // 2):
        raise TimeoutError

    def reserve_and_wait(size: int) -> int:
        with reserved_cache(spark, size):
            return barrier.wait()

    assert sorted(map_concurrently(spark, reserve_and_wait, [capacity // 2] * 2)) == [
        0,
        1,
    ]


@pytest.mark.parametrize(
    "other", ["hash(id) % 2", "id / 7", "id * 3000000000", "id % 5 = 0"]
)
def test_numeric_only_forest_shuffles_one_array_and_matches_encoder_pipeline(
    spark, monkeypatch, other
):
    df = spark.range(500, numPartitions=1).selectExpr(
        f"{other} w", "int(id % 97) x", "hash(id) % 9 + x y"
    )
    encoded_df = (
        build_feature_encoder([], ["x", "w"])
        .fit(df)
        .transform(df.sortWithinPartitions(F.xxhash64("w", "x", "y")))
    )
    expected_df = (
        RandomForestRegressor(labelCol="y", numTrees=3, seed=10)
        .fit(encoded_df)
        .transform(encoded_df)
    )
    plans = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(estimator, train_df):
        plans.append(train_df._jdf.queryExecution().analyzed().toString())
        return original_fit(estimator, train_df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    scored_df = TreeEnsemble("y", numbers=("x", "w"), tree_cnt=3).fit(df).score(df)
    assert collect_sorted_tuples(
        scored_df, "w", "x", "prediction"
    ) == collect_sorted_tuples(expected_df, "w", "x", "prediction")
    assert "array(" in plans[0].partition("RepartitionByExpression")[2]


def test_fit_fails_on_null_feature(spark):
    with pytest.raises(Exception, match="(?i)MUST NOT be Null|Encountered null"):
        TreeEnsemble("y", numbers=("x",)).fit(
            make_df_from_tuples(spark, SCHEMA, [("a", 1, 0), ("a", None, 2)])
        )


def test_expanding_window_orders_out_of_range_months_by_year_then_month():
    january_2015_fold = half_year_folds(range(2014, 2015))[1]
    months = [(2 * 2014 + 1, 13), (2 * 2015, 0), (2 * 2015, 1)]
    assert [january_2015_fold.comes_after(*month) for month in months] == [
        True,
        True,
        False,
    ]


def test_error_metrics_are_null_without_training_rows(spark):
    metrics = FOREST.fit(make_df_from_tuples(spark, SCHEMA, [])).evaluate(
        make_df_from_tuples(spark, SCHEMA, [("a", 1, 0), ("a", 1, 2)])
    )
    counts = {"train_rows": 0, "test_rows": 2, "scored_rows": 1}
    assert metrics == counts | dict.fromkeys(
        ["mse", "baseline_mse", "mape", "baseline_mape"]
    )


def test_refine_clusters_reseeds_empty_clusters(spark):
    rng = random.Random(5)
    points_df = make_df_from_tuples(
        spark,
        "key int, at array<double>",
        [(key, [rng.random(), rng.random()]) for key in range(25)],
    )
    initial_centroids = [[0.5, 0.5], [50.0, 50.0], [60.0, 60.0]]
    assert_clusters_converged(
        refine_clusters(points_df, "key", "at", 3, initial_centroids).collect(),
        "key",
        "at",
        3,
    )


@pytest.mark.parametrize("distinct", [0, 1, 4, 5])
def test_cluster_count_is_capped_by_distinct_point_count(spark, distinct):
    points_df = make_df_from_tuples(
        spark,
        "key int, at array<double>",
        [(key, [key % distinct / 10]) for key in range(3 * distinct)],
    )
    assert_clusters_converged(
        fit_stable_clusters(points_df, "key", "at", 4).collect(),
        "key",
        "at",
        min(distinct, 4),
    )


@pytest.mark.parametrize("data", ["generated_dir", "awkward_dir"])
def test_beat_hour_profiles_converge_to_four_clusters(spark, request, data):
    data_dir = request.getfixturevalue(data)
    hours_sql = "SELECT beat, list(hour(occurred)) AS hours FROM read_incidents WHERE occurred IS NOT NULL GROUP BY beat"
    expected_profiles = {
        row["beat"]: (
            len(row["hours"]),
            [row["hours"].count(hour) / len(row["hours"]) for hour in range(24)],
        )
        for row in run_duckdb_query(
            data_dir, with_statements(hours_sql, "read_incidents")
        )
        if row["beat"] is not None and len(row["hours"]) >= 24
    }
    rows = beat_hour_clusters(spark, data_dir).collect()
    assert {
        row.beat: (row.incident_cnt, row.hour_shares) for row in rows
    } == expected_profiles
    assert_clusters_converged(rows, "beat", "hour_shares", 4)
