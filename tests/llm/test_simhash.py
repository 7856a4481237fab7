"""Test SimHash grouping and vantage-point tree search against brute-force references."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from panelcast.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from panelcast.llm.vantage_tree import (
    find_close_pairs,
    assign_overlapping_shards,
    iter_close_pairs,
)
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import documents, random_prose, min_component_ids, table


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def make_clustered_points(
    seed: int, center_cnt: int, per_center: int, most_flips: int = 3
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    points = np.repeat(rng.integers(0, 1 << 64, center_cnt, np.uint64), per_center)
    for _ in range(most_flips):
        points ^= rng.integers(0, 2, len(points), np.uint64) << rng.integers(
            0, 64, len(points), np.uint64
        )
    return np.unique(points)


def brute_force_pairs(points: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    left, right = (
        points[indices].view(np.int64)
        for indices in np.nonzero(
            np.bitwise_count(points[:, None] ^ points) <= max_distance
        )
    )
    return sorted(zip(left[left > right].tolist(), right[left > right].tolist()))


def make_fingerprint_df(spark, points: np.ndarray):
    return table(
        spark,
        [(point,) for point in points.view(np.int64).tolist()],
        "fingerprint bigint",
    )


@pytest.mark.parametrize(
    ("center_cnt", "per_center", "reach"),
    [
        (800, 6, 2),
        (1, 6_000, 1),
        (1, 6_000, 2),
        (1, 2_000, 3),
        (300, 9, 5),
        (500, 2, 0),
        (300, 1, 64),
    ],
)
def test_tree_search_matches_brute_force(center_cnt, per_center, reach):
    points = make_clustered_points(1, center_cnt, per_center)
    actual = {
        (max(pair), min(pair))
        for batch in iter_close_pairs(points, reach)
        for pair in zip(*map(list, batch))
    }
    assert sorted(actual) == brute_force_pairs(points, reach)


def test_overlapping_shards_preserve_all_pairs(spark):
    points = make_clustered_points(2, 900, 6)
    assert collect_sorted_tuples(
        find_close_pairs(make_fingerprint_df(spark, points), 2, shard_size=300)
    ) == brute_force_pairs(points, 2)


@pytest.mark.parametrize(
    "points",
    [
        make_clustered_points(3, 1, 6_000, most_flips=7),
        np.arange(1 << 11, dtype=np.uint64) << np.uint64(53),
    ],
    ids=["few flips of any bits", "all flips of a few bits"],
)
def test_splits_dense_cluster_into_bounded_shards_without_losing_pairs(spark, points):
    fingerprints_df = make_fingerprint_df(spark, points)
    shard_sizes_df = (
        assign_overlapping_shards(fingerprints_df, 2, shard_size=256)
        .groupBy("shard")
        .count()
    )
    assert shard_sizes_df.agg(F.max("count")).first()[0] <= 2 * 256
    assert collect_sorted_tuples(
        find_close_pairs(fingerprints_df, 2, shard_size=256)
    ) == brute_force_pairs(points, 2)


def test_groups_match_brute_force_on_edge_case_rows(spark):
    rng = random.Random(3)
    original = random_prose(rng, 60).split()
    texts = [
        None,
        "",
        " \n",
        "One",
        "one\tTWO",
        "one two",
        "É é",
        "a b c d",
        "ho " * 60_000 + random_prose(rng, 5),
    ]
    texts += [
        " ".join(word if rng.random() > 0.004 else "x" for word in original)
        for _ in range(60)
    ]
    texts += [random_prose(rng, 5) for _ in range(30)] + [
        " ".join(original).upper().replace("É", "é")
    ] * 20
    rows = list(zip(rng.sample(range(-99, 99), len(texts)), texts))
    rows += [rows[12], (None, texts[3])]

    fingerprints = [reference_fingerprint(text) for _, text in rows]
    group_ids = min_component_ids(
        [doc_id for doc_id, _ in rows],
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2,
    )
    actual = find_near_duplicate_groups(documents(spark, rows)).collect()
    expected = [
        (doc_id, *values) for (doc_id, _), *values in zip(rows, fingerprints, group_ids)
    ]
    assert sorted(
        (
            (doc_id, fingerprint % (1 << 64), group_id)
            for doc_id, fingerprint, group_id in actual
        ),
        key=repr,
    ) == sorted(expected, key=repr)


def test_keeps_one_row_per_group_and_preserves_extra_columns(spark):
    rows = [
        (5, "a b c d e"),
        (2, "A B C D E"),
        (2, "A B C D E"),
        (7, "something else entirely"),
        (8, None),
        (9, ""),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"key": F.lit(1), "fingerprint": F.lit("mine")}
    )
    assert collect_sorted_tuples(drop_near_duplicates(docs_df)) == [
        (*rows[index], 1, "mine") for index in (1, 3, 4)
    ]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    expected_rows = [
        (1, "a b c d", "x"),
        (2, "e f g h", "x"),
        (None, "only without an id", "x"),
    ]
    duplicate_rows = [
        (1, "a b c d", "y"),
        (2, "A B C D", "x"),
        (None, "e f g h", "x"),
        (None, "only without an id", "x"),
    ]
    docs_df = table(
        spark,
        duplicate_rows + expected_rows,
        "doc_id bigint, text string, source string",
    ).repartition(3)
    deduplicated_df = drop_near_duplicates(
        docs_df.withColumn("place", F.create_map(F.lit("a"), F.lit(1)))
    )
    assert deduplicated_df.columns == ["doc_id", "text", "source", "place"]
    # The documents and group representatives are each shuffled once, after a partial map-side deduplication.
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange hashpartitioning") == 2
        and "row_number(), 1, Partial" in plan
    )
    assert (
        sorted((row[:3] for row in deduplicated_df.collect()), key=repr)
        == expected_rows
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
