"""Test embedding near-duplicate detection and exact top-k search against brute-force results."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from panelcast.llm.embedding_dedup import (
    cosine_upper_bounds,
    find_near_duplicate_vectors,
    quantise,
)
from panelcast.llm.impact_search import ImpactIndex, to_fixed_point, top_inner_products
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import min_component_ids, table

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"
INVALID_EMBEDDINGS = [
    None,
    [None, 1.0],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [-math.inf, 1.0],
]


@pytest.mark.parametrize("width", [1, 2, 64, 1_536])
def test_cosine_upper_bounds_are_valid_and_tight(width):
    rng = np.random.default_rng(width)
    vectors = np.vstack(
        [
            rng.standard_normal((150, width)),
            rng.standard_cauchy((50, width)),
            np.ones((1, width)),
        ]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    gaps = (
        cosine_upper_bounds(quantise(vectors), quantise(vectors))
        - unit_vectors @ unit_vectors.T
    )
    assert gaps.min() >= 0 and gaps[:150, :150].max() < 0.04


def test_near_duplicate_links_and_components_match_brute_force_across_tiles(spark):
    rng = np.random.default_rng(1)
    # This noise level puts many cosine similarities within the quantisation error of the threshold.
    vectors = (
        rng.standard_normal((6, 16))[rng.integers(0, 6, 700)]
        + 0.2 * rng.standard_normal((700, 16))
    ).tolist()
    vectors += [vectors[0]] * 300 + [
        [0.0] * 16,
        [],
        [1.0, 2.0],
        [2.0, 4.0],
        *INVALID_EMBEDDINGS,
    ] * 4
    rows = [
        (vec_id, vector, [1, 1, 1, 2, None][i % 5])
        for i, (vec_id, vector) in enumerate(
            zip(rng.permutation(2_000).tolist(), vectors)
        )
    ]
    rows += [rows[5], (None, *rows[6][1:])]

    def to_unit_vector(vector, label):
        is_finite = vector and all(x is not None and math.isfinite(x) for x in vector)
        is_valid = label is not None and is_finite and any(vector)
        return np.array(vector) / np.linalg.norm(vector) if is_valid else None

    unit_vectors = [to_unit_vector(vector, label) for _, vector, label in rows]
    blocking_keys = [
        None if vector is None else (row[2], len(vector))
        for row, vector in zip(rows, unit_vectors)
    ]
    adjacency = [
        {
            j
            for j, other in enumerate(blocking_keys)
            if key
            and key == other
            and i != j
            and unit_vectors[i] @ unit_vectors[j] >= 0.98
        }
        for i, key in enumerate(blocking_keys)
    ]
    component_ids = min_component_ids(
        [row[0] for row in rows], lambda i, j: j in adjacency[i]
    )
    expected = [
        (row[0], len(neighbours), component_id, row[0] == component_id)
        for row, neighbours, component_id in zip(rows, adjacency, component_ids)
    ]

    embeddings_df = table(spark, rows, EMBEDDINGS_SCHEMA).withColumns(
        {"vector": F.lit(1), "n_links": F.lit(2)}
    )
    result_df = find_near_duplicate_vectors(embeddings_df, tile_rows=150)
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_near_duplicate_detection_handles_extreme_magnitudes(spark):
    rows = [(1, [1e300, 2e300], 1), (2, [1e-300, 2e-300], 2), (3, [-1.0, -2.0], None)]
    result_df = find_near_duplicate_vectors(
        table(spark, rows, EMBEDDINGS_SCHEMA), label_column=None
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


@settings(deadline=None)
@given(
    st.sampled_from([2, 300, 10**9]).flatmap(
        lambda bound: arrays(np.int64, (41, 5), elements=st.integers(-bound, bound))
    )
)
def test_index_returns_exact_top_k_across_magnitudes_and_ties(matrix):
    query, vectors = matrix[0], matrix[1:]
    expected_indices = np.argsort(-(vectors @ query), kind="stable")[:3]
    indices, scores = ImpactIndex(vectors).search(query, 3)
    assert (indices.tolist(), scores.tolist()) == (
        expected_indices.tolist(),
        (vectors[expected_indices] @ query).tolist(),
    )


def test_search_terminates_early_with_exact_results():
    vectors = np.random.default_rng(2).laplace(0, 20, (5_000, 32)).astype(np.int64)
    index = ImpactIndex(vectors)
    assert (
        index.search(vectors[0], 5)[0].tolist()
        == np.argsort(-(vectors @ vectors[0]), kind="stable")[:5].tolist()
    )
    assert index.postings_read < vectors.size / 2


def test_top_k_matches_brute_force_across_shards_and_blocks(spark):
    rng = np.random.default_rng(3)
    valid_vectors = rng.normal(0, 0.2, (300, 8)).tolist()
    valid_vectors += [valid_vectors[0]] * 150 + [[0.0] * 8, [], [3.0], [-0.001] * 9]
    rows = [
        (vec_id, vector, None)
        for vec_id, vector in enumerate(
            [*valid_vectors, *INVALID_EMBEDDINGS, [1e30, 1.0]]
        )
    ]
    embeddings_df = table(
        spark, [*rows, rows[10], (None, valid_vectors[1], 1)], EMBEDDINGS_SCHEMA
    )
    vectors_df = embeddings_df.withColumns(
        {
            "vector": to_fixed_point("embedding", 256),
            "rank": F.lit(0),
            "shard": F.lit(0),
        }
    )

    quantised = [[math.floor(256 * x) for x in vector] for vector in valid_vectors]
    expected = []
    for query_id in (i for i in range(len(quantised)) if i % 10 == 0 or i >= 450):
        scores = sorted(
            (-sum(a * b for a, b in zip(quantised[query_id], candidate)), i)
            for i, candidate in enumerate(quantised)
            if i != query_id
        )
        expected += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)
        ]
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0 OR vec_id >= 450"),
        vectors_df,
        5,
        shard_rows=100,
        block_rows=20,
    )
    assert collect_sorted_tuples(result_df) == expected


@pytest.mark.parametrize(
    ("row_cnt", "hits"), [(0, []), (1, []), (2, [(0, 1, 1, 2), (1, 1, 0, 2)])]
)
def test_top_k_returns_all_candidates_when_fewer_than_k(spark, row_cnt, hits):
    vectors_df = table(
        spark,
        [(i, [i + 1]) for i in range(row_cnt)],
        "vec_id bigint, vector array<bigint>",
    )
    assert collect_sorted_tuples(top_inner_products(vectors_df, vectors_df, 5)) == hits


def test_near_duplicate_detection_handles_empty_input(spark):
    assert (
        find_near_duplicate_vectors(table(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
    )
