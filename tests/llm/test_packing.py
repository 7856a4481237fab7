"""Test best-fit packing against hand-computed examples and invariants."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.llm.packing import pack_best_fit, pack_sequences, sequence_costs
from panelcast.llm.training_sequences import build_sequences
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import table

COSTS = sequence_costs([512, 1_024, 2_048, 4_096])


def test_new_bin_uses_capacity_with_lowest_cost_per_word():
    assert pack_best_fit([3] * 8, {4: 8, 12: 12, 24: 48})[2] == [12, 12]
    assert pack_best_fit([7, 7, 7], {8: 8, 12: 9, 21: 22})[2] == [21]


def test_bin_shrinks_to_smallest_capacity_that_fits():
    # Both bins start at capacity 10, the cheapest per word. The 4 fits in the first, so the second stays half empty.
    assert pack_best_fit([6, 5, 4], {5: 8, 10: 10}) == ([0, 1, 0], [0, 0, 6], [10, 5])


@given(st.lists(st.integers(1, 20), min_size=1))
def test_single_capacity_matches_best_fit_decreasing(lengths):
    lengths = sorted(lengths, reverse=True)
    expected_loads = []
    for length in lengths:
        best_load = max(
            (load for load in expected_loads if load + length <= 20), default=0
        )
        if best_load:
            expected_loads.remove(best_load)
        expected_loads.append(best_load + length)
    actual_loads = Counter()
    for bin_index, length in zip(pack_best_fit(lengths, {20: 1})[0], lengths):
        actual_loads[bin_index] += length
    assert sorted(actual_loads.values()) == sorted(expected_loads)


def test_packs_each_word_once_with_low_padding_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [(doc_id, int(rng.lognormvariate(5.5, 1.1))) for doc_id in range(4_000)]
    rows += [
        (-1, None),
        (-2, 0),
        (-3, 4_096),
        (-4, 8_192),
        (-5, 300_000),
        (None, 9),
    ] + [(7, 100)] * 2_000
    docs_df = table(spark, rows, "doc_id bigint, length bigint").withColumn(
        "shard", F.lit("mine")
    )
    packed_df = pack_sequences(docs_df, F.col("length"), COSTS, shard_pieces=1_500)

    pieces_by_doc = defaultdict(list)
    pieces_by_sequence = defaultdict(list)
    for piece in packed_df.collect():
        pieces_by_doc[piece.doc_id].append(piece)
        pieces_by_sequence[piece.sequence_id].append(piece)
    assert {piece.length for piece in pieces_by_sequence.pop(None)} == {0}
    expected_pieces = [
        (doc_id, start, min(4_096, (size or 0) - start))
        for doc_id, size in rows
        for start in range(0, size or 1, 4_096)
    ]
    assert Counter(expected_pieces) == Counter(
        (p.doc_id, p.start, p.length)
        for pieces in pieces_by_doc.values()
        for p in pieces
    )
    for pieces in pieces_by_sequence.values():
        pieces.sort(key=lambda piece: piece.position)
        *positions, total_length = accumulate(
            (piece.length for piece in pieces), initial=0
        )
        assert [piece.position for piece in pieces] == positions
        assert {piece.capacity for piece in pieces} == {
            min(size for size in COSTS if size >= total_length)
        }
    assert sum(length for *_, length in expected_pieces) > 0.99 * sum(
        pieces[0].capacity for pieces in pieces_by_sequence.values()
    )
    assert collect_sorted_tuples(packed_df) == collect_sorted_tuples(
        pack_sequences(
            docs_df.repartition(3), F.col("length"), COSTS, shard_pieces=1_500
        )
    )


def test_copy_numbers_are_unique_when_duplicates_exceed_shard_size(spark):
    docs_df = table(
        spark, [(None, 5)] * 250 + [(1, 5)] * 200, "doc_id bigint, size bigint"
    )
    packed_df = pack_sequences(docs_df, F.col("size"), COSTS, shard_pieces=100)
    assert collect_sorted_tuples(packed_df, "doc_id", "copy") == [
        (None, n) for n in range(250)
    ] + [(1, n) for n in range(200)]


def test_sequences_contain_every_piece_at_its_recorded_position(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, rng.choices(range(999), k=rng.randint(1, 40))) for doc_id in range(200)
    ]
    rows += [
        (-1, None),
        (-2, []),
        (-3, list(range(5_000))),
        (-4, [1] * 32),
        (None, [None, 1]),
        (None, [1, None]),
    ]
    rows += [(7, [1, 2, 3])] * 100 + [(7, [4, 5, 6])]
    docs_df = table(spark, rows, "doc_id bigint, key array<int>").withColumn(
        "items", F.lit("mine")
    )

    actual_pieces = Counter()
    for sequence in build_sequences(
        docs_df, F.col("key"), sequence_costs([16, 32]), shard_pieces=200
    ).collect():
        *positions, total_length = accumulate(
            (piece.length for piece in sequence.pieces), initial=0
        )
        assert [piece.position for piece in sequence.pieces] == positions
        assert len(sequence.items) == total_length <= sequence.capacity
        for position, doc_id, start, length in sequence.pieces:
            actual_pieces[
                doc_id, start, *sequence.items[position : position + length]
            ] += 1
    expected_splits = (
        (doc_id, items, start)
        for doc_id, items in rows
        for start in range(0, len(items or []), 32)
    )
    assert actual_pieces == Counter(
        (doc_id, start, *items[start : start + 32])
        for doc_id, items, start in expected_splits
    )


def test_empty_input_returns_no_sequences(spark):
    docs_df = table(spark, [], "doc_id bigint, size bigint")
    assert pack_sequences(docs_df, F.col("size"), COSTS).collect() == []
    assert build_sequences(docs_df, F.array("size"), COSTS).collect() == []
