"""Test word-level and byte-level substring deduplication against a brute-force reference."""

import random
from collections.abc import Callable, Sequence
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.llm.phrases import BYTES, iter_chunks, trigger_width
from panelcast.llm.prefix_free import remove_repeated_bytes
from panelcast.llm.relative_lz import RelativeParse, remove_repeated_passages
from panelcast.llm.shards import salt_hot_keys
from panelcast.llm.suffix_order import rank_strings, sort_windows
from tests.llm.corpus import documents, random_prose, words


def brute_force_duplicate_masks(
    rows: list[tuple], tokenize: Callable[[bytes], Sequence], window: int
) -> list[tuple]:
    """Return each row's tokens and a mask of those inside a window that also occurs in a document with a lower ID."""
    sequences = [tokenize((text or "").encode()) for _, text in rows]
    min_doc_id_by_ngram: dict = {}
    for (doc_id, _), tokens in zip(rows, sequences):
        for start in range(len(tokens) - window + 1 if doc_id is not None else 0):
            ngram = tokens[start : start + window]
            min_doc_id_by_ngram[ngram] = min(
                doc_id, min_doc_id_by_ngram.get(ngram, doc_id)
            )
    results = []
    for (doc_id, _), tokens in zip(rows, sequences):
        duplicate_mask = [False] * len(tokens)
        for start in range(len(tokens) - window + 1 if doc_id is not None else 0):
            if min_doc_id_by_ngram[tokens[start : start + window]] < doc_id:
                duplicate_mask[start : start + window] = [True] * window
        results.append((tokens, duplicate_mask))
    return results


def find_flagged_spans(flags: list[bool]) -> list[tuple[int, int]]:
    runs = [
        list(indices)
        for flag, indices in groupby(range(len(flags)), flags.__getitem__)
        if flag
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def make_indexed_df(spark, rows: list[tuple]):
    return spark.createDataFrame(
        [(*row, n) for n, row in enumerate(rows)], "doc_id bigint, text string, n int"
    ).coalesce(3)


def assert_words_match(spark, rows: list[tuple], window: int, **sizes: int) -> None:
    actual = sorted(
        remove_repeated_passages(
            make_indexed_df(spark, rows), window, **sizes
        ).collect(),
        key=lambda row: row.n,
    )
    expected = brute_force_duplicate_masks(
        rows, lambda text: tuple(text.split()), window
    )
    for row, (_, text), (tokens, duplicate_mask) in zip(
        actual, rows, expected, strict=True
    ):
        assert (row.n_words, row.n_removed) == (len(tokens), sum(duplicate_mask)), row.n
        assert list(map(tuple, row.removed_spans)) == find_flagged_spans(duplicate_mask)
        assert (row.text or "").encode().split() == [
            word
            for word, is_duplicate in zip(tokens, duplicate_mask)
            if not is_duplicate
        ]
        assert any(duplicate_mask) or row.text == text


def assert_bytes_match(spark, rows: list[tuple], window: int, **sizes: int) -> None:
    actual = sorted(
        remove_repeated_bytes(make_indexed_df(spark, rows), window, **sizes).collect(),
        key=lambda row: row.n,
    )
    for row, (tokens, duplicate_mask) in zip(
        actual, brute_force_duplicate_masks(rows, bytes, window), strict=True
    ):
        assert (row.n_bytes, row.n_removed) == (len(tokens), sum(duplicate_mask)), row.n
        assert list(map(tuple, row.removed_spans)) == find_flagged_spans(duplicate_mask)
        assert row.kept_bytes == bytes(
            byte
            for byte, is_duplicate in zip(tokens, duplicate_mask)
            if not is_duplicate
        )


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(1)
    passage = words(rng, 70)
    boilerplate = " ".join(words(rng, 12))
    original = random_prose(rng, 40)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        original,
        original.replace(" ", "\n\x0b "),
        original.upper(),
        "a b \x00" * 90,
    ]
    texts += [
        " ".join([*words(rng, 9), *passage[:length], *words(rng, 9)])
        for length in (70, 49, 50, 51, 70)
    ]
    texts += [
        f"{random_prose(rng, 2)} {boilerplate} {random_prose(rng, 2)}"
        for _ in range(300)
    ]
    texts += [
        " ".join(word if rng.random() > 0.02 else "x" for word in original.split())
        for _ in range(20)
    ]
    texts += [original] * 30 + [
        "la " * 400,
        "la " * 60,
        "\x00" * 120,
        "\x00" * 50,
        "日本語 " * 80,
        "日本語 " * 55,
    ]
    ids = rng.sample(range(-500, 500), len(texts) - 2) + [-(2**63), 2**63 - 1]
    single_id_text = random_prose(rng, 10)
    return [
        *zip(ids, texts),
        (None, original),
        (600, single_id_text),
        (600, single_id_text),
        (601, original),
        (601, random_prose(rng, 30)),
    ]


def make_small_vocabulary_corpus() -> list[tuple]:
    rng = random.Random(2)
    return [
        (doc_id, " ".join(rng.choices(["a", "b", "ab"], k=rng.randint(0, 90))))
        for doc_id in range(120, 0, -1)
    ]


@pytest.mark.parametrize("check", [assert_words_match, assert_bytes_match])
class TestBothOperators:
    def test_edge_case_rows_across_many_small_shards(self, spark, check):
        check(spark, make_edge_case_corpus(), 50, shard_records=1_000)

    def test_small_vocabulary_with_many_coincidental_matches(self, spark, check):
        check(
            spark,
            make_small_vocabulary_corpus(),
            9 if check is assert_words_match else 21,
            shard_records=100,
        )

    def test_texts_exceeding_chunk_size(self, spark, check):
        rng = random.Random(3)
        long_text = " ".join(
            words(rng, 270_000 if check is assert_words_match else 50_000)
        )
        check(
            spark,
            [
                (2, "new " + long_text),
                (1, long_text[len(long_text) // 3 :]),
                (3, "z " * 300_000),
                (0, "z " * 50),
            ],
            50,
        )

    def test_empty_input(self, spark, check):
        check(spark, [], 50)


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_bytes])
def test_preserves_extra_columns_despite_name_collisions(spark, operator):
    colliding_columns = {
        name: F.lit("mine")
        for name in ("doc_id", "text", "found", "Cut", "version", "spans", "n_removed")
    }
    docs_df = (
        documents(spark, [(1, "a b c d"), (2, "a b c d")])
        .toDF("key", "body")
        .withColumns(colliding_columns)
    )
    first, second = (
        operator(docs_df, 3, id_column="key", text_column="body")
        .orderBy("key")
        .collect()
    )
    assert first.n_removed == 0 and second.n_removed > 0
    assert {second[name] for name in colliding_columns if name != "n_removed"} == {
        "mine"
    }


def test_finds_duplicate_spanning_greedy_factor_boundary():
    parse = RelativeParse(b"a b c d e", [b"a b c x", b"y b c d e"])
    assert parse.factors() == [(0, 3), (3, 5)]
    assert parse.duplicate_spans(4) == [(1, 5)]


def test_factors_respect_word_and_reference_boundaries():
    assert RelativeParse(b"a b c", [b"xa b", b"c d"]).factors() == [(1, 2), (2, 3)]


word_lists = st.lists(st.sampled_from([b"a", b"b", b"ab"]), min_size=1, max_size=30)


@settings(deadline=None)
@given(word_lists, st.lists(word_lists, min_size=1, max_size=3), st.integers(2, 6))
def test_duplicate_spans_exactly_cover_shared_windows(block, references, window):
    reference_ngrams = {
        tuple(reference[i : i + window])
        for reference in references
        for i in range(len(reference) - window + 1)
    }
    match_starts = [
        i for i in range(len(block)) if tuple(block[i : i + window]) in reference_ngrams
    ]
    spans = RelativeParse(
        b" ".join(block), [b" ".join(reference) for reference in references]
    ).duplicate_spans(window)
    assert {i for start, end in spans for i in range(start, end)} == {
        i + j for i in match_starts for j in range(window)
    }


@settings(deadline=None, max_examples=60)
@given(st.text("ab\x00", min_size=60, max_size=300), st.integers(2, 50))
def test_sort_windows_orders_all_windows_lexicographically(text, window):
    data = text.encode()
    (chunk,) = iter_chunks([(1, 0, 0, data)], BYTES, window)
    _, start, trigger, end = chunk.phrases()
    assert (trigger + trigger_width(window) <= start + window).all()

    padded_phrases = np.array(
        [list(data[lo:hi].ljust(2 * window, b"\x00")) for lo, hi in zip(start, end)],
        np.uint8,
    )
    phrase_index, offset, differs_from_previous = sort_windows(
        padded_phrases, trigger - start, end - start, window
    )
    sorted_windows = [
        data[position : position + window] for position in start[phrase_index] + offset
    ]
    assert sorted_windows == sorted(
        data[position : position + window] for position in range(len(data) - window + 1)
    )
    assert differs_from_previous.tolist() == [
        current != previous
        for current, previous in zip(sorted_windows, [None, *sorted_windows])
    ]


@settings(deadline=None)
@given(st.lists(st.text("a\x00ÿ", max_size=12).map(str.encode), min_size=1))
def test_ranks_strings_in_byte_order(strings):
    lengths = np.array(list(map(len, strings)))
    data = np.frombuffer(b"".join(strings) + bytes(8), np.uint8)
    ranks = rank_strings(data, np.cumsum(lengths) - lengths, lengths)
    assert ranks.tolist() == [
        sum(other < string for other in strings) for string in strings
    ]


def test_hot_key_emits_unsalted_records_only_for_first_and_last_document():
    content_hashes = np.array([7] * 100 + [8, 8], np.uint64)
    row_indices, keys = salt_hot_keys(content_hashes, content_hashes, np.arange(102))
    assert row_indices[keys == content_hashes[row_indices]].tolist() == [
        0,
        99,
        100,
        101,
    ]
    assert sorted(row_indices[keys != content_hashes[row_indices]]) == list(range(100))
