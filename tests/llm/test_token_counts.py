"""Test prefix token counts against encoding each prefix separately with the ``tokenizers`` library."""

import pickle
import random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm.prefix_bpe import PrefixCounter, load_vocabulary
from panelcast.llm.token_counts import (
    count_tokens,
    longest_prefix_within,
    tokenizer_path,
    prefix_token_count,
)
from tests.llm.corpus import documents, random_prose

TOKENIZER_FILE_NAME = "byte_bpe_50k.json"
# Fragments whose boundaries are edge cases for pre-tokenization or BPE merges.
FRAGMENTS = [
    *" \n\t\x00\x1c\x85\xa0'.<|>!1éa=",
    "  ",
    "\n\n",
    "'re",
    "'ve",
    "'ll",
    "'s",
    "the",
    "日本",
    "🙂",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def counter() -> PrefixCounter:
    return PrefixCounter(load_vocabulary(tokenizer_path(TOKENIZER_FILE_NAME)))


@pytest.fixture(scope="module")
def encoded_length():
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE_NAME))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@settings(deadline=None, max_examples=500)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14).map(
        "".join
    )
)
@example(text="=" * 150 + "a" * 70 + " " * 40 + "incomprehensibilities")
@example(text="a՘'s \U00011de0's")
def test_prefix_counts_match_reference_tokenizer(counter, encoded_length, text):
    assert counter.counts(text).tolist() == [
        encoded_length(text[:end]) for end in range(len(text) + 1)
    ]


def test_token_counts_and_truncation_handle_edge_case_rows(spark, encoded_length):
    long_text = random_prose(random.Random(1), 3_000)
    rows = [
        (1, None),
        (2, ""),
        *[(3, "hi <|endoftext|> there")] * 2,
        (None, "é" * 20_000),
        (5, long_text),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"counted": F.lit("mine"), "n_tokens": F.lit("stale")}
    )
    actual = count_tokens(
        docs_df, tokenizer_path(TOKENIZER_FILE_NAME), limit=20
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        text = row.text or ""
        expected_chars = max(
            end
            for end in range(min(len(text), 300) + 1)
            if encoded_length(text[:end]) <= 20
        )
        assert (row.n_bytes, row.n_tokens, row.counted) == (
            len(text.encode()),
            encoded_length(text),
            "mine",
        )
        assert (row.fitting_chars, row.fitting_tokens) == (
            expected_chars,
            encoded_length(text[:expected_chars]),
        )


def test_stored_prefix_counts_support_other_token_limits(spark, encoded_length):
    text = "An international agreement"
    counts_df = count_tokens(
        documents(spark, [(1, text)]),
        tokenizer_path(TOKENIZER_FILE_NAME),
        0,
        keep_prefix_counts=True,
    )
    count_exprs = [
        prefix_token_count("prefix_tokens", num_chars) for num_chars in (0, 13, 999)
    ]
    actual = counts_df.select(
        *count_exprs, longest_prefix_within("prefix_tokens", 2)
    ).first()
    assert tuple(actual) == (0, encoded_length(text[:13]), 3, len("An international"))


def test_count_tokens_handles_empty_input(spark):
    assert (
        count_tokens(
            documents(spark, []), tokenizer_path(TOKENIZER_FILE_NAME), 5
        ).collect()
        == []
    )


def test_broadcast_vocabulary_pickles_without_package_references(spark, monkeypatch):
    broadcast_values = []
    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_values.append)
    count_tokens(documents(spark, []), tokenizer_path(TOKENIZER_FILE_NAME), 5)
    assert broadcast_values and b"panelcast" not in pickle.dumps(broadcast_values)


def test_load_vocabulary_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(tokenizer_path("word_bpe_49k.json"))
