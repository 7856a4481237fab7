"""Test the corpus pipeline end to end on known cases. All documents, including low-quality ones, are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelcast.llm.frames import stage
from tests.llm.corpus import random_prose, table, words

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_rng = random.Random(1)
CLEAN_DOCS = {
    doc_id: random_prose(_rng, _rng.randint(8, 30)) for doc_id in range(60)
} | {60: random_prose(_rng, 2_000)}
LOW_QUALITY_DOCS = {
    70: "buy " * 200,
    71: "### ".join(words(_rng, 80)),
    72: " | ".join(words(_rng, 80)),
    73: None,
    74: "",
}
DUPLICATE_DOCS = {
    80: CLEAN_DOCS[1],
    81: CLEAN_DOCS[1].replace(" ", "\n"),
    82: CLEAN_DOCS[60] + " Again.",
}
UNIQUE_TEXT = random_prose(_rng, 20)
OVERLAPPING_DOCS = {
    90: f"{UNIQUE_TEXT} {CLEAN_DOCS[2]}",
    91: f"{CLEAN_DOCS[3]} {CLEAN_DOCS[4]}",
}


@pytest.fixture(scope="module")
def results(spark) -> dict[str, list]:
    """Return each stage's output rows. The input includes a duplicate row, a null ID and colliding column names."""
    texts = [
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | OVERLAPPING_DOCS).items(),
        (5, CLEAN_DOCS[5]),
        (None, CLEAN_DOCS[6]),
    ]
    rows = [
        (doc_id, text, None, ["a", "b", None][(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in texts
    ]
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA)
    rows_by_stage = {}
    for name, transform in corpus_pipeline.STAGES:
        colliding_columns = dict.fromkeys(
            ["kept", "n_removed", "size", "copies", "epoch"], F.lit("mine")
        )
        docs_df = stage(
            transform(spark, docs_df.withColumns(colliding_columns), "unused"), name
        )
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def test_intermediate_stages_return_document_schema(results):
    for rows in list(results.values())[:-1]:
        assert tuple(rows[0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS
        assert all(row.n_chars == len(row.text) for row in rows)


def test_removes_low_quality_docs_then_duplicates_then_repeated_passages(results):
    assert {row.doc_id for row in results["quality_classifier"]} == {
        *CLEAN_DOCS,
        *DUPLICATE_DOCS,
        *OVERLAPPING_DOCS,
        None,
    }
    assert sorted(row.doc_id for row in results["simhash_near_dedup"]) == [
        *CLEAN_DOCS,
        *OVERLAPPING_DOCS,
    ]
    assert {
        row.doc_id: row.text for row in results["substring_dedup"]
    } == CLEAN_DOCS | {90: UNIQUE_TEXT}


def test_packing_preserves_word_counts_from_mixing(results):
    mixed_word_counts = Counter()
    packed_word_counts = Counter()
    for row in results["source_mixing"]:
        mixed_word_counts[row.doc_id] += len(row.text.split())
    for piece in results["best_fit_packing"]:
        packed_word_counts[piece.doc_id] += piece.length
    assert mixed_word_counts == packed_word_counts
    assert max(Counter(row.doc_id for row in results["source_mixing"]).values()) == 2


def test_empty_input_returns_no_sequences_and_writes_all_stage_tables(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect() == []
    )
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        name for name, _ in corpus_pipeline.STAGES
    }
