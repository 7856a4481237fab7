"""Test the corpus queries on generated tables, comparing with reference SQL where an equivalent exists."""

import hashlib
import os
import subprocess
import sys
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm import prefix_free, queries
from panelcast.llm.token_counts import tokenizer_path
from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.llm.test_simhash import reference_fingerprint


@pytest.fixture(scope="module")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    documents = pq.read_table(data_dir / "documents.parquet").sort_by("doc_id")
    return {document["doc_id"]: document["text"] for document in documents.to_pylist()}


@pytest.mark.parametrize(
    "query",
    [
        queries.substring_dedup,
        queries.suffix_array_dedup,
        queries.embedding_near_dedup,
        queries.exact_top_k_search,
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        sql_result = connection.sql(queries.get_reference_sql(query))
        expected = [dict(zip(sql_result.columns, row)) for row in sql_result.fetchall()]
    assert expected
    assert_same_rows(query(spark, data_dir), expected)


def test_token_counts_match_tokenizer(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    expected_counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    actual = collect_sorted_tuples(
        queries.token_counts(spark, data_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert actual == [
        (doc_id, count, count > 512) for doc_id, count in expected_counts.items()
    ]


def test_fingerprints_are_sixteen_hex_digits(spark, data_dir, texts):
    actual = collect_sorted_tuples(
        queries.simhash_near_dedup(spark, data_dir), "doc_id", "fingerprint"
    )
    assert actual == [
        (doc_id, f"{reference_fingerprint(text):016x}")
        for doc_id, text in texts.items()
    ]


def test_mixing_and_packing_count_every_word(spark, data_dir, texts):
    expected_counts = [
        (doc_id, len(text.encode().split())) for doc_id, text in texts.items()
    ]
    assert (
        collect_sorted_tuples(queries.source_mixing(spark, data_dir), "doc_id", "size")
        == expected_counts
    )
    assert (
        collect_sorted_tuples(
            queries.best_fit_packing(spark, data_dir)
            .groupBy("doc_id")
            .agg(F.sum("length"))
        )
        == expected_counts
    )


def test_quality_classifier_labels_every_document(spark, data_dir, texts):
    predictions = dict(
        collect_sorted_tuples(
            queries.quality_classifier(spark, data_dir), "doc_id", "kept"
        )
    )
    assert predictions.keys() == texts.keys() and set(predictions.values()) == {
        True,
        False,
    }


def test_warc_index_has_correct_digest_for_every_page(spark, data_dir):
    pages = pq.read_table(data_dir / "pages.parquet").to_pylist()
    actual = collect_sorted_tuples(
        queries.warc_capture_index(spark, data_dir), "page_id", "payload_digest"
    )
    assert actual == sorted(
        (page["page_id"], hashlib.sha256(page["html"].encode()).hexdigest())
        for page in pages
    )


def test_task_functions_unpickle_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['panelcast'] = None; pickle.load(sys.stdin.buffer)"
    pickled_functions = cloudpickle.dumps(
        [prefix_free._parse_blocks, prefix_free._find_duplicate_windows]
    )
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_functions,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )
