"""Test the label model against known accuracies and the classifier against held-out labels."""

import random

import numpy as np
from pyspark.sql import functions as F

from panelcast.llm.quality import fit_quality_model, score_quality
from panelcast.llm.queries import read_corpus_table
from panelcast.llm.text_signals import hashed_features, compute_text_stats
from panelcast.llm.weak_labels import ABSTAIN, BAD, GOOD, fit_label_model
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import documents, random_prose, words


def test_text_stats_match_expected_counts():
    counts = compute_text_stats(
        [b"The cat cat SAT, on 42 #mats.\n", b"", b"a b c a b c. a b c"]
    )._asdict()
    expected_first_doc = {
        "words": 7,
        "plain": 5,
        "function": 2,
        "sentence_ends": 1,
        "capitals": 1,
        "symbolic": 1,
        "letterless": 1,
    }
    assert {name: counts[name][0] for name in expected_first_doc} == expected_first_doc
    assert [
        counts[name].tolist()
        for name in ("stutters", "repeated_words", "repeated_trigrams")
    ] == [
        [1, 0, 0],
        [1, 0, 5],
        [0, 0, 1],
    ]


def test_hashed_features_are_independent_of_batching():
    texts = [b"x y", b"z w x y z", b"x y z", b"   ", b"la " * 200_000]
    assert (
        hashed_features(texts, 512)
        == np.vstack([hashed_features([text], 512) for text in texts])
    ).all()


def test_expectation_maximisation_recovers_true_accuracies():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.99, 0.95, 0.8, 0.9, 0.6])
    accuracy_on_bad = np.array([0.5, 0.9, 0.85, 0.7, 0.55])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(
        rng.random((100_000, 5)) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, BAD),
    )

    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert np.allclose(
        [model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad],
        [0.7, *accuracy_on_good, *accuracy_on_bad],
        atol=0.02,
    )
    assert ((model.posterior(votes) > 0.5) == is_good[:, 0]).mean() > (
        (votes.sum(axis=1) >= 0) == is_good[:, 0]
    ).mean()


def test_predictions_match_labels_on_held_out_documents(spark, generated_dir):
    docs_df = read_corpus_table(spark, generated_dir, "documents")
    model = fit_quality_model(docs_df.filter("doc_id % 2 = 0"), max_training_docs=400)
    scored_df = score_quality(docs_df.filter("doc_id % 2 = 1"), model).join(
        read_corpus_table(spark, generated_dir, "labels"), "doc_id"
    )
    keep_rate_by_label = dict(
        collect_sorted_tuples(
            scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert keep_rate_by_label[1] >= 0.98 and keep_rate_by_label[0] <= 0.1


def test_classifies_edge_case_rows_regardless_of_partitioning(spark):
    rng = random.Random(2)
    clean_texts = [random_prose(rng, rng.randint(3, 30)) for _ in range(60)] + [
        random_prose(rng, 6_000)
    ]
    low_quality_texts = [
        "buy " * 300,
        " | ".join(words(rng, 90)),
        "!! ".join(words(rng, 90)).upper(),
        "$$$ ".join(words(rng, 90)),
    ] * 3
    rows = [
        *enumerate([*clean_texts, *low_quality_texts, None, "", " \t"]),
        (0, clean_texts[0]),
        (None, clean_texts[1]),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"kept": F.lit("mine"), "votes": F.lit(1), "draw": F.lit(2)}
    )

    scored_df = score_quality(docs_df, fit_quality_model(docs_df))
    assert all(
        row.kept == (row.text in clean_texts) and row.votes == 1
        for row in scored_df.collect()
    )
    assert collect_sorted_tuples(scored_df) == collect_sorted_tuples(
        score_quality(docs_df, fit_quality_model(docs_df.repartition(3)))
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(3)
    docs_df = documents(
        spark,
        [(doc_id, random_prose(rng, rng.randint(1, 20))) for doc_id in range(200)],
    )
    assert (
        score_quality(docs_df, fit_quality_model(docs_df)).filter("NOT kept").isEmpty()
    )


def test_empty_input_produces_neutral_model(spark):
    model = fit_quality_model(documents(spark, []))
    assert model.score([b"any text", b""]).tolist() == [0.5, 0]
    assert score_quality(documents(spark, []), model).collect() == []
