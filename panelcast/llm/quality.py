"""A weakly supervised quality classifier that needs no labelled data.

Heuristic labellers vote on every document, and Spark counts each vote pattern. From those counts,
expectation-maximisation estimates each labeller's accuracy. The resulting soft labels then train a logistic
regression on hashed features, which scores the corpus and also covers texts on which the labellers abstain.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import iter_batch_slices
from panelcast.llm.frames import utf8
from panelcast.llm.text_signals import hashed_features, compute_text_stats
from panelcast.llm.weak_labels import (
    LABELLERS,
    Labeller,
    LabelModel,
    apply_labellers,
    fit_label_model,
    sigmoid,
)

_L2_PENALTY = 2e-5
_GRADIENT_STEPS = 150
_POWER_ITERATIONS = 15


class QualityModel(NamedTuple):
    """A label model and the linear classifier trained on its soft labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        features = hashed_features(texts, len(self.weights))
        return np.where(
            features.any(axis=1),
            sigmoid((features * self.weights).sum(axis=1) + self.bias),
            0.0,
        )


def fit_quality_model(
    docs: DataFrame,
    labellers: tuple[Labeller, ...] = LABELLERS,
    max_training_docs: int = 4_000,
    bucket_cnt: int = 4_096,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a quality model on the unlabelled ``docs`` using weak supervision.

    The label model is fitted on all documents, since it only needs the vote pattern counts (at most
    ``3 ** len(labellers)`` rows). The classifier is trained on at most ``max_training_docs`` documents, sampled by a
    seeded hash of their ids, which take ``4 * bucket_cnt`` bytes each. Texts without words are excluded from training.
    If no texts remain, the classifier predicts 0.5 for everything.
    """
    votes = _measure_texts(
        lambda texts: apply_labellers(compute_text_stats(texts), labellers), text_column
    ).alias("votes")
    patterns = sorted(docs.select(votes).groupBy("votes").count().collect())
    counts = np.array([row["count"] for row in patterns])
    label_model = fit_label_model(
        _decode_matrix([row.votes for row in patterns], np.int8, len(labellers)), counts
    )

    sample_key = F.xxhash64(F.lit(seed), id_column).alias("draw")
    cutoff = (
        docs.select(sample_key)
        .distinct()
        .orderBy("draw")
        .limit(max_training_docs)
        .agg(F.max("draw"))
        .first()[0]
    )
    sampled_docs = docs.select(sample_key, F.col(text_column).alias("text")).filter(
        F.col("draw") <= F.lit(cutoff)
    )
    training_docs = sampled_docs.groupBy("draw").agg(F.min("text").alias("text"))
    examples = training_docs.select(
        "draw",
        _measure_texts(
            lambda texts: apply_labellers(compute_text_stats(texts), labellers), "text"
        ).alias("votes"),
        _measure_texts(
            lambda texts: hashed_features(texts, bucket_cnt).astype(np.float16), "text"
        ).alias("features"),
    )
    rows = sorted(examples.collect())
    features = _decode_matrix([row.features for row in rows], np.float16, bucket_cnt)
    targets = label_model.posterior(
        _decode_matrix([row.votes for row in rows], np.int8, len(labellers))
    )
    has_words = features.any(axis=1)
    return QualityModel(
        label_model,
        *_fit_logistic(features[has_words].astype(np.float32), targets[has_words]),
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``quality_score`` (0 to 1, computed over the full text) and ``kept`` (score is at least ``threshold``).

    Existing columns with these names are overwritten. Null texts and texts without words score 0. Identical texts get
    identical scores.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                score
                for batch in iter_batch_slices([texts])
                for score in model.score(batch.to_pylist()).tolist()
            ]
        )

    scored = docs.withColumn(
        "quality_score", F.arrow_udf(score_batch, "double")(utf8(text_column))
    )
    return scored.withColumn("kept", F.col("quality_score") >= threshold)


def _measure_texts(
    vectorize: Callable[[list[bytes]], np.ndarray], text_column: str
) -> Column:
    """Apply ``vectorize`` to batches of texts and return each text's matrix row, serialised as a binary column."""

    def encode_rows(texts: pa.Array) -> pa.Array:
        matrices = (
            vectorize(batch.to_pylist()) for batch in iter_batch_slices([texts])
        )
        return pa.array(
            [row.tobytes() for matrix in matrices for row in matrix], pa.binary()
        )

    return F.arrow_udf(encode_rows, "binary")(utf8(text_column))


def _decode_matrix(rows: list[bytes], dtype: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(rows), dtype).reshape(-1, width)


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit ridge logistic regression on soft labels by accelerated gradient descent. Centres ``features`` in place."""
    example_cnt, feature_cnt = features.shape
    if not example_cnt:
        return np.zeros(feature_cnt, np.float32), 0.0
    mean = features.mean(axis=0)
    features -= mean
    step_sizes = 1 / (
        np.append(np.full(feature_cnt, _top_eigenvalue(features)), 1) / 4 + _L2_PENALTY
    )

    previous = current = np.zeros(feature_cnt + 1)
    for step in range(_GRADIENT_STEPS):
        lookahead = (current + step / (step + 3) * (current - previous)).astype(
            np.float32
        )
        errors = (
            (sigmoid(features @ lookahead[:-1] + lookahead[-1]) - targets) / example_cnt
        ).astype(np.float32)
        previous = current
        current = lookahead - step_sizes * (
            np.append(errors @ features, errors.sum()) + _L2_PENALTY * lookahead
        )
    return current[:-1].astype(np.float32), float(current[-1] - mean @ current[:-1])


def _top_eigenvalue(centred: np.ndarray) -> float:
    """Estimate the top covariance eigenvalue by power iteration. It bounds the safe gradient descent step size."""
    direction = centred[np.argmax(np.einsum("ij,ij->i", centred, centred))]
    for _ in range(_POWER_ITERATIONS):
        direction = (
            centred
            @ (direction / max(np.linalg.norm(direction), 1e-20))
            @ centred
            / len(centred)
        )
    return float(np.linalg.norm(direction))
