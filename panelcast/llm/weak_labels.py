"""Weak supervision for quality labels: heuristic labellers vote, and expectation-maximisation estimates their accuracy.

Uses the Dawid and Skene (1979) model. Each labeller has separate accuracies on good and bad texts: a symbol heuristic,
for example, rarely rejects good prose but often accepts other kinds of low-quality text. Abstentions are ignored.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from panelcast.llm.text_signals import TextStats

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors and their weight, as a pseudocount of texts. They determine which latent class is the good one, and prevent
# a single-class corpus from being split in two.
_ASSUMED_ACCURACY_ON_GOOD = 0.97
_ASSUMED_ACCURACY_ON_BAD = 0.5
_ASSUMED_GOOD_SHARE = 0.75
_PRIOR_PSEUDOCOUNT = 10
_MAX_ITERATIONS = 500


class Labeller(NamedTuple):
    """A labelling function: votes good if ``measure`` is within ``good``, and bad if outside the wider ``tolerable``.

    It abstains in between, and on texts with fewer than ``min_words`` words.
    """

    name: str
    measure: Callable[[TextStats], np.ndarray]
    good: tuple[float, float]
    tolerable: tuple[float, float]
    min_words: int


LABELLERS = (
    Labeller(
        "plain_words",
        lambda t: t.plain / t.words,
        good=(0.85, 1),
        tolerable=(0.65, 1),
        min_words=1,
    ),
    Labeller(
        "symbols",
        lambda t: t.symbolic / t.words,
        good=(0, 0.05),
        tolerable=(0, 0.25),
        min_words=1,
    ),
    Labeller(
        "letterless_words",
        lambda t: t.letterless / t.words,
        good=(0, 0.1),
        tolerable=(0, 0.25),
        min_words=1,
    ),
    Labeller(
        "capitals",
        lambda t: t.capitals / t.words,
        good=(0, 0.1),
        tolerable=(0, 0.35),
        min_words=3,
    ),
    Labeller(
        "word_length",
        lambda t: t.word_bytes / t.words,
        good=(3.5, 9),
        tolerable=(2.5, 14),
        min_words=1,
    ),
    Labeller(
        "stutter",
        lambda t: t.stutters / t.words,
        good=(0, 0.05),
        tolerable=(0, 0.25),
        min_words=5,
    ),
    Labeller(
        "repetition",
        lambda t: t.repeated_trigrams / t.words,
        good=(0, 0.2),
        tolerable=(0, 0.5),
        min_words=10,
    ),
    Labeller(
        "function_words",
        lambda t: t.function / t.words,
        good=(0.12, 0.7),
        tolerable=(0.06, 0.85),
        min_words=25,
    ),
    Labeller(
        "sentences",
        lambda t: t.sentence_ends / t.words,
        good=(0.02, 0.25),
        tolerable=(0.008, 0.5),
        min_words=50,
    ),
    # In prose, the distinct word count grows at least as fast as the square root of the total word count.
    Labeller(
        "vocabulary",
        lambda t: (t.words - t.repeated_words) / np.sqrt(t.words),
        good=(4, np.inf),
        tolerable=(2.5, np.inf),
        min_words=25,
    ),
)


class LabelModel(NamedTuple):
    """The estimated fraction of good texts, and each labeller's accuracy on good and on bad texts."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the text is good, for each row of votes."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_weights
            - (votes == BAD) @ bad_weights
        )


def apply_labellers(stats: TextStats, labellers: tuple[Labeller, ...]) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeller."""
    votes = np.full((len(stats.words), len(labellers)), ABSTAIN, np.int8)
    clamped_stats = stats._replace(words=np.maximum(stats.words, 1))
    for column, labeller in zip(votes.T, labellers):
        value = labeller.measure(clamped_stats)
        has_min_words = stats.words >= labeller.min_words
        column[has_min_words & (value == np.clip(value, *labeller.good))] = GOOD
        column[has_min_words & (value != np.clip(value, *labeller.tolerable))] = BAD
    return votes


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model from a corpus's distinct vote patterns and the number of texts with each pattern."""

    def smooth_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + _PRIOR_PSEUDOCOUNT * prior) / (trials + _PRIOR_PSEUDOCOUNT)

    def m_step(good_counts: np.ndarray, bad_counts: np.ndarray) -> LabelModel:
        return LabelModel(
            float(
                smooth_rate(
                    good_counts.sum(),
                    good_counts.sum() + bad_counts.sum(),
                    _ASSUMED_GOOD_SHARE,
                )
            ),
            smooth_rate(
                good_counts @ (patterns == GOOD),
                good_counts @ (patterns != ABSTAIN),
                _ASSUMED_ACCURACY_ON_GOOD,
            ),
            smooth_rate(
                bad_counts @ (patterns == BAD),
                bad_counts @ (patterns != ABSTAIN),
                _ASSUMED_ACCURACY_ON_BAD,
            ),
        )

    model = m_step(np.zeros(len(counts)), np.zeros(len(counts)))
    for _ in range(_MAX_ITERATIONS):
        posterior = model.posterior(patterns)
        model = m_step(counts * posterior, counts * (1 - posterior))
        if np.allclose(model.posterior(patterns), posterior, rtol=0, atol=1e-7):
            break
    return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
