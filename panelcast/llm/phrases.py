"""Content-defined splitting of text into phrases, using rolling hashes over bytes or words.

A *window* is a substring of the minimum length that counts as a duplicate. A *trigger* is a substring of about half
that length whose minimum rolling hash is at either end (a closed syncmer; Edgar, 2021). This depends only on content,
so identical text has identical triggers at any offset. Unlike selection by hash modulus, the gap between triggers is
bounded: every window contains a complete trigger after its first symbol. A *phrase* spans from one trigger to the end
of the next, and owns the windows that start within it before that closing trigger.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from panelcast.llm.arrays import is_run_end, is_run_start

_CHUNK_SYMBOLS = 1 << 18
_HASH_BASE = 0x9E3779B97F4A7C15


class TextUnit(NamedTuple):
    """A tokenization unit: how to split text into symbols, join them back, and encode each symbol as an integer."""

    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    encode: Callable[[bytes], np.ndarray]
    usual_bytes: int


def _hash_words(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)


BYTES = TextUnit(
    split=bytes,
    join=bytes,
    encode=lambda text: np.frombuffer(text, np.uint8),
    usual_bytes=1,
)
WORDS = TextUnit(split=bytes.split, join=b" ".join, encode=_hash_words, usual_bytes=5)


def trigger_width(window: int) -> int:
    return (window + _gram_width(window)) // 2


def expected_phrase_step(window: int) -> float:
    """Return the mean distance between triggers in non-repetitive text."""
    return (window - trigger_width(window) + 1) / 2


class Phrases(NamedTuple):
    """A chunk's phrases as parallel arrays: piece index, start offset, closing trigger offset and last window's end."""

    piece: np.ndarray
    start: np.ndarray
    trigger: np.ndarray
    end: np.ndarray

    def take(self, selection: np.ndarray) -> "Phrases":
        return Phrases(*(field[selection] for field in self))


class RollingHash:
    """Constant-time polynomial hashing of any range in a sequence of up to ``capacity`` integers."""

    def __init__(self, capacity: int):
        self._powers = np.cumprod(np.full(capacity + 1, _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(capacity + 1, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def over(
        self, codes: np.ndarray
    ) -> Callable[[np.ndarray | slice, np.ndarray | slice], np.ndarray]:
        """Return a function that hashes ranges of ``codes``, given their start and end offsets."""
        prefix_sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self._powers[1 : len(codes) + 1], out=prefix_sums[1:])
        return (
            lambda starts, ends: (prefix_sums[ends] - prefix_sums[starts])
            * self._inverse_powers[starts]
        )


class Chunk:
    """Text pieces concatenated for vectorized processing in NumPy.

    Piece ``i`` spans ``bounds[i]`` to ``bounds[i + 1]`` and comes from the row keyed by ``doc_id[i]`` and ``label[i]``.
    Adding ``shift[i]`` converts its chunk offsets to document offsets.
    """

    def __init__(
        self,
        pieces: list[tuple[int, int, int, np.ndarray]],
        window: int,
        hasher: RollingHash,
    ):
        doc_ids, labels, starts, codes = zip(*pieces)
        self.window = window
        self.doc_id = np.array(doc_ids)
        self.label = np.array(labels)
        self.codes = np.concatenate(codes)
        self.bounds = np.cumsum([0, *map(len, codes)])
        self.shift = np.array(starts) - self.bounds[:-1]
        self.hashes = hasher.over(self.codes)

    def phrases(self) -> Phrases:
        """Return the phrases that own at least one window. A piece boundary starts a phrase even without a trigger."""
        ngram_size = _gram_width(self.window)
        ngram_hashes = (
            self.hashes(
                slice(len(self.codes) - ngram_size + 1), slice(ngram_size, None)
            )
            >> 32
        ).astype(np.uint32)
        min_hashes = _sliding_minimum(
            ngram_hashes, trigger_width(self.window) - ngram_size + 1
        )
        triggers = np.flatnonzero(
            (ngram_hashes[: len(min_hashes)] == min_hashes)
            | (ngram_hashes[-len(min_hashes) :] == min_hashes)
        )

        piece_ids = np.searchsorted(self.bounds, triggers, "right") - 1
        starts = np.maximum(np.append(0, triggers[:-1]), self.bounds[piece_ids])
        ends = np.minimum(triggers - 1 + self.window, self.bounds[piece_ids + 1])
        return Phrases(piece_ids, starts, triggers, ends).take(
            (starts < triggers) & (starts + self.window <= ends)
        )

    def trigger_hashes(self, phrases: Phrases) -> np.ndarray:
        return self.hashes(
            phrases.trigger, phrases.trigger + trigger_width(self.window)
        )

    def periodic_runs(
        self, phrases: Phrases, content_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last phrase index of each run where the same content recurs at most one window apart.

        These phrases match as a group and their windows are contiguous, so periodic text of any length needs few records.
        """
        order = np.argsort(content_hashes, kind="stable")
        run_start_mask = is_run_start(content_hashes[order]) | is_run_start(
            phrases.piece[order]
        )
        run_start_mask[1:] |= np.diff(phrases.start[order]) > self.window
        first_indices = order[run_start_mask]
        last_indices = order[is_run_end(run_start_mask)]
        text_order = np.argsort(first_indices)
        return first_indices[text_order], last_indices[text_order]


def iter_chunks(
    rows: Iterable[tuple[int, int, int, bytes]], unit: TextUnit, window: int
) -> Iterator[Chunk]:
    """Yield bounded-size chunks from ``(doc_id, label, start, text)`` rows. Every window is in exactly one piece."""
    hasher = RollingHash(2 * _CHUNK_SYMBOLS + window)
    pieces = []
    chunk_size = 0
    for doc_id, label, start, text in rows:
        codes = unit.encode(text)
        for offset in range(0, len(codes) - window + 1, _CHUNK_SYMBOLS):
            piece = codes[offset : offset + _CHUNK_SYMBOLS + window - 1]
            pieces.append((doc_id, label, start + offset, piece))
            chunk_size += len(piece)
            if chunk_size >= _CHUNK_SYMBOLS:
                yield Chunk(pieces, window, hasher)
                pieces, chunk_size = [], 0
    if pieces:
        yield Chunk(pieces, window, hasher)


def _gram_width(window: int) -> int:
    return max(1, min(4, window // 4))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
