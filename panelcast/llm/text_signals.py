"""Text features for the quality labellers and the quality scorer: word counts by category and hashed features."""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from panelcast.llm.arrays import is_run_start, splitmix64

# The most common function words of English, German, French and Spanish. None is longer than seven bytes.
FUNCTION_WORDS = """
    the of and to a in is that it for was on with as be by at this from are or an not have
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les en un une du que est pour qui dans par sur pas au avec
    el y los del se las por con no una su para es al lo como
""".split()

# Byte classes are bit flags, so all classes in a word can be combined into one bitmask.
LOWER, UPPER, NON_ASCII, DIGIT, STOP, PAUSE, SYMBOL = (1 << bit for bit in range(7))
_LETTER = LOWER | UPPER | NON_ASCII

_PIECE_BYTES = 1 << 18


class TextStats(NamedTuple):
    """Per-text statistics: word count, total word length in bytes, and word counts by category."""

    words: np.ndarray
    word_bytes: np.ndarray
    plain: np.ndarray
    function: np.ndarray
    sentence_ends: np.ndarray
    capitals: np.ndarray
    symbolic: np.ndarray
    letterless: np.ndarray
    stutters: np.ndarray
    repeated_words: np.ndarray
    repeated_trigrams: np.ndarray


class WordBatch:
    """The words in a batch of text chunks, one array element per word. Duplicates are detected within each chunk."""

    def __init__(self, chunks: Sequence[tuple[int, bytes]]):
        text_indices, texts = zip(*chunks)
        joined = b" ".join([b"", *texts, b" " * 8])
        byte_classes = _build_byte_classes().take(np.frombuffer(joined, np.uint8))
        starts, ends = (np.flatnonzero(np.diff(byte_classes > 0)) + 1).reshape(-1, 2).T
        chunk_indices = np.searchsorted(
            np.cumsum([len(text) + 1 for text in texts]), starts
        )
        self.text = np.array(text_indices)[chunk_indices]
        self.length = ends - starts
        self.kinds = np.bitwise_or.reduceat(byte_classes, starts)
        self.last = byte_classes[ends - 1]
        self.last_but_one = byte_classes[ends - 2]

        # Hash each word from its length and its first and last eight bytes.
        uint64_view = np.ndarray(len(joined) - 7, "<u8", joined.lower(), strides=(1,))
        mask = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)[
            np.minimum(self.length, 8)
        ]
        head = uint64_view[starts] & mask
        tail = uint64_view[np.maximum(starts, ends - 8)] & mask
        self.identity = splitmix64(
            splitmix64(head) + tail + self.length.astype(np.uint64)
        )
        function_heads = np.array(
            [int.from_bytes(word.encode(), "little") for word in FUNCTION_WORDS],
            np.uint64,
        )
        self.is_function = np.isin(head, function_heads)

        keys = self.identity + chunk_indices.astype(np.uint64)
        self.is_stutter = ~is_run_start(keys)
        self.is_repeated = _is_duplicate(keys)
        self.ends_repeated_trigram = _is_duplicate(
            splitmix64(splitmix64(np.roll(keys, 2)) + np.roll(keys, 1)) + keys
        )

    def amounts(self) -> TextStats:
        """Return each word's contribution to the statistics of its text."""
        letter_near_end = (self.last | self.last_but_one) & _LETTER > 0
        return TextStats(
            words=np.ones(len(self.text)),
            word_bytes=self.length,
            plain=(self.kinds & (DIGIT | SYMBOL) == 0) & letter_near_end,
            function=self.is_function & ~self.is_stutter,
            sentence_ends=(self.last == STOP) & letter_near_end,
            capitals=(self.kinds & (LOWER | UPPER) == UPPER) & (self.length > 1),
            symbolic=self.kinds & SYMBOL > 0,
            letterless=self.kinds & _LETTER == 0,
            stutters=self.is_stutter,
            repeated_words=self.is_repeated,
            repeated_trigrams=self.ends_repeated_trigram,
        )

    def tokens(self) -> tuple[np.ndarray, ...]:
        """Return four features per word: hash, shape, length and repetition flags."""
        shape = (
            self.kinds.astype(np.int64) << 16
            | self.last.astype(np.int64) << 8
            | self.is_function
        )
        return (
            self.identity,
            shape,
            np.minimum(self.length, 24),
            2 * self.is_stutter + self.ends_repeated_trigram,
        )


def compute_text_stats(texts: Sequence[bytes]) -> TextStats:
    totals = np.zeros((len(TextStats._fields), len(texts)))
    for batch in _iter_word_batches(texts):
        totals += [
            np.bincount(batch.text, weights, len(texts)) for weights in batch.amounts()
        ]
    return TextStats(*totals)


def hashed_features(texts: Sequence[bytes], bucket_cnt: int) -> np.ndarray:
    """Return the square root of each hash bucket's relative frequency per text. Texts without words get all zeros."""
    counts = np.zeros(len(texts) * bucket_cnt, np.int32)
    for batch in _iter_word_batches(texts):
        for feature_index, tokens in enumerate(batch.tokens()):
            buckets = splitmix64(
                tokens.astype(np.uint64) + np.uint64(feature_index << 32)
            ) % np.uint64(bucket_cnt)
            np.add.at(
                counts, batch.text * bucket_cnt + buckets.astype(np.int64), np.int32(1)
            )
    counts = counts.reshape(len(texts), bucket_cnt).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _iter_word_batches(texts: Sequence[bytes]) -> Iterator[WordBatch]:
    """Yield the words of all texts in batches of bounded size."""
    chunks, batch_bytes = [], 0
    for text_index, text in enumerate(texts):
        for start in range(0, len(text), _PIECE_BYTES):
            chunks.append((text_index, text[start : start + _PIECE_BYTES]))
            batch_bytes += len(chunks[-1][1])
            if batch_bytes >= _PIECE_BYTES:
                yield WordBatch(chunks)
                chunks, batch_bytes = [], 0
    if chunks:
        yield WordBatch(chunks)


def _build_byte_classes() -> np.ndarray:
    byte_classes = np.repeat(np.array([SYMBOL, NON_ASCII], np.uint8), 128)
    members = {
        0: string.whitespace,
        LOWER: string.ascii_lowercase,
        UPPER: string.ascii_uppercase,
        DIGIT: string.digits,
    }
    for byte_class, characters in {**members, STOP: ".!?", PAUSE: ",;:'\"()-"}.items():
        byte_classes[list(characters.encode())] = byte_class
    return byte_classes


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    """Return a mask that flags all but one occurrence of each value."""
    order = np.argsort(values)
    duplicate_mask = np.empty(len(values), bool)
    duplicate_mask[order] = ~is_run_start(values[order])
    return duplicate_mask
