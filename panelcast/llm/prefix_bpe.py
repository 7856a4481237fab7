"""Count the byte-level BPE tokens of every prefix of a text in a single pass.

Dropping the last token of an encoding gives the encoding of the shorter text (Berglund and van der Merwe, "Formalizing
BPE Tokenization", 2023). A prefix thus has one more token than the prefix before its last token, so dynamic programming
only needs that last token. It is found by repeatedly merging the final byte with the ends of already computed prefixes.
"""

import json
import math
from array import array
from collections.abc import Callable, Iterator
from itertools import accumulate
from operator import sub
from pathlib import Path
from typing import NamedTuple

import numpy as np
import regex
from tokenizers import Regex, pre_tokenizers

# The byte-level BPE pre-tokenization pattern. Tokens never cross the boundaries of the resulting pieces.
PIECE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A prefix with one of these suffixes is pre-tokenized differently from the full text: whitespace that is no longer
# followed by a word, or the first two characters of a three-character contraction.
_RESPLIT_SUFFIX_PATTERN = r"\s\s(?=\S)|'[rv](?=e)|'l(?=l)"
# The pattern looks ahead at most this many characters past the end of a piece.
_LOOKAHEAD = 2

_MAX_CACHED_LENGTH = 32
_MAX_CACHE_SIZE = 400_000


class Vocabulary(NamedTuple):
    """A byte-level BPE vocabulary. Token ids cover the 256 bytes first, then the merges in rank order.

    ``stand_ins`` is a translation table for characters that the tokenizer and :mod:`regex` classify differently
    because they use different Unicode versions.
    """

    merges: dict[tuple[int, int], int]
    right_halves: list[int | None]
    lengths: list[int]
    special_tokens: tuple[str, ...]
    stand_ins: dict[int, str]

    def first_merge(self, left: int, right: int) -> int | None:
        """Return the token that final token ``right`` merges into after an encoding ending in ``left``, or None.

        As ``left`` is built, each of its nested right halves is in turn the boundary token. The earliest one that merges
        with ``right`` before being consumed by its parent merge wins. Ties in rank go to the leftmost merge.
        """
        merged, parent_rank = None, math.inf
        while left is not None:
            if self.merges.get((left, right), math.inf) < parent_rank:
                merged = self.merges[left, right]
            parent_rank, left = left, self.right_halves[left]
        return merged


class _BoundedCache(dict):
    """A memoization cache that is cleared when it reaches its size limit."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        return self.setdefault(key, self._function(key))


def load_vocabulary(path: str) -> Vocabulary:
    """Load a plain byte-level BPE from a ``tokenizers`` JSON file. Raise ``ValueError`` for any other tokenizer."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported_options += (
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    )
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

    # The file encodes printable bytes as themselves and all other bytes as code points starting at 256.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
    vocabulary = Vocabulary(
        {},
        [None] * 256,
        [1] * 256,
        tuple(token["content"] for token in added_tokens),
        _build_char_substitutions(),
    )
    token_ids = {chr(byte): byte for byte in range(256)}
    for merge in model["merges"]:
        left, right = (
            half.translate(byte_decoder)
            for half in (merge.split(" ") if isinstance(merge, str) else merge)
        )
        if left not in token_ids or right not in token_ids or left + right in token_ids:
            raise ValueError(
                f"The merges of {path} are not in the order in which they were learned."
            )
        vocabulary.merges[token_ids[left], token_ids[right]] = token_ids[
            left + right
        ] = len(token_ids)
        vocabulary.right_halves.append(token_ids[right])
        vocabulary.lengths.append(len(left + right))
    return vocabulary


class PrefixCounter:
    """Counts the tokens of every prefix of a text, using a bounded cache of per-piece results."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._pattern = regex.compile(PIECE_PATTERN)
        self._recut_endings = regex.compile(_RESPLIT_SUFFIX_PATTERN)
        sorted_special_tokens = sorted(vocabulary.special_tokens, key=len, reverse=True)
        self._special = regex.compile(
            "|".join(map(regex.escape, sorted_special_tokens)) or "(?!)"
        )
        self._disputed = frozenset(map(chr, vocabulary.stand_ins))
        self._steps = _BoundedCache(self._solve)
        self._first_merges = _BoundedCache(
            lambda pair_key: vocabulary.first_merge(
                *divmod(pair_key, len(vocabulary.lengths))
            )
        )

    def counts(self, text: str) -> np.ndarray:
        """Return the token count of ``text[:i]`` at each index ``i``. A complete special token counts as one."""
        prefix_counts = np.zeros(len(text) + 1, np.int32)
        start = 0
        for match in self._special.finditer(text):
            self._fill(
                prefix_counts[start:], text[start : match.start()], match[0][:-1]
            )
            start = match.end()
            prefix_counts[start] = prefix_counts[match.start()] + 1
        self._fill(prefix_counts[start:], text[start:], "")
        return prefix_counts

    def _fill(
        self, prefix_counts: np.ndarray, text: str, partial_special_token: str
    ) -> None:
        """Fill ``prefix_counts`` for ``text`` followed by a partial special token, continuing from its first element."""
        pieces = self._cut(text)
        prefix_counts[1 : len(text) + 1] = prefix_counts[0] + np.cumsum(
            self._steps_of(pieces)
        )
        resplit_ends = [match.end() for match in self._recut_endings.finditer(text)]
        resplit_ends += range(len(text) + 1, len(text) + len(partial_special_token) + 1)
        if resplit_ends:
            boundaries = np.fromiter(accumulate(map(len, pieces), initial=0), np.int64)
            resplit_starts = boundaries[
                np.maximum(
                    np.searchsorted(
                        boundaries, np.array(resplit_ends) - _LOOKAHEAD, "right"
                    )
                    - 1,
                    0,
                )
            ]
            resplit_starts = np.minimum(
                resplit_starts, boundaries[max(0, len(boundaries) - 1 - _LOOKAHEAD)]
            )
            text += partial_special_token
            suffix_counts = [
                self._steps_of(self._cut(text[start:end])).sum()
                for start, end in zip(resplit_starts.tolist(), resplit_ends)
            ]
            prefix_counts[resplit_ends] = prefix_counts[resplit_starts] + suffix_counts

    def _cut(self, text: str) -> list[str]:
        if text.isascii() or self._disputed.isdisjoint(text):
            return self._pattern.findall(text)
        matches = self._pattern.finditer(text.translate(self._vocabulary.stand_ins))
        return [text[match.start() : match.end()] for match in matches]

    def _steps_of(self, pieces: list[str]) -> np.ndarray:
        """Return the token count delta for each character."""
        cache = self._steps
        deltas = [
            cache[piece] if len(piece) <= _MAX_CACHED_LENGTH else self._solve(piece)
            for piece in pieces
        ]
        return np.frombuffer(b"".join(deltas), np.int16)

    def _solve(self, piece: str) -> bytes:
        """Compute each prefix's last token and count from shorter prefixes, and return packed per-character deltas."""
        lengths = self._vocabulary.lengths
        first_merges = self._first_merges
        vocab_size = len(self._vocabulary.lengths)
        piece_bytes, last_tokens, counts = piece.encode(), [None], [0]
        for end, token in enumerate(piece_bytes, 1):
            start = end - 1
            while start and (
                merged := first_merges[last_tokens[start] * vocab_size + token]
            ):
                token, start = merged, end - lengths[merged]
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        if len(piece_bytes) > len(piece):
            counts = [
                count
                for count, next_byte in zip(counts, piece_bytes + b" ")
                if next_byte & 0xC0 != 0x80
            ]
        return array("h", map(sub, counts[1:], counts)).tobytes()


def _build_char_substitutions() -> dict[int, str]:
    """Map each character recognized by only one of the two regex engines to a placeholder symbol, letter or digit."""

    def match_with_tokenizer(pattern: str, text: str) -> Iterator[int]:
        matches = pre_tokenizers.Split(
            Regex(pattern), "removed", invert=True
        ).pre_tokenize_str(text)
        return map(ord, "".join(piece for piece, _ in matches))

    # Only the first four Unicode planes contain letters or digits.
    characters = "".join(map(chr, range(0x40000)))
    alphanumeric, unassigned = (
        "".join(regex.findall(pattern, characters))
        for pattern in (r"[\p{L}\p{N}]+", r"\p{Cn}+")
    )
    mismatch_rules = (
        (r"[^\p{L}\p{N}]+", alphanumeric, "#"),
        (r"\p{L}+", unassigned, "X"),
        (r"\p{N}+", unassigned, "0"),
    )
    return {
        code_point: placeholder
        for pattern, text, placeholder in mismatch_rules
        for code_point in match_with_tokenizer(pattern, text)
    }
