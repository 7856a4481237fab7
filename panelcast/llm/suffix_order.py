"""Suffix sorting with a prefix-free parse (Boucher et al., "Prefix-free parsing for building big BWTs", 2019).

Each corpus suffix consists of a phrase suffix followed by a suffix of the parse. A phrase suffix ends with a trigger
and has none inside it, so no phrase suffix is a proper prefix of another. Corpus suffixes therefore sort first by
phrase suffix, as in the dictionary's suffix array, and then by the parse suffix that follows. The suffixes of a phrase
are sorted only once, regardless of how often the phrase occurs.

Finding duplicate windows only requires sorting to a depth of one window. Each parse entry includes that much lookahead
from the following phrases, so any subset of entries can be sorted independently.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from panelcast.llm.arrays import is_run_end, enumerate_counts, is_run_start
from panelcast.llm.phrases import trigger_width


class SortedWindows(NamedTuple):
    """Windows in suffix order: entry index, offset within the entry, and whether each differs from the previous one."""

    entry: np.ndarray
    offset: np.ndarray
    differs: np.ndarray


def sort_windows(
    texts: np.ndarray, trigger_offsets: np.ndarray, sizes: np.ndarray, window_size: int
) -> SortedWindows:
    """Sort the windows belonging to the given parse entries.

    Row ``i`` of the byte matrix ``texts`` holds a phrase and its lookahead, ``sizes[i]`` bytes in total. The phrase's
    closing trigger starts at ``trigger_offsets[i]``.
    """
    data = np.append(texts, np.zeros(8, np.uint8))
    starts = np.arange(len(texts)) * texts.shape[1]
    lengths = trigger_offsets + trigger_width(window_size)

    _, dictionary, parse = np.unique(
        rank_strings(data, starts, lengths), return_index=True, return_inverse=True
    )
    phrase, suffix_pos = enumerate_counts(trigger_offsets[dictionary])
    suffix_ranks = rank_strings(
        data,
        starts[dictionary][phrase] + suffix_pos,
        lengths[dictionary][phrase] - suffix_pos,
    )
    first_suffix = np.flatnonzero(suffix_pos == 0)[parse]
    parse_ranks = rank_strings(data, starts + lengths, sizes - lengths)

    entry, offset = enumerate_counts(sizes - window_size + 1)
    keys = suffix_ranks[first_suffix[entry] + offset] << 32 | parse_ranks[entry]
    order = np.argsort(keys)
    entry = entry[order]
    offset = offset[order]
    keys = keys[order]

    # Adjacent windows with the same phrase suffix but different parse suffixes may still be equal, so compare bytes.
    differs = is_run_start(keys)
    ambiguous = np.flatnonzero(differs & ~is_run_start(keys >> 32))
    windows = sliding_window_view(data, window_size)
    positions = starts[entry] + offset
    differs[ambiguous] = (
        windows[positions[ambiguous]] != windows[positions[ambiguous - 1]]
    ).any(axis=1)
    return SortedWindows(entry, offset, differs)


def rank_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each substring's rank: the number of substrings that sort before it. ``data`` needs eight padding bytes.

    Each pass sorts the remaining ties by their next few bytes, and may read into the padding at the end.
    """
    uint64_view = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    step = (60 - len(starts).bit_length()) // 8
    masks = np.array(
        [(1 << 8 * step) - (1 << 8 * (step - byte_cnt)) for byte_cnt in range(step + 1)]
    )
    ranks = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    depth = 0
    while len(tied):
        byte_cnt = np.minimum(lengths[tied] - depth, step)
        digits = (uint64_view[starts[tied] + depth] >> 64 - 8 * step).astype(
            np.int64
        ) & masks[byte_cnt]
        keys = (ranks[tied] << 8 * step | digits) << 3 | byte_cnt
        order = np.argsort(keys)
        tied, keys, indices = tied[order], keys[order], np.arange(len(tied))

        old_ranks = keys >> 8 * step + 3
        is_start = is_run_start(keys)
        deltas = np.maximum.accumulate(indices * is_start) - np.maximum.accumulate(
            indices * is_run_start(old_ranks)
        )
        ranks[tied] = old_ranks + deltas
        tied = tied[~(is_start & is_run_end(is_start)) & (keys & 7 == step)]
        depth += step
    return ranks
