"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_MAX_BATCH_ROWS = 256


def iter_batch_slices[Batch: (pa.RecordBatch, pa.Array)](
    batches: Iterable[Batch],
) -> Iterator[Batch]:
    """Yield small slices of each batch to limit how many strings are materialized as Python objects at once."""
    for batch in batches:
        for offset in range(0, len(batch), _MAX_BATCH_ROWS):
            yield batch.slice(offset, _MAX_BATCH_ROWS)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in iter_batch_slices(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers uniformly over 64 bits using the SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each value that differs from the previous one."""
    start_mask = np.ones(len(values), bool)
    start_mask[1:] = values[1:] != values[:-1]
    return start_mask


def is_run_end(start_mask: np.ndarray) -> np.ndarray:
    """Return a mask of the last element of each run, given a mask of run starts."""
    return np.roll(start_mask, -1)


def reduce_over_runs(
    reduction: np.ufunc, values: np.ndarray, start_mask: np.ndarray
) -> np.ndarray:
    """Reduce each run (e.g. min, max or sum) and repeat the result for every element of the run."""
    start_indices = np.flatnonzero(start_mask)
    return np.repeat(
        reduction.reduceat(values, start_indices),
        np.diff(start_indices, append=len(values)),
    )


def enumerate_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, j)`` with ``j < counts[i]``, in order, as two index arrays."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )
