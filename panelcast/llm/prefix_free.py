"""Deduplicate byte substrings across documents by suffix sorting a prefix-free parse.

1. Split the texts into phrases at rolling-hash triggers. Drop phrases whose closing trigger occurs in no other
   document, which leaves the highly repetitive part of the corpus.
2. Shard the parse by closing trigger, since identical windows belong to phrases with the same closing trigger.
3. In each shard, build the dictionary, sort the dictionary and parse suffixes, and merge them into corpus suffix order.
4. Identical windows are adjacent in that order. Remove all occurrences except those in the earliest document.

Hashes are only used for shard assignment. Windows are compared byte for byte.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    is_run_end,
    enumerate_counts,
    is_run_start,
    reduce_over_runs,
    iter_rows,
    splitmix64,
)
from panelcast.llm.frames import (
    required_partition_count,
    unused_column_name,
    stage,
    utf8,
)
from panelcast.llm.passages import find_shared_passages, estimate_symbol_count
from panelcast.llm.phrases import (
    BYTES,
    Chunk,
    Phrases,
    iter_chunks,
    trigger_width,
    expected_phrase_step,
)
from panelcast.llm.shards import (
    KeyedRecords,
    pack_into_shards,
    make_records,
    salt_hot_keys,
    reduce_shards,
)
from panelcast.llm.spans import (
    merge_spans,
    pack_spans,
    select_versioned_texts,
    with_spans,
)
from panelcast.llm.suffix_order import sort_windows
from panelcast.sources.workspace import scratch_folder

_BLOCK_WINDOWS = 1 << 16
# Estimate a trigger's distinct context count by sampling the contexts whose hash is divisible by this number.
_SAMPLING_STRIDE = 64
# The list of triggers to split is sent to every task, so cap it at 8 MB.
_MAX_SPLIT_TRIGGERS = 1_000_000


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_records: int = 400_000,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that also occurs in a document with a smaller id.

    Texts are encoded as UTF-8. Matches never cross document boundaries and are evaluated against the original input.
    Returns every row with these columns added or overwritten: ``n_bytes`` (original length), ``n_removed``,
    ``removed_spans`` (maximal half-open byte ranges) and ``kept_bytes``. ``kept_bytes`` is binary because a span
    boundary may split a multi-byte character.

    Null texts are treated as empty. Short texts and texts with only internal repeats are unchanged. Rows sharing an id
    are not deduplicated against each other. Rows with a null id are unchanged and do not affect other rows.

    ``shard_records`` is the approximate number of suffixes a task sorts at a time. It does not affect the result.
    """
    texts = select_versioned_texts(docs, id_column, text_column)
    with scratch_folder(docs.sparkSession, "prefix-free") as scratch_dir:
        blocks = find_shared_passages(
            texts, BYTES, min_bytes, _BLOCK_WINDOWS, shard_records, scratch_dir
        ).drop("block_id")
        shard_cnt = required_partition_count(
            estimate_symbol_count(blocks, BYTES), shard_records
        )
        entries_per_shard = shard_records / expected_phrase_step(min_bytes)
        skewed_triggers = _find_skewed_triggers(
            blocks, min_bytes, entries_per_shard / 8
        )
        packed_entries = pack_into_shards(
            blocks, partial(_parse_blocks, min_bytes, skewed_triggers), shard_cnt
        )
        reducer = partial(_find_duplicate_windows, min_bytes, shard_cnt)
        packed_spans = reduce_shards(
            packed_entries,
            _entry_dtype(min_bytes),
            reducer,
            round(2 * entries_per_shard),
        )
        spans = stage(merge_spans(packed_spans), "repeated-bytes")

    spans_column = unused_column_name(docs, "found")
    text = utf8(text_column)
    deduped_text = F.arrow_udf(_remove_byte_spans, "binary")(
        F.when(F.size(spans_column) > 0, text), spans_column
    )
    removed_cnt = F.aggregate(
        spans_column,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return (
        with_spans(docs, spans, id_column, text_column, spans_column)
        .withColumns(
            {
                "n_bytes": F.octet_length(text).cast("bigint"),
                "n_removed": removed_cnt,
                "removed_spans": F.col(spans_column),
                "kept_bytes": F.coalesce(deduped_text, text),
            }
        )
        .drop(spans_column)
    )


def _entry_dtype(window: int) -> np.dtype:
    """Return the dtype of a phrase occurrence. In periodic text it also covers repeats up to ``reach`` bytes later."""
    location_fields = [
        ("doc_id", "i8"),
        ("version", "u4"),
        ("start", "i4"),
        ("reach", "i4"),
    ]
    max_length = 2 * window - trigger_width(window) - 1
    length_dtype = np.min_scalar_type(max_length)
    return np.dtype(
        [
            *location_fields,
            ("step", length_dtype),
            ("size", length_dtype),
            ("text", "u1", (max_length,)),
        ]
    )


def _hash_contents(chunk: Chunk, phrases: Phrases) -> np.ndarray:
    """Hash the full byte range covered by each entry's windows."""
    return splitmix64(
        chunk.hashes(phrases.start, phrases.end)
        + splitmix64(phrases.end - phrases.start)
    )


def _find_skewed_triggers(
    blocks: DataFrame, window: int, max_entries: float
) -> np.ndarray:
    """Return the hashes of triggers that occur in too many distinct contexts to fit in one shard.

    These triggers appear near the ends of frequently repeated lines. Splitting a trigger does not affect the result.
    """

    def sample_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(iter_rows(batches), BYTES, window):
            phrases = chunk.phrases()
            trigger_hashes = chunk.trigger_hashes(phrases).view(np.int64)
            content_hashes = _hash_contents(chunk, phrases).view(np.int64)
            is_sampled = content_hashes % _SAMPLING_STRIDE == 0
            yield pa.record_batch(
                {
                    "trigger": trigger_hashes[is_sampled],
                    "content": content_hashes[is_sampled],
                }
            )

    counts = (
        blocks.mapInArrow(sample_contexts, "trigger bigint, content bigint")
        .distinct()
        .groupBy("trigger")
        .count()
    )
    skewed = counts.filter(F.col("count") * _SAMPLING_STRIDE > max_entries).orderBy(
        F.desc("count"), "trigger"
    )
    return (
        skewed.limit(_MAX_SPLIT_TRIGGERS)
        .toArrow()["trigger"]
        .to_numpy()
        .view(np.uint64)
    )


def _parse_blocks(
    window: int, split_triggers: np.ndarray, blocks: Iterable[tuple]
) -> Iterator[KeyedRecords]:
    entry_dtype = _entry_dtype(window)
    (max_length,) = entry_dtype["text"].shape
    for chunk in iter_chunks(blocks, BYTES, window):
        phrases, is_split = _split_into_windows(chunk, chunk.phrases(), split_triggers)
        content_hashes = _hash_contents(chunk, phrases)
        keys = np.where(is_split, content_hashes, chunk.trigger_hashes(phrases))
        run_starts, run_ends = chunk.periodic_runs(phrases, content_hashes)
        emit_idx, keys = salt_hot_keys(
            content_hashes[run_starts],
            keys[run_starts],
            chunk.doc_id[phrases.piece[run_starts]],
        )

        emitted = phrases.take(run_starts[emit_idx])
        texts = sliding_window_view(
            np.append(chunk.codes, np.zeros(max_length, np.uint8)), max_length
        )[emitted.start]
        entries = make_records(
            entry_dtype,
            doc_id=chunk.doc_id[emitted.piece],
            version=chunk.label[emitted.piece],
            start=emitted.start + chunk.shift[emitted.piece],
            reach=phrases.start[run_ends[emit_idx]] - emitted.start,
            step=emitted.trigger - emitted.start,
            size=emitted.end - emitted.start,
            text=texts
            * np.tri(max_length + 1, max_length, -1, np.uint8)[
                emitted.end - emitted.start
            ],
        )
        yield entries, keys


def _split_into_windows(
    chunk: Chunk, phrases: Phrases, triggers: np.ndarray
) -> tuple[Phrases, np.ndarray]:
    """Explode phrases whose closing trigger is in ``triggers`` into one entry per window."""
    is_split = np.isin(chunk.trigger_hashes(phrases), triggers)
    phrase_idx, offset = enumerate_counts(
        np.where(is_split, phrases.end - phrases.start - chunk.window + 1, 1)
    )
    phrases = phrases.take(phrase_idx)
    is_split = is_split[phrase_idx]
    start = phrases.start + offset
    return (
        phrases._replace(
            start=start, end=np.where(is_split, start + chunk.window, phrases.end)
        ),
        is_split,
    )


def _find_duplicate_windows(
    window: int, shard_cnt: int, entries: np.ndarray
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the spans of windows seen in an earlier document, and the entries containing a non-duplicate window."""
    steps = entries["step"].astype(np.int64)
    sizes = entries["size"].astype(np.int64)
    entry_idx, offset, is_group_start = sort_windows(
        entries["text"], steps, sizes, window
    )
    doc_ids = entries["doc_id"].copy()[entry_idx]
    is_duplicate = doc_ids > reduce_over_runs(np.minimum, doc_ids, is_group_start)

    # All windows of an entry overlap, so its first and last duplicate windows bound a single span.
    duplicate_idx, offset = np.divmod(
        np.sort(entry_idx[is_duplicate] * window + offset[is_duplicate]), window
    )
    is_span_start = is_run_start(duplicate_idx)
    duplicates = entries.take(duplicate_idx[is_span_start])
    start = duplicates["start"] + offset[is_span_start]
    end = (
        duplicates["start"]
        + offset[is_run_end(is_span_start)]
        + window
        + duplicates["reach"]
    )
    return pack_spans(shard_cnt, duplicates, start, end), entries.take(
        np.flatnonzero(np.bincount(entry_idx[~is_duplicate]))
    )


def _remove_byte_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    deduped_texts = []
    for text, spans in iter_rows(
        [pa.record_batch([texts, span_lists], ["text", "spans"])]
    ):
        bounds = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            None,
        ]
        deduped_texts.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
            if spans
            else None
        )
    return pa.array(deduped_texts, pa.binary())
