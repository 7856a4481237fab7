"""Find candidate passages for cross-document duplicates without shuffling one record per window.

Every window contains the closing trigger of its phrase. If no other document contains that trigger, none contains the
window either. Filtering out such phrases leaves a small, highly repetitive fraction of the corpus. Hash collisions
only cause false positives, where a phrase is kept unnecessarily.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    is_run_start,
    reduce_over_runs,
    iter_rows,
    iter_batch_slices,
)
from panelcast.llm.frames import required_partition_count, stage
from panelcast.llm.phrases import TextUnit, iter_chunks, expected_phrase_step
from panelcast.llm.shards import (
    KeyedRecords,
    pack_into_shards,
    make_records,
    salt_hot_keys,
    reduce_shards,
)
from panelcast.llm.spans import SPAN_DTYPE, merge_spans, pack_spans
from panelcast.operators.joins import hint_sort_merge

_SEED_DTYPE = np.dtype([*SPAN_DTYPE.descr, ("trigger", "u4")])


def find_shared_passages(
    texts: DataFrame,
    unit: TextUnit,
    window: int,
    block_windows: int,
    records_per_shard: int,
    scratch_dir: str,
) -> DataFrame:
    """Return blocks covering every occurrence of every window shared by at least two documents in ``texts``.

    ``texts`` comes from :func:`~panelcast.llm.spans.select_versioned_texts`. The result has the same columns, with
    ``start`` as the block's offset in its document, plus a unique ``block_id``. It is staged in ``scratch_dir``. Each
    block has at most ``block_windows`` windows.
    """
    if window < 2:
        raise ValueError("A repeat must be at least two symbols long.")
    shard_cnt = required_partition_count(
        estimate_symbol_count(texts, unit) / expected_phrase_step(window),
        records_per_shard,
    )
    # Salting depends on row adjacency, so sort to keep it deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions("doc_id", "version")
    seeds = pack_into_shards(
        sorted_texts, partial(_generate_seeds, unit, window), shard_cnt
    )
    shared_spans = reduce_shards(
        seeds,
        _SEED_DTYPE,
        partial(_find_shared_seeds, shard_cnt),
        2 * records_per_shard,
    )
    regions = stage(merge_spans(shared_spans), "regions", scratch_dir)

    texts_with_spans = texts.join(
        hint_sort_merge(regions), ["doc_id", "version"]
    ).select("doc_id", "version", "text", "spans")
    schema = "doc_id bigint, version bigint, start bigint, text binary"
    blocks = texts_with_spans.mapInArrow(
        partial(_extract_blocks, unit, window, block_windows), schema
    )
    return stage(
        blocks.withColumn("block_id", F.monotonically_increasing_id()),
        "blocks",
        scratch_dir,
    )


def estimate_symbol_count(texts: DataFrame, unit: TextUnit) -> float:
    """Estimate the total number of symbols in the ``text`` column, for choosing a shard count."""
    return (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / unit.usual_bytes


def _generate_seeds(
    unit: TextUnit, window: int, texts: Iterable[tuple]
) -> Iterator[KeyedRecords]:
    for chunk in iter_chunks(texts, unit, window):
        phrases = chunk.phrases()
        trigger_hashes = chunk.trigger_hashes(phrases)
        first_indices, last_indices = chunk.periodic_runs(phrases, trigger_hashes)
        piece_ids = phrases.piece[first_indices]
        trigger_hashes = trigger_hashes[first_indices]
        seeds = make_records(
            _SEED_DTYPE,
            doc_id=chunk.doc_id[piece_ids],
            version=chunk.label[piece_ids],
            start=phrases.start[first_indices] + chunk.shift[piece_ids],
            end=phrases.end[last_indices] + chunk.shift[piece_ids],
            trigger=trigger_hashes >> 32,
        )
        seed_indices, salted_keys = salt_hot_keys(
            trigger_hashes, trigger_hashes, seeds["doc_id"]
        )
        yield seeds.take(seed_indices), salted_keys


def _find_shared_seeds(
    shard_cnt: int, seeds: np.ndarray
) -> tuple[pa.RecordBatch, np.ndarray]:
    order = np.argsort(seeds["trigger"])
    run_start_mask = is_run_start(seeds["trigger"][order])
    doc_ids = seeds["doc_id"][order]
    min_doc_ids = reduce_over_runs(np.minimum, doc_ids, run_start_mask)
    max_doc_ids = reduce_over_runs(np.maximum, doc_ids, run_start_mask)
    shared_seeds = seeds.take(np.sort(order[min_doc_ids < max_doc_ids]))
    min_max_seeds = seeds.take(
        order[(doc_ids == min_doc_ids) | (doc_ids == max_doc_ids)]
    )
    return (
        pack_spans(shard_cnt, shared_seeds, shared_seeds["start"], shared_seeds["end"]),
        min_max_seeds,
    )


def _extract_blocks(
    unit: TextUnit, window: int, block_windows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_batch_slices(batches):
        blocks = []
        for doc_id, version, text, spans in iter_rows([batch]):
            symbols = unit.split(text)
            for span in spans:
                for start in range(
                    span["start"], span["end"] - window + 1, block_windows
                ):
                    end = min(start + block_windows + window - 1, span["end"])
                    blocks.append(
                        (doc_id, version, start, unit.join(symbols[start:end]))
                    )
        yield pa.record_batch(
            list(map(pa.array, zip(*blocks))), ["doc_id", "version", "start", "text"]
        )
