"""Deduplicate passages across documents using word-level relative Lempel-Ziv parsing.

1. Split the candidate duplicate passages into blocks.
2. Build an inverted index from window fingerprints to blocks. A block's references are the blocks of earlier
   documents that can yield a long factor. One reference per window is enough, so a common passage costs one reference
   per copy rather than one per pair of copies.
3. Greedily factor each block against the words of its references (Kuruppu, Puglisi and Zobel, 2010). Long factors
   become duplicate spans, as do matches that cross the boundary between two factors.

Only step 3 marks words for removal, and it compares them directly, so fingerprint collisions cause no false positives.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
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
from panelcast.llm.phrases import WORDS, iter_chunks
from panelcast.llm.shards import (
    PACKED_SCHEMA,
    KeyedRecords,
    pack_into_shards,
    map_shards,
    pack_records,
    make_records,
    salt_hot_keys,
    reduce_shards,
)
from panelcast.llm.spans import (
    SPAN_DTYPE,
    merge_spans,
    pack_spans,
    select_versioned_texts,
    with_spans,
)
from panelcast.operators.joins import hint_sort_merge
from panelcast.sources.workspace import scratch_folder

_POSTING_DTYPE = np.dtype([("fingerprint", "u8"), ("doc_id", "i8"), ("block_id", "i8")])
_LINK_DTYPE = np.dtype([("block_id", "i8"), ("reference_id", "i8")])


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_windows: int = 256,
    shard_records: int = 400_000,
) -> DataFrame:
    """Remove every word covered by a ``min_words``-word sequence that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Matches are evaluated against the original input.
    Returns every row with its text deduplicated and these columns added or overwritten: ``n_words`` (original count),
    ``n_removed`` and ``removed_spans`` (half-open ranges of zero-based word indices).

    Whitespace between the remaining words is preserved. Null, empty and short texts are unchanged, as are texts with
    only internal repeats. Rows sharing an id are not deduplicated against each other. Rows with a null id are
    unchanged and do not affect other rows.

    ``block_windows`` and ``shard_records`` control the block and shard sizes. They do not affect the result.
    """
    texts = select_versioned_texts(docs, id_column, text_column)
    with scratch_folder(docs.sparkSession, "relative-lz") as scratch_dir:
        blocks = find_shared_passages(
            texts, WORDS, min_words, block_windows, shard_records, scratch_dir
        )
        shard_cnt = required_partition_count(
            estimate_symbol_count(blocks, WORDS), shard_records
        )
        links = stage(
            _find_references(blocks, min_words, shard_cnt, shard_records),
            "links",
            scratch_dir,
        )
        references = blocks.select(F.col("block_id").alias("reference_id"), "text")
        # The collected list is bounded: a block has at most one reference per window, or two if the key was salted.
        reference_texts = (
            links.join(hint_sort_merge(references), "reference_id")
            .groupBy("block_id")
            .agg(F.collect_list("text"))
        )
        packed_spans = (
            blocks.join(hint_sort_merge(reference_texts), "block_id")
            .drop("block_id")
            .mapInArrow(partial(_factor_blocks, min_words, shard_cnt), PACKED_SCHEMA)
        )
        spans = stage(merge_spans(packed_spans), "repeated-words")

    spans_column = unused_column_name(docs, "found")
    result_column = unused_column_name(docs, "cut")
    remove_spans_udf = F.arrow_udf(
        _remove_word_spans, "n_words bigint, n_removed bigint, text binary"
    )
    return (
        with_spans(docs, spans, id_column, text_column, spans_column)
        .withColumn(result_column, remove_spans_udf(utf8(text_column), spans_column))
        .withColumns(
            {
                text_column: F.coalesce(
                    F.col(result_column)["text"].cast("string"), text_column
                ),
                "n_words": F.col(result_column)["n_words"],
                "n_removed": F.col(result_column)["n_removed"],
                "removed_spans": F.col(spans_column),
            }
        )
        .drop(spans_column, result_column)
    )


class RelativeParse:
    """Relative Lempel-Ziv parse of a block against reference blocks. All words must be separated by single spaces."""

    def __init__(self, block: bytes, references: Sequence[bytes]):
        # Space padding aligns matches to word boundaries; newlines prevent a match from spanning two references.
        self._block = b" " + block + b" "
        self._references = b" " + b" \n ".join(references) + b" "
        self._spaces = np.flatnonzero(
            np.frombuffer(self._block, np.uint8) == ord(" ")
        ).tolist()
        self._word_cnt = len(self._spaces) - 1

    def factors(self) -> list[tuple[int, int]]:
        """Return the longest word ranges found in a reference, greedily from left to right. Skips unmatched words."""
        factors, start = [], 0
        while start < self._word_cnt:
            end = self._longest_match(start)
            if end > start:
                factors.append((start, end))
            start = max(end, start + 1)
        return factors

    def duplicate_spans(self, window: int) -> list[tuple[int, int]]:
        """Return word ranges whose union covers exactly the windows that occur in a reference.

        A matching window lies inside a factor or crosses one factor boundary. It cannot cross two, because its suffix
        after the first boundary also matches, and the greedy factor starting there is at least as long.
        """
        factors = self.factors()
        spans = [(start, end) for start, end in factors if end - start >= window]
        for (start, boundary), (next_start, end) in pairwise(factors):
            if (
                next_start == boundary
                and min(boundary - start, end - boundary) < window
            ):
                candidate_starts = range(
                    max(start, boundary - window) + 1,
                    min(boundary - 1, end - window) + 1,
                )
                spans += [
                    (pos, pos + window)
                    for pos in candidate_starts
                    if self._occurs(pos, pos + window)
                ]
        return spans

    def _occurs(self, start: int, end: int) -> bool:
        return (
            self._block[self._spaces[start] : self._spaces[end] + 1] in self._references
        )

    def _longest_match(self, start: int) -> int:
        end, step = start, 1
        while end + step <= self._word_cnt and self._occurs(start, end + step):
            end, step = end + step, 2 * step
        candidate_ends = range(end + 1, min(end + step, self._word_cnt + 1))
        return end + bisect_left(
            candidate_ends,
            True,
            key=lambda candidate: not self._occurs(start, candidate),
        )


def _find_references(
    blocks: DataFrame, window: int, shard_cnt: int, shard_records: int
) -> DataFrame:
    """For every window seen in an earlier document, link its block to a matching block of an earlier document."""
    postings = pack_into_shards(
        blocks.select("doc_id", "block_id", "start", "text"),
        partial(_postings, window),
        shard_cnt,
    )
    links = reduce_shards(
        postings,
        _POSTING_DTYPE,
        partial(_link_to_earliest, shard_cnt),
        2 * shard_records,
    )
    return map_shards(
        links, _LINK_DTYPE, _links_to_batch, "block_id bigint, reference_id bigint"
    )


def _postings(window: int, blocks: Iterable[tuple]) -> Iterator[KeyedRecords]:
    for chunk in iter_chunks(blocks, WORDS, window):
        piece_idx, offset = enumerate_counts(np.diff(chunk.bounds) - window + 1)
        starts = chunk.bounds[piece_idx] + offset
        fingerprints = chunk.hashes(starts, starts + window)
        distinct_idx = np.sort(_distinct_pair_indices(fingerprints, piece_idx))
        piece_idx = piece_idx[distinct_idx]
        fingerprints = fingerprints[distinct_idx]
        postings = make_records(
            _POSTING_DTYPE,
            fingerprint=fingerprints,
            doc_id=chunk.doc_id[piece_idx],
            block_id=chunk.label[piece_idx],
        )
        emit_idx, keys = salt_hot_keys(fingerprints, fingerprints, postings["doc_id"])
        yield postings.take(emit_idx), keys


def _link_to_earliest(
    shard_cnt: int, postings: np.ndarray
) -> tuple[pa.RecordBatch, np.ndarray]:
    postings = postings.take(np.argsort(postings["fingerprint"]))
    is_group_start = is_run_start(postings["fingerprint"])
    block_ids = postings["block_id"]
    is_duplicate = postings["doc_id"] > reduce_over_runs(
        np.minimum, postings["doc_id"], is_group_start
    )
    earliest_block = reduce_over_runs(
        np.maximum, np.where(is_duplicate, -1, block_ids), is_group_start
    )
    links = make_records(
        _LINK_DTYPE,
        block_id=block_ids[is_duplicate],
        reference_id=earliest_block[is_duplicate],
    )
    links = links.take(_distinct_pair_indices(links["block_id"], links["reference_id"]))
    return pack_records(links, links["block_id"], shard_cnt), postings[~is_duplicate]


def _links_to_batch(links: np.ndarray) -> pa.RecordBatch:
    distinct_idx = _distinct_pair_indices(links["block_id"], links["reference_id"])
    return pa.record_batch(
        {name: links[name][distinct_idx] for name in _LINK_DTYPE.names}
    )


def _distinct_pair_indices(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each distinct ``(left, right)`` pair."""
    order = np.argsort(splitmix64(left) + right.astype(np.uint64))
    return order[is_run_start(left[order]) | is_run_start(right[order])]


def _factor_blocks(
    window: int, shard_cnt: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        span_rows = [
            (doc_id, version, block_start + start, block_start + end)
            for doc_id, version, block_start, block, references in iter_rows([batch])
            for start, end in RelativeParse(block, references).duplicate_spans(window)
        ]
        spans = np.array(span_rows, SPAN_DTYPE)
        yield pack_spans(shard_cnt, spans, spans["start"], spans["end"])


def _remove_word_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    """Count each text's words and remove its spans. The returned text is null if there are no spans to remove."""
    results = []
    for text, spans in iter_rows(
        [pa.record_batch([texts, span_lists], ["text", "spans"])]
    ):
        codes = np.frombuffer(b" " + text, np.uint8)
        is_whitespace = (codes == ord(" ")) | (
            (codes >= ord("\t")) & (codes <= ord("\r"))
        )
        word_starts = np.append(
            np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
        )
        bounds = [
            0,
            *(word_starts[span[field]] for span in spans for field in ("start", "end")),
            len(text),
        ]
        deduped_text = (
            b"".join(
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            ).strip()
            if spans
            else None
        )
        results.append(
            (
                len(word_starts) - 1,
                sum(span["end"] - span["start"] for span in spans),
                deduped_text,
            )
        )
    return pa.array(
        results,
        pa.struct(
            {"n_words": pa.int64(), "n_removed": pa.int64(), "text": pa.binary()}
        ),
    )
