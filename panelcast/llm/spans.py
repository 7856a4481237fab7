"""Utilities for spans: half-open byte or word ranges within documents.

A text is keyed by ``doc_id`` and ``version``, a checksum that distinguishes different texts with the same id.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import is_run_end, is_run_start
from panelcast.llm.frames import utf8
from panelcast.llm.shards import map_shards, pack_records, make_records
from panelcast.operators.joins import hint_sort_merge

SPAN_DTYPE = np.dtype(
    [("doc_id", "i8"), ("version", "u4"), ("start", "i4"), ("end", "i4")]
)
_SPAN_LIST_TYPE = "array<struct<start: int, end: int>>"


def select_versioned_texts(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select ``(doc_id, version, start, text)`` for rows with a non-null id, with binary text and ``start`` set to 0."""
    texts = docs.select(
        F.col(id_column).cast("bigint"),
        _text_version(text_column),
        F.lit(0),
        utf8(text_column),
    )
    return texts.toDF("doc_id", "version", "start", "text").filter(
        F.col("doc_id").isNotNull()
    )


def pack_spans(
    shard_cnt: int, records: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.RecordBatch:
    """Pack spans into shards by document. ``records`` must have ``doc_id`` and ``version`` fields."""
    spans = make_records(
        SPAN_DTYPE,
        doc_id=records["doc_id"],
        version=records["version"],
        start=start,
        end=end,
    )
    return pack_records(spans, spans["doc_id"] + spans["version"], shard_cnt)


def merge_spans(packed: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return one ``(doc_id, version, spans)`` row per text."""
    return map_shards(
        packed,
        SPAN_DTYPE,
        _merge_shard_spans,
        f"doc_id bigint, version bigint, spans {_SPAN_LIST_TYPE}",
    )


def with_spans(
    docs: DataFrame,
    spans: DataFrame,
    id_column: str,
    text_column: str,
    output_column: str,
) -> DataFrame:
    """Add each row's merged spans, or an empty array, as ``output_column``, which must not already exist."""
    span_struct = F.col(output_column)
    join_condition = (F.col(id_column).cast("bigint") == span_struct["doc_id"]) & (
        _text_version(text_column) == span_struct["version"]
    )
    joined = docs.join(
        hint_sort_merge(spans.select(F.struct("*").alias(output_column))),
        join_condition,
        "left",
    )
    return joined.withColumn(
        output_column, F.coalesce(span_struct["spans"], F.array().cast(_SPAN_LIST_TYPE))
    )


def _text_version(text_column: str) -> Column:
    return F.crc32(utf8(text_column))


def _merge_shard_spans(spans: np.ndarray) -> pa.RecordBatch:
    # Put the text index in the high 32 bits of each position, so one sort and one running maximum cover all texts.
    doc_idx = np.unique(spans["doc_id"], return_inverse=True)[1]
    text_keys = (
        np.unique(doc_idx << 32 | spans["version"], return_inverse=True)[1] << 32
    )
    order = np.argsort(text_keys | spans["start"])
    spans = spans.take(order)
    text_keys = text_keys[order]
    running_max_end = np.maximum.accumulate(text_keys | spans["end"])
    is_span_start = np.append(
        True, (text_keys | spans["start"])[1:] > running_max_end[:-1]
    )
    merged = spans[is_span_start]
    ends = (running_max_end - text_keys)[is_run_end(is_span_start)].astype(np.int32)

    text_starts = np.flatnonzero(is_run_start(text_keys[is_span_start]))
    span_structs = pa.StructArray.from_arrays(
        [merged["start"].copy(), ends], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": merged["doc_id"][text_starts],
            "version": merged["version"][text_starts].astype(np.int64),
            "spans": pa.ListArray.from_arrays(
                np.append(text_starts, len(merged)).astype(np.int32), span_structs
            ),
        }
    )
