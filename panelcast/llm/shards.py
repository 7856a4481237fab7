"""Shuffle large numbers of small records as packed NumPy arrays.

The substring operators emit a record every few bytes of text. As Spark rows, these would cost several times more
than the text itself, so each task packs its records for a shard into a single binary value.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm.arrays import is_run_start, reduce_over_runs, iter_rows, splitmix64

PACKED_SCHEMA = "shard int, records binary"

# Salt a key once it has this many records in a single batch within a task.
_HOT_KEY_THRESHOLD = 6
_PACK_BUFFER_BYTES = 8 << 20

KeyedRecords = tuple[np.ndarray, np.ndarray]
ShardReducer = Callable[[np.ndarray], tuple[pa.RecordBatch, np.ndarray]]


def make_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[dtype.names[0]]), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def pack_records(
    records: np.ndarray, keys: np.ndarray, shard_cnt: int
) -> pa.RecordBatch:
    """Hash-partition records by key and return one ``PACKED_SCHEMA`` row per non-empty shard."""
    shard_ids = (splitmix64(keys) % np.uint64(shard_cnt)).astype(
        np.min_scalar_type(shard_cnt)
    )
    order = np.argsort(shard_ids, kind="stable")
    shard_starts = np.flatnonzero(is_run_start(shard_ids[order]))
    offsets = (np.append(shard_starts, len(order)) * records.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(records.take(order).view(np.uint8)),
    ]
    values = pa.Array.from_buffers(pa.binary(), len(shard_starts), buffers)
    return pa.record_batch(
        {"shard": shard_ids[order[shard_starts]].astype(np.int32), "records": values}
    )


def pack_record_stream(
    keyed_records: Iterable[KeyedRecords], shard_cnt: int
) -> Iterator[pa.RecordBatch]:
    """Apply :func:`pack_records` to a stream of records, buffering them to avoid tiny per-shard payloads."""
    buffer, buffered_bytes = [], 0
    for records, keys in keyed_records:
        buffer.append((records, keys))
        buffered_bytes += records.nbytes
        if buffered_bytes >= _PACK_BUFFER_BYTES:
            yield pack_records(*map(np.concatenate, zip(*buffer)), shard_cnt)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pack_records(*map(np.concatenate, zip(*buffer)), shard_cnt)


def salt_hot_keys(
    content_hashes: np.ndarray, keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the records to emit and their shuffle keys, salting hot keys to avoid shard skew.

    Records that share a hot content hash are grouped under a salted key. Only those from the group's first and last
    documents are also emitted under the original key, where they represent the whole group.
    """
    order = np.argsort(content_hashes)
    is_group_start = is_run_start(content_hashes[order])
    ordered_ids = doc_ids[order]
    min_id = reduce_over_runs(np.minimum, ordered_ids, is_group_start)
    max_id = reduce_over_runs(np.maximum, ordered_ids, is_group_start)
    is_hot = (
        reduce_over_runs(np.add, np.ones(len(order), int), is_group_start)
        >= _HOT_KEY_THRESHOLD
    ) & (min_id < max_id)
    unsalted_idx = np.sort(
        order[~is_hot | (ordered_ids == min_id) | (ordered_ids == max_id)]
    )
    salted_idx = order[is_hot]
    salted_keys = splitmix64(content_hashes[salted_idx]) + splitmix64(min_id[is_hot])
    return np.concatenate([unsalted_idx, salted_idx]), np.concatenate(
        [keys[unsalted_idx], salted_keys]
    )


def pack_into_shards(
    df: DataFrame,
    mapper: Callable[[Iterable[tuple]], Iterable[KeyedRecords]],
    shard_cnt: int,
) -> DataFrame:
    """Apply ``mapper`` to the rows of each partition and pack the resulting records into shards by key."""
    return df.mapInArrow(
        lambda batches: pack_record_stream(mapper(iter_rows(batches)), shard_cnt),
        PACKED_SCHEMA,
    )


def map_shards(
    packed: DataFrame,
    dtype: np.dtype,
    mapper: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``mapper`` to all records of each shard at once. Use only when the record count per key is bounded."""

    def map_shard(shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [mapper(np.frombuffer(b"".join(shard["records"].to_pylist()), dtype))]
        )

    return packed.groupBy("shard").applyInArrow(map_shard, schema)


def reduce_shards(
    packed: DataFrame, dtype: np.dtype, reducer: ShardReducer, records_per_batch: int
) -> DataFrame:
    """Stream each shard through ``reducer``, which returns packed results and the records to carry into the next batch.

    As long as it carries over only a few records per key, memory usage is independent of key skew.
    """

    def reduce_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, new_bytes = [], 0
        for value in (value.as_py() for batch in batches for value in batch["records"]):
            if new_bytes >= records_per_batch * dtype.itemsize:
                results, carryover = reducer(np.frombuffer(b"".join(buffer), dtype))
                yield results
                buffer, new_bytes = [carryover.tobytes()], 0
            buffer.append(value)
            new_bytes += len(value)
        yield reducer(np.frombuffer(b"".join(buffer), dtype))[0]

    return packed.groupBy("shard").applyInArrow(reduce_shard, PACKED_SCHEMA)
