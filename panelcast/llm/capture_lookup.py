"""Read selected captures from WARC archives by index lookup, without scanning the files."""

import io
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import iter_rows
from panelcast.llm.frames import stage
from panelcast.llm.warc_records import Capture, read_captures
from panelcast.operators.joins import hint_sort_merge
from panelcast.operators.partitions import task_count
from panelcast.sources.workspace import scratch_folder

_LOCATION_COLUMNS = ("archive", "offset", "length")
_RECORDS_PER_TASK = 1_000
_BATCH_BYTES = 1 << 20


def with_payloads(captures: DataFrame, index: DataFrame) -> DataFrame:
    """Add the full ``payload`` to rows with a ``payload_digest``, such as a subset of ``index``.

    ``index`` comes from :func:`~.capture_index.build_capture_index`. A revisit resolves to the payload of the response
    it refers to. Each distinct payload is read once, directly from its offset, and its digest is recomputed.

    All input rows are preserved, and any existing ``payload`` column is replaced. The payload is null if the digest is
    null or matches no response in the index.
    """
    requested_digests = hint_sort_merge(captures.select("payload_digest").distinct())
    responses = index.filter(F.col("record_type") == "response").join(
        requested_digests, "payload_digest", "left_semi"
    )
    first_locations = (
        responses.groupBy("payload_digest")
        .agg(F.min(F.struct(*_LOCATION_COLUMNS)).alias("place"))
        .select("place.*")
    )
    with scratch_folder(index.sparkSession, "capture-lookup") as scratch_dir:
        locations = stage(first_locations, "places", scratch_dir)
        partition_count = task_count(
            index.sparkSession, locations.count() / _RECORDS_PER_TASK
        )
        sorted_locations = locations.repartitionByRange(
            partition_count, *_LOCATION_COLUMNS
        ).sortWithinPartitions(*_LOCATION_COLUMNS)
        payloads = stage(
            sorted_locations.mapInArrow(
                _read_payloads, "payload_digest string, payload binary"
            ),
            "payloads",
        )
    return captures.drop("payload").join(
        hint_sort_merge(payloads), "payload_digest", "left"
    )


def _read_responses_at(locations: Iterable[tuple[str, int, int]]) -> Iterator[Capture]:
    for archive, archive_locations in groupby(locations, itemgetter(0)):
        file_system, path = FileSystem.from_uri(archive)
        with file_system.open_input_file(path) as file:
            for _, offset, length in archive_locations:
                yield from read_captures(io.BytesIO(file.read_at(length, offset)))


def _read_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"payload_digest": pa.string(), "payload": pa.binary()})
    rows, buffered_bytes = [], 0
    for response in _read_responses_at(iter_rows(batches)):
        rows.append(
            {"payload_digest": response.payload_digest, "payload": response.payload}
        )
        buffered_bytes += response.length + response.payload_bytes
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
