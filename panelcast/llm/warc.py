"""Write web pages to WARC archives with deduplicated payloads, and read the archives back.

Tasks stream the archives through PyArrow file systems, so the folder must be accessible to PyArrow on the executors.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.llm.arrays import iter_rows
from panelcast.llm.frames import stage, utf8
from panelcast.llm.warc_records import (
    Capture,
    Page,
    build_warcinfo_record,
    build_page_record,
    read_captures,
)
from panelcast.operators.joins import hint_sort_merge
from panelcast.operators.partitions import task_count
from panelcast.sources.filesystem import list_child_names, qualify_path
from panelcast.sources.workspace import scratch_folder

CAPTURE_FIELDS = (
    "page_id bigint, url string, date string, record_type string, payload_bytes bigint, payload_digest string, "
    "refers_to bigint, offset bigint, length bigint, archive string"
)

_BUFFER_BYTES = 1 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 100,
    max_archive_bytes: int = 1 << 30,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> DataFrame:
    """Write one record per row to ``.warc.gz`` files in ``folder``, which must be new or empty.

    Among pages with identical payloads of at least ``min_revisit_bytes`` bytes, the one with the smallest id is written
    as a response and the others as revisits of it. Returns the file paths in the column ``archive``. This manifest is
    also saved as ``_archives`` in the folder once all files are complete. A retried task overwrites its own files.

    Null payloads default to empty, null or empty URLs to ``about:blank``, and missing capture times to the Unix epoch.
    Duplicate rows each produce a record, and a revisit never refers to its own id. Pages with null ids are responses.
    """
    spark = pages.sparkSession
    if list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    epoch_seconds = F.coalesce(
        F.unix_seconds(F.lit(captured_at).cast("timestamp")), F.lit(0)
    )
    utc_timestamp = F.timestamp_add(
        "second", epoch_seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    date = F.concat(
        F.replace(utc_timestamp.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )
    captures = (
        pages.select(
            F.col(id_column).cast("bigint"), url_column, date, utf8(payload_column)
        )
        .toDF("page_id", "url", "date", "payload")
        .withColumn("digest", F.sha2("payload", 256))
    )

    with scratch_folder(spark, "warc") as scratch:
        is_eligible = F.col("page_id").isNotNull() & (
            F.octet_length("payload") >= min_revisit_bytes
        )
        digests = stage(captures.where(is_eligible).drop("payload"), "digests", scratch)
        # The join key includes page_id to avoid skew when a large fraction of pages share the same payload.
        joined_df = captures.join(
            hint_sort_merge(_find_revisits(digests, scratch)),
            ["page_id", "digest"],
            "left",
        )
        sorted_df = joined_df.sortWithinPartitions("page_id", "digest")
        write_partition = partial(
            _write_partition, qualify_path(spark, folder), max_archive_bytes
        )
        records_df = sorted_df.select(
            "page_id", "digest", "url", "date", "payload", "original"
        )
        return stage(
            records_df.mapInArrow(write_partition, "archive string"),
            "_archives",
            folder,
        )


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the files in the ``archive`` column, one row per response or revisit. Only responses have a ``payload``."""
    schema = StructType.fromDDL(f"{CAPTURE_FIELDS}, payload binary")
    return repartition_archives(archives).mapInArrow(
        partial(_read_partition, to_arrow_schema(schema)), schema
    )


def repartition_archives(archives: DataFrame) -> DataFrame:
    """Repartition the file list for parallel reads, since its small size does not reflect the work involved."""
    return archives.select("archive").repartition(
        task_count(archives.sparkSession, archives.count())
    )


def iter_archive_captures(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Capture]]:
    """Yield ``(archive, capture)`` for every capture in the listed archives."""
    for (archive,) in iter_rows(batches):
        file_system, path = FileSystem.from_uri(archive)
        with file_system.open_input_stream(
            path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            for capture in read_captures(stream):
                yield archive, capture


def _find_revisits(digests: DataFrame, folder: str) -> DataFrame:
    """Return the id, digest and ``original`` of each page that duplicates the payload of a page with a smaller id."""
    aggregates = F.min(F.struct(*Page._fields)).alias("original"), F.max(
        "page_id"
    ).alias("last")
    duplicates = (
        digests.groupBy("digest")
        .agg(*aggregates)
        .where(F.col("original.page_id") < F.col("last"))
    )
    originals = stage(duplicates.drop("last"), "originals", folder)
    revisits = digests.join(hint_sort_merge(originals), "digest").where(
        F.col("page_id") > F.col("original.page_id")
    )
    return revisits.select("page_id", "digest", "original").distinct()


def _write_partition(
    folder: str, max_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(folder)
    records = _build_records(batches)
    for file_index, (date, first_record) in enumerate(records):
        file_name = (
            f"pages-{TaskContext.get().partitionId():06}-{file_index:04}.warc.gz"
        )
        temp_path = f"{path}/_{file_name}.{uuid.uuid4().hex}"
        file_system.create_dir(path)
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            bytes_written = stream.write(build_warcinfo_record(file_name, date))
            for _, record in chain([(date, first_record)], records):
                bytes_written += stream.write(record)
                if bytes_written >= max_bytes:
                    break
        file_system.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch({"archive": [f"{folder}/{file_name}"]})


def _build_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for (page_id, digest), rows in groupby(iter_rows(batches), lambda row: row[:2]):
        for index, (*_, url, date, payload, original) in enumerate(rows):
            yield date, build_page_record(
                Page(page_id, url, date),
                payload,
                digest,
                index,
                original and Page(**original),
            )


def _read_partition(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for archive, capture in iter_archive_captures(batches):
        rows.append({**capture._asdict(), "archive": archive})
        buffered_bytes += capture.length + len(capture.payload or b"")
        if buffered_bytes >= _BUFFER_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
