"""Helpers for starting streaming queries and upserting their output into tables."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from panelcast.operators.keyed_table import KeyedTable
from panelcast.session import temporary_settings
from panelcast.sources.exports import parse_export_records, read_first_line
from panelcast.sources.filesystem import is_file
from panelcast.sources.readers import to_lines_table
from panelcast.sources.schemas import INCIDENT_LINES, Table

# State grows with the data, so keep it on disk rather than on the heap and checkpoint it incrementally.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_MIN_STATE_PARTITIONS = 8

_start_lock = threading.Lock()

BatchWriter = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class SourceOptions:
    """Source, trigger and state options for a streaming query.

    Input files are ``parquet`` or ``csv`` with a header. With a trigger ``interval`` such as ``"5 minutes"``, the query
    runs until stopped; otherwise it processes the available files and terminates. ``files_per_batch`` splits a backlog
    into multiple micro-batches.

    ``state_partitions`` cannot change after the first run. Every micro-batch commits every state partition regardless
    of its size, so the default is one per core. Set it explicitly if the cluster will scale up significantly.
    """

    file_format: Literal["parquet", "csv"] = "parquet"
    interval: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None


@dataclass(frozen=True)
class StreamingResult:
    """Active streaming queries and a ``read`` function that returns the output written so far."""

    streams: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until all queries terminate and return the output. If any query fails, stop the others."""
        try:
            active_queries = list(self.streams)
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in self.streams:
            query.stop()


def read_stream(
    spark: SparkSession, path: str, table: Table, intake: SourceOptions
) -> DataFrame:
    """Read a directory or a single file as a streaming DataFrame with the table's schema.

    CSV columns are resolved from the header of the first file present at startup, falling back to the table's column
    order. A file with a different layout fails the query.
    """
    reader = spark.readStream
    if intake.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", intake.files_per_batch)
    if is_file(spark, path):
        # The file source requires a directory or a glob, so build a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    if intake.file_format == "parquet":
        return reader.schema(table.schema).parquet(path)
    if table is INCIDENT_LINES:
        return to_lines_table(reader.text(path), line_id=F.lit(None))
    records_df = parse_export_records(
        reader.text(path), read_first_line(spark, path), table
    )
    return records_df.select(
        *(
            F.col(name).try_cast(table.type_of(name)).alias(name)
            for name in records_df.columns
        )
    )


def get_batch_tag(batch_df: DataFrame, batch_id: int) -> str:
    """Return a micro-batch identifier that stays the same if the batch is replayed after a restart."""
    return f"{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def start(
    writer: DataStreamWriter, output_path: str, intake: SourceOptions
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``output_path``."""
    trigger = (
        {"processingTime": intake.interval}
        if intake.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{output_path}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_aggregate(
    agg_df: DataFrame,
    write_batch: BatchWriter,
    output_path: str,
    intake: SourceOptions,
    mode: str = "update",
) -> StreamingQuery:
    """Start a stateful query that passes each micro-batch and its ID to ``write_batch``.

    The last batch can be replayed after a restart, so ``write_batch`` must be idempotent.
    """
    writer = agg_df.writeStream.outputMode(mode).foreachBatch(write_batch)
    # A query copies the session config on start. The lock stops concurrent starts from restoring each other's settings.
    with _start_lock, temporary_settings(
        agg_df.sparkSession, _get_state_settings(agg_df.sparkSession, intake)
    ):
        return start(writer, output_path, intake)


def start_upsert_stream(
    agg_df: DataFrame, keys: Sequence[str], output_path: str, intake: SourceOptions
) -> StreamingResult:
    """Start a query that upserts a streaming aggregate into a keyed table.

    Each micro-batch emits totals only for the keys it updated, and these overwrite the stored rows. Replaying a batch
    is a no-op.
    """
    table = KeyedTable(agg_df.sparkSession, f"{output_path}/table", agg_df.schema, keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df, tag=get_batch_tag(batch_df, batch_id))

    return StreamingResult(
        [start_aggregate(agg_df, upsert_batch, output_path, intake)], table.read
    )


def _get_state_settings(spark: SparkSession, intake: SourceOptions) -> dict[str, str]:
    """Return the state partition setting and any ``_STATE_DEFAULTS`` not already set on the session."""
    default_partitions = max(
        spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS
    )
    num_partitions = intake.state_partitions or min(
        default_partitions, int(spark.conf.get(_PARTITIONS_SETTING))
    )
    unset_defaults = {
        name: value
        for name, value in _STATE_DEFAULTS.items()
        if spark.conf.get(name, None) is None
    }
    return {**unset_defaults, _PARTITIONS_SETTING: str(num_partitions)}
