"""Streaming ingestion of export lines and the change feed into the incident tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import job, query
from panelcast.plans.export_lines import (
    BAD_ID,
    HEADER,
    LINES_TABLE,
    MALFORMED,
    OK,
    classify_lines,
)
from panelcast.plans.updates import IncidentStore
from panelcast.sources.readers import read_table
from panelcast.sources.schemas import INCIDENT_LINES, INCIDENT_UPDATES, INCIDENTS
from panelcast.sources.workspace import new_temp_path
from panelcast.streaming.runner import (
    SourceOptions,
    StreamingResult,
    read_stream,
    start,
)

# A stream has no first line to compare against, so headers are detected by prefix.
HEADER_PREFIX = "ID,"


def compute_file_totals(classified: DataFrame) -> DataFrame:
    """Return each file's header, loaded and rejected line counts, and the latest timestamp of its loaded lines."""
    status = F.col("status")
    return classified.groupBy("file_name").agg(
        F.count_if(status == HEADER).alias("header_cnt"),
        F.count_if(status == OK).alias("loaded_cnt"),
        F.count_if(status.isin(MALFORMED, BAD_ID)).alias("rejected_cnt"),
        F.max("occurred_at").alias("last_occurred_at"),
    )


@job
def follow_export_lines(
    spark: SparkSession,
    lines_path: str,
    output_path: str,
    intake: SourceOptions = SourceOptions(),
) -> StreamingResult:
    """Append incoming export lines to the typed incident table or to the quarantine.

    Both are partitions of ``classified_lines``, with the same layout as the batch load. Spark's file sink logs the
    files of each batch, so readers see every line exactly once, even across restarts.
    """
    lines = read_stream(spark, lines_path, INCIDENT_LINES, intake)
    classified = classify_lines(lines, F.col("line_text").startswith(HEADER_PREFIX))
    table_path = f"{output_path}/{LINES_TABLE}"
    writer = (
        classified.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", table_path)
    )
    stream = start(writer, output_path, intake)
    return StreamingResult(
        [stream], lambda: spark.read.schema(classified.schema).parquet(table_path)
    )


@job
def follow_incident_updates(
    spark: SparkSession,
    incidents_path: str,
    updates_path: str,
    output_path: str,
    input_format: str | None = None,
    intake: SourceOptions = SourceOptions(),
) -> StreamingResult:
    """Merge the change feed into the stored incident table, which is initialized from the export on the first run."""
    store = IncidentStore(spark, output_path)
    store.start_from(read_table(spark, incidents_path, INCIDENTS, input_format))
    updates = read_stream(spark, updates_path, INCIDENT_UPDATES, intake)
    writer = updates.writeStream.foreachBatch(
        lambda batch_df, _batch_id: store.apply(batch_df)
    )
    return StreamingResult([start(writer, output_path, intake)], store.current)


@query
def stream_incident_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export lines as a stream and return per-file totals."""
    classified = follow_export_lines(
        spark, INCIDENT_LINES.path(data_dir), new_temp_path(spark, "live-lines")
    ).wait()
    return compute_file_totals(classified)


@query
def stream_incident_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed as a stream and return the resulting incident table."""
    output_path = new_temp_path(spark, "live-incidents")
    return follow_incident_updates(
        spark, INCIDENTS.path(data_dir), INCIDENT_UPDATES.path(data_dir), output_path
    ).wait()
