"""Ingest raw CSV lines from the incident export, separating valid records from headers and malformed lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import job, query
from panelcast.functions.csv_lines import count_fields, get_field, split_fields
from panelcast.functions.parsing import is_digits
from panelcast.operators.partitions import is_underpartitioned
from panelcast.operators.projection import with_columns_once
from panelcast.plans.incidents import with_parsed_fields
from panelcast.session import available_cores
from panelcast.sources.exports import parse_header
from panelcast.sources.readers import InputError, read_lines
from panelcast.sources.schemas import INCIDENT_LINES, INCIDENTS
from panelcast.sources.workspace import new_temp_path
from panelcast.sources.writers import write_table

OK = "ok"
HEADER = "header"
MALFORMED = "malformed"
BAD_ID = "bad_id"

FIELD_COUNT = len(INCIDENTS.columns)
LINES_TABLE = "classified_lines"

# Any 18-digit number fits in a 64-bit integer.
_MAX_ID_DIGITS = 18


def parse_raw_records(
    lines: DataFrame, header: str | None, field_count: int = FIELD_COUNT
) -> DataFrame:
    """Parse well-formed, non-header lines into an incident table of string columns.

    Pass a higher ``field_count`` for an export with extra trailing columns; those columns are ignored. To avoid
    silently dropping data, raises ``InputError`` if more lines match the header's width than match ``field_count``.
    """
    records = lines.filter(F.col("line_text") != header)
    header_width = len(parse_header(header or ""))
    if header_width > 1 and header_width != field_count:
        width = count_fields(F.col("line_text"))
        if records.agg(
            F.count_if(width == header_width) > F.count_if(width == field_count)
        ).first()[0]:
            raise InputError(
                f"The export has {header_width} fields, not {field_count}. Give that as the field count."
            )
    return (
        _with_fields(records, field_count)
        .filter(F.col("fields").isNotNull())
        .select(*_incident_columns())
    )


def classify_lines(lines: DataFrame, is_header: Column) -> DataFrame:
    """Assign each line a ``status``. ``ok`` lines are parsed into 19 typed fields; the rest keep their ``line_text``.

    Lines are parsed independently, so an unclosed quote cannot corrupt subsequent lines. An unparseable value in an
    otherwise valid line becomes null.
    """
    status = (
        F.when(is_header, HEADER)
        .when(F.col("fields").isNull(), MALFORMED)
        .when(is_digits(get_field("fields", 0), _MAX_ID_DIGITS), OK)
        .otherwise(BAD_ID)
    )
    is_ok = F.col("status") == OK
    return with_parsed_fields(
        _with_fields(lines)
        .withColumn("status", status)
        .withColumns(
            {
                "line_text": F.when(~is_ok, F.col("line_text")),
                "fields": F.when(is_ok, F.col("fields")),
            }
        )
        .select(*INCIDENT_LINES.columns, "status", *_incident_columns())
        .withColumn("incident_id", F.col("incident_id").try_cast("bigint"))
    )


def select_valid_incidents(classified: DataFrame) -> DataFrame:
    """Return the valid, typed incidents from the stored classified lines."""
    return classified.filter(F.col("status") == OK).drop("status", "line_text")


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Return the rejected rows from the stored classified lines, with their file, text and ``reason``."""
    rejected = classified.filter(F.col("status").isin(MALFORMED, BAD_ID))
    return rejected.select(*INCIDENT_LINES.columns, F.col("status").alias("reason"))


def _with_fields(lines: DataFrame, field_count: int = FIELD_COUNT) -> DataFrame:
    # Splitting a line costs ten times more than shuffling it, so repartition input from a few compressed files first.
    cores = available_cores(lines.sparkSession)
    if not lines.isStreaming and is_underpartitioned(lines, cores):
        lines = lines.repartition(cores)
    return with_columns_once(
        lines, fields=split_fields(F.col("line_text"), field_count)
    )


def _incident_columns() -> list[Column]:
    return [
        get_field("fields", position).alias(name)
        for position, name in enumerate(INCIDENTS.columns)
    ]


@job
def ingest_lines(
    spark: SparkSession,
    lines_path: str,
    output_path: str,
    input_format: str | None = None,
) -> DataFrame:
    """Load raw export lines into a typed table and quarantine invalid lines.

    ``classified_lines`` is partitioned by status, so one parse and one commit populate the typed table (``status=ok``)
    and the quarantine (``status=malformed`` and ``status=bad_id``). A rerun overwrites both. Returns all stored lines;
    :func:`select_valid_incidents` and :func:`quarantined_lines` scan only the partitions they need.
    """
    lines, header = read_lines(spark, lines_path, input_format)
    classified = classify_lines(lines, F.col("line_text") == header)
    return write_table(
        classified, f"{output_path}/{LINES_TABLE}", ["status"], rebalance=False
    )


@query
def incident_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each raw export line, with the main typed fields for valid lines."""
    stored = ingest_lines(
        spark, INCIDENT_LINES.path(data_dir), new_temp_path(spark, "incident-lines")
    )
    fields = [
        "incident_id",
        "occurred_at",
        "block",
        "primary_type",
        "description",
        "arrest",
        "beat",
    ]
    return stored.select(
        "line_id", "status", *fields, F.col("incident_year").alias("year")
    )
