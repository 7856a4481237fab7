"""Clean the incident export: normalize text, impute missing beats and years, and deduplicate cases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import job, query
from panelcast.functions.parsing import is_digits
from panelcast.operators.grouping import count_by
from panelcast.operators.joins import attach_aggregate
from panelcast.operators.projection import drop_null_rows
from panelcast.plans.incidents import occurred_day, stored_year
from panelcast.sources.readers import to_export_format, read_table
from panelcast.sources.schemas import INCIDENTS
from panelcast.sources.workspace import new_temp_path
from panelcast.sources.writers import write_parquet, write_table

REPAIRED_COLUMNS = ("block", "primary_type", "beat", "incident_year")

BEAT_DIGITS = 4
# The export's placeholder for a redacted address.
REDACTED_BLOCK = "XX"


def repair_incidents(incidents: DataFrame) -> DataFrame:
    """Clean the ``REPAIRED_COLUMNS`` of every incident, keeping their previous values in the struct ``original``.

    Blocks and offense types are trimmed and uppercased, and beats are zero-padded. A missing beat is imputed with the
    block's most frequent beat, and ``beat_source`` records where the value came from. A missing year is derived from
    the timestamp. Rows with the same case number, time, block and type are duplicates: ``duplicate_of`` is null for
    the row with the lowest ``incident_id`` and holds that ID in all the others.
    """
    beat = F.col("beat")
    normalized = incidents.withColumns(
        {
            "original": F.struct(*REPAIRED_COLUMNS),
            "block": F.nullif(_normalize_text("block"), F.lit(REDACTED_BLOCK)),
            "primary_type": _normalize_text("primary_type"),
            "beat": F.when(
                is_digits(beat, BEAT_DIGITS), F.lpad(beat, BEAT_DIGITS, "0")
            ),
            "incident_year": F.coalesce(stored_year(), F.year(occurred_day())).cast(
                "string"
            ),
        }
    )
    # Use a struct so that the key fields are compared with null-safe equality.
    dedup_key = F.struct("case_number", "occurred_at", "block", "primary_type")
    normalized = normalized.withColumn(
        "entry", F.when(F.col("case_number").isNotNull(), dedup_key)
    )

    beat_counts = count_by(
        drop_null_rows(normalized, ["block", "beat"]), ["block", "beat"], "votes"
    )
    most_frequent_beats = beat_counts.groupBy("block").agg(
        F.min(F.struct(-F.col("votes"), "beat"))["beat"].alias("usual_beat")
    )
    id_bounds = F.min("incident_id").alias("first_id"), F.max("incident_id").alias(
        "last_id"
    )
    duplicate_groups = (
        drop_null_rows(normalized, ["entry"])
        .groupBy("entry")
        .agg(*id_bounds)
        .filter("first_id < last_id")
    )

    enriched = attach_aggregate(
        attach_aggregate(normalized, most_frequent_beats, ["block"]),
        duplicate_groups,
        ["entry"],
    )
    beat_source = (
        F.when(beat.isNotNull(), "given")
        .when(F.col("usual_beat").isNotNull(), "block")
        .otherwise("none")
    )
    duplicate_of = F.nullif(F.col("first_id"), F.col("incident_id"))
    derived_columns = {
        "beat": F.coalesce(beat, "usual_beat"),
        "beat_source": beat_source,
        "duplicate_of": duplicate_of,
    }
    return enriched.withColumns(derived_columns).select(
        *INCIDENTS.columns, "beat_source", "duplicate_of", "original"
    )


def repair_log(repaired: DataFrame) -> DataFrame:
    """Return one row for each value that :func:`repair_incidents` changed."""
    stack_args = ", ".join(
        f"'{name}', original.{name}, {name}" for name in REPAIRED_COLUMNS
    )
    stack_expr = f"stack({len(REPAIRED_COLUMNS)}, {stack_args}) AS (column_name, old_value, new_value)"
    return repaired.selectExpr("incident_id", stack_expr).filter(
        "NOT old_value <=> new_value"
    )


def _normalize_text(column_name: str) -> Column:
    return F.nullif(F.upper(F.trim(column_name)), F.lit(""))


@job
def load_repaired_incidents(
    spark: SparkSession,
    incidents_path: str,
    output_path: str,
    input_format: str | None = None,
) -> DataFrame:
    """Overwrite the tables ``clean_incidents``, ``duplicate_incidents`` and ``repair_log``.

    ``clean_incidents`` is valid input for any analysis. All three are derived from ``repaired_incidents``, which holds
    every row and is returned.
    """
    incidents = to_export_format(
        read_table(spark, incidents_path, INCIDENTS, input_format), INCIDENTS
    )
    repaired = write_table(
        repair_incidents(incidents), f"{output_path}/repaired_incidents"
    )
    rows = repaired.select(*INCIDENTS.columns, "duplicate_of")
    is_canonical = F.col("duplicate_of").isNull()
    write_parquet(
        rows.filter(is_canonical).drop("duplicate_of"), f"{output_path}/clean_incidents"
    )
    write_parquet(rows.filter(~is_canonical), f"{output_path}/duplicate_incidents")
    write_parquet(repair_log(repaired), f"{output_path}/repair_log")
    return repaired


@query
def incident_repair_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incident's cleaned block, type, beat and year, and the ID of the incident it duplicates, if any."""
    repaired = load_repaired_incidents(
        spark, INCIDENTS.path(data_dir), new_temp_path(spark, "repaired-incidents")
    )
    return repaired.select(
        "incident_id",
        "block",
        "primary_type",
        "beat",
        "beat_source",
        stored_year().alias("year"),
        "duplicate_of",
    )
