"""Incident version history with validity intervals (SCD Type 2), supporting point-in-time queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import job, query
from panelcast.operators.grouping import with_group_totals
from panelcast.operators.joins import build_key_filter, hint_sort_merge
from panelcast.operators.keyed_table import KeyedTable
from panelcast.operators.ranking import number_rows
from panelcast.operators.sequences import RangeAggregate, with_range_aggregates
from panelcast.plans.updates import UPDATE_ORDER, default_feed_columns
from panelcast.sources.readers import to_export_format, read_table
from panelcast.sources.schemas import INCIDENT_UPDATES, INCIDENTS
from panelcast.sources.workspace import checkpoint, new_temp_path

_TEXT_COLUMNS = INCIDENTS.columns[1:]
_VERSIONS_SCHEMA = f"{INCIDENT_UPDATES.schema}, version_no int, change string, valid_to timestamp_ntz, changed_columns array<string>"


class IncidentHistory:
    """Table of incident versions. The export is version 0, and each version is valid from its ``published_at``."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, _VERSIONS_SCHEMA, ["incident_id", "version_no"]
        )

    def start_from(self, export: DataFrame) -> None:
        """Initialize the table with the export as version 0, unless the table already exists."""
        if not self._table.exists():
            initial = to_export_format(export, INCIDENTS).withColumns(
                default_feed_columns()
            )
            null_columns = (
                "CAST(NULL AS TIMESTAMP_NTZ) AS valid_to",
                "CAST(NULL AS ARRAY<STRING>) AS changed_columns",
            )
            self._table.replace(
                initial.selectExpr(
                    "*", "0 AS version_no", "'exported' AS change", *null_columns
                )
            )

    def apply(self, updates: DataFrame) -> None:
        """Merge any subset of the change feed, recomputing versions only for incidents with new updates."""
        existing = self._table.read(build_key_filter(updates.select("incident_id")))
        existing = checkpoint(existing.select(*INCIDENT_UPDATES.columns))
        existing_ids = hint_sort_merge(existing.select("update_id"))
        new_updates = checkpoint(
            updates.dropDuplicates(["update_id"]).join(
                existing_ids, "update_id", "left_anti"
            )
        )
        affected = existing.join(
            hint_sort_merge(new_updates.select("incident_id")),
            "incident_id",
            "left_semi",
        )
        self._table.merge(build_versions(affected.unionByName(new_updates)))

    def versions(self) -> DataFrame:
        return self._table.read().withColumnRenamed("published_at", "valid_from")

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return a snapshot of the incident table as of the given wall-clock time."""
        as_of_ts = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
        has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of_ts)
        not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > as_of_ts)
        return (
            self.versions()
            .filter(has_started & not_expired & ~F.col("withdrawn"))
            .select(*INCIDENTS.columns)
        )


def build_versions(records: DataFrame) -> DataFrame:
    """Derive the version number, change type, ``valid_to`` and changed columns for each record.

    ``records`` must hold each incident's exported row, if any, and all its distinct updates. Records are ordered
    globally and adjacent rows are looked up per segment, so a skewed incident's updates need not fit in one task.
    """
    numbered = number_rows(records, ["incident_id", *UPDATE_ORDER], "place")
    offsets = {
        "first_place": F.min("place"),
        "first_no": F.min(F.col("update_id").isNotNull().cast("int")),
    }
    lag_lead = {
        "before": RangeAggregate(
            F.first(F.struct("withdrawn", *_TEXT_COLUMNS)), -1, -1
        ),
        "after": RangeAggregate(F.first(F.struct("incident_id", "published_at")), 1, 1),
    }
    windowed = with_range_aggregates(
        with_group_totals(numbered, ["incident_id"], **offsets), [], "place", lag_lead
    )

    was_active = (F.col("place") > F.col("first_place")) & ~F.col("before.withdrawn")
    change_type = (
        F.when(F.col("update_id").isNull(), "exported")
        .when(F.col("withdrawn"), F.when(was_active, "removed").otherwise("void"))
        .otherwise(F.when(was_active, "replaced").otherwise("added"))
    )
    diff_sql = ", ".join(
        f"if({name} <=> before.{name}, NULL, '{name}')" for name in _TEXT_COLUMNS
    )
    return windowed.select(
        *records.columns,
        (F.col("place") - F.col("first_place") + F.col("first_no"))
        .cast("int")
        .alias("version_no"),
        change_type.alias("change"),
        F.when(
            F.col("after.incident_id") == F.col("incident_id"),
            F.col("after.published_at"),
        ).alias("valid_to"),
        F.when(
            change_type == "replaced", F.expr(f"array_compact(array({diff_sql}))")
        ).alias("changed_columns"),
    )


@job
def record_incident_history(
    spark: SparkSession,
    incidents_path: str,
    updates_path: str,
    output_path: str,
    input_format: str | None = None,
) -> DataFrame:
    """Merge the change feed into the incident history, initializing it from the export on the first run.

    Late-arriving updates are inserted in the correct order, and replaying an update is idempotent.
    """
    history = IncidentHistory(spark, output_path)
    history.start_from(read_table(spark, incidents_path, INCIDENTS, input_format))
    history.apply(read_table(spark, updates_path, INCIDENT_UPDATES, input_format))
    return history.versions()


@query
def incident_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every incident version with its validity interval and changed columns."""
    paths = (
        INCIDENTS.path(data_dir),
        INCIDENT_UPDATES.path(data_dir),
        new_temp_path(spark, "incident-history"),
    )
    return record_incident_history(spark, *paths).select(
        "incident_id",
        "version_no",
        "update_id",
        "change",
        "valid_from",
        "valid_to",
        "changed_columns",
    )
