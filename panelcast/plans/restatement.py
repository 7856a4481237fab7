"""Restate the main incident reports after applying the change feed, with old and new values side by side."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import job, query
from panelcast.operators.changes import latest_per_key
from panelcast.operators.joins import broadcast_if_small
from panelcast.plans.eras import count_incidents_by_era
from panelcast.plans.loads import load_incidents, typed_incidents
from panelcast.plans.locations import busiest_prefixes
from panelcast.plans.profiles import ARREST_BUCKETS, arrest_profiles, monthly_profile
from panelcast.plans.updates import UPDATE_ORDER
from panelcast.sources.readers import read_table
from panelcast.sources.schemas import INCIDENT_UPDATES, INCIDENTS
from panelcast.sources.workspace import checkpoint, new_temp_path
from panelcast.sources.writers import write_ordered_csv, write_table

REPORTS = ("monthly", *(f"arrest_{name}" for name in ARREST_BUCKETS), "blocks", "eras")


def compute_report_metrics(incidents: DataFrame) -> DataFrame:
    """Compute all ``REPORTS`` as ``(report, label, value)`` from raw or typed incidents."""
    reports = [
        monthly_profile(incidents).selectExpr(
            "'monthly'", "string(month)", "avg_count"
        ),
        arrest_profiles(incidents).selectExpr(
            "concat('arrest_', profile)", "string(bucket)", "avg_count"
        ),
        busiest_prefixes(incidents).selectExpr(
            "'blocks'", "block_prefix", "double(incident_cnt)"
        ),
        count_incidents_by_era(incidents).selectExpr(
            "'eras'", "string(year)", "double(incident_cnt)"
        ),
    ]
    return reduce(DataFrame.union, reports).toDF("report", "label", "value")


def apply_corrections(incidents: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Upsert the latest typed updates into typed incidents and drop withdrawals, without rewriting unchanged rows."""
    unchanged = incidents.join(
        broadcast_if_small(latest_updates.select("incident_id")),
        "incident_id",
        "left_anti",
    )
    return unchanged.unionByName(
        latest_updates.filter(~F.col("withdrawn")).select(*incidents.columns)
    )


@job
def restate_reports(
    spark: SparkSession,
    incidents_path: str,
    updates_path: str,
    output_path: str,
    input_format: str | None = None,
) -> DataFrame:
    """Write six reports to ``reports``, each with its metrics before and after applying the change feed.

    The export is stored as ``typed_incidents`` and each incident's latest update as ``typed_updates``, both partitioned
    by year. All metrics come from those tables. A value is null if its label is absent from that version of the report.
    """
    original = load_incidents(spark, incidents_path, output_path, input_format)
    updates = read_table(spark, updates_path, INCIDENT_UPDATES, input_format)
    latest_updates = typed_incidents(
        latest_per_key(updates, ["incident_id"], UPDATE_ORDER)
    )
    restated = apply_corrections(
        original, write_table(latest_updates, f"{output_path}/typed_updates", ["year"])
    )

    old_metrics, new_metrics = (
        compute_report_metrics(
            snapshot.withColumnRenamed("year", "incident_year")
        ).withColumnRenamed("value", name)
        for name, snapshot in (("old_value", original), ("new_value", restated))
    )
    metrics = checkpoint(old_metrics.join(new_metrics, ["report", "label"], "full"))
    for name in REPORTS:
        report = metrics.filter(F.col("report") == name).drop("report")
        write_ordered_csv(
            report,
            f"{output_path}/reports/{name}",
            [F.col("label").try_cast("int"), "label"],
        )
    return metrics


@query
def incident_report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles, top block prefixes and era counts, before and after applying the change feed."""
    output_path = new_temp_path(spark, "restatement")
    return restate_reports(
        spark, INCIDENTS.path(data_dir), INCIDENT_UPDATES.path(data_dir), output_path
    )
