"""Temporal profiles of incidents and arrests by month, day of week and hour."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.catalog import job, query
from panelcast.functions.parsing import parse_flag
from panelcast.models.clustering import fit_stable_clusters
from panelcast.operators.grouping import count_by, seasonal_profile
from panelcast.operators.panel import zero_filled_series
from panelcast.operators.projection import select_non_null, with_columns_once
from panelcast.plans.incidents import (
    select_arrests,
    occurred_time,
    stated_month,
    stored_year,
)
from panelcast.sources.readers import load, read_table
from panelcast.sources.schemas import INCIDENTS
from panelcast.sources.workspace import checkpoint, new_temp_path
from panelcast.sources.writers import write_ordered_csv

HOURS = range(24)

# Maps each arrest profile to the function that extracts its time bucket. Weekdays run from 1 (Sunday) to 7.
ARREST_BUCKETS = {"hour": F.hour, "weekday": F.dayofweek, "month": F.month}


def monthly_profile(incidents: DataFrame, *by: str) -> DataFrame:
    """Return the mean yearly count per ``month`` and ``by`` columns, over the ``year_cnt`` years that have data.

    The month is parsed from the start of the timestamp string, so incidents with a malformed time of day still count.
    """
    dated = select_non_null(
        incidents, *by, month=stated_month(incidents), year=stored_year()
    )
    return seasonal_profile(
        count_by(dated, dated.columns, "n"), [*by, "month"], "n"
    ).drop("total_cnt")


def compute_seasonal_indexes(incidents: DataFrame) -> DataFrame:
    """Return each beat's monthly profile with a seasonal index, normalized by the beat's mean for comparability."""
    beat_mean = F.avg("avg_count").over(Window.partitionBy("beat"))
    return monthly_profile(incidents, "beat").withColumn(
        "seasonal_index", F.col("avg_count") / beat_mean
    )


def arrest_profiles(incidents: DataFrame) -> DataFrame:
    """Return mean yearly arrests as ``(profile, bucket, avg_count)`` for all ``ARREST_BUCKETS`` in a single scan."""
    time_parts = select_arrests(incidents).select(
        "year",
        *(extract("time").alias(name) for name, extract in ARREST_BUCKETS.items()),
    )
    buckets = time_parts.unpivot("year", list(ARREST_BUCKETS), "profile", "bucket")
    profiles = seasonal_profile(
        count_by(buckets, buckets.columns, "n"), ["profile", "bucket"], "n"
    )
    return profiles.select("profile", "bucket", "avg_count")


def compute_arrest_rates(incidents: DataFrame) -> DataFrame:
    """Compute the arrest rate by offense type, weekday and hour, plus the overall rate for each type."""
    valid_incidents = select_non_null(
        incidents,
        "primary_type",
        time=occurred_time(),
        arrested=parse_flag(F.col("arrest")),
    )
    counts = valid_incidents.groupBy(
        "primary_type",
        F.dayofweek("time").alias("weekday"),
        F.hour("time").alias("hour"),
    ).agg(
        F.count("*").alias("incident_cnt"), F.count_if("arrested").alias("arrest_cnt")
    )
    type_window = Window.partitionBy("primary_type")
    return counts.withColumns(
        {
            "arrest_rate": F.col("arrest_cnt") / F.col("incident_cnt"),
            "type_rate": F.sum("arrest_cnt").over(type_window)
            / F.sum("incident_cnt").over(type_window),
        }
    )


def cluster_hourly_profiles(
    incidents: DataFrame, k: int = 4, min_incidents: int = 24
) -> DataFrame:
    """Cluster the beats that have at least ``min_incidents`` by their share of incidents in each hour."""
    hourly_counts = count_by(
        select_non_null(incidents, "beat", hour=F.hour(occurred_time())),
        ["beat", "hour"],
        "n",
    )
    series = zero_filled_series(hourly_counts, ["beat"], "hour", "n", HOURS)
    total = F.aggregate("series", F.lit(0).cast("bigint"), lambda acc, n: acc + n)
    eligible_beats = with_columns_once(series, incident_cnt=total).filter(
        F.col("incident_cnt") >= min_incidents
    )
    shares = F.transform("series", lambda n: n / F.col("incident_cnt"))
    return fit_stable_clusters(
        eligible_beats.select("beat", "incident_cnt", shares.alias("hour_shares")),
        "beat",
        "hour_shares",
        k,
    )


@job
def publish_monthly_profile(
    spark: SparkSession,
    incidents_path: str,
    output_path: str,
    input_format: str | None = None,
) -> DataFrame:
    """Write the average number of incidents per calendar month to the sorted CSV table ``monthly_profile``."""
    incidents = read_table(
        spark, incidents_path, INCIDENTS, input_format, ["occurred_at", "incident_year"]
    )
    profile = checkpoint(monthly_profile(incidents).select("month", "avg_count"))
    write_ordered_csv(profile, f"{output_path}/monthly_profile", ["month"])
    return profile


@job
def publish_arrest_profiles(
    spark: SparkSession,
    incidents_path: str,
    output_path: str,
    input_format: str | None = None,
) -> DataFrame:
    """Write average yearly arrests to the sorted CSV tables ``arrests_by_hour``, ``_weekday`` and ``_month``."""
    incidents = read_table(
        spark,
        incidents_path,
        INCIDENTS,
        input_format,
        ["occurred_at", "incident_year", "arrest"],
    )
    profiles = checkpoint(arrest_profiles(incidents))
    for name in ARREST_BUCKETS:
        profile = profiles.filter(F.col("profile") == name).select(
            F.col("bucket").alias(name), "avg_count"
        )
        write_ordered_csv(profile, f"{output_path}/arrests_by_{name}", [name])
    return profiles


@query
def monthly_incident_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average number of incidents in each calendar month."""
    return publish_monthly_profile(
        spark, INCIDENTS.path(data_dir), new_temp_path(spark, "monthly-profile")
    )


@query
def arrest_time_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average yearly arrests by hour of day, day of week and month."""
    return publish_arrest_profiles(
        spark, INCIDENTS.path(data_dir), new_temp_path(spark, "arrest-profiles")
    )


@query
def beat_monthly_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly profile for each beat, with an index for comparing seasonality across beats."""
    return compute_seasonal_indexes(load(spark, data_dir, INCIDENTS))


@query
def arrest_rates_by_type_and_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrest rates by offense type, weekday and hour, to separate arrest likelihood from incident volume."""
    return compute_arrest_rates(load(spark, data_dir, INCIDENTS))


@query
def beat_hour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beats grouped into four clusters by their hourly incident distribution."""
    return cluster_hourly_profiles(load(spark, data_dir, INCIDENTS))
