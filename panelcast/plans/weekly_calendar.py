"""Weekly time series on a continuous calendar: weeks start on Monday, and missing weeks count as zero."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.catalog import query
from panelcast.functions.weeks import iso_year, week_index, week_start
from panelcast.operators.correlation import shifted_correlations
from panelcast.operators.grouping import count_by
from panelcast.operators.panel import (
    add_lags_and_target,
    densify,
    lag_names,
    period_span,
    zero_filled_series,
)
from panelcast.operators.projection import select_non_null
from panelcast.operators.similarity import build_sparse_series, find_top_k_correlated
from panelcast.operators.smoothing import fit_exponential_smoothing
from panelcast.plans.incidents import (
    SERIES_KEYS,
    select_dated_requests,
    occurred_day,
    violent_flag,
)
from panelcast.plans.weekly_features import LAGS
from panelcast.session import available_cores
from panelcast.sources.readers import load
from panelcast.sources.schemas import INCIDENTS, SERVICE_REQUESTS
from panelcast.sources.workspace import checkpoint

SMOOTHING_ALPHAS = tuple(tenths / 10 for tenths in range(1, 10))


def count_incidents_per_week(
    incidents: DataFrame, area_column: str = "beat", window_weeks: int = 1
) -> DataFrame:
    """Compute ``incident_cnt`` and ``violent_cnt`` per area over the ``window_weeks`` starting at each ``week_index``.

    Windows with no incidents are omitted.
    """
    flagged = incidents.withColumn("violent", violent_flag())
    dated = select_non_null(
        flagged, area_column, "violent", week_index=week_index(occurred_day())
    )
    if window_weeks > 1:
        incident_week = F.col("week_index")
        dated = dated.withColumn(
            "week_index",
            F.explode(F.sequence(incident_week - (window_weeks - 1), incident_week)),
        )
    return dated.groupBy(area_column, "week_index").agg(
        F.count("*").alias("incident_cnt"), F.sum("violent").alias("violent_cnt")
    )


def count_requests_per_week(requests: DataFrame, *group_keys: str) -> DataFrame:
    """Count requests as ``complaint_cnt`` by ``group_keys`` and ``week_index``, omitting weeks with no requests."""
    return count_by(
        select_dated_requests(requests, *group_keys),
        [*group_keys, week_index(F.col("day")).alias("week_index")],
        "complaint_cnt",
    )


def build_dense_features(
    incidents: DataFrame, requests: DataFrame, lags: int = LAGS
) -> DataFrame:
    """Build features for each beat's violent and non-violent series, for weeks with all ``lags`` and a next week."""
    counts, week_range = _get_counts_and_week_range(count_incidents_per_week(incidents))
    non_violent_cnt = F.col("incident_cnt") - F.col("violent_cnt")
    unpivoted = counts.select(
        "beat",
        "week_index",
        F.posexplode(F.array(non_violent_cnt, "violent_cnt")).alias("violent", "n"),
    )
    dense = densify(
        _repartition_by_cores(unpivoted, SERIES_KEYS),
        SERIES_KEYS,
        "week_index",
        "n",
        week_range,
    )
    lagged = add_lags_and_target(
        dense, SERIES_KEYS, ["week_index"], "n", lags, "next_count"
    )
    week_start_date = week_start(F.col("week_index"))
    # Request dates have four-digit years, so there are under 530,000 weeks to broadcast for any input.
    return (
        lagged.filter(
            F.col("week_index").between(week_range.start + lags, week_range.stop - 2)
        )
        .join(F.broadcast(count_requests_per_week(requests)), "week_index", "left")
        .select(
            *SERIES_KEYS,
            week_start_date.alias("week_start"),
            iso_year(week_start_date).alias("iso_year"),
            F.weekofyear(week_start_date).alias("week"),
            F.col("n").alias("incident_cnt"),
            F.zeroifnull("complaint_cnt").alias("complaint_cnt"),
            *lag_names(lags),
            "next_count",
        )
    )


def detect_spikes(
    incidents: DataFrame,
    lookback_weeks: int = 8,
    factor: float = 3.0,
    min_incidents: int = 3,
) -> DataFrame:
    """Find weeks in which a beat's count is at least ``min_incidents`` and exceeds ``factor`` times its trailing mean.

    The mean covers the previous ``lookback_weeks``. Alerts are suppressed until that many weeks have passed since the
    beat's first incident.
    """
    beat_window = Window.partitionBy("beat").orderBy("week_index")
    with_baseline = count_incidents_per_week(incidents).withColumns(
        {
            "baseline": F.zeroifnull(
                F.sum("incident_cnt").over(
                    beat_window.rangeBetween(-lookback_weeks, -1)
                )
            )
            / lookback_weeks,
            "age": F.col("week_index") - F.first("week_index").over(beat_window),
        }
    )
    count = F.col("incident_cnt")
    alerts = with_baseline.filter(
        (count >= min_incidents)
        & (count > factor * F.col("baseline"))
        & (F.col("age") >= lookback_weeks)
    )
    return alerts.select(
        "beat",
        week_start(F.col("week_index")).alias("week_start"),
        "incident_cnt",
        "baseline",
    )


def find_weekly_peers(incidents: DataFrame, k: int = 5) -> DataFrame:
    """For each beat, find the ``k`` other beats with the most correlated weekly counts."""
    counts, week_range = _get_counts_and_week_range(
        count_incidents_per_week(incidents).drop("violent_cnt")
    )
    series = build_sparse_series(
        counts, ["beat"], "week_index", "incident_cnt", week_range
    )
    peers = find_top_k_correlated(series, "beat", week_range, k)
    return peers.selectExpr("beat", "rank", "partner AS peer_beat", "corr")


def compute_autocorrelations(incidents: DataFrame, max_lag: int = 52) -> DataFrame:
    """Compute the autocorrelation of each beat's weekly counts at lags of 1 to ``max_lag`` weeks."""
    correlations = shifted_correlations(
        _build_beat_series(incidents),
        ["beat"],
        "series",
        "series",
        range(1, max_lag + 1),
    )
    return correlations.withColumnRenamed("shift", "lag_weeks")


def forecast_with_smoothing(
    incidents: DataFrame, alphas: Sequence[float] = SMOOTHING_ALPHAS
) -> DataFrame:
    """Forecast each beat's next week by exponential smoothing, using the alpha with the lowest historical MSE."""
    fits = fit_exponential_smoothing(
        _build_beat_series(incidents), ["beat"], "series", alphas
    )
    return fits.select("beat", "alpha", "mse", "forecast")


def compute_request_lead_correlations(
    incidents: DataFrame, requests: DataFrame, max_lead: int = 8
) -> DataFrame:
    """Cross-correlate each district's weekly request counts with its incident counts 0 to ``max_lead`` weeks later.

    Covers every week from the first to the last request city-wide.
    """
    request_counts, request_weeks = _get_counts_and_week_range(
        count_requests_per_week(requests, "district")
    )
    incident_weeks = range(request_weeks.start, request_weeks.stop + max_lead)
    incident_counts = count_incidents_per_week(incidents, "district")
    joined_series = zero_filled_series(
        request_counts,
        ["district"],
        "week_index",
        "complaint_cnt",
        request_weeks,
        "requests",
    ).join(
        zero_filled_series(
            incident_counts,
            ["district"],
            "week_index",
            "incident_cnt",
            incident_weeks,
            "incidents",
        ),
        "district",
    )
    correlations = shifted_correlations(
        joined_series, ["district"], "requests", "incidents", range(max_lead + 1)
    )
    return correlations.withColumnsRenamed(
        {"shift": "lead_weeks", "pair_cnt": "week_cnt"}
    )


def _get_counts_and_week_range(counts: DataFrame) -> tuple[DataFrame, range]:
    """Return the checkpointed weekly counts and their week range, scanning the raw rows only once."""
    counts = checkpoint(counts)
    return counts, period_span(counts, "week_index")


def _repartition_by_cores(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition to one partition per core. Spark would otherwise coalesce this small input despite the work downstream."""
    return counts.repartition(available_cores(counts.sparkSession), *keys)


def _build_beat_series(incidents: DataFrame) -> DataFrame:
    counts, week_range = _get_counts_and_week_range(
        count_incidents_per_week(incidents).drop("violent_cnt")
    )
    return zero_filled_series(
        _repartition_by_cores(counts, ["beat"]),
        ["beat"],
        "week_index",
        "incident_cnt",
        week_range,
    )


@query
def dense_weekly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build forecast features with missing weeks zero-filled, so lags are measured in calendar weeks."""
    return build_dense_features(
        load(spark, data_dir, INCIDENTS), load(spark, data_dir, SERVICE_REQUESTS)
    )


@query
def weekly_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks in which a beat's incident count far exceeded its trailing eight-week mean."""
    return detect_spikes(load(spark, data_dir, INCIDENTS))


@query
def beat_weekly_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each beat, find the five other beats with the most correlated weekly counts."""
    return find_weekly_peers(load(spark, data_dir, INCIDENTS))


@query
def weekly_autocorrelations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each beat's weekly counts at lags of up to a year, to guide lag selection."""
    return compute_autocorrelations(load(spark, data_dir, INCIDENTS))


@query
def weekly_smoothed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each beat's next week by exponential smoothing, a lightweight alternative to the random forest."""
    return forecast_with_smoothing(load(spark, data_dir, INCIDENTS))


@query
def request_lead_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether a district's vacant-building reports lead its incidents by zero to eight weeks."""
    return compute_request_lead_correlations(
        load(spark, data_dir, INCIDENTS), load(spark, data_dir, SERVICE_REQUESTS)
    )
