"""Streaming counts of incidents, arrests and service requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import job, query
from panelcast.functions.weeks import week_start
from panelcast.operators.grouping import count_by, seasonal_profile
from panelcast.operators.joins import build_key_filter
from panelcast.operators.keyed_table import KeyedTable
from panelcast.operators.projection import select_non_null
from panelcast.plans.incidents import (
    CELL_KEYS,
    YEAR_WEEK,
    select_arrests,
    select_dated_requests,
    stored_year,
    year_and_week,
)
from panelcast.plans.locations import TOP_K, rank_blocks
from panelcast.plans.weekly_calendar import count_incidents_per_week
from panelcast.plans.weekly_features import (
    LAGS,
    join_request_counts,
    count_incidents_by_cell,
    count_requests_by_year_week,
)
from panelcast.sources.schemas import INCIDENTS, SERVICE_REQUESTS
from panelcast.sources.workspace import checkpoint, new_temp_path
from panelcast.streaming.runner import (
    SourceOptions,
    StreamingResult,
    get_batch_tag,
    start_upsert_stream,
    read_stream,
    start,
    start_aggregate,
)


@job
def follow_weekly_panel(
    spark: SparkSession,
    incidents_path: str,
    requests_path: str,
    output_path: str,
    intake: SourceOptions = SourceOptions(),
) -> StreamingResult:
    """Maintain weekly incident counts per beat and citywide weekly request counts from two streams.

    The results are stored separately and joined on read, so neither stream blocks the other, and a late request
    updates one stored row instead of one per beat.
    """
    incidents = read_stream(spark, incidents_path, INCIDENTS, intake)
    requests = read_stream(spark, requests_path, SERVICE_REQUESTS, intake)
    incident_counts = start_upsert_stream(
        count_incidents_by_cell(incidents),
        CELL_KEYS,
        f"{output_path}/incidents",
        intake,
    )
    request_counts = start_upsert_stream(
        count_requests_by_year_week(requests),
        YEAR_WEEK,
        f"{output_path}/requests",
        intake,
    )
    return StreamingResult(
        [*incident_counts.streams, *request_counts.streams],
        lambda: join_request_counts(incident_counts.read(), request_counts.read()),
    )


@job
def follow_arrest_hours(
    spark: SparkSession,
    incidents_path: str,
    output_path: str,
    intake: SourceOptions = SourceOptions(),
) -> StreamingResult:
    """Maintain the hourly arrest profile. The streaming state holds only 24 counts per year."""
    arrests = select_arrests(read_stream(spark, incidents_path, INCIDENTS, intake))
    counts = count_by(arrests, [F.hour("time").alias("hour"), "year"], "n")
    schema = "hour int, arrest_cnt bigint, year_cnt bigint, avg_count double"
    table = KeyedTable(spark, f"{output_path}/table", schema, ["hour"])

    def refresh_profile(all_counts: DataFrame, _batch_id: int) -> None:
        table.replace(
            seasonal_profile(all_counts, ["hour"], "n").withColumnRenamed(
                "total_cnt", "arrest_cnt"
            )
        )

    return StreamingResult(
        [
            start_aggregate(
                counts, refresh_profile, output_path, intake, mode="complete"
            )
        ],
        table.read,
    )


@job
def follow_top_blocks(
    spark: SparkSession,
    incidents_path: str,
    output_path: str,
    k: int = TOP_K,
    intake: SourceOptions = SourceOptions(),
) -> StreamingResult:
    """Maintain each year's top ``k`` blocks by incident count.

    The streaming state holds the full count of every block. Counts only increase, so the new top ``k`` always come
    from the previous top ``k`` and the blocks updated in the batch; other blocks are not reread.
    """
    valid_incidents = select_non_null(
        read_stream(spark, incidents_path, INCIDENTS, intake),
        "block",
        year=stored_year(),
    )
    counts = count_by(valid_incidents, ["year", "block"], "incident_cnt")
    schema = "year int, rank int, block string, incident_cnt bigint"
    table = KeyedTable(spark, f"{output_path}/table", schema, ["year", "rank"])

    def refresh_top_blocks(updated_counts: DataFrame, _batch_id: int) -> None:
        candidates = updated_counts.unionByName(table.read().drop("rank"))
        latest_counts = candidates.groupBy("year", "block").agg(
            F.max("incident_cnt").alias("incident_cnt")
        )
        table.replace(rank_blocks(latest_counts, "year", k))

    return StreamingResult(
        [start_aggregate(counts, refresh_top_blocks, output_path, intake)], table.read
    )


@job
def follow_rolling_counts(
    spark: SparkSession,
    incidents_path: str,
    output_path: str,
    weeks: int = LAGS,
    intake: SourceOptions = SourceOptions(),
) -> StreamingResult:
    """Maintain per-beat counts over sliding windows of ``weeks`` weeks, with a new window starting every Monday."""
    counts = count_incidents_per_week(
        read_stream(spark, incidents_path, INCIDENTS, intake), window_weeks=weeks
    )
    window_start = week_start(F.col("week_index"))
    window_counts = counts.select(
        "beat", window_start.alias("window_start"), "incident_cnt", "violent_cnt"
    )
    return start_upsert_stream(
        window_counts, ["beat", "window_start"], output_path, intake
    )


@job
def follow_distinct_requests(
    spark: SparkSession,
    requests_path: str,
    output_path: str,
    intake: SourceOptions = SourceOptions(),
) -> StreamingResult:
    """Maintain weekly request counts, deduplicated by request number and day.

    Each batch upserts its distinct requests into a stored table and recomputes the counts of the affected weeks.
    """
    dedup_keys = [*YEAR_WEEK, "day", "request_number"]
    requests_table = KeyedTable(
        spark,
        f"{output_path}/calls",
        "year int, week int, day date, request_number string",
        dedup_keys,
    )
    counts_table = KeyedTable(
        spark, f"{output_path}/table", "year int, week int, call_cnt bigint", YEAR_WEEK
    )

    def update_weekly_counts(requests: DataFrame, batch_id: int) -> None:
        tag = get_batch_tag(requests, batch_id)
        distinct_requests = checkpoint(
            select_dated_requests(requests)
            .distinct()
            .select("*", *year_and_week("day"))
        )
        requests_table.merge(distinct_requests, tag=tag)
        affected_week_requests = requests_table.read(
            build_key_filter(distinct_requests.select(*YEAR_WEEK).distinct())
        )
        counts_table.merge(
            count_by(affected_week_requests, YEAR_WEEK, "call_cnt"), tag=tag
        )

    writer = read_stream(
        spark, requests_path, SERVICE_REQUESTS, intake
    ).writeStream.foreachBatch(update_weekly_counts)
    return StreamingResult([start(writer, output_path, intake)], counts_table.read)


@query
def stream_weekly_beat_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly beat counts joined with the citywide request count from two streams."""
    output_path = new_temp_path(spark, "live-panel")
    return follow_weekly_panel(
        spark, INCIDENTS.path(data_dir), SERVICE_REQUESTS.path(data_dir), output_path
    ).wait()


@query
def stream_arrest_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly arrest profile from a stream."""
    return follow_arrest_hours(
        spark, INCIDENTS.path(data_dir), new_temp_path(spark, "live-arrest-hours")
    ).wait()


@query
def stream_top_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's top ten blocks by incident count from a stream."""
    return follow_top_blocks(
        spark, INCIDENTS.path(data_dir), new_temp_path(spark, "live-top-blocks")
    ).wait()


@query
def stream_beat_rolling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling eight-week incident counts per beat from a stream."""
    return follow_rolling_counts(
        spark, INCIDENTS.path(data_dir), new_temp_path(spark, "live-rolling-counts")
    ).wait()


@query
def stream_weekly_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly counts of deduplicated vacant-building requests from a stream."""
    return follow_distinct_requests(
        spark, SERVICE_REQUESTS.path(data_dir), new_temp_path(spark, "live-requests")
    ).wait()
