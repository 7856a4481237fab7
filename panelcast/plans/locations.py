"""Spatial analysis of incidents: top blocks, hot spot clusters, and blocks with vacant buildings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import job, query
from panelcast.functions.parsing import parse_int
from panelcast.operators.components import with_components
from panelcast.operators.grouping import count_by, with_group_totals
from panelcast.operators.joins import hint_sort_merge
from panelcast.operators.projection import drop_null_rows, select_non_null
from panelcast.operators.ranking import top_k, top_k_per_group
from panelcast.operators.sequences import RangeAggregate, with_range_aggregates
from panelcast.operators.sketches import (
    distinct_sketches,
    estimate_distinct,
    frequent_items,
)
from panelcast.plans.incidents import (
    select_dated_requests,
    filter_by_years,
    occurred_day,
    stored_year,
)
from panelcast.sources.readers import load, read_table
from panelcast.sources.schemas import INCIDENTS, SERVICE_REQUESTS
from panelcast.sources.workspace import checkpoint, new_temp_path
from panelcast.sources.writers import write_table

# Defaults for the top-k rankings. A block prefix is the masked house number, e.g. "012XX".
RECENT_YEARS = range(2018, 2021)
TOP_K = 10
PREFIX_LENGTH = 5

# A grid cell's node ID is x * _GRID_COLUMN_STRIDE + y, so nodes sort by x, then y. The offsets give the four
# neighbours with higher IDs; edges to the other four are generated from those cells.
_GRID_COLUMN_STRIDE = 2**32
_NEIGHBOUR_OFFSETS = (
    1,
    _GRID_COLUMN_STRIDE - 1,
    _GRID_COLUMN_STRIDE,
    _GRID_COLUMN_STRIDE + 1,
)


def block_prefix(length: int | None = PREFIX_LENGTH) -> Column:
    """Return the first ``length`` characters of ``block``, or the full value if ``length`` is None.

    Grouping by the prefix combines the same house numbers across all streets.
    """
    return F.col("block") if length is None else F.col("block").substr(1, length)


def busiest_prefixes(
    incidents: DataFrame,
    years: Sequence[int] = RECENT_YEARS,
    length: int | None = PREFIX_LENGTH,
    k: int = TOP_K,
) -> DataFrame:
    """Return the ``k`` block prefixes with the most incidents in ``years``."""
    filtered = filter_by_years(drop_null_rows(incidents, ["block"]), years)
    return rank_prefixes(
        count_by(
            filtered, [block_prefix(length).alias("block_prefix")], "incident_cnt"
        ),
        k,
    )


def rank_prefixes(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` prefixes by ``incident_cnt``, breaking ties by ``block_prefix``."""
    return top_k(counts, [F.desc("incident_cnt"), "block_prefix"], k).select(
        "rank", "block_prefix", "incident_cnt"
    )


def rank_blocks(counts: DataFrame, group_col: str, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` blocks per group by ``incident_cnt``, breaking ties by ``block``."""
    ranked = top_k_per_group(counts, [group_col], [F.desc("incident_cnt"), "block"], k)
    return ranked.select(group_col, "rank", "block", "incident_cnt")


def rank_blocks_by_beat(
    incidents: DataFrame, years: Sequence[int] = RECENT_YEARS, k: int = TOP_K
) -> DataFrame:
    """Return each beat's top ``k`` blocks in ``years``, with their ``share`` of the beat's incidents."""
    filtered = filter_by_years(drop_null_rows(incidents, ["beat", "block"]), years)
    counts = count_by(filtered, ["beat", "block"], "incident_cnt")
    totals = counts.groupBy("beat").agg(F.sum("incident_cnt").alias("beat_cnt"))
    top_blocks = rank_blocks(counts, "beat", k).join(totals, "beat")
    return top_blocks.withColumn(
        "share", F.col("incident_cnt") / F.col("beat_cnt")
    ).drop("beat_cnt")


def find_hot_spots(
    incidents: DataFrame,
    years: Sequence[int] = RECENT_YEARS,
    cell_size: int = 500,
    threshold_factor: float = 2.0,
) -> DataFrame:
    """Cluster adjacent grid cells with at least ``threshold_factor`` times the mean count of non-empty cells.

    Cells are squares of ``cell_size`` feet. Each cluster is identified by its first cell, ordered by x, then y.
    """
    points = select_non_null(
        filter_by_years(incidents, years),
        x=parse_int(F.col("x_coordinate")),
        y=parse_int(F.col("y_coordinate")),
    ).filter("x > 0 AND y > 0")
    cell_coords = [
        F.floor(F.col(axis) / cell_size).cast("int").alias(f"cell_{axis}")
        for axis in "xy"
    ]
    cell_counts = checkpoint(count_by(points, cell_coords, "incident_cnt"))
    threshold = cell_counts.agg(threshold_factor * F.avg("incident_cnt")).first()[0]

    hot_cells = cell_counts.filter(F.col("incident_cnt") >= threshold)
    hot_cells = hot_cells.withColumn(
        "node", F.col("cell_x") * F.lit(_GRID_COLUMN_STRIDE) + F.col("cell_y")
    )
    neighbours = F.explode(
        F.array(*(F.col("node") + offset for offset in _NEIGHBOUR_OFFSETS))
    )
    edges = hot_cells.select(
        F.col("node").alias("start"), neighbours.alias("node")
    ).join(hint_sort_merge(hot_cells), "node", "left_semi")

    clustered = with_group_totals(
        with_components(hot_cells, "node", edges),
        ["component"],
        cluster_cells=F.count("*"),
        cluster_incidents=F.sum("incident_cnt"),
    )
    return clustered.select(
        "cell_x",
        "cell_y",
        "incident_cnt",
        F.expr(f"CAST(component DIV {_GRID_COLUMN_STRIDE} AS INT) AS cluster_x"),
        F.expr(f"CAST(component % {_GRID_COLUMN_STRIDE} AS INT) AS cluster_y"),
        "cluster_cells",
        "cluster_incidents",
    )


def count_incidents_near_requests(
    incidents: DataFrame, requests: DataFrame, days: int = 28
) -> DataFrame:
    """For each block and request date, count incidents on that date and in the ``days`` days before and after.

    Both inputs are unioned and aggregated to one row per block and day. A high-volume block therefore costs
    one row per day, whereas a range join would cost the product of its incident and request counts.
    """
    incident_rows = select_non_null(incidents, "block", day=occurred_day()).withColumn(
        "is_request", F.lit(False)
    )
    request_rows = select_dated_requests(requests, "block").select(
        "block", "day", F.lit(True).alias("is_request")
    )
    daily_counts = (
        incident_rows.unionByName(request_rows)
        .groupBy("block", F.unix_date("day").alias("day"))
        .agg(
            F.count_if("is_request").alias("request_cnt"),
            F.count_if(~F.col("is_request")).alias("same_day_cnt"),
        )
    )
    incident_total = F.sum("same_day_cnt")
    range_aggs = {
        "before": RangeAggregate(incident_total, -days, -1),
        "after": RangeAggregate(incident_total, 1, days),
    }
    return (
        with_range_aggregates(daily_counts, ["block"], "day", range_aggs)
        .filter("request_cnt > 0")
        .select(
            "block",
            F.date_from_unix_date("day").alias("received_on"),
            "request_cnt",
            F.zeroifnull("before").alias("before_cnt"),
            "same_day_cnt",
            F.zeroifnull("after").alias("after_cnt"),
        )
    )


@job
def store_block_sketches(
    spark: SparkSession,
    incidents_path: str,
    output_path: str,
    input_format: str | None = None,
) -> DataFrame:
    """Write a mergeable sketch of distinct blocks per district and year to ``block_sketches``.

    Returns distinct-count estimates per year and for the period ``all``, computed from the stored sketches alone.
    """
    incidents = read_table(
        spark,
        incidents_path,
        INCIDENTS,
        input_format,
        ["district", "block", "incident_year"],
    )
    valid = select_non_null(incidents, "district", "block", year=stored_year())
    sketches = write_table(
        distinct_sketches(valid, ["district", "year"], "block"),
        f"{output_path}/block_sketches",
    )
    periods = sketches.withColumn(
        "period", F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
    )
    return estimate_distinct(periods, ["district", "period"]).toDF(
        "district", "period", "incident_cnt", "est_blocks"
    )


@query
def top_block_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten block prefixes with the most incidents in 2018-2020."""
    return busiest_prefixes(load(spark, data_dir, INCIDENTS))


@query
def top_blocks_per_beat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each beat's top ten blocks in 2018-2020, with their share of the beat's incidents."""
    return rank_blocks_by_beat(load(spark, data_dir, INCIDENTS))


@query
def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent 500-foot grid cells with high incident counts in 2018-2020 into hot spots."""
    return find_hot_spots(load(spark, data_dir, INCIDENTS))


@query
def incidents_around_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents on the same block in the four weeks before and after each vacant-building request."""
    return count_incidents_near_requests(
        load(spark, data_dir, INCIDENTS), load(spark, data_dir, SERVICE_REQUESTS)
    )


@query
def approx_frequent_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return blocks that account for at least 0.1% of all incidents, with approximate counts."""
    return frequent_items(
        load(spark, data_dir, INCIDENTS).select("block"), "block", one_in=1000
    )


@query
def approx_distinct_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct blocks with incidents per district, by year and overall, from stored sketches."""
    return store_block_sketches(
        spark, INCIDENTS.path(data_dir), new_temp_path(spark, "block-sketches")
    )
