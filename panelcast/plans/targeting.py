"""Measure how well past incidents predict future ones: near-repeat analysis and hotspot hit rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import query
from panelcast.functions.parsing import parse_int
from panelcast.operators.grouping import count_by, with_group_totals
from panelcast.operators.joins import attach_aggregate, hint_sort_merge
from panelcast.operators.projection import drop_null_rows, select_non_null
from panelcast.operators.ranking import number_rows
from panelcast.plans.incidents import filter_by_years, occurred_day
from panelcast.sources.readers import create_local_dataframe, load
from panelcast.sources.schemas import INCIDENTS
from panelcast.sources.workspace import checkpoint

TEST_YEARS = range(2004, 2021)
TOP_PERCENTS = (1, 5, 10, 25)

_EVENT_KEYS = ("primary_type", "day", "x", "y")


def find_near_repeats(
    incidents: DataFrame, radius_feet: int = 500, lookback_days: int = 14
) -> DataFrame:
    """Match each geocoded incident to those of the same type within ``radius_feet``, 1 to ``lookback_days`` days earlier.

    Returns the precursor count and the nearest precursor, breaking ties by latest date, then lowest id. Incidents with
    the same type, day and coordinates are grouped and compared once. The join key is a space-time grid cell, so the
    number of comparisons per incident is bounded by the size of its neighbourhood.
    """
    coordinates = {
        axis: parse_int(F.col(f"{axis}_coordinate")).cast("bigint") for axis in "xy"
    }
    geocoded = select_non_null(
        incidents,
        "incident_id",
        "primary_type",
        day=F.unix_date(occurred_day()),
        **coordinates,
    )
    geocoded = checkpoint(geocoded.filter("x > 0 AND y > 0"))
    events = checkpoint(
        geocoded.groupBy(*_EVENT_KEYS).agg(
            F.count("*").alias("cnt"), F.min("incident_id").alias("first_id")
        )
    )

    # Per axis: the grid cell size, and the minimum and maximum offset from a precursor to a matching later incident.
    axes = {
        "x": (2 * radius_feet, -radius_feet, radius_feet),
        "y": (2 * radius_feet, -radius_feet, radius_feet),
        "day": (lookback_days, 1, lookback_days),
    }
    later = events.select(*_EVENT_KEYS)
    earlier = events.select("primary_type", F.struct("*").alias("earlier"))
    for axis, (cell_size, *offsets) in axes.items():
        later = later.withColumn(f"cell_{axis}", F.floor(F.col(axis) / cell_size))
        cell_bounds = (
            F.floor((F.col("earlier")[axis] + offset) / cell_size) for offset in offsets
        )
        earlier = earlier.withColumn(
            f"cell_{axis}", F.explode(F.sequence(*cell_bounds))
        )

    dx, dy, age_days = (F.col(axis) - F.col("earlier")[axis] for axis in axes)
    sort_key = F.struct(
        (dx * dx + dy * dy).alias("square"), age_days.alias("age"), "earlier.first_id"
    )
    precursors = (
        later.join(
            hint_sort_merge(earlier),
            ["primary_type", *(f"cell_{axis}" for axis in axes)],
        )
        .filter(
            age_days.between(1, lookback_days)
            & (dx * dx + dy * dy <= radius_feet * radius_feet)
        )
        .groupBy(*_EVENT_KEYS)
        .agg(
            F.sum("earlier.cnt").alias("precursor_cnt"),
            F.min(sort_key).alias("nearest"),
        )
    )
    return attach_aggregate(geocoded, precursors, _EVENT_KEYS).select(
        "incident_id",
        F.zeroifnull("precursor_cnt").alias("precursor_cnt"),
        F.col("nearest.first_id").alias("nearest_id"),
        F.sqrt("nearest.square").alias("distance_feet"),
        F.col("nearest.age").alias("days_before"),
    )


def compute_hit_rates(
    incidents: DataFrame,
    years: range = TEST_YEARS,
    lookback_years: int = 3,
    percents: Sequence[int] = TOP_PERCENTS,
) -> DataFrame:
    """Compute the share of each year's incidents on the top ``percents`` of blocks, ranked by prior years' counts.

    The number of selected blocks is rounded up, and ties are broken by block. Ranking uses a distributed sort to avoid
    processing each year in a single task.
    """
    block_incidents = filter_by_years(
        drop_null_rows(incidents, ["block"]),
        range(years.start - lookback_years, years.stop),
    )
    is_past = F.col("year") < F.col("test_year")
    block_counts = (
        count_by(block_incidents, ["block", "year"], "cnt")
        .withColumn(
            "test_year", F.explode(F.sequence("year", F.col("year") + lookback_years))
        )
        .filter(F.col("test_year").between(years.start, years.stop - 1))
        .groupBy("test_year", "block")
        .agg(
            _sum_if(is_past, "cnt").alias("past"),
            _sum_if(~is_past, "cnt").alias("test"),
        )
    )
    numbered = number_rows(
        block_counts, ["test_year", F.desc("past"), "block"], "place"
    )
    ranked = with_group_totals(
        numbered,
        ["test_year"],
        first=F.min("place"),
        ranked=F.count_if(F.col("past") > 0),
    )

    is_hotspot = 100 * (F.col("place") - F.col("first")) < F.col("top_pct") * F.col(
        "ranked"
    )
    totals = (
        ranked.withColumn("top_pct", F.explode(F.lit(list(percents))))
        .groupBy("test_year", "top_pct")
        .agg(
            F.max("ranked").alias("ranked_blocks"),
            F.count_if(is_hotspot).alias("listed_blocks"),
            F.try_divide(_sum_if(is_hotspot, "past"), F.sum("past")).alias(
                "past_share"
            ),
            F.sum("test").alias("test_cnt"),
            _sum_if(is_hotspot, "test").alias("hit_cnt"),
        )
    )
    grid_rows = [
        {"test_year": year, "top_pct": percent}
        for year in years
        for percent in percents
    ]
    key_grid = create_local_dataframe(
        incidents.sparkSession, grid_rows, "test_year int, top_pct int"
    )
    count_columns = ["ranked_blocks", "listed_blocks", "test_cnt", "hit_cnt"]
    filled = key_grid.join(totals, key_grid.columns, "left").fillna(0, count_columns)
    return filled.withColumn("hit_rate", F.try_divide("hit_cnt", "test_cnt"))


def _sum_if(condition: Column, column_name: str) -> Column:
    return F.sum(F.when(condition, F.col(column_name)).otherwise(0))


@query
def near_repeat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each incident's precursors of the same offense type within 500 feet and the previous two weeks."""
    return find_near_repeats(load(spark, data_dir, INCIDENTS))


@query
def busy_block_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each year's incidents that occurred on the previous three years' hotspot blocks."""
    return compute_hit_rates(load(spark, data_dir, INCIDENTS))
