"""Yearly incident counts per beat and block, and the correlations between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import query
from panelcast.functions.categories import numeric_sort_key
from panelcast.functions.parsing import is_digits
from panelcast.operators.components import with_components
from panelcast.operators.correlation import pair_correlations
from panelcast.operators.grouping import count_by, with_group_totals
from panelcast.operators.panel import densify, period_vectors, zero_filled_series
from panelcast.operators.projection import drop_null_rows
from panelcast.operators.ranking import number_rows
from panelcast.operators.similarity import (
    build_sparse_series,
    find_correlated_pairs,
    find_top_k_correlated,
)
from panelcast.plans.incidents import filter_by_years, stored_year
from panelcast.sources.readers import create_local_dataframe, load
from panelcast.sources.schemas import INCIDENTS
from panelcast.sources.workspace import checkpoint

# Beats are compared over the last five years. Blocks have fewer incidents, so they use the full history.
BEAT_YEARS = range(2016, 2021)
BLOCK_YEARS = range(2001, 2021)


def filter_numeric_beats(df: DataFrame) -> DataFrame:
    """Keep rows whose beat contains only digits. Beats remain strings, so ``0211`` and ``211`` are distinct."""
    return df.filter(is_digits(F.col("beat")))


def count_by_beat_and_year(
    incidents: DataFrame, years: range | None = None
) -> DataFrame:
    """Return ``(beat, year, incident_cnt)`` for ``years``.

    If ``years`` is None, every numeric beat is included, even one that only has a null year.
    """
    with_year = (
        incidents.withColumn("year", stored_year())
        if years is None
        else filter_by_years(incidents, years)
    )
    return count_by(filter_numeric_beats(with_year), ["beat", "year"], "incident_cnt")


def build_yearly_grid(incidents: DataFrame, years: range = BEAT_YEARS) -> DataFrame:
    """Return zero-filled incident counts for every numeric beat in the data and each of ``years``."""
    return densify(
        count_by_beat_and_year(incidents), ["beat"], "year", "incident_cnt", years
    )


def build_yearly_vectors(incidents: DataFrame, years: range = BEAT_YEARS) -> DataFrame:
    """Reshape :func:`build_yearly_grid` into one row per year, with aligned ``beats`` and ``counts`` arrays."""
    grid = build_yearly_grid(incidents, years)
    vectors = period_vectors(
        grid, "beat", "year", "incident_cnt", numeric_sort_key(F.col("beat"))
    )
    years_df = create_local_dataframe(
        incidents.sparkSession, ({"year": year} for year in years), "year int"
    )
    return years_df.join(vectors, "year", "left").select(
        "year",
        F.coalesce("members", F.array()).alias("beats"),
        F.coalesce("values", F.array()).alias("counts"),
    )


def rank_beat_pairs(counts: DataFrame, years: range = BEAT_YEARS) -> DataFrame:
    """Rank all beat pairs from :func:`count_by_beat_and_year` by the correlation of their counts over ``years``."""
    series = zero_filled_series(counts, ["beat"], "year", "incident_cnt", years)
    pairs = pair_correlations(
        series, "beat", "series", len(years), numeric_sort_key(F.col("beat"))
    ).select(
        F.col("member_a").alias("beat_a"),
        F.col("member_b").alias("beat_b"),
        F.concat_ws("-", "member_a", "member_b").alias("pair"),
        "corr",
    )
    return number_rows(pairs, [F.desc("corr"), "pair"], "rank")


def group_correlated_beats(
    incidents: DataFrame, years: range = BEAT_YEARS, at_least: float = 0.95
) -> DataFrame:
    """Group beats into connected components, each labeled with its lowest beat.

    Two beats share an edge if their correlation is ``at_least`` or higher.
    """
    series = build_sparse_series(
        count_by_beat_and_year(incidents), ["beat"], "year", "incident_cnt", years
    )
    beats = number_rows(series, [numeric_sort_key(F.col("beat"))], "node")
    edges = checkpoint(
        find_correlated_pairs(beats, "node", years, at_least).drop("corr")
    )
    components = with_group_totals(
        with_components(beats.select("node", "beat"), "node", edges),
        ["component"],
        group_beat=F.min_by("beat", "node"),
        group_size=F.count("*"),
    )
    endpoints = edges.select(F.explode(F.array("node", "partner")).alias("node"))
    return components.join(
        count_by(endpoints, ["node"], "link_cnt"), "node", "left"
    ).select(
        "beat", F.zeroifnull("link_cnt").alias("link_cnt"), "group_beat", "group_size"
    )


def find_most_correlated_blocks(
    incidents: DataFrame, years: range = BLOCK_YEARS, min_incidents: int = 10
) -> DataFrame:
    """For each block, find the other block in the same beat with the most correlated yearly counts.

    Only blocks with at least ``min_incidents`` incidents in the beat are considered.
    """
    valid_incidents = filter_by_years(
        filter_numeric_beats(drop_null_rows(incidents, ["block"])), years
    )
    counts = count_by(valid_incidents, ["beat", "block", "year"], "n")
    series = build_sparse_series(counts, ["beat", "block"], "year", "n", years).filter(
        F.col("total") >= min_incidents
    )
    return find_top_k_correlated(
        series, "block", years, k=1, groups=["beat"]
    ).selectExpr(
        "beat",
        "block",
        "total AS incident_cnt",
        "candidate_cnt",
        "partner AS partner_block",
        "corr",
    )


@query
def beat_year_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled incident counts per beat and year for 2016-2020."""
    return build_yearly_grid(load(spark, data_dir, INCIDENTS))


@query
def yearly_beat_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one aligned vector of beat counts per year for 2016-2020, as input for matrix statistics."""
    return build_yearly_vectors(load(spark, data_dir, INCIDENTS))


@query
def beat_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all beat pairs by the correlation of their yearly counts in 2016-2020."""
    return rank_beat_pairs(
        count_by_beat_and_year(load(spark, data_dir, INCIDENTS), BEAT_YEARS)
    )


@query
def beat_correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of beats linked by strongly correlated yearly counts."""
    return group_correlated_beats(load(spark, data_dir, INCIDENTS))


@query
def block_correlation_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each block that has enough incidents to the block in its beat with the most correlated yearly counts."""
    return find_most_correlated_blocks(load(spark, data_dir, INCIDENTS))
