"""Chi-square tests comparing incidents between two eras, city-wide and by beat and offense type."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.catalog import query
from panelcast.functions.statistics import (
    chi_square_p_value,
    goodness_of_fit_test,
    independence_test,
    round_statistic,
    uniform_test,
)
from panelcast.operators.grouping import count_by, with_group_totals
from panelcast.operators.projection import drop_null_rows
from panelcast.plans.incidents import filter_by_years
from panelcast.sources.readers import load
from panelcast.sources.schemas import INCIDENTS
from panelcast.sources.workspace import checkpoint


class Eras(NamedTuple):
    """Two non-overlapping year ranges, labelled A and B."""

    a: range
    b: range

    @property
    def years(self) -> list[int]:
        return [*self.a, *self.b]

    def label(self, year_col: str) -> Column:
        return F.when(F.col(year_col).isin(*self.a), "A").when(
            F.col(year_col).isin(*self.b), "B"
        )


# Seven years under each of two city administrations.
ERAS = Eras(range(2004, 2011), range(2011, 2018))

_CHI_SQUARE_TESTS = {
    "uniform": lambda a, b: uniform_test(F.concat(a, b)),
    "expected": goodness_of_fit_test,
    "independence": independence_test,
}


def count_incidents_by_era(incidents: DataFrame, eras: Eras = ERAS) -> DataFrame:
    """Return ``(era, year, era_position, incident_cnt)`` for each year in either era that has incidents."""
    return assign_eras(
        count_by(filter_by_years(incidents, eras.years), ["year"], "incident_cnt"), eras
    )


def assign_eras(yearly_counts: DataFrame, eras: Eras = ERAS) -> DataFrame:
    """Convert ``(year, incident_cnt)`` rows to the output format of :func:`count_incidents_by_era`."""
    labelled = yearly_counts.filter(F.col("year").isin(eras.years)).withColumn(
        "era", eras.label("year")
    )
    position = F.row_number().over(Window.partitionBy("era").orderBy("year"))
    return labelled.select(
        "era", "year", position.alias("era_position"), "incident_cnt"
    )


def compare_eras(
    counts: DataFrame, modes: Sequence[str] = tuple(_CHI_SQUARE_TESTS)
) -> DataFrame:
    """Return ``(mode, statistic, dof, p_value)`` for up to three chi-square tests on :func:`count_incidents_by_era`.

    ``uniform`` tests all years against equal counts, ``expected`` tests era A against rescaled era B counts, and
    ``independence`` treats the eras as rows of a contingency table. The last two pair years by position, so they
    are null for eras of different lengths. Any test with fewer than one degree of freedom is null.
    """

    def collect_yearly_counts(era: str) -> Column:
        entry = F.when(F.col("era") == era, F.struct("year", "incident_cnt"))
        return F.sort_array(F.collect_list(entry))["incident_cnt"].alias(era)

    count_arrays = counts.agg(collect_yearly_counts("A"), collect_yearly_counts("B"))
    tests = count_arrays.select(
        *(_CHI_SQUARE_TESTS[mode](F.col("A"), F.col("B")).alias(mode) for mode in modes)
    )
    return _with_p_value(
        tests.unpivot([], tests.columns, "mode", "test").select("mode", "test.*")
    )


def compute_era_shifts(
    incidents: DataFrame,
    dimensions: Sequence[str] = ("beat", "primary_type"),
    eras: Eras = ERAS,
) -> DataFrame:
    """For each ``member`` of each ``dimension``, test whether its share of incidents differs between the eras."""
    labelled = filter_by_years(incidents, eras.years).withColumn(
        "era", eras.label("year")
    )
    counts = checkpoint(
        drop_null_rows(
            labelled.unpivot("era", list(dimensions), "dimension", "member"), ["member"]
        )
        .groupBy("dimension", "member")
        .agg(
            F.count_if(F.col("era") == "A").alias("count_a"),
            F.count_if(F.col("era") == "B").alias("count_b"),
        )
    )
    with_totals = with_group_totals(
        counts, ["dimension"], total_a=F.sum("count_a"), total_b=F.sum("count_b")
    )
    other_counts = F.array(
        F.col("total_a") - F.col("count_a"), F.col("total_b") - F.col("count_b")
    )
    tests = with_totals.withColumn(
        "test", independence_test(F.array("count_a", "count_b"), other_counts)
    )
    return _with_p_value(tests.select(*counts.columns, "test.*")).drop("dof")


def _with_p_value(tests: DataFrame) -> DataFrame:
    return tests.withColumn(
        "p_value", round_statistic(chi_square_p_value(F.col("statistic"), F.col("dof")))
    )


@query
def era_yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly incident counts for 2004-2010 and 2011-2017, with each year's position in its era."""
    return count_incidents_by_era(load(spark, data_dir, INCIDENTS))


@query
def era_chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three chi-square tests of whether yearly counts differ across 2004-2010 and 2011-2017."""
    return compare_eras(count_incidents_by_era(load(spark, data_dir, INCIDENTS)))


@query
def era_shift_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each beat and offense type for a change in its share of incidents between the eras."""
    return compute_era_shifts(load(spark, data_dir, INCIDENTS))
