"""Build three text reports from the raw export lines: top blocks, beat correlations and the era comparison."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import job, query
from panelcast.operators.projection import drop_null_rows
from panelcast.operators.ranking import top_k
from panelcast.plans.eras import ERAS, Eras, compare_eras, assign_eras
from panelcast.plans.export_lines import FIELD_COUNT, parse_raw_records
from panelcast.plans.incidents import stored_year
from panelcast.plans.locations import RECENT_YEARS, TOP_K, block_prefix, rank_prefixes
from panelcast.plans.yearly import BEAT_YEARS, filter_numeric_beats, rank_beat_pairs
from panelcast.session import map_concurrently
from panelcast.sources.readers import create_local_dataframe, read_lines
from panelcast.sources.schemas import INCIDENT_LINES
from panelcast.sources.workspace import checkpoint, new_temp_path
from panelcast.sources.writers import write_report

_COUNT, _STATISTIC = "%.0f", "%.9f"


class _Report(NamedTuple):
    """A report's section titles and entries. An entry's ``rank`` is its position across all sections."""

    titles: list[str]
    entries: DataFrame


def _aggregate_report_counts(records: DataFrame) -> DataFrame:
    """Aggregate the counts shared by all reports: by year and ``block_prefix``, and by year and ``beat``.

    ``by_beat`` identifies the grouping set. Null keys are kept, so each set sums to the total record count.
    """
    keyed = records.select(
        stored_year().alias("year"), block_prefix().alias("block_prefix"), "beat"
    )
    return keyed.groupingSets(
        [("year", "block_prefix"), ("year", "beat")], *keyed.columns
    ).agg(
        (F.grouping("beat") == 0).alias("by_beat"), F.count("*").alias("incident_cnt")
    )


def _build_blocks_report(counts: DataFrame, years: range) -> _Report:
    recent_counts = drop_null_rows(counts, ["block_prefix"]).filter(
        F.col("year").isin(*years)
    )
    ranked = rank_prefixes(_sum_counts_by(recent_counts, "block_prefix"))
    return _Report(
        titles=[
            f"The {TOP_K} block prefixes with the most incidents, {_format_year_range(years)}"
        ],
        entries=ranked.select(
            "rank",
            *_entry_columns(F.lit(0), F.col("block_prefix"), "incident_cnt", _COUNT),
        ),
    )


def _build_correlations_report(counts: DataFrame, years: range) -> _Report:
    ranked = rank_beat_pairs(filter_numeric_beats(counts), years)
    return _Report(
        titles=[
            f"Pairs of beats by the correlation of their yearly counts, {_format_year_range(years)}"
        ],
        entries=ranked.select(
            "rank", *_entry_columns(F.lit(0), F.col("pair"), "corr", _STATISTIC)
        ),
    )


def _build_eras_report(counts: DataFrame, eras: Eras) -> _Report:
    yearly_counts = assign_eras(_sum_counts_by(counts.filter("by_beat"), "year"), eras)
    year_entries = yearly_counts.select(
        *_entry_columns(
            (F.col("era") == "B").cast("int"), F.col("year"), "incident_cnt", _COUNT
        )
    )
    p_value_entry = compare_eras(yearly_counts, ["uniform"]).select(
        *_entry_columns(F.lit(2), F.lit("p_value"), "p_value", _STATISTIC)
    )
    return _Report(
        titles=[
            *(f"Incidents per year, {_format_year_range(era)}" for era in eras),
            "Chi-square test against equal yearly counts",
        ],
        entries=checkpoint(
            top_k(
                year_entries.unionByName(p_value_entry),
                ["section", "label"],
                len(eras.years) + 1,
            )
        ),
    )


def _sum_counts_by(counts: DataFrame, key: str) -> DataFrame:
    return counts.groupBy(key).agg(F.sum("incident_cnt").alias("incident_cnt"))


def _entry_columns(
    section: Column, label: Column, value_column: str, value_format: str
) -> list[Column]:
    """Build the columns of a report entry: its section, label, value and formatted text line."""
    label = label.cast("string")
    value = F.col(value_column).cast("double")
    formatted_value = F.when(value.isNull(), "undefined").otherwise(
        F.format_string(value_format, value)
    )
    line = F.concat_ws("\t", label, formatted_value)
    return [
        section.alias("section"),
        label.alias("label"),
        value.alias("value"),
        line.alias("line"),
    ]


def _format_year_range(years: range) -> str:
    return f"{years[0]}-{years[-1]}"


@job
def publish_statistics_reports(
    spark: SparkSession,
    lines_path: str,
    output_path: str,
    input_format: str | None = None,
    field_count: int = FIELD_COUNT,
    block_years: range = RECENT_YEARS,
    beat_years: range = BEAT_YEARS,
    era_a: range = ERAS.a,
    era_b: range = ERAS.b,
) -> DataFrame:
    """Write the titled text reports ``blocks``, ``correlations`` and ``eras`` from raw export lines.

    The lines are parsed once for all three, and a rerun overwrites the reports. Returns the reports' entries as
    ``(report, line_no, label, value)``.
    """
    counts = checkpoint(
        _aggregate_report_counts(
            parse_raw_records(*read_lines(spark, lines_path, input_format), field_count)
        )
    )
    builders = {
        "blocks": lambda: _build_blocks_report(counts, block_years),
        "correlations": lambda: _build_correlations_report(counts, beat_years),
        "eras": lambda: _build_eras_report(counts, Eras(era_a, era_b)),
    }

    def publish_report(name: str) -> DataFrame:
        report = builders[name]()
        entries = report.entries.withColumn("line_no", F.col("rank").cast("bigint"))
        headings = [
            {"section": section, "line_no": 0, "line": title}
            for section, title in enumerate(report.titles)
        ]
        headings_df = create_local_dataframe(
            spark, headings, "section int, line_no bigint, line string"
        )
        write_report(
            headings_df.unionByName(entries.select(*headings_df.columns)),
            f"{output_path}/{name}",
            ["section", "line_no"],
        )
        return entries.select(F.lit(name).alias("report"), "line_no", "label", "value")

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, publish_report, builders)
    )


@query
def incident_statistics_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of the three text reports: top blocks, beat correlations and the era comparison."""
    return publish_statistics_reports(
        spark, INCIDENT_LINES.path(data_dir), new_temp_path(spark, "reports")
    )
