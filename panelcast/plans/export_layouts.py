"""Validate each export file against its header before extra or reordered columns cause empty or wrong reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import job, query
from panelcast.functions.csv_lines import count_fields, get_field, split_fields
from panelcast.operators.joins import attach_aggregate, broadcast_if_small
from panelcast.operators.projection import with_columns_once
from panelcast.plans.export_lines import FIELD_COUNT
from panelcast.sources.readers import read_lines
from panelcast.sources.schemas import INCIDENT_LINES
from panelcast.sources.workspace import checkpoint, new_temp_path, scratch_folder
from panelcast.sources.writers import write_parquet, write_report, write_table

# Expected header names of the fields that reports read by position.
REPORTED_TITLES = {3: "Block", 10: "Beat", 17: "Year"}

_COUNT_COLUMNS = {
    "repeated": "repeated_headers",
    **{kind: f"{kind}_lines" for kind in ("broken", "fitting", "misfit")},
}


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line as ``header_id`` and ``header_text``, with ``header_width`` and ``layout``."""
    first_line_ids = checkpoint(
        lines.groupBy("file_name").agg(F.min("line_id").alias("line_id"))
    )
    headers = lines.join(
        broadcast_if_small(first_line_ids), first_line_ids.columns, "left_semi"
    )
    titles = F.array(*(get_field("fields", position) for position in REPORTED_TITLES))
    width = count_fields(F.col("line_text"))
    usable_layout = F.when(width == FIELD_COUNT, "standard").otherwise("other_width")
    return headers.withColumn("fields", split_fields(F.col("line_text"))).select(
        "file_name",
        F.col("line_id").alias("header_id"),
        F.col("line_text").alias("header_text"),
        width.alias("header_width"),
        F.when(titles == F.lit(list(REPORTED_TITLES.values())), usable_layout)
        .otherwise("unusable")
        .alias("layout"),
    )


def validate_line_layouts(lines: DataFrame) -> DataFrame:
    """Tag each line with its file's layout and a ``verdict``. Only ``broken`` and ``misfit`` lines keep their text."""
    with_width = with_columns_once(lines, width=count_fields(F.col("line_text")))
    verdict = (
        F.when(F.col("line_id") == F.col("header_id"), "header")
        .when(F.col("line_text") == F.col("header_text"), "repeated")
        .when(F.col("width").isNull(), "broken")
        .when(F.col("width") == F.col("header_width"), "fitting")
        .otherwise("misfit")
    )
    classified = attach_aggregate(
        with_width, extract_file_headers(lines), ["file_name"]
    ).withColumn("verdict", verdict)
    rejected_text = F.when(
        F.col("verdict").isin("broken", "misfit"), F.col("line_text")
    ).alias("line_text")
    return classified.select(
        "line_id", "file_name", rejected_text, "header_width", "layout", "verdict"
    )


@job
def check_export_layouts(
    spark: SparkSession,
    lines_path: str,
    output_path: str,
    input_format: str | None = None,
) -> DataFrame:
    """Validate export files and write ``layouts``, ``quarantined_lines``, and ``warnings`` for non-standard files."""
    lines, _ = read_lines(spark, lines_path, input_format)
    with scratch_folder(spark, "judged-lines") as temp_dir:
        classified = write_table(validate_line_layouts(lines), temp_dir)
        rejected = classified.filter("line_text IS NOT NULL").selectExpr(
            *INCIDENT_LINES.columns, "verdict AS reason"
        )
        write_parquet(rejected, f"{output_path}/quarantined_lines")
        counts = (
            F.count_if(F.col("verdict") == verdict).alias(name)
            for verdict, name in _COUNT_COLUMNS.items()
        )
        counts_by_file = classified.groupBy("file_name", "header_width", "layout").agg(
            *counts
        )
        layouts = write_table(counts_by_file, f"{output_path}/layouts")

    width = F.coalesce(F.col("header_width").cast("string"), F.lit("unreadable"))
    is_usable = F.col("layout") != "unusable"
    advice = F.when(is_usable, "give that as the field count").otherwise(
        "Block, Beat and Year are not in place"
    )
    warning = F.format_string(
        "%s: the header's width is %s; %s.", "file_name", width, advice
    )
    write_report(
        layouts.filter("layout != 'standard'").withColumn("line", warning),
        f"{output_path}/warnings",
        ["line"],
    )
    return layouts


@query
def export_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export file's header width, layout, and number of lines matching that width."""
    return check_export_layouts(
        spark, INCIDENT_LINES.path(data_dir), new_temp_path(spark, "export-layouts")
    )
