"""Line-based parsing of CSV exports with headers, shared by batch and streaming jobs so both parse identically."""

import csv
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.csv_lines import ends_inside_quotes, split_fields
from panelcast.sources.filesystem import find_first_data_file
from panelcast.sources.schemas import Table

IN_FIRST_SPLIT = "_metadata.file_block_start = 0"

_TITLE_SEPARATOR_PATTERN = "[^a-z0-9_]+"


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of the first non-empty text file at ``path``, or None if there is no such file."""
    files = (
        sorted(spark.read.text(path).inputFiles())
        if find_first_data_file(spark, path)
        else []
    )
    first_rows = (
        spark.read.text(unquote(file)).filter(IN_FIRST_SPLIT).first() for file in files
    )
    return next((row.value for row in first_rows if row), None)


def parse_header(header: str) -> list[str]:
    return next(csv.reader([header]))


def column_names(header_fields: Sequence[str], table: Table) -> list[str]:
    """Map header fields to the table's column names. Unmapped fields are kept, normalized to snake case."""
    normalized = (
        re.sub(_TITLE_SEPARATOR_PATTERN, "_", name.strip(" ").lower())
        for name in header_fields
    )
    return [table.titles.get(name, name) for name in normalized]


def parse_export_records(
    lines: DataFrame, header: str | None, table: Table
) -> DataFrame:
    """Parse lines from Spark's text source into the table's columns as strings, skipping headers and blank lines.

    ``header`` defines the column order, which defaults to the table's. A mismatched header or a multiline record fails
    the job, since either would produce incorrect rows.
    """
    names = column_names(parse_header(header), table) if header else list(table.columns)
    line = F.col("value")
    file_path = F.col("_metadata.file_path")
    multiline_error = F.format_string(
        "%s has a line that ends inside quotes. Read it as multiline-csv: %.200s",
        file_path,
        line,
    )
    header_error = F.format_string(
        f"%s has a header with other columns than {', '.join(names)}: %s",
        file_path,
        line,
    )
    is_record = (
        F.when(ends_inside_quotes(line), F.raise_error(multiline_error))
        .when(~_looks_like_header(line, names, table), F.trim(line) != "")
        .when(_parse_column_names(line, table) == F.lit(names), False)
        .otherwise(F.raise_error(header_error))
    )
    schema = ", ".join(f"f{position} string" for position in range(len(names)))
    # Wrapping from_csv in a generator stops the optimizer from duplicating it into every downstream field filter.
    records = lines.filter(is_record).select(
        F.inline(F.array(F.from_csv(line, schema, {"escape": '"'})))
    )
    return records.selectExpr(
        *(f"f{names.index(name)} AS {name}" for name in table.columns if name in names)
    )


def _looks_like_header(line: Column, names: list[str], table: Table) -> Column:
    """Check whether the line contains most of ``names``.

    Nearly every data record has a field that starts with a digit, which serves as a cheap pre-filter.
    """
    match_cnt = F.size(
        F.array_intersect(_parse_column_names(line, table), F.lit(names))
    )
    has_digit_prefixed_name = any(name[:1].isdigit() for name in names)
    is_candidate = ~line.rlike('(?:^|,)"?[0-9]') | F.lit(has_digit_prefixed_name)
    return is_candidate & F.coalesce(2 * match_cnt > len(set(names)), F.lit(False))


def _parse_column_names(line: Column, table: Table) -> Column:
    """Parse a candidate header line into column names. This is the Column equivalent of :func:`column_names`."""
    normalized = F.transform(
        split_fields(line),
        lambda name: F.regexp_replace(
            F.lower(F.trim(name)), _TITLE_SEPARATOR_PATTERN, "_"
        ),
    )
    alias_map = F.create_map(
        *(F.lit(text) for pair in {"": "", **table.titles}.items() for text in pair)
    )
    return F.transform(
        normalized, lambda name: F.coalesce(F.try_element_at(alias_map, name), name)
    )
