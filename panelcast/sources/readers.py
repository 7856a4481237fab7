"""Read the input tables from Parquet, CSV with headers or text files, on any file system Spark supports."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.sources.exports import (
    IN_FIRST_SPLIT,
    column_names,
    parse_export_records,
    read_first_line,
)
from panelcast.sources.filesystem import find_first_data_file
from panelcast.sources.schemas import INCIDENT_LINES, Table

INPUT_FORMATS = ("parquet", "csv", "multiline-csv")

_EXPORT_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "MM/dd/yyyy hh:mm:ss a"}


class InputError(ValueError):
    """Raised when an input does not have the layout a job expects."""


class MissingColumnsError(InputError):
    """Raised when an input is missing required columns."""


def load(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return read_table(spark, table.path(data_dir), table, "parquet")


def read_table(
    spark: SparkSession,
    path: str,
    table: Table,
    input_format: str | None = None,
    columns: Sequence[str] | None = None,
    optional: Sequence[str] = (),
) -> DataFrame:
    """Read ``columns`` (all by default) of an input table, raising :class:`MissingColumnsError` if any is missing.

    Without ``input_format``, ``.parquet`` files are read as Parquet and all others as CSV with a header. Large CSV
    files are split across tasks, so a multiline record fails the job; ``multiline-csv`` supports such records but uses
    one task per file. Columns already parsed during ingestion stay typed. ``optional`` columns are read if present.
    """
    match input_format or _detect_format(spark, path):
        case "parquet":
            df = spark.read.parquet(path)
            df = df.withColumnsRenamed(
                {old: new for old, new in table.titles.items() if new not in df.columns}
            )
        case "csv":
            df = parse_export_records(
                spark.read.text(path), read_first_line(spark, path), table
            )
        case "multiline-csv":
            df = _read_multiline_export(spark, path, table)
        case unknown:
            raise ValueError(
                f"Unknown input format {unknown!r}; choose from {', '.join(INPUT_FORMATS)}."
            )

    source_types = dict(df.dtypes)
    columns = columns or table.columns
    if missing := sorted(set(columns) - set(source_types)):
        raise MissingColumnsError(
            f"{table.name} at {path} lacks the columns: {', '.join(missing)}"
        )
    target_types = {
        name: table.type_of(name)
        for name in (*columns, *optional)
        if name in source_types
    }
    target_types |= {
        name: dtype
        for name, dtype in table.parsed_types.items()
        if name in target_types and source_types[name] != "string"
    }
    casts = [
        f"try_cast({name} AS {dtype}) AS {name}" for name, dtype in target_types.items()
    ]
    return df.selectExpr(
        *casts, *(name for name in table.derived if name in source_types)
    )


def to_export_format(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns and convert parsed ones back to export strings, for jobs that pass text through."""
    timestamp_cols = {
        name
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz" and table.type_of(name) == "string"
    }
    # Unlike date_format, to_csv preserves wall-clock times that fall in a DST gap of the session time zone.
    formatted_cols = {
        name: F.when(
            F.col(name).isNotNull(), F.to_csv(F.struct(name), _EXPORT_TIMESTAMP_OPTIONS)
        )
        for name in timestamp_cols
    }
    formatted_df = df.withColumns(formatted_cols)
    return formatted_df.selectExpr(
        *(f"CAST({name} AS {table.type_of(name)}) AS {name}" for name in table.columns)
    )


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, multiline: bool = False
) -> DataFrame:
    """Read CSV with a header and quotes escaped by doubling. Without a schema, every column is a string."""
    return spark.read.csv(
        path, schema=schema, header=True, escape='"', multiLine=multiline
    )


def read_lines(
    spark: SparkSession, path: str, input_format: str | None = None
) -> tuple[DataFrame, str | None]:
    """Return the raw lines as ``(line_id, file_name, line_text)``, along with the text of the first line.

    For Parquet, the first line is the one with the lowest id. For text, it is the first line of the first file in path
    order. Text lines get ids that are unique and lowest for the first line of each file, but neither consecutive nor
    stable across runs. In both cases the first line is found without scanning the text of all other lines.
    """
    if (input_format or _detect_format(spark, path)) == "parquet":
        lines = read_table(spark, path, INCIDENT_LINES, "parquet")
        first_id = lines.agg(F.min("line_id")).first()[0]
        return (
            lines,
            lines.where(F.col("line_id") == first_id)
            .agg(F.min("line_text"))
            .first()[0],
        )

    line_id = F.monotonically_increasing_id() + F.when(
        F.expr(IN_FIRST_SPLIT), 0
    ).otherwise(1 << 62)
    return to_lines_table(spark.read.text(path), line_id), read_first_line(spark, path)


def to_lines_table(text_df: DataFrame, line_id: Column) -> DataFrame:
    """Convert the output of Spark's text source to the ``INCIDENT_LINES`` schema."""
    return text_df.select(line_id.cast("bigint"), "_metadata.file_name", "value").toDF(
        *INCIDENT_LINES.columns
    )


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Mapping], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame with ``schema`` from driver-side records, such as folds or their scores.

    Using Arrow produces a local relation whose size is known to the planner, and avoids starting a Python worker.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )


def _detect_format(spark: SparkSession, path: str) -> str:
    if path.rstrip("/").endswith(".parquet") or (
        find_first_data_file(spark, path) or ""
    ).endswith(".parquet"):
        return "parquet"
    return "csv"


def _read_multiline_export(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a multiline CSV export, apply the table's column names and drop repeated header rows."""
    raw_df = spark.read.csv(
        path, header=True, escape='"', multiLine=True, enforceSchema=False
    )
    names = column_names(raw_df.columns, table)
    return raw_df.toDF(*names).where(~F.col(names[0]).eqNullSafe(raw_df.columns[0]))
