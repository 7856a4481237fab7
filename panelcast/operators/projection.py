"""Convert raw string columns to typed columns, evaluating each conversion only once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression once per row regardless of downstream operations.

    Catalyst pushes a filter below a projection by inlining the projected expression, so parsing and then filtering
    on the result would parse everything twice. It does not push a filter through the generator that produced a
    column, so the new columns are routed through a single-row generator. The overhead is negligible, and filters
    on all other columns are still pushed down to the scan.
    """
    quoted_cols = ", ".join(f"`{name}`" for name in columns)
    return rows.withColumns(columns).selectExpr(
        f"* EXCEPT ({quoted_cols})", f"inline(array(struct({quoted_cols})))"
    )


def has_no_null(col_names: Sequence[str]) -> Column:
    """Check that all the given columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names))


def drop_null_rows(
    rows: DataFrame, col_names: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null in any of the given columns (all columns by default)."""
    return rows.filter(has_no_null(col_names or rows.columns))


def select_non_null(rows: DataFrame, *col_names: str, **columns: Column) -> DataFrame:
    """Select existing columns by name and derived columns by keyword, dropping rows where any of them is null."""
    return drop_null_rows(
        with_columns_once(rows, **columns).select(*col_names, *columns)
    )
