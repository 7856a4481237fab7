"""Helpers for comparing Spark results with the library's reference SQL or with expected rows."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from panelcast import plain_sql
from tests.samples import TABLES


def run_duckdb_query(data_dir: str, statement: str) -> list[dict]:
    """Run a DuckDB statement against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = table.path(data_dir)
            file_pattern = f"{path}/*.parquet" if Path(path).is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        cursor = connection.execute(statement)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def run_named_statement(data_dir: str, name: str) -> list[dict]:
    """Run the named reference SQL statement and return its rows."""
    return run_duckdb_query(data_dir, plain_sql.build_statement(name))


def with_statements(query: str, *names: str) -> str:
    """Prepend the named reference SQL statements to ``query`` as CTEs."""
    ctes = ", ".join(f"{name} AS ({plain_sql.build_statement(name)})" for name in names)
    return f"WITH {ctes} {query}"


def records(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only ``columns``."""
    return sorted(
        map(tuple, df.select(*columns or df.columns).collect()), key=_sort_key
    )


def assert_same_rows(
    actual_df: DataFrame, expected: list[dict], context: str = ""
) -> None:
    """Assert that the rows are equal as multisets, allowing floats to differ in the ninth decimal place."""
    if expected:
        assert actual_df.columns == list(expected[0]), context
    actual_rows = collect_sorted_tuples(actual_df)
    expected_rows = sorted((tuple(row.values()) for row in expected), key=_sort_key)
    assert len(actual_rows) == len(expected_rows), context
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _is_close(left, right)
    ]
    assert mismatches[:3] == [], context


def read_output_lines(output_dir: Path) -> list[str]:
    """Read all lines, in order, from the CSV or text part files in a Spark output directory."""
    return [
        line
        for part_file in sorted(output_dir.glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]


def get_file_mtimes(*directories: Path) -> dict[Path, int]:
    """Return the modification time of every file under the given directories."""
    return {
        file: file.stat().st_mtime_ns
        for directory in directories
        for file in directory.rglob("*")
        if file.is_file()
    }


def _sort_key(row: tuple) -> list:
    return [
        (False, 0) if value is None else (True, _round_if_float(value)) for value in row
    ]


def _round_if_float(value):
    return round(value, 6) if isinstance(value, float) else value


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1.1e-9)
    return type(left) is type(right) and left == right
