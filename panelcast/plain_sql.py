"""DuckDB SQL reference implementations of the queries that have exact results.

The statements favor simplicity, using cross joins and recursion, and share no code with the Spark jobs. They serve
as a readable specification of each result and validate it on tables that fit on one machine. Each is stored in
the ``sql`` directory next to its query and declares its dependencies in a ``-- uses:`` line.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

from panelcast.catalog import PACKAGES

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    return name in _list_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement. The input tables must be registered as views under their own names."""
    ctes: dict[str, str] = {}
    _add_with_dependencies(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _add_with_dependencies(name: str, ctes: dict[str, str]) -> None:
    if name not in ctes:
        sql = _list_sql_files()[name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                _add_with_dependencies(dependency, ctes)
        ctes[name] = sql


def _list_sql_files() -> dict[str, Traversable]:
    sql_dirs = (files(package) / "sql" for package in PACKAGES)
    return {
        file.name.removesuffix(".sql"): file
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }
