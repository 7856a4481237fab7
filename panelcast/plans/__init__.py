"""Batch analyses of incidents, service requests and trade bars.

Each module defines DataFrame transformations, followed by jobs that read from and write to paths, and then
queries over a data directory (see :mod:`panelcast.catalog`). ``sql/`` holds DuckDB versions of the exact queries.
"""
