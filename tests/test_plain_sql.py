"""Check every query with an exact result against its reference SQL on realistic, edge-case and empty tables."""

import pytest

from panelcast import catalog, plain_sql
from panelcast.session import map_concurrently
from tests.comparing import assert_same_rows, run_named_statement

QUERIES = catalog.get_queries()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if plain_sql.has_statement(name)]
)
def test_query_matches_reference_sql(
    spark, name, generated_dir, awkward_dir, empty_dir
):
    def assert_matches_reference(data_dir: str) -> None:
        expected = run_named_statement(data_dir, name)
        assert expected or data_dir == empty_dir, data_dir
        assert_same_rows(QUERIES[name](spark, data_dir), expected, context=data_dir)

    # These small jobs spend most of their time waiting, so run them concurrently.
    map_concurrently(
        spark, assert_matches_reference, [generated_dir, awkward_dir, empty_dir]
    )
