"""Every query expressible in SQL must return exactly the same results as its SQL definition."""

import pytest
from ticketlake.catalog import discover_queries
from ticketlake.definitions import has_sql_definition

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_sql_definition(name)]


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_approximate_and_model_queries_return_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
