"""Check that each query with a SQL equivalent returns the same schema and rows as that SQL in DuckDB."""

from importlib import resources

import pytest

from linernotes import queries
from linernotes.cli import named_queries
from tests.support.rows import assert_same_rows

QUERY_NAMES = sorted(
    path.name.removesuffix(".sql")
    for path in (resources.files(queries) / "sql").iterdir()
)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_equivalent_sql(spark, data_dir, duck, name):
    actual = named_queries()[name](spark, data_dir).toArrow()
    expected = duck.sql(queries.get_equivalent_sql(name)).to_arrow_table()

    assert expected.num_rows > 0
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
