"""Check that each query with a SQL definition returns exactly the same rows as that SQL."""

import pytest

from farehouse.definitions import load_definition, has_definition
from farehouse.queries import QUERIES
from tests.comparing import assert_matches_sql

QUERIES_WITH_DEFINITIONS = [
    pytest.param(name, marks=pytest.mark.query(name))
    for name in QUERIES
    if has_definition(name)
]


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_definition(result, data_dir, name):
    assert_matches_sql(result, data_dir, load_definition(name))
