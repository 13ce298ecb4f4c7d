"""Tests that every query with a reference SQL implementation returns the same rows as that SQL."""

import pytest

from leasewatch.queries import catalog, sql
from tests.support.compare import assert_matches_sql


@pytest.mark.parametrize("name", [name for name in catalog() if name in sql.names()])
def test_query_matches_reference_sql(spark, any_dir, name):
    assert_matches_sql(catalog()[name](spark, any_dir), any_dir, name)
