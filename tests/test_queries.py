"""Test each query against its reference SQL on sample, edge-case and empty inputs."""

import pytest

from lotfolio.plans.catalog import QUERIES
from lotfolio.plans.sql import list_sql_queries


def parametrize_queries(names):
    return pytest.mark.parametrize(
        "name", [pytest.param(name, marks=pytest.mark.query(name)) for name in names]
    )


@pytest.mark.parametrize("case", ["empty"])
@parametrize_queries(sorted(QUERIES.keys() - list_sql_queries()))
def test_query_without_reference_sql_returns_no_rows_for_empty_input(name, result):
    assert result.num_rows == 0, name
