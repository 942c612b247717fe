"""Check that each query with a reference SQL definition returns the same rows as that SQL."""

import inspect

import pytest

from matchlake.queries.catalog import QUERIES
from tests.support.compare import assert_same_rows, run_sql

DEFINED_IN_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", DEFINED_IN_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(data_dir, DEFINED_IN_SQL[name])
    )


def test_similar_rosters_matches_reference_sql_with_nonempty_result(spark, samples):
    expected = run_sql(str(samples / "sf0.01"), DEFINED_IN_SQL["similar_rosters"])
    assert expected
    assert_same_rows(
        QUERIES["similar_rosters"](spark, str(samples / "sf0.01")), expected
    )
