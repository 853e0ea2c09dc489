"""Each job with reference SQL gives the same rows as that SQL run by DuckDB."""

import pytest

from agrolake import queries, sql
from tests.oracle import compare

ORDERED = {"daily_summary", "top_production_gaps"}


@pytest.mark.parametrize("name", sql.available())
def test_matches_reference_sql(spark, sf001, name):
    result = getattr(queries, name)(spark, sf001)
    problems = compare(result, sf001, sql.load(name), places=6, ordered=name in ORDERED)
    assert not problems, "\n".join(problems)
