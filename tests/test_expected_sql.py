"""Every query that has expected-result SQL returns the same rows as that SQL (sf0.01)."""

import pytest

from cirrus.plans import runs
from cirrus.plans.sql import expected_sql
from tests.compare import assert_same, duckdb_rows

CASES = sorted(expected_sql().items())


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_expected_sql(spark, sf001, name, sql):
    result = getattr(runs, name)(spark, sf001)
    assert_same(result, duckdb_rows(sf001, sql))


# On the odd tables two versions of a key can share the latest fetch time while differing
# in other columns; these queries may then return either version.
TIED_ON_ODD = {"daily_weather"}
ODD_CASES = [c for c in CASES if c[0] not in TIED_ON_ODD]


@pytest.mark.parametrize("name,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_query_matches_expected_sql_on_odd_rows(spark, data_root, name, sql):
    odd = f"{data_root}/odd"
    result = getattr(runs, name)(spark, odd)
    assert_same(result, duckdb_rows(odd, sql))
