"""Every job with a stated result equals its DuckDB reference over the same landed tables."""

from __future__ import annotations

import pytest

from candlewick.plans.catalog import REFERENCE_SQL
from tests.compare import assert_matches

@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_small(spark, sf0001, fresh_warehouse, name):
    job, sql, keys = REFERENCE_SQL[name]
    assert_matches(job(spark, sf0001), sf0001, sql, keys)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_odd_rows(spark, odd, fresh_warehouse, name):
    job, sql, keys = REFERENCE_SQL[name]
    assert_matches(job(spark, odd), odd, sql, keys)
