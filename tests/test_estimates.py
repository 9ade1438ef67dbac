"""Test that approximate jobs stay within their stated error bounds of the exact results."""

import math

import pytest

from firmatlas.plans import registry
from firmatlas.plans.sql import prepend_shared_ctes
from tests.comparison import run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    query = """SELECT state, coalesce(snapshot_month, 'all'), count(*),
                      count(DISTINCT cnpj), count(DISTINCT root), count(DISTINCT postcode)
               FROM branches WHERE is_active GROUP BY state, ROLLUP (snapshot_month)"""
    exact = {row[:2]: row[2:] for row in run_sql(folder, prepend_shared_ctes(query))}
    estimated = {
        row[:2]: row[2:]
        for row in registry.approx_distinct_counts(spark, folder).collect()
    }
    assert estimated.keys() == exact.keys()
    for key, (row_count, *distinct_counts) in exact.items():
        assert estimated[key] == (
            row_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )
