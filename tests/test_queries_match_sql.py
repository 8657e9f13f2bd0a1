"""Test that every deterministic query matches its reference SQL."""

from __future__ import annotations

import re
from importlib import import_module

import pytest

from tests.helpers import assert_matches_sql, get_query_plan
from whalewatch.queries.listing import all_queries

CASES = [
    pytest.param(query, sql, id=name)
    for name, query in all_queries().items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
]


@pytest.mark.parametrize("query, sql", CASES)
def test_matches_sql_on_realistic_tables(spark, small, query, sql):
    assert_matches_sql(query(spark, small), sql, small)


@pytest.mark.parametrize("query, sql", CASES)
def test_matches_sql_on_edge_case_tables_with_skew_handling(
    spark, awkward, as_if_large, query, sql
):
    result = query(spark, awkward)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_query_plan(result, "simple")
    )
    assert_matches_sql(result, sql, awkward)


@pytest.mark.parametrize("query, sql", CASES)
def test_matches_sql_on_empty_tables(spark, empty, query, sql):
    assert_matches_sql(query(spark, empty), sql, empty)
