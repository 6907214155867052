"""Compare each SQL-expressible query with its reference SQL on typical, edge-case and empty tables."""

import importlib
from functools import partial

import pytest

from tallyworks.plans.concurrency import run_concurrently
from tests.support import assert_same_rows, run_sql


def discover_queries_with_expected_sql():
    for package in ("sales", "desk", "orders", "playlists", "monitoring"):
        queries = importlib.import_module(f"tallyworks.{package}.queries")
        expected_sql = importlib.import_module(f"tallyworks.{package}.expected_sql")
        for name, sql in vars(expected_sql).items():
            if name.isupper() and not name.startswith("_"):
                yield pytest.param(getattr(queries, name.lower()), sql, id=name.lower())


@pytest.mark.parametrize(("query", "sql"), list(discover_queries_with_expected_sql()))
def test_query_matches_expected_sql(
    spark, sample_tables, awkward_tables, empty_tables, query, sql
):
    def assert_matches_sql(tables):
        columns, expected = run_sql(tables, sql)
        actual = query(spark, tables)
        assert actual.columns == columns
        assert_same_rows(actual, expected)

    run_concurrently(
        spark,
        *(
            partial(assert_matches_sql, tables)
            for tables in (sample_tables, awkward_tables, empty_tables)
        ),
    )
