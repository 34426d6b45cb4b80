"""Tests that every query with a SQL equivalent exactly matches DuckDB's result for that statement."""

from functools import partial

import pytest

from tallyhouse.cli import get_available_queries
from tallyhouse.queries import sql
from tallyhouse.session import run_concurrently
from tests.support import assert_matches_sql

QUERIES = get_available_queries()
STATEMENT_BY_QUERY = {name: name for name in sql.names() if name in QUERIES} | {
    "silver_build": "star_summary",
    "gold_build": "mart_summary",
    "amazon_order_upsert": "latest_amazon_orders",
}


@pytest.mark.parametrize("name", STATEMENT_BY_QUERY)
def test_query_matches_reference_sql(
    spark, sample_tables, awkward_tables, empty_tables, name
):
    def check_query(tables):
        assert_matches_sql(
            QUERIES[name](spark, tables), tables, STATEMENT_BY_QUERY[name]
        )

    run_concurrently(
        spark,
        [
            partial(check_query, tables)
            for tables in (sample_tables, awkward_tables, empty_tables)
        ],
    )
