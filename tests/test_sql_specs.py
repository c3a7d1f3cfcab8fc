"""Tests that compare each query's result with its SQL specification."""

import pytest

from stumpline.catalogue import QUERIES
from tests.support import assert_matches_sql, get_sql_spec

QUERIES_WITH_SQL_SPEC = [name for name, query in QUERIES.items() if get_sql_spec(query)]
# These queries report per-column statistics, so they return rows even for empty tables.
EMPTY_INPUT_ROW_COUNTS = {"cast_loss_report": 5, "profile_text_columns": 36}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_SPEC)
def test_query_matches_sql_spec(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, get_sql_spec(QUERIES[name])
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_accepts_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
