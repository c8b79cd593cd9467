"""Every query with a DuckDB statement of its result, compared at two scales.

``odd`` holds small dirty copies of the tables with repeated rows and
keys; ``sf0.01`` is the ordinary small scale.
"""

import os

import pytest

from batchlens.plans.registry import named_queries
from tests.oracle import SQL_DIR, assert_same, duck, oracle_sql

PLANS = named_queries()
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def test_every_statement_has_a_query():
    assert set(NAMES) <= set(PLANS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_statement(spark, test_data_dir, scale, name):
    tables = os.path.join(test_data_dir, scale)
    assert_same(PLANS[name](spark, tables), duck(tables), oracle_sql(name))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_streamed_sessions_equal_those_of_the_whole_log(spark, test_data_dir, scale):
    tables = os.path.join(test_data_dir, scale)
    assert_same(PLANS["streaming_client_sessions"](spark, tables), duck(tables), oracle_sql("client_sessions"))
