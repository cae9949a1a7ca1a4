"""Tests that every query with a SQL equivalent matches DuckDB's rows, column names and types."""

import pytest

from lootlake.index import all_queries, get_equivalent_sql
from tests.support import LandingBuilder, assert_matches_sql

pytestmark = pytest.mark.side_by_side

QUERIES = all_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_equivalent_sql(query)
]


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory) -> LandingBuilder:
    landing = LandingBuilder(spark, tmp_path_factory.mktemp("empty"))
    landing.add_empty_files()
    return landing


def assert_query_matches_sql(spark, name: str, landing_dir: str) -> int:
    return assert_matches_sql(
        QUERIES[name](spark, landing_dir),
        get_equivalent_sql(QUERIES[name]),
        landing_dir,
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_typical_data(spark, data_root, name):
    assert assert_query_matches_sql(spark, name, str(data_root / "sf0.01")) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_messy_data(many_tasks, messy, name):
    assert assert_query_matches_sql(many_tasks, name, messy.folder) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty, name):
    if name == "backfill_exam_attempts":
        with pytest.raises(ValueError, match="no exams"):
            QUERIES[name](spark, empty.folder)
    elif name in QUERIES_WITH_SQL:
        assert_query_matches_sql(spark, name, empty.folder)
    else:
        assert QUERIES[name](spark, empty.folder).isEmpty()
