"""Compare the built-in queries with their reference SQL on the sample corpus."""

import pytest

from lootlake.llm import queries, sql
from tests.llm.support import assert_matches_sql

SQL_BY_QUERY = {
    queries.benchmark_contamination: sql.BENCHMARK_CONTAMINATION,
    queries.jaccard_components: sql.JACCARD_COMPONENTS,
    queries.host_quality: sql.HOST_QUALITY,
    queries.deduplicated_lines: sql.DEDUPLICATED_LINES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_root, query):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(query(spark, str(data_dir)), SQL_BY_QUERY[query], data_dir)
