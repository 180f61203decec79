"""Tests that corpus queries with a SQL equivalent match its results in DuckDB."""

import duckdb
import pytest

from cellarscope.llm import queries, queries_sql
from tests.llm.support import to_multiset

SQL_BY_QUERY = {
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, corpus_dir, query):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    result_df = query(spark, corpus_dir)
    expected = connection.sql(SQL_BY_QUERY[query])
    assert result_df.columns == expected.columns
    assert to_multiset(result_df) == to_multiset(expected.fetchall())
