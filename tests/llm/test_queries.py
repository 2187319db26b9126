"""Tests that compare queries expressible in SQL against reference results from DuckDB."""

import duckdb
import pytest

from logwharf.llm import queries
from tests.support import to_multiset

EXPECTED_SQL_BY_QUERY = {
    queries.benchmark_overlap: queries.BENCHMARK_OVERLAP_SQL,
    queries.texts_without_repeats: queries.SUBSTRING_DEDUP_SQL,
    queries.nearest_vectors: queries.NEAREST_VECTORS_SQL,
}


@pytest.mark.parametrize("query", EXPECTED_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, test_data, query):
    data_dir = test_data / "sf0.01"
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        expected = connection.sql(EXPECTED_SQL_BY_QUERY[query]).to_arrow_table()
    actual = query(spark, str(data_dir)).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert to_multiset(actual) == to_multiset(expected)
