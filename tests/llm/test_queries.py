"""Tests that queries with reference SQL return exactly the same rows and columns as that SQL."""

import duckdb
import pytest

from farelake.llm import queries
from farelake.plans.catalog import get_reference_sql


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicate_groups, queries.benchmark_leaks, queries.repeated_passages],
)
def test_sample_corpus_matches_reference_sql(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(get_reference_sql(query))
        assert result_df.columns == expected.columns
        assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())
