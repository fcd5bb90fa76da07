"""Compare queries that have a SQL equivalent with DuckDB results."""

import duckdb
import pytest

from filmroom.llm import queries
from tests.llm.brute_force import to_multiset


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.decontamination, "benchmark_hits"),
        (queries.jaccard_join, "jaccard_components"),
        (queries.line_dedup, "texts_without_repeated_lines"),
        (queries.importance_resampling, "importance_ranks"),
    ],
)
def test_rows_and_columns_match_duckdb(spark, sample_dir, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
        expected = conn.sql(queries.expected_sql(statement))
        result_df = query(spark, sample_dir)
        assert result_df.columns == expected.columns and to_multiset(
            result_df
        ) == to_multiset(expected.fetchall())
