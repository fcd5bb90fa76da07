"""Test that each query with a SQL equivalent matches the result of running that SQL in DuckDB."""

from importlib.resources import files

import duckdb
import pytest

from filmroom.queries import catalogue, expected_sql
from filmroom.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows

SQL_QUERY_NAMES = sorted(
    file.stem for file in files("filmroom.queries").glob("sql/*.sql")
)


def assert_query_matches_sql(spark, data_dir: str, name: str) -> None:
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(expected_sql(name))
        result_df = catalogue()[name](spark, data_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_sql(spark, data_dir, name):
    assert_query_matches_sql(spark, data_dir, name)
