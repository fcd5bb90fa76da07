"""Shared corpus fixtures for the text operator tests."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from filmroom.session import create_small_dataframe


@pytest.fixture(scope="session")
def sample_dir(given_dir) -> str:
    return str(given_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple[int, str]]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def frame(spark):
    """Return a factory for ``(doc_id, text)`` DataFrames, with optional extra columns to test name collisions."""

    def create_df(
        rows, *conflicting_columns: str, schema: str = "doc_id bigint, text string"
    ):
        df = create_small_dataframe(spark, rows, schema).repartition(3)
        return df.withColumns({name: F.lit("given") for name in conflicting_columns})

    return create_df


@pytest.fixture
def no_broadcasts(monkeypatch, as_if_large):
    """Force salted shuffle joins to simulate large intermediate tables with skewed keys."""
    monkeypatch.setattr("filmroom.operators.sizing.BROADCAST_BYTES", 0)
    monkeypatch.setattr("filmroom.operators.joins.HOT_KEY_ROWS", 20)
