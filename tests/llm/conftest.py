"""Shared fixtures for the text operator tests."""

from __future__ import annotations

import duckdb
import pytest

from quotemill.llm.queries import load_word_tokenizer
from quotemill.llm.tokens import TokenizerSettings


@pytest.fixture(scope="session")
def vocabulary() -> TokenizerSettings:
    return load_word_tokenizer()


@pytest.fixture
def recorded_sql(recorded_data: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with views for the recorded documents and their labels."""
    connection = duckdb.connect()
    for name in ("documents", "labels"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{recorded_data}/{name}.parquet')"
        )
    return connection
