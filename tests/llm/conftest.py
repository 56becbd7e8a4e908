"""Fixtures for the corpus operator tests."""

from __future__ import annotations

from zlib import crc32

import duckdb
import pytest

from opsight.llm.queries import PII_KEY_SETTING
from tests.llm.corpora import get_table_folder


@pytest.fixture(autouse=True)
def made_up_pii_key(spark):
    spark.conf.set(PII_KEY_SETTING, "made up for the tests")


@pytest.fixture(scope="session")
def database() -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the sample corpus tables registered as views."""
    connection = duckdb.connect()
    connection.create_function("crc32", lambda text: crc32(text.encode()), [str], int)
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{get_table_folder()}/{name}.parquet").create_view(
            name
        )
    return connection
