"""Fixtures for the shared corpus tables."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return a function that reads selected columns of a corpus table as row tuples."""

    def read_rows(table: str, *columns: str) -> list[tuple]:
        column_data = pq.read_table(
            f"{corpus_dir}/{table}.parquet", columns=list(columns)
        ).to_pydict()
        return list(zip(*column_data.values()))

    return read_rows
