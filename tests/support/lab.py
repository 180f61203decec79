"""DuckDB and pandas access to a directory of laboratory Parquet tables."""

from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from cellarscope.plans.ingest_sql import TYPED_ROWS
from cellarscope.schema import SELECTED_FEATURES
from cellarscope.sources.catalog import SCHEMAS


class LabDataset:
    def __init__(self, folder: Path):
        self.path = str(folder)
        self.database = duckdb.connect()
        for name in SCHEMAS:
            self.database.read_parquet(f"{folder}/{name}.parquet").create_view(name)

    def frame(self, sql: str) -> pd.DataFrame:
        return self.database.sql(sql).df()

    def samples(self, features: Sequence[str] = SELECTED_FEATURES) -> pd.DataFrame:
        """Return the stored samples with finite features, ordered by ID."""
        return filter_finite_rows(
            self.frame("FROM lab_samples ORDER BY sample_id"), features
        )

    def lines(self, features: Sequence[str] = SELECTED_FEATURES) -> pd.DataFrame:
        """Return the parsed export lines with finite features."""
        return filter_finite_rows(self.frame(TYPED_ROWS), features)

    def messages(self, features: Sequence[str] = SELECTED_FEATURES) -> pd.DataFrame:
        """Return the deduplicated messages with finite features, ordered by ID."""
        messages = self.frame("SELECT DISTINCT * FROM lab_arrivals ORDER BY message_id")
        return filter_finite_rows(messages, features)

    def styles(self, k: int | None = None) -> np.ndarray:
        return to_feature_matrix(self.frame("FROM given_centers ORDER BY center_id"))[
            :k
        ]

    def embeddings(self) -> tuple[pd.DataFrame, np.ndarray]:
        """Return the rows with complete, finite embeddings and their vectors, ordered by ID."""
        rows = self.frame(
            "FROM embeddings WHERE len(embedding) = 64"
            " AND len([x FOR x IN embedding IF isfinite(x)]) = 64 ORDER BY vec_id"
        )
        return rows, np.array(rows.embedding.tolist(), dtype=float).reshape(-1, 64)


def to_feature_matrix(
    rows: pd.DataFrame, features: Sequence[str] = SELECTED_FEATURES
) -> np.ndarray:
    return rows[list(features)].to_numpy(dtype=float)


def filter_finite_rows(rows: pd.DataFrame, features: Sequence[str]) -> pd.DataFrame:
    return rows[np.isfinite(to_feature_matrix(rows, features)).all(axis=1)].reset_index(
        drop=True
    )
