"""Versioned output folders for job results.

A batch job writes each result as a plain Parquet folder, ``NAME/run-000001`` and so on. The latest
run with a ``_SUCCESS`` marker is the current version, so a failed run does not affect readers.
Nothing is ever deleted. Only tables that are appended to or merged into have a journal.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cellarscope.runtime import run_concurrently
from cellarscope.sources.files import get_hadoop_filesystem, write_parquet
from cellarscope.sources.journal import Journal, StoredTable


class ExportedTable(NamedTuple):
    """A table exported for downstream consumers.

    Attributes:
        path: The plain Parquet folder that holds only these rows. Give consumers this path rather
            than its parent, which also contains the results of earlier runs.
        rows: The rows read back from ``path``.
    """

    path: str
    rows: DataFrame


class OutputFolder:
    """A job's named results, tables and journals. Supports only one writing job at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files, self._path = get_hadoop_filesystem(spark, self.path)

    def table(self, name: str) -> StoredTable:
        """Return the named journal-backed table, which may not have been written yet."""
        return StoredTable(self.spark, f"{self.path}/{name}")

    def journal(self, name: str) -> Journal:
        """Return the named journal, which may be empty."""
        return Journal(self.spark, f"{self.path}/{name}")

    def hand_over(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> ExportedTable:
        """Write ``df`` as a new version of the named result, and return its path and rows."""
        folder = self._run_folder(name, max(self._runs(name), default=0) + 1)
        return ExportedTable(folder, write_parquet(df, folder, partition_by))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` with :meth:`hand_over`, and return only the rows read back."""
        return self.hand_over(name, df, partition_by).rows

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write several results concurrently."""
        run_concurrently(
            self.spark, *[partial(self.write, name, df) for name, df in tables.items()]
        )

    def folders(self, name: str) -> list[str]:
        """Return the Parquet folders that hold the current version of a result or table."""
        for run_number in sorted(self._runs(name), reverse=True):
            folder = self._run_folder(name, run_number)
            if self._files.exists(self._path(f"{folder}/_SUCCESS")):
                return [folder]
        return self.table(name).folders()

    def read(self, name: str) -> DataFrame:
        """Read the current version of a result or table."""
        if self._runs(name) and (folders := self.folders(name)):
            return self.spark.read.parquet(*folders)
        return self.table(name).read()

    def _runs(self, name: str) -> list[int]:
        statuses = self._files.globStatus(
            self._path(f"{self.path}/{name}/run-{'[0-9]' * 6}")
        )
        return [
            int(status.getPath().getName().removeprefix("run-"))
            for status in statuses or ()
        ]

    def _run_folder(self, name: str, run_number: int) -> str:
        return f"{self.path}/{name}/run-{run_number:06d}"
