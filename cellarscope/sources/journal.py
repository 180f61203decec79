"""Commit logs for jobs that continue from earlier state: streams, merges and resumable runs.

Each write goes to a new Parquet folder and is committed by a journal entry that references it.
A retry therefore supersedes the earlier attempt, and a table can be overwritten with data read
from itself. A journal supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellarscope.sources.files import get_hadoop_filesystem, scan_parquet, write_parquet

# At this commit interval, an append entry snapshots the active folders to limit log replay.
SUMMARY_INTERVAL = 16


class Journal:
    """An append-only log of small JSON entries, on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._files, self._path = get_hadoop_filesystem(spark, folder)

    def count(self) -> int:
        """Return the number of entries. Contiguous numbering avoids a directory listing."""
        upper_bound = 0
        while not self._is_free(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(range(upper_bound), True, key=self._is_free)

    def add(self, entry: dict) -> None:
        """Append an entry atomically."""
        temp_path = self._path(f"{self._folder}/.draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(entry).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._entry_path(self.count())):
            raise OSError(
                f"Could not add to {self._folder}; is another job writing to it?"
            )

    def newest_first(self, before_batch: int | None = None) -> Iterator[dict]:
        """Yield entries newest first, optionally only those with ``batch_id < before_batch``."""
        for index in reversed(range(self.count())):
            entry = self._read(index)
            if before_batch is None or entry["batch_id"] < before_batch:
                yield entry

    def latest(self, before_batch: int | None = None) -> dict | None:
        """Return the first entry from :meth:`newest_first`, or None if there is none."""
        return next(self.newest_first(before_batch), None)

    def _entry_path(self, index: int):
        return self._path(f"{self._folder}/{index:08d}.json")

    def _is_free(self, index: int) -> bool:
        return not self._files.exists(self._entry_path(index))

    def _read(self, index: int) -> dict:
        stream = self._files.open(self._entry_path(index))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()


class StoredTable:
    """A Parquet table with atomic overwrites and appends.

    Each appended batch has its own folder. After the writing job has stopped cleanly,
    ``table.replace(table.read())`` compacts them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._journal = Journal(spark, f"{path}/_journal")

    def writes(self) -> int:
        """Return the number of committed writes."""
        return self._journal.count()

    def exists(self, before_batch: int | None = None) -> bool:
        """Return whether the table has a committed version to read."""
        return self._journal.latest(before_batch) is not None

    def declare(self, schema: StructType) -> None:
        """Register the schema of a new table, so that it reads as empty before the first write."""
        if not self.writes():
            entry = {"mode": "replace", "batch_id": -1, "folder": None}
            self._journal.add({**entry, "schema": schema.jsonValue()})

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), batch_id: int = -1
    ) -> DataFrame:
        """Overwrite the table with ``df``, and read the written rows back."""
        return self._write(df, partition_by, {"mode": "replace", "batch_id": batch_id})

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch, and read the written rows back.

        Appending with the same ``batch_id`` again supersedes the earlier attempt, so retries
        are idempotent.
        """
        entry = {"mode": "append", "batch_id": batch_id}
        if self.writes() % SUMMARY_INTERVAL == 0:
            entry["earlier"] = list(self._folder_by_batch().items())
        return self._write(df, (), entry)

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding ``before_batch``."""
        entry = self._journal.latest(before_batch)
        if entry is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        schema = StructType.fromJson(entry["schema"])
        return scan_parquet(self._spark, self.folders(before_batch), schema)

    def folders(self, before_batch: int | None = None) -> list[str]:
        """Return the Parquet folders that hold the current rows. All others may be expired."""
        active_folders = self._folder_by_batch(before_batch).values()
        return sorted(f"{self.path}/{folder}" for folder in active_folders if folder)

    def _folder_by_batch(
        self, before_batch: int | None = None
    ) -> dict[int, str | None]:
        folder_by_batch = {}
        for entry in self._journal.newest_first(before_batch):
            entry_batch = entry["batch_id"], entry["folder"]
            for batch_id, folder in [entry_batch, *entry.get("earlier", ())]:
                if before_batch is None or batch_id < before_batch:
                    folder_by_batch.setdefault(batch_id, folder)
            if entry["mode"] == "replace" or "earlier" in entry:
                break
        return folder_by_batch

    def _write(
        self, df: DataFrame, partition_by: Sequence[str], entry: dict
    ) -> DataFrame:
        folder = f"v{self.writes():08d}-{uuid.uuid4().hex[:8]}"
        written = write_parquet(df, f"{self.path}/{folder}", partition_by)
        self._journal.add({**entry, "folder": folder, "schema": df.schema.jsonValue()})
        return written
