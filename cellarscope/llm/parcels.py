"""Batched shuffles of many small records, using one Spark row per sender and destination.

Documents are partitioned into *blocks* of a few megabytes. Blocks send columnar batches of records
(*messages*) to *buckets*, which send responses back. A message stores each column as raw bytes,
compressed when large, so each record costs a few bytes instead of a full row.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellarscope.llm import arrays
from cellarscope.llm.frames import get_shuffle_partitions

MESSAGE_SCHEMA = "address int, sender int, records int, columns array<binary>"

_KEYS_PER_BUCKET = 1_500_000
_MIN_COMPRESSED_BYTES = 512
_MIN_FILL_RATIO = 1 / 64
_SHIFT = np.uint64(32)


def choose_partition_count(
    spark: SparkSession, total_size: float, max_size: float
) -> int:
    """Return the number of blocks or buckets to use for ``total_size``.

    Uses enough partitions to keep each within ``max_size``, and at least one per shuffle task
    unless that would leave them nearly empty.
    """
    n_tasks = min(
        get_shuffle_partitions(spark), 1 + total_size // (_MIN_FILL_RATIO * max_size)
    )
    return int(max(n_tasks, -(-total_size // max_size)))


def encode_messages(
    sender: int, addresses: np.ndarray, *columns: np.ndarray
) -> pa.Table:
    """Serialize the records (rows of ``columns``) into one message per destination address."""
    order = np.argsort(addresses, kind="stable")
    group_starts = np.flatnonzero(arrays.run_start_mask(addresses[order]))
    offsets = np.append(group_starts, len(order))
    n_columns = len(columns)
    buffers = pa.concat_arrays(
        [arrays.to_binary_array(column[order], offsets) for column in columns]
    )
    payloads = _compress(buffers).take(
        np.arange(len(buffers)).reshape(n_columns, len(group_starts)).T.ravel()
    )
    return pa.table(
        {
            "address": addresses[order[group_starts]].astype(np.int32),
            "sender": np.full(len(group_starts), sender, np.int32),
            "records": np.diff(offsets).astype(np.int32),
            "columns": arrays.to_list_array(
                payloads, n_columns * np.arange(len(offsets))
            ),
        }
    )


def decode_messages(parcels: pa.Table, *dtypes) -> tuple[np.ndarray, ...]:
    """Deserialize messages into each record's sender, followed by one column per NumPy dtype."""
    counts = parcels["records"].to_numpy()
    columns = []
    for index, dtype in enumerate(map(np.dtype, dtypes)):
        buffers = pc.list_element(parcels["columns"], index).combine_chunks()
        data, _ = arrays.flatten_bytes(_decompress(buffers, counts * dtype.itemsize))
        columns.append(np.frombuffer(data, dtype))
    return np.repeat(parcels["sender"].to_numpy(), counts), *columns


def apply_per_group(
    df: DataFrame, group_col: str, func: Callable[[int, pa.Table], pa.Table]
) -> DataFrame:
    """Apply ``func(group_id, rows)`` to each block or bucket and return the messages it emits."""
    return df.groupBy(group_col).applyInArrow(
        lambda key, rows: func(key[0].as_py(), rows), MESSAGE_SCHEMA
    )


def cogroup_messages(
    blocks_df: DataFrame,
    parcels: DataFrame,
    func: Callable[[int, pa.Table, pa.Table], pa.Table],
    schema: StructType | str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Cogroup each ``block`` with its messages and apply ``func(block_id, rows, messages)``."""
    # The messages derive from the blocks, so re-alias the columns to avoid self-join ambiguity.
    grouped_blocks = blocks_df.toDF(*blocks_df.columns).groupBy("block")
    return grouped_blocks.cogroup(parcels.groupBy("address")).applyInArrow(
        lambda key, rows, messages: func(key[0].as_py(), rows, messages), schema
    )


@dataclass(frozen=True)
class KeyCounter:
    """Distributed counter that gives each block the global counts of its 64-bit keys.

    Blocks pre-aggregate their keys, so hot keys do not skew the buckets. Keys are compared only
    by bucket and 32 additional bits, so a few in 10,000 collide. A count may therefore be
    overestimated, consistently across blocks, but is never underestimated.
    """

    n_buckets: int

    @classmethod
    def sized_for(cls, spark: SparkSession, n_keys: float) -> "KeyCounter":
        """Create a counter for ``n_keys`` total keys, with each bucket small enough for one task."""
        return cls(choose_partition_count(spark, n_keys, _KEYS_PER_BUCKET))

    def post(self, block_id: int, keys: np.ndarray) -> pa.Table:
        """Encode a block's partial key counts as messages. Runs in the block's task."""
        fingerprints, counts = np.unique(self._labels(keys), return_counts=True)
        return encode_messages(
            block_id,
            fingerprints >> _SHIFT,
            fingerprints.astype(np.uint32),
            counts.astype(np.uint32),
        )

    def tally(self, partial_counts_df: DataFrame) -> DataFrame:
        """Sum the partial counts and return responses for keys that occur more than once."""
        return apply_per_group(partial_counts_df, "address", _count_bucket_keys)

    def totals(self, responses: pa.Table, keys: np.ndarray) -> np.ndarray:
        """Look up each key's global count in a block's responses. Runs in the block's task."""
        buckets, low_bits, totals = decode_messages(responses, np.uint32, np.int64)
        fingerprints = pa.array(buckets.astype(np.uint64) << _SHIFT | low_bits)
        indices = (
            pc.index_in(pa.array(self._labels(keys)), fingerprints)
            .fill_null(-1)
            .to_numpy()
        )
        return np.append(totals, 1)[indices]

    def _labels(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> _SHIFT) % np.uint64(self.n_buckets) << _SHIFT | keys.astype(
            np.uint32
        )


def _compress(buffers: pa.Array) -> pa.Array:
    is_large = pc.greater_equal(pc.binary_length(buffers), _MIN_COMPRESSED_BYTES)
    codec = pa.Codec("zstd")
    compressed = [
        codec.compress(buffer, asbytes=True)
        for buffer in buffers.filter(is_large).to_pylist()
    ]
    return pc.replace_with_mask(buffers, is_large, pa.array(compressed, buffers.type))


def _decompress(buffers: pa.Array, sizes: np.ndarray) -> pa.Array:
    is_large = sizes >= _MIN_COMPRESSED_BYTES
    codec = pa.Codec("zstd")
    compressed = zip(buffers.filter(is_large).to_pylist(), sizes[is_large].tolist())
    decompressed = [
        codec.decompress(buffer, size, asbytes=True) for buffer, size in compressed
    ]
    return pc.replace_with_mask(
        buffers, pa.array(is_large), pa.array(decompressed, buffers.type)
    )


def _count_bucket_keys(bucket: int, parcels: pa.Table) -> pa.Table:
    block_ids, fingerprints, counts = decode_messages(parcels, np.uint32, np.uint32)
    sorted_keys = np.sort(
        fingerprints.astype(np.uint64) << _SHIFT
        | np.arange(len(fingerprints), dtype=np.uint64)
    )
    order = sorted_keys.astype(np.uint32)
    group_starts = np.flatnonzero(arrays.run_start_mask(sorted_keys >> _SHIFT))
    totals = np.add.reduceat(counts[order], group_starts, dtype=np.int64)
    totals = np.repeat(totals, np.diff(group_starts, append=len(order)))
    duplicates = order[totals > 1]
    return encode_messages(
        bucket, block_ids[duplicates], fingerprints[duplicates], totals[totals > 1]
    )
