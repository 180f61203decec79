"""Vector bin packing of examples into training sequences.

A sequence has three limits: tokens, segments, and loss tokens, the last of which bounds the memory
used for logits in instruction tuning. The dot-product heuristic of Panigrahy et al. (2011) fills
one sequence at a time, always picking the example whose demand vector has the largest weighted dot
product with the remaining capacity.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarscope.llm.arrays import counts_to_offsets
from cellarscope.llm.frames import AliasedFrame, make_table_builder
from cellarscope.runtime import checkpoint


class SequenceLimits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 1024
    segments: int = 32
    loss_tokens: int = 1024


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = 8192,
    length_col: str = "length",
    loss_col: str = "n_loss",
) -> DataFrame:
    """Assign each example a ``sequence_id``, a ``segment`` index and a token ``offset``.

    The examples are checkpointed to the shared directory and hash-partitioned into pools that are
    packed independently; each pool leaves about one sequence partly empty. Sequence ids are
    unique but not consecutive. Segments within a sequence are contiguous from offset 0.

    A null or negative length is treated as 0, and a null loss count defaults to the length. An
    example that exceeds a limit by itself gets its own sequence. Duplicate rows are all packed,
    and ties between examples with equal demands are broken by row hash.

    Args:
        pool_size: Average number of examples per pool.
    """
    if min(limits) < 1:
        raise ValueError("Every limit must be at least 1")
    aliased = AliasedFrame(checkpoint(examples))
    n_pools = max(1, -(-aliased.frame.count() // pool_size))
    tokens = F.greatest(aliased[length_col].cast("long"), F.lit(0))
    loss = F.greatest(F.coalesce(aliased[loss_col].cast("long"), tokens), F.lit(0))
    keyed_df = aliased.frame.withColumns(
        {"tokens": tokens, "loss": loss, "key": aliased.row_key()}
    )
    schema, build_table = make_table_builder(
        aliased, "sequence_id long, segment long, offset long"
    )

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("key")
        demands = np.column_stack(
            [pool["tokens"], np.ones(len(pool), int), pool["loss"]]
        )
        sequence_ids, segments, offsets = place_by_dot_product(
            demands, np.array(limits)
        )
        return build_table(
            pool, (key[0].as_py() << 32) + sequence_ids, segments, offsets
        )

    pools = keyed_df.withColumn("pool", F.pmod("key", F.lit(n_pools))).groupBy("pool")
    return aliased.finish(
        pools.applyInArrow(pack_pool, schema), "sequence_id", "segment", "offset"
    )


def assemble_sequences(
    packed_df: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence from ``tokenize_and_chunk`` output packed by :func:`pack_examples`.

    Returns:
        ``sequence_id``, ``token_ids`` padded to ``length``, and the arrays ``segment_lengths``
        (tokens per segment) and ``segment_losses`` (trailing tokens per segment that contribute
        to the loss).
    """
    segments = F.sort_array(
        F.collect_list(F.struct("segment", "length", "n_loss", "token_ids"))
    )
    token_ids = F.aggregate(
        "segments.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(4, "little"))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        segments.alias("segments"),
        F.greatest(F.sum("length"), F.lit(length)).alias("width"),
    )
    return sequences_df.select(
        "sequence_id",
        F.rpad(token_ids, (4 * F.col("width")).cast("int"), padding).alias("token_ids"),
        F.col("segments.length").alias("segment_lengths"),
        F.col("segments.n_loss").alias("segment_losses"),
    )


def place_by_dot_product(demands: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Return the sequence, segment and token offset for each (tokens, 1, loss tokens) demand.

    Demands and remaining capacity are normalized by the limits, and each dimension is weighted by
    the pool's total demand for it, so the scarcest resource has the most weight. Identical demand
    vectors are scored only once.
    """
    unique_demands, inverse, counts = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    order = np.argsort(inverse.ravel(), kind="stable")
    group_ends = counts_to_offsets(counts)[1:]
    weighted_demands = unique_demands / limits * (demands.sum(axis=0) / limits) / limits
    tokens = unique_demands[:, 0].copy()
    loss_tokens = unique_demands[:, 2].copy()

    placements = np.empty((3, len(demands)), np.int64)
    sequence_id = 0
    used = np.zeros(3, np.int64)
    n_unplaced = len(demands)
    while n_unplaced:
        remaining = limits - used
        fits = counts > 0
        if used[1]:
            fits &= (
                (tokens <= remaining[0])
                & (loss_tokens <= remaining[2])
                & (remaining[1] > 0)
            )
        best = np.where(fits, weighted_demands @ remaining, -np.inf).argmax()
        if fits[best]:
            placements[:, order[group_ends[best] - counts[best]]] = (
                sequence_id,
                used[1],
                used[0],
            )
            used += unique_demands[best]
            counts[best] -= 1
            n_unplaced -= 1
        else:
            sequence_id = sequence_id + 1
            used = np.zeros(3, np.int64)
    return placements
