"""Deduplication of redelivered messages in a stream."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ``message_id``.

    Messages may arrive out of order and arbitrarily late, so there is no watermark and the ids
    stay in state indefinitely. Filter the stream and drop unneeded columns first.
    """
    return deduplicate_within_batches(messages, "message_id").dropDuplicates(
        ["message_id"]
    )


def deduplicate_within_batches(stream: DataFrame, key: str) -> DataFrame:
    """Keep one row per key within each Arrow batch.

    Stateful operators shuffle their input without partial aggregation. Without this step, a hot
    key would send all its rows to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream.mapInArrow(deduplicate, stream.schema)
