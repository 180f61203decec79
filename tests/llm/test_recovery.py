"""Tests that partial shuffle output loss does not change results, even if a retry reorders rows."""

from functools import partial

import numpy as np
import pytest

from cellarscope.llm.bpe import encode_texts
from cellarscope.llm.fingerprints import measure_edit_response
from cellarscope.llm.near_duplicates import drop_near_duplicates
from cellarscope.llm.packing import pack_examples
from cellarscope.llm.repeats import remove_repeats
from cellarscope.llm.vocabulary import Vocabulary
from tests.llm.support import to_multiset, create_documents_df, generate_prose

BYTE_VOCABULARY = Vocabulary.from_ranks({bytes([value]): value for value in range(256)})
OPERATORS = {
    "repeats": partial(remove_repeats, block_bytes=5000),
    "near duplicates": drop_near_duplicates,
    "chunks": partial(encode_texts, vocabulary=BYTE_VOCABULARY, chunk_chars=100),
    "fingerprints": measure_edit_response,
    "packing": partial(
        pack_examples, pool_size=20, length_col="n_chars", loss_col="n_chars"
    ),
}


def simulate_shuffle_output_loss(spark) -> None:
    spark_env = spark.sparkContext._jsc.env()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    shuffle_statuses = tracker.shuffleStatuses().toList().iterator()
    while shuffle_statuses.hasNext():
        status = shuffle_statuses.next()._2()
        if status.numAvailableMapOutputs():
            status.removeMapOutput(0, shuffle_server_id)
    tracker.incrementEpoch()


@pytest.mark.parametrize("name", OPERATORS)
def test_partial_recomputation_returns_same_rows(spark, name):
    partition_reads = spark.sparkContext.accumulator(0)

    def permute_rows(batches):
        partition_reads.add(1)
        for batch in batches:
            yield batch.take(np.random.default_rng().permutation(len(batch)))

    rows = [
        (n // 2, generate_prose(n // 4, 40) + generate_prose(n % 3, 30))
        for n in range(90)
        for _ in range(2)
    ]
    docs_df = create_documents_df(spark, rows).coalesce(3)
    result_df = OPERATORS[name](docs_df.mapInArrow(permute_rows, docs_df.schema))
    baseline = to_multiset(result_df)
    reads_before = partition_reads.value
    simulate_shuffle_output_loss(spark)
    assert to_multiset(result_df) == baseline
    assert partition_reads.value > reads_before or name == "packing"
