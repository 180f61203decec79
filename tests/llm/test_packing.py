"""Tests for document chunking and sequence packing under token, segment and loss-token limits."""

import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cellarscope.llm import memo
from cellarscope.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_examples,
    place_by_dot_product,
)
from cellarscope.llm.pieces import tokenize_and_chunk
from cellarscope.llm.queries import TOKENIZER, packed_documents
from cellarscope.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    with_extra_columns,
)


def make_reference_encoder(name: str = TOKENIZER):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def group_and_validate_sequences(
    rows: list, limits: SequenceLimits = SequenceLimits()
) -> list[list]:
    """Group rows by sequence and assert that each sequence is contiguous and within the limits."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.segment):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        sequences[row.sequence_id].append(row)
    for segments in sequences.values():
        assert sum(row.length for row in segments) <= limits.tokens
        assert (
            sum(row.asDict().get("n_loss", 0) for row in segments) <= limits.loss_tokens
        )
        assert len(segments) <= limits.segments
    return list(sequences.values())


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_chunk_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(0)
    reference_encode = make_reference_encoder(name)
    random_texts = [
        "".join(rng.choices("ab's1.,  \n\t  \x85\x1cé日", k=60)) for _ in range(300)
    ]
    rows = [*make_edge_case_rows(), *enumerate(random_texts, 100)]
    expected = []
    for doc_id, text in rows:
        ids = np.array([*reference_encode(text), 0], "<u4")
        for start in range(0, len(ids), 100):
            expected.append(
                (doc_id, start, len(ids), ids[start : start + 100].tobytes())
            )
    chunks_df = tokenize_and_chunk(
        create_documents_df(spark, rows), resolve_tokenizer_path(name), max_tokens=100
    )
    assert to_multiset(
        chunks_df.select("doc_id", "start", "doc_tokens", "token_ids")
    ) == to_multiset(expected)
    assert (
        chunks_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize("max_bytes, calls", [(1000, b"abc"), (0, b"abcb")])
def test_caches_words_up_to_size_limit(monkeypatch, max_bytes, calls):
    monkeypatch.setattr(memo, "MAX_BYTES", max_bytes)
    cache_misses = []

    def to_uppercase(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([word.upper() for word in words.to_pylist()], pa.binary())

    memoized = memo.MemoizedTransform(to_uppercase)
    assert memoized(pa.array([b"a", b"b", b"a"])).to_pylist() == [b"A", b"B", b"A"]
    assert memoized(pa.array([b"c", b"b"])).to_pylist() == [b"C", b"B"]
    assert b"".join(cache_misses) == calls


def test_dot_product_pairs_complementary_demands():
    demands = np.array([[5, 1, 4], [5, 1, 4], [5, 1, 1], [5, 1, 1]])
    sequences, segments, offsets = place_by_dot_product(
        demands, np.array([10, 4, 5])
    ).tolist()
    assert (sequences, segments, offsets) == ([0, 1, 0, 1], [0, 0, 1, 1], [0, 0, 5, 5])


def test_packs_instruction_data_efficiently_within_limits(spark):
    rng = random.Random(1)
    reference_encode = make_reference_encoder()
    limits = SequenceLimits(128, 4, 64)
    # Synthetic prompt/response pairs.
    turns = [
        (
            n,
            generate_prose(n, rng.randint(1, 14)),
            generate_prose(-n, rng.randint(1, 14)),
        )
        for n in range(400)
    ]
    examples_df = spark.createDataFrame(turns, "id int, prompt string, text string")
    chunks_df = tokenize_and_chunk(
        examples_df,
        resolve_tokenizer_path(TOKENIZER),
        limits.tokens,
        prompt_col="prompt",
    )
    packed_df = pack_examples(chunks_df, limits, pool_size=200)
    rows = packed_df.collect()
    assert {row.id: row.n_loss for row in rows} == {
        n: len(reference_encode(response)) + 1 for n, _, response in turns
    }

    sequences = group_and_validate_sequences(rows, limits)
    total_demand = np.sum([(row.length, 1, row.n_loss) for row in rows], axis=0)
    assert len(sequences) <= 1.12 * (total_demand / limits).max()
    expected = [
        (
            b"".join(row.token_ids for row in segments).ljust(4 * 128, b"\0"),
            [row.length for row in segments],
            [row.n_loss for row in segments],
        )
        for segments in sequences
    ]
    assert to_multiset(
        assemble_sequences(packed_df, 128).drop("sequence_id")
    ) == to_multiset(expected)


def test_packs_all_edge_case_examples(spark):
    examples = [
        (None, None),
        (-3, 0),
        (0, 0),
        (5000, None),
        (10, 5000),
        *[(600, None)] * 3,
    ]
    examples_df = spark.createDataFrame(examples, "length long, n_loss long")
    rows = pack_examples(
        with_extra_columns(examples_df, "tokens", "pool", "offset")
    ).collect()
    assert (
        to_multiset(row[:2] for row in rows) == to_multiset(examples)
        and rows[0].pool == "extra"
    )
    sequence_ids = [row.sequence_id for row in rows]
    assert all(
        sequence_ids.count(row.sequence_id) == 1 for row in rows if 5000 in row[:2]
    )
    assert len({row.sequence_id for row in rows if row.length == 600}) == 3
    assert (
        pack_examples(
            tokenize_and_chunk(
                create_documents_df(spark, []), resolve_tokenizer_path(TOKENIZER)
            )
        ).count()
        == 0
    )


def test_identical_rows_do_not_skew_pools(spark):
    identical_df = spark.range(2000).selectExpr("100 AS length", "50 AS n_loss")
    pools_df = pack_examples(identical_df, pool_size=200).selectExpr(
        "shiftright(sequence_id, 32) AS pool"
    )
    assert max(row["count"] for row in pools_df.groupBy("pool").count().collect()) < 400


def test_query_packs_every_token_once_with_low_padding(spark, corpus, corpus_dir):
    reference_encode = make_reference_encoder()
    expected = []
    for doc_id, text in corpus("documents", "doc_id", "text"):
        ids = np.array([*reference_encode(text), 0], "<u4")
        for start in range(0, len(ids), 1024):
            chunk = ids[start : start + 1024]
            expected.append((doc_id, start, len(chunk), crc32(chunk), len(ids)))
    rows = packed_documents(spark, corpus_dir).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(expected)
    assert sum(row.length for row in rows) >= 0.99 * 1024 * len(
        group_and_validate_sequences(rows)
    )
