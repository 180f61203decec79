"""Tests for chunked byte-level BPE, using tiktoken as the reference."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cellarscope.llm.bpe import (
    SPLIT_PATTERN,
    decode_ids,
    encode_texts,
    scan_chunk,
    merge_chunk_boundaries,
)
from cellarscope.llm.queries import RANKS, token_round_trip
from cellarscope.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from tests.llm.support import (
    assert_extra_columns_pass_through,
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
)

HYPOTHESIS_SETTINGS = settings(
    deadline=None, max_examples=300, suppress_health_check=list(HealthCheck)
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(resolve_tokenizer_path(RANKS))


def make_reference_encoder(vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def unsplit_ids(vocabulary):
    return make_reference_encoder(vocabulary, r"[\s\S]+")


@HYPOTHESIS_SETTINGS
@given(
    st.text("'relsa1 \n!é ", min_size=1, max_size=80),
    st.integers(1, 9),
    st.integers(1, 9),
)
def test_merged_chunk_boundaries_match_full_scan(text, chunk_size, overlap):
    splitter = regex.compile(SPLIT_PATTERN)
    chunks = [
        text[start : start + chunk_size + overlap]
        for start in range(0, len(text), chunk_size)
    ]
    scans = [scan_chunk(splitter, chunk, len(chunk) <= chunk_size) for chunk in chunks]
    expected_ends = [match.end() for match in splitter.finditer(text)]
    assert (
        merge_chunk_boundaries(splitter, text, scans, chunk_size).tolist()
        == expected_ends
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.text("aeth n-é日", min_size=1), st.sampled_from([1, 40])),
        max_size=6,
    )
)
def test_encoding_matches_tiktoken_for_short_and_long_pieces(
    vocabulary, unsplit_ids, parts
):
    pieces = [text * repeats for text, repeats in parts]
    encoded = vocabulary.encode(
        pa.array([piece.encode() for piece in pieces], pa.binary())
    )
    assert encoded.to_pylist() == list(map(unsplit_ids, pieces))


@pytest.mark.parametrize(
    "name, options",
    [(RANKS, {}), ("byte_bpe_multi_50k.tiktoken", {"chunk_chars": 20, "overlap": 3})],
)
def test_edge_case_rows_round_trip(spark, name, options):
    vocabulary = Vocabulary.read(resolve_tokenizer_path(name))
    reference_encode = make_reference_encoder(vocabulary)
    encoded_df = encode_texts(
        create_documents_df(spark, make_edge_case_rows()), vocabulary, **options
    )
    decoded_df = decode_ids(encoded_df, vocabulary).select(
        "doc_id", "text", "token_ids", "decoded"
    )
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, text, reference_encode(text), (text or "").encode())
        for doc_id, text in make_edge_case_rows()
    )


def test_decoding_concatenates_raw_bytes(spark, vocabulary):
    partial_char_ids = np.array([vocabulary.byte_ids[0xC3], 10**6], "<u4").tobytes()
    ids_df = spark.createDataFrame(
        [(partial_char_ids,), (None,), (b"",)], "token_ids binary"
    )
    assert [row.decoded for row in decode_ids(ids_df, vocabulary).collect()] == [
        b"\xc3",
        b"",
        b"",
    ]


def test_handles_empty_input_and_extra_columns(spark, vocabulary):
    def round_trip(docs_df):
        return decode_ids(
            encode_texts(docs_df, vocabulary, chunk_chars=300), vocabulary
        )

    assert round_trip(create_documents_df(spark, [])).count() == 0
    assert_extra_columns_pass_through(
        round_trip,
        create_documents_df(spark, make_edge_case_rows()[10:]),
        "chunk",
        "number",
    )


def test_query_matches_tiktoken(spark, corpus, corpus_dir, vocabulary):
    reference_encode = make_reference_encoder(vocabulary)
    expected = [
        (
            doc_id,
            len(reference_encode(text)) // 4,
            sha256(reference_encode(text)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in corpus("documents", "doc_id", "text")
    ]
    assert to_multiset(token_round_trip(spark, corpus_dir)) == to_multiset(expected)
