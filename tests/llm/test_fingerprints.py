"""Tests for scaled MinHash (FracMinHash) sketches."""

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cellarscope.llm import fingerprints
from cellarscope.llm.fingerprints import measure_edit_response, sketch, with_sketch
from cellarscope.llm.queries import document_fingerprints
from tests.llm.support import (
    assert_extra_columns_pass_through,
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    shingles,
)


def reference_sketch(text: str | None) -> list[int]:
    hashes = set()
    for shingle in shingles((text or "").lower(), 5):
        value = 42
        for word in shingle:
            value = xxh64_intdigest(word.encode(), value)
        hashes.add(value >> 1)
    return sorted(value for value in hashes if value < 2**60) or sorted(hashes)[:1]


def replace_suffix(text: str, next_text: str) -> str:
    half = len(text) // 2
    return text[: len(text) - half] + next_text[:half]


def test_sketches_match_reference_on_edge_cases(spark):
    sketches_df = with_sketch(create_documents_df(spark, make_edge_case_rows())).select(
        "doc_id", "sketch"
    )
    assert to_multiset(sketches_df) == to_multiset(
        (doc_id, reference_sketch(text)) for doc_id, text in make_edge_case_rows()
    )


def test_sketch_containment_resemblance_and_merge(spark):
    short_text = generate_prose(1, 300)
    long_text = generate_prose(2, 20_000)
    texts_df = spark.createDataFrame(
        [(short_text, long_text, f"{long_text} {short_text}", "tiny")], list("abcd")
    )
    sketches_df = texts_df.select(
        [sketch(F.col(name)).alias(name) for name in texts_df.columns]
    )
    a, b, c, d = map(F.col, "abcd")
    subset_containment, disjoint_containment, resemblance, merged = sketches_df.select(
        fingerprints.containment(a, c),
        fingerprints.containment(a, b),
        fingerprints.resemblance(a, c),
        fingerprints.merge(fingerprints.merge(a, d), b),
    ).first()
    assert (subset_containment, disjoint_containment) == (
        1,
        0,
    ) and resemblance == pytest.approx(300 / 20_300, rel=0.5)
    hashes_below_threshold = {
        value
        for text in (short_text, long_text, "tiny")
        for value in reference_sketch(text)
        if value < 2**60
    }
    assert merged == sorted(hashes_below_threshold)


def test_edge_case_rows_pair_with_next_document_cyclically(spark):
    docs_df = create_documents_df(spark, make_edge_case_rows())
    sort_keys = (
        F.desc_nulls_last("doc_id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).desc(),
    )
    sorted_rows = [
        (row.doc_id, row.text or "") for row in docs_df.orderBy(*sort_keys).collect()
    ]
    expected = [
        (doc_id, replace_suffix(text, next_text))
        for (doc_id, text), (_, next_text) in zip(
            sorted_rows, [*sorted_rows[1:], sorted_rows[0]]
        )
    ]
    assert to_multiset(
        measure_edit_response(docs_df).select("doc_id", "edited_text")
    ) == to_multiset(expected)
    assert_extra_columns_pass_through(
        measure_edit_response, docs_df, "arc", "lent", "next_text"
    )


@pytest.mark.parametrize("copies", [0, 1, 3])
def test_single_distinct_document_pairs_with_itself(spark, copies):
    result_df = measure_edit_response(
        create_documents_df(spark, [(None, "abcde")] * copies)
    )
    assert to_multiset(result_df.select("edited_text", "near_next")) == to_multiset(
        [("abcab", 1.0)] * copies
    )


def test_query_matches_reference_runs_natively_and_ranks_edits_above_unrelated_text(
    spark, corpus, corpus_dir
):
    sorted_rows = sorted(corpus("documents", "doc_id", "text"), reverse=True)
    expected = []
    for (doc_id, text), (_, next_text) in zip(
        sorted_rows, [*sorted_rows[1:], sorted_rows[0]]
    ):
        edited_text = replace_suffix(text, next_text)
        original_sketch, *other_sketches = (
            set(reference_sketch(content)) for content in (text, edited_text, next_text)
        )
        hex_sketches = [
            "".join(f"{value:016x}" for value in sorted(hashes))
            for hashes in (original_sketch, other_sketches[0])
        ]
        similarities = [
            len(original_sketch & other) / len(original_sketch | other)
            for other in other_sketches
        ]
        expected.append(
            (
                doc_id,
                len(text),
                sha256(edited_text.encode()).hexdigest(),
                *hex_sketches,
                *similarities,
            )
        )
    result_df = document_fingerprints(spark, corpus_dir)
    rows = result_df.collect()
    assert to_multiset(row[:7] for row in rows) == to_multiset(expected)
    assert np.mean([row.near_edited > row.near_next for row in rows]) > 0.95
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert (
        not re.search("Python|Arrow|Join|SinglePartition", plan)
        and plan.count("Exchange") == 1
    )
