"""Tests for suffix sorting and exact substring deduplication."""

import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cellarscope.llm.queries import repeated_passages
from cellarscope.llm.repeats import remove_repeats
from cellarscope.llm.suffix_sort import sort_suffixes
from tests.llm.support import (
    assert_extra_columns_pass_through,
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    reference_remove_repeats,
)


def collect_removals(df):
    rows = df.collect()
    return to_multiset(
        (row.doc_id, [tuple(span) for span in row.removed_spans], bytes(row.kept_bytes))
        for row in rows
    )


@settings(deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(0, 10**6), st.integers(1, 70), st.sampled_from([0.0, 0.02, 0.5]))
def test_sorts_suffixes_by_bucket_and_prefix(seed, depth, noise_rate):
    rng = np.random.default_rng(seed)
    text = np.where(
        rng.random(400) < noise_rate, rng.integers(0, 256, 400), 200
    ).astype(np.uint8)
    starts = rng.permutation(401 - depth)[: rng.integers(0, 400)]
    buckets = rng.integers(0, 3, len(starts))
    order, is_group_start = sort_suffixes(text, starts, depth, buckets)
    keys = [(buckets[i], text[starts[i] : starts[i] + depth].tobytes()) for i in order]
    assert sorted(order) == list(range(len(starts))) and keys == sorted(keys)
    assert is_group_start.tolist() == [a != b for a, b in zip([None, *keys], keys)]


def make_overlapping_texts() -> list[tuple]:
    """Build (doc_id, text) rows by concatenating overlapping substrings of a few source texts."""
    rng = random.Random(7)
    sources = [
        generate_prose(1, 150),
        generate_prose(2, 150, "cc"),
        "ab" * 200,
        " " * 300,
    ]
    rows = []
    for doc_id in rng.sample(range(1000), 120):
        parts = []
        for source in rng.choices(sources, k=4):
            start = rng.randrange(len(source))
            parts += [
                source[start : start + rng.randint(20, 130)],
                generate_prose(rng.random(), 2),
            ]
        rows.append((doc_id, "".join(parts) * rng.choice([1, 1, 2])))
    return rows


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_bytes": 4000},
        {"block_bytes": 9000, "hot_documents": 3},
        {"min_bytes": 16, "hot_documents": 1},
        {"min_bytes": 101, "block_bytes": 9000},
    ],
)
def test_removal_matches_brute_force(spark, options):
    rows = make_overlapping_texts()
    expected = reference_remove_repeats(rows, options.get("min_bytes", 50))
    assert collect_removals(
        remove_repeats(create_documents_df(spark, rows), **options)
    ) == to_multiset(expected)


@pytest.mark.parametrize("options", [{}, {"block_bytes": 9000, "hot_documents": 2}])
def test_handles_exact_duplicates_mixed_with_shared_passages(spark, options):
    rng, rows = random.Random(11), make_overlapping_texts()[:40]
    texts = [text for _, text in rows[:8]] + [
        generate_prose(8),
        generate_prose(9)[:50],
        generate_prose(10)[:49],
    ]
    rows += [
        (rng.choice([None, 0, 0, rng.randrange(1000)]), text) for text in texts * 6
    ]
    rows += [(doc_id, generate_prose(12, 8000)) for doc_id in (7, 3, 3, 9, 9)]
    assert collect_removals(
        remove_repeats(create_documents_df(spark, rows), **options)
    ) == to_multiset(reference_remove_repeats(rows))


def test_default_minimum_repeat_length_is_50_bytes(spark):
    text = generate_prose(5)
    rows = enumerate(
        [text, f"#{text[10:60]}#", f"#{text[100:149]}#", text[-25:] + text[:25]], 1
    )
    result_rows = remove_repeats(create_documents_df(spark, rows)).collect()
    assert {row.doc_id: row.removed_spans for row in result_rows} == {
        1: [],
        2: [(1, 51)],
        3: [],
        4: [],
    }


def test_whole_characters_option_preserves_utf8_boundaries(spark):
    shared_text = generate_prose(5)[:60]
    docs_df = create_documents_df(
        spark, [(1, f"é{shared_text}ö"), (2, f"ĩ{shared_text}ü")]
    )
    kept_bytes = [
        bytes(
            remove_repeats(docs_df, whole_characters=whole_characters)
            .filter("doc_id = 2")
            .first()
            .kept_bytes
        )
        for whole_characters in (False, True)
    ]
    assert kept_bytes == [b"\xc4\xbc", "ĩü".encode()]


def test_handles_edge_cases_empty_input_and_extra_columns(spark):
    rows = [
        *make_edge_case_rows(),
        (60, "a" * 70),
        (61, "one two three four five " * 9),
    ]
    assert collect_removals(
        remove_repeats(create_documents_df(spark, rows))
    ) == to_multiset(reference_remove_repeats(rows))
    assert collect_removals(
        remove_repeats(create_documents_df(spark, [(1, None)]))
    ) == to_multiset([(1, [], b"")])
    assert remove_repeats(create_documents_df(spark, [])).count() == 0
    assert_extra_columns_pass_through(
        remove_repeats, create_documents_df(spark, rows[10:]), "address", "columns"
    )


def test_query_matches_brute_force_and_scans_input_once(spark, corpus, corpus_dir):
    rows = corpus("documents", "doc_id", "text")
    sizes = [len(text.encode()) for _, text in rows]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for size, (doc_id, spans, kept_bytes) in zip(
            sizes, reference_remove_repeats(rows)
        )
    ]
    result_df = repeated_passages(spark, corpus_dir)
    assert to_multiset(result_df) == to_multiset(expected)
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1
