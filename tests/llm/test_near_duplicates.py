"""Tests for the inverted-index join on MinHash coordinates and for connected components."""

import random

import numpy as np
import pytest

from cellarscope.llm.components import connected_components
from cellarscope.llm.near_duplicates import (
    drop_near_duplicates,
    label_near_duplicates,
    assign_candidate_tiles,
)
from cellarscope.llm.queries import near_duplicate_groups
from cellarscope.llm.signatures import PostingLists, SimilarityConfig
from tests.llm.support import (
    assert_extra_columns_pass_through,
    to_multiset,
    create_documents_df,
    reference_near_duplicate_labels,
    make_edge_case_rows,
    generate_prose,
)

LABEL_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")
VERTEX_BLOCK_SCHEMA = "vertex long, root long, block long, keys array<long>"


def make_near_duplicate_texts() -> list[str]:
    """Return near-threshold variants, a long transitive chain, partial overlaps and duplicates."""
    rng = random.Random(3)
    base_words = generate_prose(1, 100).split()
    texts = []
    for i in range(120):
        words = list(base_words)
        for position in rng.sample(range(100), rng.randint(0, 5)):
            words[position] = f"edit{i % 7}"
        texts.append(" ".join(words))
    chain_words = generate_prose(2, 500).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 8)]
    texts += [
        generate_prose(3, 80) + " " + generate_prose(100 + i, 25) for i in range(40)
    ]
    return [
        *texts,
        *[generate_prose(4)] * 30,
        generate_prose(4).upper(),
        "Two words",
        "two  WORDS\n",
        "words two",
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 12_000])
def test_groups_match_brute_force(spark, block_bytes):
    texts = make_near_duplicate_texts()
    rows = list(zip(random.Random(0).sample(range(10_000), len(texts)), texts))
    labelled_df = label_near_duplicates(
        create_documents_df(spark, rows), block_bytes=block_bytes
    )
    assert to_multiset(labelled_df.select(*LABEL_COLUMNS)) == to_multiset(
        reference_near_duplicate_labels(rows, 5)
    )


def test_handles_edge_cases_and_threshold_boundary(spark):
    first, second = ([f"{letter}{n}" for n in range(104)] for letter in "vw")
    word_lists = [first, first[:84], second, second[:83]]
    rows = [
        *make_edge_case_rows(),
        (70, ""),
        *[(80 + n, " ".join(words)) for n, words in enumerate(word_lists)],
    ]
    expected = reference_near_duplicate_labels(rows, 5)
    assert expected[-3] == (81, 80, 80, False) and expected[-1] == (83, 79, 83, True)
    assert to_multiset(
        label_near_duplicates(create_documents_df(spark, rows)).select(*LABEL_COLUMNS)
    ) == to_multiset(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    expected_rows = [
        (1, generate_prose(1)),
        (None, generate_prose(2)),
        (5, None),
        (6, None),
        (7, generate_prose(3)),
        (7, generate_prose(4)),
    ]
    duplicate_rows = [
        (1, generate_prose(1)),
        (2, generate_prose(1) + " more"),
        (None, generate_prose(1)),
        (None, generate_prose(2)),
    ]
    assert to_multiset(
        drop_near_duplicates(create_documents_df(spark, duplicate_rows + expected_rows))
    ) == to_multiset(create_documents_df(spark, expected_rows))


def test_handles_empty_input_and_extra_columns(spark):
    assert label_near_duplicates(create_documents_df(spark, [])).count() == 0
    docs_df = create_documents_df(
        spark, [(1, generate_prose(1)), (2, generate_prose(1) + " more")]
    )
    assert_extra_columns_pass_through(
        label_near_duplicates, docs_df, "node", "vertex", "id", "root"
    )


def test_tiles_cover_exactly_the_cross_component_pairs_sharing_a_key(spark):
    rng = random.Random(5)
    vertex_rows = [
        (
            vertex,
            rng.choice([0, 1, *[2] * 20, 3]),
            rng.randrange(9),
            rng.sample(range(40), 2),
        )
        for vertex in range(200)
    ]
    expected = {
        (vertex, root, 9 * min(block, other_block) + max(block, other_block))
        for vertex, root, block, keys in vertex_rows
        for _, other_root, other_block, other_keys in vertex_rows
        if root != other_root and set(keys) & set(other_keys)
    }
    assert to_multiset(
        assign_candidate_tiles(
            spark.createDataFrame(vertex_rows, VERTEX_BLOCK_SCHEMA), 9
        )
    ) == to_multiset(expected)


def test_singleton_pairs_with_every_block_of_large_component(spark):
    blocks = range(30_000)
    vertices_df = spark.createDataFrame(
        [(-1, -1, 0, [7]), *[(n, 0, n, [7]) for n in blocks]], VERTEX_BLOCK_SCHEMA
    )
    expected = [assignment for n in blocks for assignment in ((-1, -1, n), (n, 0, n))]
    assert to_multiset(assign_candidate_tiles(vertices_df, len(blocks))) == to_multiset(
        expected
    )


def test_skip_merge_matches_brute_force_collision_counts():
    values = np.random.default_rng(0).choice(3, (200, 64), p=[0.7, 0.2, 0.1])
    signatures = values + 3 * np.arange(64)
    posting_lists = PostingLists(signatures)
    candidate_mask = np.ones(200, bool)
    for doc_index in range(200):
        expected = np.flatnonzero(
            (signatures == signatures[doc_index]).sum(axis=1) >= 36
        )
        assert (
            posting_lists.colliding(doc_index, 36, candidate_mask).tolist()
            == expected.tolist()
        )


def test_rejects_signatures_too_short_for_false_negative_rate():
    assert SimilarityConfig().min_collisions == 33
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0.1, coordinates=16)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *[(200, n) for n in range(100, 130)], (300, 300)]
    expected = [
        *[(n, 0) for n in range(1, 40)],
        *[(n, 100) for n in [*range(101, 130), 200]],
    ]
    assert to_multiset(
        connected_components(spark.createDataFrame(edges, "a int, b int"))
    ) == to_multiset(expected)


def test_query_matches_brute_force(spark, corpus, corpus_dir):
    expected = reference_near_duplicate_labels(corpus("documents", "doc_id", "text"), 4)
    assert to_multiset(near_duplicate_groups(spark, corpus_dir)) == to_multiset(
        expected
    )
