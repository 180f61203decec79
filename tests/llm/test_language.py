"""Tests for language identification by cross-parsing."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cellarscope.llm import language
from cellarscope.llm.arrays import to_binary_array, flatten_bytes
from cellarscope.llm.language import LanguageModel, fit_language_model
from cellarscope.llm.queries import document_languages
from tests.llm.support import (
    SYLLABLES,
    assert_extra_columns_pass_through,
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
)


def reference_phrase_count(text: str, exemplar: str) -> int:
    count = 0
    for start in range(0, len(text), language.SEGMENT_LENGTH):
        remaining = text[start : start + language.SEGMENT_LENGTH]
        while remaining:
            length = 1
            while length < len(remaining) and remaining[: length + 1] in exemplar:
                length += 1
            remaining, count = remaining[length:], count + 1
    return count


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_prose(n, 200, lang), lang) for lang in SYLLABLES for n in range(20)
    ]
    return create_documents_df(
        spark,
        [*rows, (None, generate_prose(1), None), (1, None, "dd"), (2, "123", "ee")],
    )


@settings(deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.text("abc", min_size=1, max_size=60),
    st.lists(st.text("abcd"), min_size=1, max_size=4),
)
def test_automaton_finds_longest_matches(exemplar, texts):
    texts = [*texts, texts[0] * 150]
    table = language.build_parsing_table(np.frombuffer(exemplar.encode(), np.uint8))
    (counts,) = language.count_phrases(*flatten_bytes(pa.array(texts)), [table])
    assert counts.tolist() == [reference_phrase_count(text, exemplar) for text in texts]


def test_normalisation_lowercases_and_collapses_non_letters():
    symbols, offsets, has_letter = language.normalise_texts(
        pa.array(["Éa,  1 B\x00c", "", "4 2", "日本"])
    )
    texts = to_binary_array(symbols, offsets).cast(pa.string()).to_pylist()
    assert texts == [" éa b c ", " ", " ", " 日本 "]
    assert has_letter.tolist() == [True, False, False, True]


def test_classifies_unseen_documents_on_full_text_regardless_of_partitioning(
    spark, labelled
):
    rows = [
        (n, generate_prose(100 + n, 12, lang), lang)
        for lang in SYLLABLES
        for n in range(20)
    ]
    docs_df = create_documents_df(
        spark,
        [
            *rows,
            (0, generate_prose(1, 3000, "aa") + generate_prose(2, 9000, "bb"), "bb"),
        ],
    )
    predictions_df = fit_language_model(labelled, exemplar_chars=2048).predict(docs_df)
    assert all(
        row.lang_pred == row.lang and row.score > 0.1
        for row in predictions_df.collect()
    )
    assert to_multiset(
        fit_language_model(labelled.repartition(3), 2048).predict(docs_df)
    ) == to_multiset(predictions_df)


def test_handles_edge_cases_ties_and_empty_input(spark, labelled):
    model = fit_language_model(labelled)
    docs_df = create_documents_df(spark, make_edge_case_rows())
    assert model.languages == sorted(SYLLABLES)
    for row in model.predict(docs_df).collect():
        assert (row.lang_pred != "und") == any(map(str.isalpha, row.text or ""))
        assert 0 <= row.score <= (row.lang_pred != "und")
    tied_df = LanguageModel({"zz": generate_prose(1), "yy": generate_prose(1)}).predict(
        docs_df.filter("doc_id = 50")
    )
    assert {row[-2:] for row in tied_df.collect()} == {("yy", 0)}
    empty_model = fit_language_model(create_documents_df(spark, []))
    assert {row[-2:] for row in empty_model.predict(docs_df).collect()} == {("und", 0)}
    assert model.predict(create_documents_df(spark, [])).count() == 0
    assert_extra_columns_pass_through(
        lambda df: fit_language_model(df).predict(df), docs_df, "verdict", "rate"
    )


def test_learns_language_from_single_long_document(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, generate_prose(1, 2000) * 100, "aa"),
            (2, generate_prose(2, 2000, "bb"), "bb"),
        ],
    )
    predictions_df = (
        fit_language_model(docs_df).predict(docs_df).select("lang", "lang_pred")
    )
    assert to_multiset(predictions_df) == to_multiset([("aa", "aa"), ("bb", "bb")])


def test_query_accuracy_on_held_out_documents(spark, corpus, corpus_dir):
    rows = document_languages(spark, corpus_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    labels = dict(corpus("documents", "doc_id", "lang"))
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.99
    )
