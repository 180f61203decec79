"""End-to-end tests for the five-stage corpus pipeline."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    to_multiset,
    create_documents_df,
    generate_corrupted_text,
    make_edge_case_rows,
    generate_prose,
    with_extra_columns,
)

PASSAGE = generate_prose(777, 60)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    """Write a corpus with clean documents (IDs below 100) and a test case per stage (IDs 100+)."""
    clean_rows = [
        (n, generate_prose(n, 150, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    low_quality_rows = [(100 + n, generate_corrupted_text(n), "aa") for n in range(24)]
    latin_to_greek = str.maketrans("aeioulmnprstvdk", "αειουλμνπρστβδκ")
    unknown_language_rows = [
        (200, generate_prose(200, 150).translate(latin_to_greek), None)
    ]
    duplicate_rows = [
        (300, clean_rows[0][1], "aa"),
        (301, clean_rows[2][1] + " Kalo mira.", "aa"),
    ]
    shared_passage_rows = [
        (400, f"{generate_prose(400)}({PASSAGE}", "aa"),
        (401, f"{generate_prose(401)}\n{PASSAGE}", "aa"),
    ]
    data_dir = tmp_path_factory.mktemp("planted")
    rows = [
        *clean_rows,
        *low_quality_rows,
        *unknown_language_rows,
        *duplicate_rows,
        *shared_passage_rows,
        (402, PASSAGE, "aa"),
    ]
    create_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels = [
        (row[0], int(row in clean_rows))
        for row in clean_rows[:40] + low_quality_rows[:16]
    ]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def parquet_round_trip(df, path):
    df.write.parquet(str(path))
    return df.sparkSession.read.parquet(str(path))


def test_each_stage_changes_only_targeted_documents(spark, planted, tmp_path):
    docs_df = original_df = spark.read.parquet(f"{planted}/documents.parquet")
    dropped_ids_by_stage = [set(range(100, 124)), {200}, {300, 301}, {402}]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        before = {row.doc_id: row for row in docs_df.collect()}
        docs_df = parquet_round_trip(stage(spark, docs_df, planted), tmp_path / name)
        after = {row.doc_id: row for row in docs_df.collect()}
        assert (
            docs_df.dtypes == original_df.dtypes
            and before.keys() - after.keys() == dropped_ids
        )
        assert all(
            row == before[doc_id] for doc_id, row in after.items() if doc_id != 401
        )
    assert (after[401].text, after[401].n_chars) == (
        generate_prose(401) + "\n",
        len(generate_prose(401)) + 1,
    )

    packed_df = corpus_pipeline.run(spark, planted)
    assert {row.doc_id for row in packed_df.collect()} == after.keys()
    assert to_multiset(packed_df) == to_multiset(
        corpus_pipeline.pack_sequences(spark, docs_df, planted)
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_extra_columns_and_empty_input(
    spark, planted, name, stage
):
    docs_df = create_documents_df(
        spark, [*make_edge_case_rows(), (70, generate_prose(70), None, None)]
    )
    extra_columns_df = with_extra_columns(
        docs_df, "score", "predicted", "lang_pred", "kept", "kept_bytes", "start"
    )
    result_df = stage(spark, extra_columns_df, planted)
    rows = result_df.collect()
    if name != "packing":
        assert result_df.dtypes == extra_columns_df.dtypes and {
            row.score for row in rows
        } == {"extra"}
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids.count(70) == 1
    assert doc_ids.count(50) == (2 if name == "minhash_near_dedup" else 3)
    assert doc_ids.count(0) == (0 if name == "language_id" else 1)
    assert stage(spark, create_documents_df(spark, []), planted).count() == 0
