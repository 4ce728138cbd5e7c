from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    LABELS_SCHEMA,
    create_documents_df,
    insulting,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

RNG = random.Random(1)
CLEAN_TEXTS = {doc_id: prose(RNG, RNG.randint(60, 400)) for doc_id in range(100, 220)}
TOXIC_TEXTS = {doc_id: insulting(RNG, 150) for doc_id in range(300, 350)}
ORIGINAL = prose(RNG, 1_500)
PASSAGE = prose(RNG, 51, per_line=51)
NOTICE = "all rights are reserved"
UNIQUE_PASSAGES = {
    doc_id: (f"{prose(RNG, 60)} {doc_id}", f"{doc_id} {prose(RNG, 60)}")
    for doc_id in (401, 502)
}
TEXTS_FOR_BOILERPLATE = {doc_id: prose(RNG, 80) for doc_id in range(600, 606)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        *CLEAN_TEXTS.items(),
        *TOXIC_TEXTS.items(),
        (10, "far too short"),
        (11, "spam and eggs " * 40),
        (12, None),
    ]
    rows += [
        (20, ORIGINAL),
        (21, ORIGINAL),
        (21, ORIGINAL),
        (22, ORIGINAL + " amended"),
    ]
    rows += [
        (doc_id, prefix + PASSAGE + suffix)
        for doc_id, (prefix, suffix) in UNIQUE_PASSAGES.items()
    ]
    rows += [
        (doc_id, f"{text}\n{NOTICE}") for doc_id, text in TEXTS_FOR_BOILERPLATE.items()
    ]
    create_documents_df(spark, rows).write.parquet(f"{path}/documents.parquet")
    labels = [
        (doc_id, int(doc_id in TOXIC_TEXTS))
        for doc_id in [*CLEAN_TEXTS, *TOXIC_TEXTS]
        if doc_id % 5
    ]
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_pipeline_filters_and_deduplicates_without_altering_clean_documents(
    spark, folder, tmp_path
):
    corpus_pipeline.main([folder, f"{tmp_path}/packed"])
    packed = spark.read.parquet(f"{tmp_path}/packed").collect()
    expected = {
        **CLEAN_TEXTS,
        **TEXTS_FOR_BOILERPLATE,
        20: ORIGINAL,
        **{doc_id: "".join(parts) for doc_id, parts in UNIQUE_PASSAGES.items()},
    }
    assert sorted((piece.doc_id, piece.text) for piece in packed) == sorted(
        expected.items()
    )


@pytest.mark.parametrize(
    "name, rows_left",
    list(zip(dict(corpus_pipeline.STAGES), [7, 15, 11, 15, 34], strict=True)),
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, name, rows_left):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    )
    result_df = stage(spark, docs_df, folder)
    assert len(result_df.collect()) == rows_left
    assert result_df.dtypes == docs_df.dtypes or name == "best_fit_packing"
    assert stage(spark, docs_df.limit(0), folder).collect() == []
