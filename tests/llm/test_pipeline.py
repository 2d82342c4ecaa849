"""Tests for each corpus pipeline stage and the end-to-end run from documents to packed pieces."""

import pytest

import corpus_pipeline
from starloom.runtime.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df,
    generate_text,
    with_conflicting_columns,
)

ITEM = generate_text(30, "item", per_line=30)
FOOTER = generate_text(36, "footer")
TEXTS = {
    1: f"{generate_text(100, 1)}\n{FOOTER}",
    2: f"{generate_text(100, 2)}\n{FOOTER}",
    3: f"{generate_text(100, 1)}\n{FOOTER}",
    4: generate_text(300, 4, per_line=300),
    5: generate_text(300, 4, per_line=300) + " and a little more",
    6: f"{generate_text(100, 6)} {ITEM}",
    7: "12345 67890 !!!",
    8: generate_text(100, 8),
}
ROWS = [(doc_id, text, "xx", "somewhere", len(text)) for doc_id, text in TEXTS.items()]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    create_df(spark, ROWS, DOCUMENTS_SCHEMA).write.parquet(f"{path}/documents.parquet")
    benchmark_df = create_df(
        spark, [(1, ITEM), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.fixture(scope="module")
def docs(spark):
    edge_cases = [
        (doc_id, text, "xx" if doc_id in (-1, 2**63 - 1) else None)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    return materialize(
        with_conflicting_columns(
            create_df(spark, [*ROWS, *edge_cases], DOCUMENTS_SCHEMA)
        )
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", {7, -7, -6, -5}),
        ("line_dedup", {3}),
        ("near_duplicates", {3, 5}),
        ("decontamination", {6}),
    ],
)
def test_stage_drops_only_expected_documents_and_preserves_columns(
    spark, folder, docs, name, dropped
):
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert result.dtypes == docs.dtypes
    rows = collect_by_id(result)
    expected = {
        key: text
        for key, text in {**TEXTS, **EDGE_CASE_TEXTS}.items()
        if key not in dropped
    }
    if name == "line_dedup":
        expected[2] = generate_text(100, 2)
    assert {key: row.text for key, row in rows.items()} == expected
    assert rows[2].n_chars == len(expected[2]) and rows[-3].n_chars is None
    assert set(rows[2][5:]) == {"mine"}


def test_packing_includes_every_document(spark, folder, docs):
    pieces = corpus_pipeline.packing(spark, docs, folder).where(
        "piece = 0 AND offset >= 0"
    )
    assert set(collect_by_id(pieces)) == {*TEXTS, *EDGE_CASE_TEXTS}


def test_language_id_keeps_all_documents_when_none_are_labelled(spark, folder):
    docs = create_df(spark, TEXTS.items(), DOCUMENTS_SCHEMA)
    assert set(collect_by_id(corpus_pipeline.language_id(spark, docs, folder))) == set(
        TEXTS
    )


def test_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, create_df(spark, [], DOCUMENTS_SCHEMA), folder).collect() == []
        )


def test_pipeline_end_to_end(spark, folder):
    pieces = collect_by_id(corpus_pipeline.run(spark, folder))
    assert set(pieces) == {1, 2, 4, 8}
    assert pieces[2].length < pieces[1].length
    assert len({piece.sequence_id for piece in pieces.values()}) == 1
