"""Tests that line deduplication matches a sequential reference implementation."""

import random

import pytest

from starloom.llm.line_dedup import remove_repeated_lines
from starloom.llm.queries import deduplicated_lines
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df,
    create_edge_case_documents,
    read_rows,
)
from tests.support.compare import get_final_plan


def reference_line_dedup(texts, n=3):
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed = (text or "").split("\n"), set()
        non_blank = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.strip(" \t\r\f\v"))
        ]
        for start in range(len(non_blank) - n + 1):
            line_numbers, window = zip(*non_blank[start : start + n])
            if window in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(window)
        results[doc_id] = text and "\n".join(
            x for i, x in enumerate(lines) if i not in removed
        )
    return results


def collect_texts_by_id(df):
    return {doc_id: row.text for doc_id, row in collect_by_id(df).items()}


def test_overlapping_windows_merge_into_ranges(spark):
    texts = {
        1: "a\nb\nc\nd\ne",
        2: "new\na\n\n b\r\nc\nd\nown\nc\nd\ne",
        3: "a\nb\nother",
        4: "a\nb\nc\nd\ne",
        5: "x\nx\nx\nx\nx",
    }
    result = remove_repeated_lines(
        create_df(spark, texts.items()), ranges_column="removed"
    )
    assert {
        key: (row.text, row.removed) for key, row in collect_by_id(result).items()
    } == {
        1: (texts[1], []),
        2: ("new\nown", [(1, 5), (7, 9)]),
        3: (texts[3], []),
        4: ("", [(0, 4)]),
        5: ("x", [(1, 4)]),
    }


@pytest.mark.parametrize("window_lines", [1, 3])
def test_matches_reference_and_preserves_other_columns(
    spark, as_if_large, window_lines
):
    rng = random.Random(3)
    lines = ["a", "b", "c", " a", "ab", "", "\t", "é"]
    texts = {i: "\n".join(rng.choices(lines, k=rng.randint(0, 14))) for i in range(60)}
    texts[60] = "first\n" + LONG_TEXT.replace("\nba", "\nbreak\nba")
    docs = create_edge_case_documents(spark, texts)
    result = remove_repeated_lines(docs, window_lines=window_lines)
    assert result.dtypes == docs.dtypes
    assert collect_texts_by_id(result) == reference_line_dedup(
        {**texts, **EDGE_CASE_TEXTS}, window_lines
    )
    assert result.select("row", "ranges").distinct().collect() == [("mine", "mine")]


def test_empty_input(spark):
    assert remove_repeated_lines(create_df(spark, [])).collect() == []


def test_deduplicates_sample_documents_without_python_udfs(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    result = deduplicated_lines(spark, sample_dir)
    assert collect_texts_by_id(result) == reference_line_dedup(texts) != texts
    assert not any(
        keyword in get_final_plan(result) for keyword in ("Python", "Arrow", "Pandas")
    )
