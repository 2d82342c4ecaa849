"""Tests that fingerprint decoding (peeling) recovers exact paragraph diffs of any size."""

import random

import pytest

from starloom.llm.fingerprints import (
    FINGERPRINT_CELLS,
    compare_snapshots,
    compare_versions,
    fingerprint_documents,
    hash_paragraphs,
    split_paragraphs,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df,
    create_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

VERSIONS_SCHEMA = "doc_id long, text string, edited string"


def assert_matches_exact_diff(diff, old_text, new_text):
    old = set(hash_paragraphs(old_text))
    new = set(hash_paragraphs(new_text))
    assert sorted(digest % 2**64 for digest in diff.removed) == sorted(old - new)
    assert sorted(digest % 2**64 for digest in diff.added) == sorted(new - old)
    assert diff.likeness == pytest.approx(
        len(old & new) / len(old | new) if old | new else 1
    )


@pytest.fixture(scope="module")
def pairs():
    rng = random.Random(6)
    lines = [*generate_text(2400, "lines").split("\n"), "", " "]
    text_pairs = [
        (LONG_TEXT, LONG_TEXT + "\nan addition"),
        (LONG_TEXT, "nothing like it"),
        ("a\nb\nb\nc", "c\n\n b\r\nd"),
        (None, ""),
        (None, "a"),
    ]
    for _ in range(200):
        shared_lines = rng.choices(lines, k=rng.randint(0, 80))
        text_pairs.append(
            [
                "\n".join(shared_lines + rng.choices(lines, k=rng.randint(0, 25)))
                for _ in "ab"
            ]
        )
    return [(doc_id, *pair) for doc_id, pair in enumerate(text_pairs)]


def test_compare_versions_matches_exact_diff(spark, pairs):
    rows = collect_by_id(
        compare_versions(
            with_conflicting_columns(create_df(spark, pairs, VERSIONS_SCHEMA)),
            ["edited"],
        )
    )
    for doc_id, old_text, new_text in pairs:
        assert_matches_exact_diff(rows[doc_id].edited, old_text, new_text)
    assert rows[0].edited.n_cells == FINGERPRINT_CELLS < 5000 < rows[1].edited.n_cells
    assert rows[2].edited.likeness == 2 / 5
    assert (
        rows[3].fingerprint == rows[3].edited.fingerprint != rows[4].edited.fingerprint
    )
    assert rows[0].kind == "mine"


def test_compare_snapshots_recovers_exact_diff_from_fingerprints(spark, pairs):
    old_texts = {**{doc_id: text for doc_id, text, _ in pairs[1:]}, **EDGE_CASE_TEXTS}
    new_texts = {doc_id: text for doc_id, _, text in pairs[:-1]}
    rows = collect_by_id(
        compare_snapshots(
            create_edge_case_documents(spark, old_texts),
            create_df(spark, new_texts.items()),
            512,
        )
    )
    assert set(rows) == {*old_texts, *new_texts}
    for doc_id, row in rows.items():
        assert_matches_exact_diff(row, old_texts.get(doc_id), new_texts.get(doc_id))


def test_fingerprints_are_deterministic_and_fixed_size(spark):
    rows = collect_by_id(
        fingerprint_documents(create_edge_case_documents(spark, {1: LONG_TEXT}))
    )
    assert set(rows) == {1, *EDGE_CASE_TEXTS}
    assert len({len(row.fingerprint) for row in rows.values()}) == 1
    assert rows[1][1:] == rows[-4][1:] and rows[-7][1:] == rows[-6][1:] != rows[-3][1:]


def test_long_line_is_split_at_sentence_boundaries_with_whitespace_fallback():
    sentences = generate_text(900, "line").split("\n")
    for line, suffix in ((". ".join(sentences) + ".", "."), (" ".join(sentences), "")):
        parts = list(split_paragraphs(f"short. line\n\n {line}"))
        assert parts.pop(0) == "short. line" and " ".join(parts) == line
        assert all(len(part) < 420 and part.endswith(suffix) for part in parts)


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, [], VERSIONS_SCHEMA)
    assert compare_versions(empty_df, ["edited"]).collect() == []
    assert compare_snapshots(empty_df, empty_df).collect() == []
