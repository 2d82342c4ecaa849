"""Tests for word hashing, shingling, chunking, and document deduplication and filtering by ID."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import corpus
from starloom.llm.shingles import build_shingle_sets
from starloom.llm.tasks import map_chunks
from starloom.llm.words import (
    ALPHANUMERIC_BYTE_MAP,
    WHITESPACE_BYTE_MAP,
    normalize_texts,
    hash_words,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df,
    create_edge_case_documents,
)
from tests.support.compare import get_final_plan

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbé\x00 \n\x0b\x1c", max_size=60), min_size=1, max_size=6
)


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").replace("A", "a"))


@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashed = hash_words(pa.array(texts, pa.string()), WHITESPACE_BYTE_MAP)
    assert hashed.sizes.tolist() == [len(plain_words(text)) for text in texts]
    all_words = [word for text in texts for word in plain_words(text)]
    assert (
        len(set(zip(all_words, hashed.values)))
        == len(set(all_words))
        == len(set(hashed.values))
    )


@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY)
def test_shingle_set_sizes_match_reference(texts):
    expected = [
        (
            len({tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))})
            if words
            else 0
        )
        for words in map(plain_words, texts)
    ]
    assert (
        build_shingle_sets(pa.array(texts, pa.string()), 3).sizes.tolist() == expected
    )


def test_normalizes_case_punctuation_and_unicode_form():
    texts = pa.array(["“Straße” – ﬁne café, 中文", "STRASSE fine café 中 文"])
    hashed = hash_words(normalize_texts(texts), ALPHANUMERIC_BYTE_MAP)
    assert hashed[0].tolist() == hashed[1].tolist() and len(hashed[0]) == 5


def test_map_chunks_bounds_chunk_size_and_preserves_row_count(spark):
    docs = create_df(spark, [(i, "x" * (5000 if i == 7 else 100)) for i in range(90)])
    sizes = map_chunks(
        docs, lambda chunk: [[len(chunk)]], "n long", chunk_bytes=1000
    ).collect()
    assert sum(row.n for row in sizes) == 90 and max(row.n for row in sizes) <= 10


def test_deduplicate_keeps_one_full_row_per_id(spark):
    docs = create_edge_case_documents(spark, {})
    result = corpus.deduplicate_by_id(docs)
    assert result.columns == docs.columns
    assert {
        key: row.text for key, row in collect_by_id(result).items()
    } == EDGE_CASE_TEXTS


def test_ids_are_broadcast_only_below_size_threshold(spark, as_if_large, monkeypatch):
    docs = create_df(spark, [(i, "text") for i in range(10)])
    ids = docs.where("doc_id < 4")
    assert "BroadcastHashJoin" in get_final_plan(
        corpus.exclude_documents_by_id(docs, ids)
    )
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 100)
    result = corpus.exclude_documents_by_id(docs, ids)
    assert "Broadcast" not in get_final_plan(result) and sorted(
        collect_by_id(result)
    ) == list(range(4, 10))
