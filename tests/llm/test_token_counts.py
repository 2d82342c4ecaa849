"""Tests that token counts from the shared trie match segmenting each word independently."""

import random
from unittest.mock import patch

import pyarrow as pa
import pytest
from tokenizers.models import Unigram

from starloom.llm.queries import COUNTING_VOCABULARY, document_token_counts
from starloom.llm.token_counts import WORD_START, count_tokens
from starloom.llm.unigram import TrieLevel, Vocabulary, segment
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df,
    create_edge_case_documents,
    read_rows,
    get_tokenizer_path,
)


def enumerate_segmentations(word, pieces):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in pieces:
            yield from (
                [word[:end], *rest]
                for rest in enumerate_segmentations(word[end:], pieces)
            )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_sentencepiece(get_tokenizer_path(COUNTING_VOCABULARY))


@pytest.fixture(scope="module")
def count_by_library(vocabulary):
    """Return a reference token counter using the `tokenizers` Unigram model with the same vocabulary."""
    min_score = min(vocabulary.scores.values())
    fallback_pieces = [
        (piece, min_score)
        for piece in ("<unk>", *(f"<0x{byte:02X}>" for byte in range(256)))
    ]
    model = Unigram(
        [*fallback_pieces, *vocabulary.scores.items()], 0, byte_fallback=True
    )
    return lambda text: sum(
        len(model.tokenize(WORD_START + word)) for word in (text or "").split()
    )


def test_finds_highest_scoring_segmentation():
    rng = random.Random(7)
    pieces = {
        *"abc",
        *("".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(40)),
    }
    scores = {piece: -rng.uniform(1, 9) for piece in sorted(pieces)}
    words = ["".join(rng.choices("abc", k=rng.randint(1, 10))) for _ in range(400)]
    for word, *actual in zip(words, *segment(pa.array(words), Vocabulary(scores))):
        best = max(
            enumerate_segmentations(word, scores),
            key=lambda split: sum(map(scores.get, split)),
        )
        assert actual == [len(best), pytest.approx(sum(map(scores.get, best)))]


def test_prefix_sharing_longest_piece_tie_break_and_byte_fallback():
    scores = {"a": -1.0, "b": -1.0, "ab": -2.0}
    words = pa.array(["aba", "ab", "abb", "ab€"])
    with patch.object(
        TrieLevel, "descend", autospec=True, side_effect=TrieLevel.descend
    ) as mock_descend:
        assert segment(words, Vocabulary(scores, byte_fallback=True))[0].tolist() == [
            2,
            1,
            2,
            4,
        ]
    assert [len(call.args[1]) for call in mock_descend.call_args_list] == [1, 1, 3]
    assert segment(words[3:], Vocabulary(scores)) == (2, -14)


@pytest.mark.parametrize("chunk_bytes", [50, 10**7])
def test_edge_cases_match_reference_for_any_chunk_size(
    spark, vocabulary, count_by_library, chunk_bytes
):
    rows = collect_by_id(
        count_tokens(
            create_edge_case_documents(spark, {}), vocabulary, chunk_bytes=chunk_bytes
        )
    )
    assert {key: row[1:3] for key, row in rows.items()} == {
        key: (len((text or "").split()), count_by_library(text))
        for key, text in EDGE_CASE_TEXTS.items()
    }


def test_empty_input(spark, vocabulary):
    assert count_tokens(create_df(spark, []), vocabulary).collect() == []


def test_matches_reference_on_sample_documents(spark, sample_dir, count_by_library):
    rows = collect_by_id(document_token_counts(spark, sample_dir))
    assert {key: row.n_tokens for key, row in rows.items()} == {
        doc["doc_id"]: count_by_library(doc["text"])
        for doc in read_rows(sample_dir, "documents")
    }
