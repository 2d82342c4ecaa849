"""Tests that retrieval matches brute force and leak detection ignores incidental overlaps."""

import math
import re

import numpy as np
import pytest

from starloom.llm.block_max_wand import InvertedIndex
from starloom.llm.decontamination import find_leaks, split_question_and_answer
from starloom.llm.queries import benchmark_leaks
from tests.llm.support import (
    LONG_TEXT,
    create_df,
    create_edge_case_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    generate_words,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, question string, answer string"
QUESTION = generate_words(40, "question")
ANSWER = generate_words(12, "answer")


def embed_in_filler_text(words, before=100):
    return f"{generate_text(before, 'before')} {' '.join(words)} {generate_text(300, 'after')}"


@pytest.mark.parametrize("seed", range(6))
def test_block_max_wand_returns_all_items_above_the_threshold(seed):
    rng = np.random.default_rng(seed)
    term_mask = rng.random((60, 700)) < rng.random((60, 1)) ** 3
    weights = term_mask * rng.random((60, 700)) * np.repeat(rng.random(14), 50) ** 2
    terms, items = np.nonzero(weights)
    index = InvertedIndex.of(terms * 7, items, weights[terms, items])
    query_mask = (rng.random((80, 60)) < rng.random((80, 1)) / 2) & weights.any(axis=1)
    queries, query_terms = np.nonzero(query_mask)

    scores = query_mask @ weights
    expected = [(q, i, scores[q, i]) for q, i in zip(*np.nonzero(scores >= 1))]
    assert expected
    assert_same_rows(
        zip(*index.retrieve(queries, index.lists_of(query_terms * 7))), expected
    )


@pytest.fixture(scope="module")
def planted(spark):
    perturbed_words = [
        word if i % 9 else "other" for i, word in enumerate(QUESTION + ANSWER)
    ]
    texts = {
        1: embed_in_filler_text(QUESTION + ANSWER),
        2: embed_in_filler_text(
            [f"«{word.upper()}»," for word in QUESTION + ANSWER], before=240
        ),
        3: embed_in_filler_text(perturbed_words),
        4: embed_in_filler_text(QUESTION),
        5: embed_in_filler_text(ANSWER),
        6: embed_in_filler_text(QUESTION[5:18], before=250),
        7: LONG_TEXT + " " + " ".join(QUESTION),
        8: "Q: what is the capital of Atlantis? A: Poseidonia",
        20: embed_in_filler_text(QUESTION[5:15]),
        21: embed_in_filler_text(sorted(QUESTION + ANSWER)),
        22: "yes, and what is the capital of Mu?",
    }
    item = (1, " ".join(QUESTION), " ".join(ANSWER))
    items = [item, item, (None, "What is the capital of Atlantis?", "Poseidonia")]
    items += [(3, None, None), (4, "", "Yes"), (5, generate_text(500, "unused"), None)]
    return create_edge_case_documents(spark, texts), with_conflicting_columns(
        create_df(spark, items, ITEMS_SCHEMA)
    )


def test_detects_leaks_without_flagging_clean_or_edge_case_rows(planted):
    rows = find_leaks(*planted).collect()
    leaks = {row.doc_id: row for row in rows}
    assert sorted(row.doc_id for row in rows) == list(range(1, 9))
    assert leaks[1][3:] == (1, 1, True, 100, 151)
    assert leaks[2][3:6] == (1, 1, True)
    assert not leaks[3].has_excerpt and 0.5 < leaks[3].question_overlap < 0.8
    assert (leaks[4][3:5], leaks[5][3:5]) == ((1, 0), (0, 1))
    assert leaks[6].has_excerpt and leaks[6].question_overlap == 11 / 38
    assert leaks[7].first_word == 60_000
    assert (leaks[8].item_id, *leaks[8][3:5]) == (None, 1, 1)

    idf = math.log(1 + 2.5 / 1.5)
    mean_length = (48 + 4 + 498) / 3
    weight = idf * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 48 / mean_length))
    assert leaks[1].bm25_score == pytest.approx(48 * weight)
    assert_same_rows(find_leaks(*planted, shard_words=150).collect(), rows)


def test_empty_input_returns_no_rows(spark, planted):
    docs_df, items_df = planted
    assert find_leaks(create_df(spark, []), items_df).collect() == []
    assert find_leaks(docs_df, create_df(spark, [], ITEMS_SCHEMA)).collect() == []


def test_split_uses_last_of_multiple_sentences_as_answer(spark):
    texts = ["One. Why so? Because.\n", "Only this.", None]
    items_df = split_question_and_answer(
        create_df(spark, enumerate(texts), "item_id long, text string")
    )
    expected = [
        (0, "One. Why so? ", "Because."),
        (1, "Only this.", ""),
        (2, None, None),
    ]
    assert collect_sorted_rows(items_df) == expected


def test_sample_leaks_match_brute_force_ngram_search(spark, large_sample_dir):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.casefold())
        return zip(*(words[offset:] for offset in range(13)))

    items = read_rows(large_sample_dir, "benchmark")
    item_id_by_ngram = {
        ngram: item["item_id"]
        for item in items
        for ngram in extract_ngrams(item["text"])
    }
    docs = read_rows(large_sample_dir, "documents")
    doc_ngrams = (
        (doc["doc_id"], ngram) for doc in docs for ngram in extract_ngrams(doc["text"])
    )
    expected = {
        (doc_id, item_id_by_ngram[ngram])
        for doc_id, ngram in doc_ngrams
        if ngram in item_id_by_ngram
    }
    assert (
        set(
            collect_sorted_rows(
                benchmark_leaks(spark, large_sample_dir), "doc_id", "item_id"
            )
        )
        == expected
    )
