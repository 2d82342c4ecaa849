"""Tests that pieces match the tokenizer output and pack about as well as sequential best fit."""

import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starloom.llm import token_pieces as module
from starloom.llm.packing import pack_best_fit, assemble_sequences
from starloom.llm.queries import packed_pieces
from starloom.llm.token_pieces import CachingEncoder, tokenize_into_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    create_edge_case_documents,
    read_rows,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows

WORD_BPE = "word_bpe_49k.json"


def reference_token_chunks(texts, max_length):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_BPE))
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), max_length)):
            chunk = np.array(ids[start : start + max_length], "<u4")
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_best_fit_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_valid_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
@pytest.mark.parametrize("memory", [0, 2**20])
def test_caching_encoder_matches_tokenizer(name, memory, monkeypatch):
    monkeypatch.setattr(module, "MAX_REMEMBERED_BYTES", memory)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = random.Random(4)
    fragments = [*"abSÉßЯİΣ7.,!'́̌J中😀\x00\x1c\x85    \n\t\v", "'ll", "<|endoftext|>"]
    encoder = CachingEncoder(tokenizer.to_str())
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(300)
        ]
        ids = encoder.encode(pa.array(texts))
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [ids[i].tolist() for i in range(len(ids))] == [
            encoding.ids for encoding in expected
        ]


def test_edge_cases_are_split_packed_and_assembled_losslessly(spark):
    docs = create_edge_case_documents(spark, {1: "a " * 511, 2: "a " * 512})
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(WORD_BPE), max_length=512, end_id=1
    )
    packed_df = pack_best_fit(pieces, 512)
    rows = packed_df.collect()
    expected = reference_token_chunks(
        {1: "a " * 511, 2: "a " * 512, **EDGE_CASE_TEXTS}, 512
    )
    assert_same_rows([(*row[:4], bytes(row.ids)) for row in rows], expected)
    count_valid_sequences(rows, 512)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :][: 4 * row.length] == row.ids
        assert (row.offset, row.doc_id) in zip(sequence.offsets, sequence.doc_ids)


@pytest.mark.parametrize("lengths", [range(1, 100), [3] * 20 + [1, 2, 40, 60], [34]])
def test_sequence_count_is_within_one_percent_of_sequential_best_fit(
    spark, as_if_large, lengths
):
    sampled_lengths = random.Random(5).choices(lengths, k=3000)
    rows = pack_best_fit(
        create_df(spark, enumerate(sampled_lengths), "n long, length int"), 100
    ).collect()
    assert sorted(row.n for row in rows) == list(range(3000))
    assert count_valid_sequences(rows, 100) <= 1.01 * count_best_fit_bins(
        sampled_lengths, 100
    )


def test_assigns_best_fit_and_leaves_invalid_lengths_unassigned(spark):
    lengths = [(8,), (7,), (6,), (4,), (3,), (2,), (5,), (5,), (None,), (0,), (11,)]
    result = pack_best_fit(
        with_conflicting_columns(create_df(spark, lengths, "length long")), 10
    )
    lengths_by_sequence = defaultdict(list)
    for length, sequence_id, passthrough in collect_sorted_rows(
        result, "length", "sequence_id", "size"
    ):
        lengths_by_sequence[sequence_id].append(length)
        assert passthrough == "mine"
    assert lengths_by_sequence.pop(None) == [0, 11, None]
    assert sorted(lengths_by_sequence.values()) == [[2, 8], [3, 7], [4, 6], [5, 5]]


def test_empty_input(spark):
    pieces = tokenize_into_pieces(
        create_df(spark, []), get_tokenizer_path(WORD_BPE), max_length=8, end_id=1
    )
    assert pack_best_fit(pieces, 8).collect() == []


def test_packs_sample_documents_near_optimally(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_token_chunks(texts, 4096)
    ]
    rows = packed_pieces(spark, sample_dir).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    min_sequences = -(-sum(row.length for row in rows) // 4096)
    assert count_valid_sequences(rows, 4096) <= min_sequences + 1
