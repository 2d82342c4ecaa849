"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import re
from collections.abc import Callable
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starloom.llm.corpus import select_document_texts
from starloom.llm.tasks import Columns, map_chunks
from starloom.llm.words import Ragged, positions_in_runs

MAX_REMEMBERED_BYTES = 96 * 2**20

_CHUNK_BYTES = 4 * 2**20
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WHITESPACE_PROBE = (
    " It's 10 past\t\t2,  and\r\n(nearly) \vtime\f. E \u0301te !\n\n? 's "
)
_LETTERS = "".join(re.findall("[A-Za-zÀ-ÖØ-öø-ÿА-я]", "".join(map(chr, range(0x450)))))
_PUNCTUATION = ".,;:!?)*#$%&"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, *, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of up to ``max_length`` ids.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. Returns one row per piece: ``doc_id``,
    ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids`` (packed
    little-endian uint32). Only a document's last piece may be shorter than ``max_length``.

    A null or empty text produces only ``end_id``. Rows with a null ``doc_id`` are dropped,
    duplicate ids count once, other columns are ignored, and empty input returns an empty result.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = docs.sparkSession.sparkContext.broadcast(CachingEncoder(tokenizer_json))

    def tokenize_and_split(chunk: pa.RecordBatch) -> Columns:
        tokens = encoder.value.encode(chunk["text"])
        ids = np.insert(tokens.values, tokens.offsets[1:], end_id).astype(
            "<u4", copy=False
        )
        doc_lengths = tokens.sizes + 1
        piece_counts = -(-doc_lengths // max_length)
        row = np.repeat(np.arange(len(chunk)), piece_counts)
        piece = positions_in_runs(piece_counts)
        lengths = np.minimum(doc_lengths[row] - piece * max_length, max_length)
        offsets = np.concatenate([[0], np.cumsum(lengths)]) * ids.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        packed_ids = pa.Array.from_buffers(pa.large_binary(), len(row), buffers)
        return chunk["doc_id"].take(row), piece, piece * max_length, lengths, packed_ids

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_chunks(
        select_document_texts(docs), tokenize_and_split, schema, _CHUNK_BYTES
    )


class CachingEncoder:
    """Tokenizer wrapper that caches ids per word when whitespace acts only as a separator.

    Each worker reuses its instance, including the word cache, across the tasks of a job.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], _TOKEN_IDS_TYPE)}
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return each text's token ids without adding special tokens. Null is treated as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self._ignores_blanks:
            ids = _encode_texts(texts, self._encode_text)
            return Ragged(
                ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
            )
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._encode_distinct(dict_encoded.dictionary).take(dict_encoded.indices)
        offsets = ids.offsets.to_numpy()[words.offsets.to_numpy()]
        return Ragged(ids.values.to_numpy(), offsets.astype(np.int64))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _added_tokens(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _ignores_blanks(self) -> bool:
        probe = " ".join([_WHITESPACE_PROBE, *self._added_tokens])
        per_word_ids = [
            token for word in probe.split() for token in self._encode_text(word)
        ]
        return per_word_ids == self._encode_text(probe)

    @cached_property
    def _encode_word(self) -> Callable[[str], list[int]]:
        """Word encoder that calls the model directly for plain words, if probes give the same ids.

        Normalization and pre-tokenization dominate encoding time. For letters followed by
        punctuation, they reduce to a per-character translation.
        """
        tokenizer = self._tokenizer
        if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
            return self._encode_text
        tokenize = tokenizer.model.tokenize
        split = tokenizer.pre_tokenizer.pre_tokenize_str
        translation_table = {
            ord(char): "".join(
                part for part, _ in split(tokenizer.normalizer.normalize_str(char))
            )
            for char in _LETTERS + _PUNCTUATION
        }

        def encode_direct(span: str) -> list[int]:
            return [token.id for token in tokenize(span.translate(translation_table))]

        encode_punct = lru_cache(1024)(encode_direct)

        def encode_fast(word: str) -> list[int]:
            match = _PLAIN_WORD.fullmatch(word)
            return (
                encode_direct(match[1]) + encode_punct(match[2])
                if match
                else self._encode_text(word)
            )

        probes = [
            _LETTERS,
            "a" + _PUNCTUATION,
            *("The" + mark for mark in _PUNCTUATION),
            *self._added_tokens,
        ]
        is_equivalent = all(
            encode_fast(probe) == self._encode_text(probe) for probe in probes
        )
        return encode_fast if is_equivalent else self._encode_text

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        matches = pc.index_in(self._known["word"], words)
        cached_ids = self._known["ids"].filter(matches.is_valid())
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = _encode_texts(new_words, self._encode_word)
        if self._known.nbytes < MAX_REMEMBERED_BYTES:
            new_entries = pa.table([new_words, new_ids], schema=self._known.schema)
            self._known = pa.concat_tables([self._known, new_entries])
        order = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(order)


def _encode_texts(texts: pa.Array, encode: Callable[[str], list[int]]) -> pa.ListArray:
    ids, offsets = [], [0]
    for text in texts.to_numpy(zero_copy_only=False):
        ids += encode(text)
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.uint32()))
