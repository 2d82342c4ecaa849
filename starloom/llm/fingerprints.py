"""Document fingerprints for computing paragraph-level diffs between versions.

A fingerprint is an invertible Bloom lookup table (IBLT) of a text's paragraph digests. Its size is
independent of the text length. Subtracting two fingerprints recovers their diff if it is small
enough. Otherwise the pair is retried with more cells, so the reported diff is always complete.

A paragraph is a line stripped of surrounding whitespace. Long lines are split at sentence
boundaries so that texts without line breaks can also be compared. Blank lines and paragraph order
are ignored, but duplicate paragraphs are counted. Null texts are treated as empty, and long texts
are not truncated.

A diff contains the ``removed`` and ``added`` digests, the ``likeness`` (Jaccard similarity of the
paragraphs; 1 for two empty texts) and the ``n_cells`` used to decode it.
"""

from base64 import b64decode, b64encode
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest

from starloom.llm.bloom_lookup import peel_iblts, build_iblts
from starloom.llm.corpus import filter_documents_by_id, select_document_texts
from starloom.llm.tasks import Columns, map_chunks
from starloom.llm.words import Ragged
from starloom.operators.frames import union_all
from starloom.runtime.scratch import materialize

FINGERPRINT_CELLS = 32

# Split a line at the first period past this length, falling back to a space past twice this length.
_PARAGRAPH_CHARS = 200
_GROWTH_FACTOR = 4
_CHUNK_BYTES = 8 * 2**20
_DIFF_SCHEMA = "removed array<long>, added array<long>, likeness double, n_cells long"


def split_paragraphs(text: str | None) -> Iterator[str]:
    """Yield the stripped, non-empty lines of a text, splitting long ones."""
    for line in filter(None, map(str.strip, (text or "").split("\n"))):
        start = 0
        while True:
            search_start = start + _PARAGRAPH_CHARS
            search_end = start + 2 * _PARAGRAPH_CHARS
            if (
                split_pos := line.find(". ", search_start, search_end) + 1
                or line.find(" ", search_end)
            ) < 0:
                break
            yield line[start:split_pos]
            start = split_pos + 1
        yield line[start:]


def hash_paragraphs(text: str | None) -> list[int]:
    """Return each paragraph's unsigned 64-bit digest in order; duplicates get distinct digests."""
    occurrences, digests = Counter(), []
    for paragraph in map(str.encode, split_paragraphs(text)):
        digests.append(xxh3_64_intdigest(paragraph, occurrences[paragraph]))
        occurrences[paragraph] += 1
    return digests


def fingerprint_documents(
    docs: DataFrame, n_cells: int = FINGERPRINT_CELLS
) -> DataFrame:
    """Compute ``n_paragraphs`` and a Base64-encoded ``fingerprint`` for each ``doc_id``.

    Rows with a null ``doc_id`` are dropped, documents are deduplicated by id, and extra columns
    are ignored. Empty input produces an empty result.
    """

    def fingerprint_chunk(chunk: pa.RecordBatch) -> Columns:
        digests = _build_digest_sets(chunk["text"])
        return (
            chunk["doc_id"],
            digests.sizes,
            _encode_base64(build_iblts(digests, n_cells)),
        )

    schema = "doc_id long, n_paragraphs long, fingerprint string"
    return map_chunks(select_document_texts(docs), fingerprint_chunk, schema)


def compare_versions(
    df: DataFrame, version_cols: Sequence[str], n_cells: int = FINGERPRINT_CELLS
) -> DataFrame:
    """Diff ``text`` against other text columns in the same row, without a shuffle.

    ``text`` is replaced by its ``fingerprint``, overwriting any existing column of that name. Each
    column in ``version_cols`` becomes a struct of its own ``fingerprint`` and its diff from
    ``text``. Other columns are passed through. Each input row, including duplicates, produces one
    output row.
    """
    text_cols = ["text", *version_cols]
    passthrough_df = df.drop("fingerprint", *text_cols)

    def compare_chunk(chunk: pa.RecordBatch) -> Columns:
        digest_sets = [_build_digest_sets(chunk[name]) for name in text_cols]
        fingerprints = [
            _encode_base64(build_iblts(digests, n_cells)) for digests in digest_sets
        ]
        diffs = [
            _compute_full_diff(digest_sets[0], digests, n_cells).add_column(
                0, "fingerprint", [fingerprint]
            )
            for digests, fingerprint in zip(
                digest_sets[1:], fingerprints[1:], strict=True
            )
        ]
        structs = [table.to_struct_array().combine_chunks() for table in diffs]
        return *chunk.columns[len(text_cols) :], fingerprints[0], *structs

    fields = [
        *([passthrough_df.schema.toDDL()] if passthrough_df.columns else []),
        "fingerprint string",
        *(
            f"`{name}` struct<fingerprint string, {_DIFF_SCHEMA}>"
            for name in version_cols
        ),
    ]
    passthrough_cols = [passthrough_df[i] for i in range(len(passthrough_df.columns))]
    input_df = df.select(
        *[col(name).cast("string") for name in text_cols], *passthrough_cols
    )
    return map_chunks(input_df, compare_chunk, ", ".join(fields), _CHUNK_BYTES)


def compare_snapshots(
    old: DataFrame, new: DataFrame, n_cells: int = FINGERPRINT_CELLS
) -> DataFrame:
    """Diff two corpus snapshots by ``doc_id``, treating missing texts as empty.

    Only fingerprints are shuffled. Documents whose diff is too large to decode are read again and
    retried with more cells.
    """
    diff_dfs = []
    while True:
        before, after = (fingerprint_documents(docs, n_cells) for docs in (old, new))
        pairs = before.join(
            after.toDF("doc_id", "n_new", "new_fingerprint"), "doc_id", "full"
        )
        subtract = partial(_subtract_fingerprints, n_cells=n_cells)
        schema = f"doc_id long, {_DIFF_SCHEMA}, done boolean"
        attempt_df = materialize(map_chunks(pairs, subtract, schema))
        diff_dfs.append(attempt_df.where("done").drop("done"))
        if (failed_df := attempt_df.where("NOT done")).isEmpty():
            return union_all(diff_dfs)
        old, new = filter_documents_by_id(old, failed_df), filter_documents_by_id(
            new, failed_df
        )
        n_cells *= _GROWTH_FACTOR


def _build_digest_sets(texts: pa.Array) -> Ragged:
    digests = [hash_paragraphs(text) for text in texts.to_pylist()]
    offsets = np.cumsum([0, *map(len, digests)])
    return Ragged(np.fromiter(chain.from_iterable(digests), np.uint64), offsets)


def _encode_base64(iblts: np.ndarray) -> list[str]:
    return [b64encode(iblt).decode() for iblt in iblts.astype("<u8")]


def _subtract_fingerprints(chunk: pa.RecordBatch, n_cells: int) -> Columns:
    def decode_column(name: str) -> np.ndarray:
        empty = bytes(n_cells * 16)
        buffer = b"".join(
            b64decode(text) if text else empty for text in chunk[name].to_pylist()
        )
        return np.frombuffer(buffer, "<u8").reshape(-1, n_cells, 2)

    iblts = decode_column("fingerprint") - decode_column("new_fingerprint")
    diff, is_complete = _decode_diff(
        iblts, chunk["n_paragraphs"].fill_null(0).to_numpy()
    )
    return chunk["doc_id"], *diff.columns, is_complete


def _decode_diff(
    iblts: np.ndarray, n_old: np.ndarray
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Peel subtracted IBLTs and return the diffs with a mask of those that were fully decoded."""
    removed, added, is_complete = peel_iblts(iblts)
    n_union = n_old + added.sizes
    columns = {
        "removed": removed.to_arrow().view(pa.list_(pa.int64())),
        "added": added.to_arrow().view(pa.list_(pa.int64())),
        "likeness": np.where(
            n_union > 0, (n_old - removed.sizes) / np.maximum(n_union, 1), 1.0
        ),
        "n_cells": np.full(len(iblts), iblts.shape[1]),
    }
    return pa.record_batch(columns), is_complete


def _compute_full_diff(old: Ragged, new: Ragged, n_cells: int) -> pa.Table:
    """Compute the full diff of each pair of sets, retrying with larger IBLTs when peeling fails."""
    pending = np.arange(len(old))
    completed = []
    batches = []
    while len(pending):
        iblts = build_iblts(old.take(pending), n_cells) - build_iblts(
            new.take(pending), n_cells
        )
        diff, is_complete = _decode_diff(iblts, old.sizes[pending])
        batches.append(diff.filter(is_complete))
        completed.append(pending[is_complete])
        pending = pending[~is_complete]
        n_cells = n_cells * _GROWTH_FACTOR
    return pa.Table.from_batches(batches).take(np.argsort(np.concatenate(completed)))
