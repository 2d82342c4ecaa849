"""Word shingle sets for documents, and counts of the shingles unique to each document."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from starloom.llm.corpus import DIGEST_COLUMNS
from starloom.llm.tasks import Columns, map_chunks, map_groups, map_partitions
from starloom.llm.words import (
    WHITESPACE_BYTE_MAP,
    Ragged,
    hash_ngrams,
    hash_words,
    mix64,
)

_TEXT_BYTES_PER_BUCKET = 8 * 2**20
_STATS_COLUMNS = ("doc_id", "n_private", "n_shingles", *DIGEST_COLUMNS)
_STATS_SCHEMA = ", ".join(f"{name} long" for name in _STATS_COLUMNS)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text.

    A non-blank text with fewer than ``shingle_words`` words is padded to form one shingle.
    """
    words = hash_words(texts, WHITESPACE_BYTE_MAP)
    pad_sizes = np.where(words.sizes > 0, np.maximum(shingle_words - words.sizes, 0), 0)
    padded = Ragged(
        np.insert(words.values, np.repeat(words.offsets[1:], pad_sizes), 0),
        words.offsets + np.concatenate([[0], np.cumsum(pad_sizes)]),
    )
    return hash_ngrams(padded, shingle_words).distinct()


def explode_shingles(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return one (``doc_id``, ``shingle``) row per distinct shingle in each document."""

    def explode_chunk(chunk: pa.RecordBatch) -> Columns:
        shingle_sets = build_shingle_sets(chunk["text"], shingle_words)
        return chunk["doc_id"].take(shingle_sets.rows), shingle_sets.values

    return map_chunks(docs, explode_chunk, "doc_id long, shingle long")


def compute_shingle_stats(
    docs: DataFrame, shingle_words: int, share: float
) -> DataFrame:
    """Compute ``n_shingles``, a shingle set digest and ``n_private`` for each document.

    ``n_private`` is a guaranteed lower bound on the number of shingles found in no other document:
    it is the exact count within the fraction ``share`` of the hash range. Shingles that are unique
    within a chunk are candidates, and a candidate is discarded if another chunk emits the same
    hash. Each chunk emits a hash only once, so frequent shingles do not become hot keys.
    """
    text_bytes = docs.select(F.sum(octet_length("text"))).first()[0] or 0
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(4 * shuffle_partitions, text_bytes // _TEXT_BYTES_PER_BUCKET)
    # Sort so that a retried task builds the same chunks, keeping counts and candidates consistent.
    candidates = map_partitions(
        docs.sortWithinPartitions("doc_id"),
        partial(
            _emit_private_candidates,
            shingle_words=shingle_words,
            share=share,
            buckets=buckets,
        ),
        f"bucket long, shingles array<long>, claimants array<long>, {_STATS_SCHEMA}",
    )
    return (
        map_groups(candidates, ["bucket"], _resolve_private_counts, _STATS_SCHEMA)
        .groupBy("doc_id")
        .agg(*[F.sum(name).alias(name) for name in _STATS_COLUMNS[1:]])
    )


def _emit_private_candidates(
    chunks: Iterator[pa.RecordBatch], shingle_words: int, share: float, buckets: int
) -> Iterator[Columns]:
    """For each chunk, yield per-document stats and a candidate list per hash-range bucket."""
    bucket_width = int(share * 2**63) * 2 // buckets - 1
    bounds = (np.arange(buckets + 1, dtype=np.uint64) * bucket_width + 2**63).view(
        np.int64
    )
    for chunk in chunks:
        ids, shingle_sets = chunk["doc_id"].to_numpy(), build_shingle_sets(
            chunk["text"], shingle_words
        )
        sampled = shingle_sets.where(shingle_sets.values < bounds[-1])
        order = np.argsort(sampled.values)
        is_first, is_unique = _flag_run_starts_and_singletons(sampled.values[order])
        rows = sampled.rows[order]

        digests = b"".join(
            xxhash.xxh3_128_digest(shingle_sets[row])
            for row in range(len(shingle_sets))
        )
        digest_halves = np.frombuffer(digests, np.int64).reshape(-1, 2).T.copy()
        n_candidates = np.bincount(rows[is_unique], minlength=len(ids))
        bucket_ids = mix64(ids.view(np.uint64)) % buckets
        yield bucket_ids, *[
            pa.nulls(len(ids))
        ] * 2, ids, n_candidates, shingle_sets.sizes, *digest_halves

        shingles = sampled.values[order[is_first]]
        owner_ids = pa.array(ids[rows[is_first]], mask=~is_unique[is_first])
        offsets = np.searchsorted(shingles, bounds).astype(np.int32)
        used_buckets = np.flatnonzero(np.diff(offsets))
        lists = [
            pa.ListArray.from_arrays(offsets, arr).take(used_buckets)
            for arr in (shingles, owner_ids)
        ]
        yield used_buckets, *lists, *[pa.nulls(len(used_buckets))] * len(_STATS_COLUMNS)


def _resolve_private_counts(bucket: pa.Table) -> Columns:
    """Pass the stats rows through and add a -1 correction for each duplicated candidate."""
    shingles = pc.list_flatten(bucket["shingles"]).to_numpy()
    order = np.argsort(shingles)
    _, is_unique = _flag_run_starts_and_singletons(shingles[order])
    conflict_ids = (
        pc.list_flatten(bucket["claimants"]).take(order[~is_unique]).drop_null()
    )
    corrections = pa.table(
        {"doc_id": conflict_ids, "n_private": np.full(len(conflict_ids), -1)}
    )
    stats = bucket.select(_STATS_COLUMNS).drop_null()
    return pa.concat_tables([stats, corrections], promote_options="default").columns


def _flag_run_starts_and_singletons(
    sorted_values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the start of each run of equal values and for values that occur once."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return is_boundary[:-1], is_boundary[:-1] & is_boundary[1:]
