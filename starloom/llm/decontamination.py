"""Detect benchmark contamination in training text with BM25 retrieval and overlap verification.

Benchmark items are indexed with BM25 using short word n-grams as terms. Unlike single words, these
are rare enough for block-max WAND to reject a clean passage at its first pivot. The index is
broadcast in shards of bounded size to avoid shuffling the training text.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    left,
    length,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from starloom.llm.block_max_wand import InvertedIndex
from starloom.llm.corpus import select_document_texts
from starloom.llm.tasks import Columns, map_chunks
from starloom.llm.words import (
    ALPHANUMERIC_BYTE_MAP,
    Ragged,
    normalize_texts,
    hash_ngrams,
    hash_words,
)
from starloom.operators.frames import empty_frame, union_all
from starloom.operators.joins import lookup
from starloom.runtime.scratch import materialize, scratch_scope

_LEAKS_SCHEMA = (
    "doc_id long, item_id long, bm25_score double, question_overlap double, answer_overlap double,"
    " has_excerpt boolean, first_word long, last_word long"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    A term is an n-gram of ``term_words`` words. A question or answer has leaked if at least the
    fraction ``min_overlap`` of its terms match. An item has leaked if its leaked parts match at
    least ``min_terms`` terms (or all of its terms, if it has fewer), which keeps common phrases
    from being flagged. It has also leaked if ``excerpt_words`` consecutive words match. In both
    cases, ``min_terms`` distinct terms (or all of them) must occur in a single passage. Passages
    are sliding windows of ``passage_words`` words with 50% overlap.
    """

    term_words: int = 3
    min_terms: int = 6
    min_overlap: float = 0.5
    excerpt_words: int = 13
    passage_words: int = 256


def split_question_and_answer(benchmark: DataFrame) -> DataFrame:
    """Split ``text`` into question and answer, using the last of multiple sentences as the answer."""
    text = regexp_replace("text", r"(?<!\s)\s++\z", "")
    split_pos = length(regexp_extract(text, r"(?s)\A.*(?:[.?!]\s|\n)", 0))
    split_pos = when(split_pos > 0, split_pos).otherwise(length(text))
    return benchmark.select(
        "item_id",
        left(text, split_pos).alias("question"),
        substr(text, split_pos + 1).alias("answer"),
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule | None = None,
    *,
    shard_words: int = 2**21,
) -> DataFrame:
    """Return one row per (document, leaked benchmark item) pair, omitting clean documents.

    ``items`` must have ``item_id``, ``question`` and ``answer``. The output has ``doc_id``,
    ``item_id``, the best passage's ``bm25_score``, ``question_overlap`` and ``answer_overlap``
    (null for a part with no words), ``has_excerpt``, and the ``first_word`` and ``last_word``
    positions of the match in the document. Matching ignores case, punctuation and Unicode
    normalization form. The documents are scanned once per index shard of about ``shard_words``
    words; the shard size does not affect the result.

    Null and empty texts never match, and long texts are not truncated. An item whose parts are both
    shorter than a term is indistinguishable from ordinary text and is never reported. Tied items
    are all reported, duplicate items are reported once, and items without an id get a null
    ``item_id``. Rows with a null ``doc_id`` are dropped, documents are deduplicated by id, and
    extra columns are ignored. The result is empty if either input is empty.
    """
    rule = rule or LeakRule()
    spark = docs.sparkSession
    docs = select_document_texts(docs)
    leak_dfs = [empty_frame(spark, StructType.fromDDL(_LEAKS_SCHEMA))]
    with scratch_scope(spark):
        indexed = materialize(_compute_bm25_postings(items, rule))
        n_words = (
            indexed.selectExpr("sum(size(question) + size(answer))").first()[0] or 0
        )
        n_shards = -(-n_words // shard_words)
        for shard_id in range(n_shards):
            table = indexed.where(
                pmod(xxhash64("item"), lit(n_shards)) == shard_id
            ).toArrow()
            if len(table):
                shard = spark.sparkContext.broadcast(_Shard.of(table))
                leak_dfs.append(
                    map_chunks(
                        docs,
                        partial(_search_chunk, shard=shard, rule=rule),
                        _LEAKS_SCHEMA,
                    )
                )
    return union_all(leak_dfs)


def _hash_normalized_words(texts: pa.Array) -> Ragged:
    return hash_words(normalize_texts(texts), ALPHANUMERIC_BYTE_MAP)


def _compute_bm25_postings(
    items: DataFrame, rule: LeakRule, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Compute each item's word hashes, BM25-weighted ``postings`` and score ``threshold``.

    The threshold is the lowest possible score for ``min_terms`` of the item's terms, so retrieval
    never misses a match that the rule would accept.
    """

    def tokenize_chunk(chunk: pa.RecordBatch) -> Columns:
        parts = [_hash_normalized_words(chunk[name]) for name in ("question", "answer")]
        terms = [hash_ngrams(part, rule.term_words) for part in parts]
        return chunk["item_id"], *[hashes.to_arrow() for hashes in (*parts, *terms)]

    array_fields = ", ".join(
        f"{name} array<long>" for name in ("question", "answer", "asked", "answered")
    )
    items = items.selectExpr(
        "bigint(item_id)", "string(question)", "string(answer)"
    ).distinct()
    items = materialize(
        map_chunks(items, tokenize_chunk, f"item_id long, {array_fields}")
        .selectExpr("item_id", "question", "answer", "concat(asked, answered) AS terms")
        .where("size(terms) > 0")
        .withColumn("item", monotonically_increasing_id())
    )
    n_items, mean_length = items.selectExpr(
        "count(*)", "coalesce(avg(size(terms)), 1)"
    ).first()
    postings = (
        items.select(
            "item", size("terms").alias("length"), explode("terms").alias("term")
        )
        .groupBy("item", "length", "term")
        .agg(count("*").alias("tf"))
    )
    idf = log1p((n_items - count("*") + 0.5) / (count("*") + 0.5))
    saturation = k1 * (1 - b + b * col("length") / mean_length)
    weight = col("idf") * col("tf") * (k1 + 1) / (col("tf") + saturation)
    min_score_sql = f"aggregate(slice(postings.weight, 1, {rule.min_terms}), 0D, (sum, w) -> sum + w)"
    posting = struct(weight.alias("weight"), "term")
    return (
        lookup(
            postings, postings.groupBy("term").agg(idf.alias("idf")), "term", "inner"
        )
        .groupBy("item")
        .agg(sort_array(collect_list(posting)).alias("postings"))
        .withColumn("threshold", expr(min_score_sql))
        .join(items.drop("terms"), "item")
    )


@dataclass(frozen=True)
class _Shard:
    """A subset of the items and its inverted index, with weights divided by each item's threshold."""

    items: pa.Table
    index: InvertedIndex

    @classmethod
    def of(cls, items: pa.Table) -> "_Shard":
        items = items.combine_chunks()
        item_indices = pc.list_parent_indices(items["postings"]).to_numpy()
        weights, terms = (
            field.to_numpy() for field in pc.list_flatten(items["postings"]).flatten()
        )
        index = InvertedIndex.of(
            terms, item_indices, weights / items["threshold"].to_numpy()[item_indices]
        )
        return cls(items.drop_columns("postings"), index)


def _search_chunk(chunk: pa.RecordBatch, shard: Broadcast, rule: LeakRule) -> Columns:
    """Query the index with every passage in the chunk and verify the retrieved candidates."""
    items = shard.value.items
    index = shard.value.index
    words = _hash_normalized_words(chunk["text"])
    stride = max(rule.passage_words // 2, 1)
    terms = hash_ngrams(words, rule.term_words)
    passage_offsets = np.concatenate([[0], np.cumsum(-(-terms.sizes // stride))])

    posting_list_ids = index.lists_of(terms.values)
    match_positions = np.flatnonzero(posting_list_ids >= 0)
    rows = np.searchsorted(terms.offsets, match_positions, "right") - 1
    last_passage = (match_positions - terms.offsets[rows]) // stride
    passages = passage_offsets[rows] + np.stack(
        [last_passage, np.maximum(last_passage - 1, 0)]
    )
    cursors = np.unique(passages * len(index.terms) + posting_list_ids[match_positions])
    passages, retrieved, scores = index.retrieve(*np.divmod(cursors, len(index.terms)))

    candidates = defaultdict(list)
    rows = np.searchsorted(passage_offsets, passages, "right") - 1
    for row, item, passage, score in zip(
        rows, retrieved, passages, scores, strict=True
    ):
        candidates[row, item].append(
            (score, int(passage - passage_offsets[row]) * stride)
        )

    leaks = []
    for (row, item), hits in candidates.items():
        question, answer = (
            items[name][item].values.tolist() for name in ("question", "answer")
        )
        window_size = 2 * stride + rule.term_words - 1
        hit_passages = {
            start: words[row][start : start + window_size].tolist() for _, start in hits
        }
        if evidence := _verify_leak(hit_passages, question, answer, rule):
            score = max(hits)[0] * items["threshold"][item].as_py()
            ids = chunk["doc_id"][row].as_py(), items["item_id"][item].as_py()
            leaks.append((*ids, score, *evidence))
    return [
        [leak[column] for leak in leaks]
        for column in range(_LEAKS_SCHEMA.count(",") + 1)
    ]


def _verify_leak(
    passages: dict[int, list[int]],
    question: list[int],
    answer: list[int],
    rule: LeakRule,
) -> tuple | None:
    """Return the overlaps, excerpt flag and word range if the item has leaked, otherwise None.

    ``passages`` maps each passage's start position to its word hashes.
    """

    def match_ngrams(part: list[int], n: int) -> tuple[set, dict]:
        """Return the part's n-grams and their matches, keyed by position in the document."""
        target_ngrams = set(_ngrams(part, n))
        return target_ngrams, {
            position: ngram
            for start, words in passages.items()
            for position, ngram in enumerate(_ngrams(words, n), start)
            if ngram in target_ngrams
        }

    overlaps = []
    all_terms = set()
    leaked_terms = set()
    positions = []
    for part in (question, answer):
        part_terms, matches = match_ngrams(part, min(rule.term_words, len(part)))
        overlaps.append(
            len(set(matches.values())) / len(part_terms) if part_terms else None
        )
        if len(part) >= rule.term_words:
            all_terms |= part_terms
            positions += matches
            if overlaps[-1] >= rule.min_overlap:
                leaked_terms.update(matches.values())
    has_excerpt = bool(match_ngrams(question + answer, rule.excerpt_words)[1])
    if has_excerpt or len(leaked_terms) >= min(rule.min_terms, len(all_terms)):
        return (
            *overlaps,
            has_excerpt,
            min(positions),
            max(positions) + rule.term_words - 1,
        )
    return None


def _ngrams(words: list[int], n: int) -> zip:
    return zip(*(words[shift:] for shift in range(n)), strict=False)
