"""Pseudonymize PII with surrogates that are consistent across a corpus.

All mentions of an entity get the same surrogate regardless of case or digit grouping, which
preserves references between them. Distinct entities get distinct surrogates, and no surrogate
collides with a real value in the corpus. Both constraints are enforced by distributed joins on the
distinct entities, without collecting them to one node.
"""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    min_by,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
)

from starloom.llm.corpus import broadcast_if_small, select_document_texts
from starloom.llm.pii_entities import PII_PREFILTER_PATTERN, Mention, find_mentions
from starloom.llm.pii_surrogates import generate_surrogate, match_mention_format
from starloom.llm.tasks import Columns, map_chunks
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup
from starloom.runtime.scratch import materialize, scratch_scope

MAX_ATTEMPTS = 255

_ENTITY_KEYS = ["kind", "value"]
_SURROGATE_KEYS = ["kind", "surrogate"]
_BYTES_PER_EDIT = 64


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """Return each document's pseudonymized ``text``, with ``n_entities`` and ``entities``.

    Replaces emails, phone numbers, card and bank account numbers, social security numbers, IP
    addresses, secrets and person names. ``entities`` lists the ``kind``, ``start`` and ``end`` of
    each surrogate, using zero-based character offsets into the new text. Original values are not
    included in the output, and scratch files containing them are deleted before this returns.
    Surrogates are deterministic for a given corpus and ``secret``; without the secret they reveal
    only the format of the originals.

    Texts without PII, including null and empty texts, are unchanged. Long texts are never
    truncated. Rows with a null ``doc_id`` are dropped, duplicate ids count once, other columns are
    ignored, and empty input gives empty output.
    """
    if not secret:
        raise ValueError("surrogates need a secret")
    docs = select_document_texts(docs)
    with scratch_scope(docs.sparkSession) as keep:
        schema = "doc_id long, start int, end int, kind string, value string"
        mentions = materialize(map_chunks(docs, _detect_mentions, schema))
        surrogates = assign_surrogates(mentions.select(*_ENTITY_KEYS), secret)
        edit = struct("start", "end", *_SURROGATE_KEYS)
        edits = keep(
            lookup(mentions, surrogates, _ENTITY_KEYS, "inner")
            .groupBy("doc_id")
            .agg(sort_array(collect_list(edit)).alias("edits"))
        )
    row_bytes = size("edits") * _BYTES_PER_EDIT + octet_length(
        array_join("edits.surrogate", "")
    )
    return map_chunks(
        docs.join(broadcast_if_small(edits, row_bytes), "doc_id", "left"),
        _rewrite,
        "doc_id long, text string, n_entities int,"
        " entities array<struct<kind: string, start: int, end: int>>",
    )


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Assign each (``kind``, ``value``) pair a ``surrogate`` that is unique within its kind.

    A surrogate never equals a real value of the same kind. Each entity selects its first available
    candidate. On a collision, the smallest value wins and the others retry with more candidates.
    """
    pending = materialize(entities.distinct())
    real_values = pending.withColumn("surrogate", col("value"))
    assignments = [real_values.where("false")]
    attempts = range(1)
    while not pending.isEmpty():
        if attempts.start >= MAX_ATTEMPTS:
            raise RuntimeError(
                f"no surrogates are left for the kind {pending.first().kind}"
            )
        candidates = map_chunks(
            pending,
            partial(_generate_candidates, secret=secret, attempts=attempts),
            "kind string, value string, proposals array<string>",
        ).select(*_ENTITY_KEYS, posexplode("proposals").alias("attempt", "surrogate"))
        first_available = (
            candidates.join(
                union_all([real_values, *assignments]), _SURROGATE_KEYS, "left_anti"
            )
            .groupBy(*_ENTITY_KEYS)
            .agg(min_by("surrogate", "attempt").alias("surrogate"))
        )
        assignments.append(
            materialize(
                first_available.groupBy(*_SURROGATE_KEYS).agg(
                    F.min("value").alias("value")
                )
            )
        )
        pending = materialize(pending.join(assignments[-1], _ENTITY_KEYS, "left_anti"))
        attempts = range(attempts.stop, max(2 * attempts.stop + 1, 15))
    return union_all(assignments)


def _detect_mentions(chunk: pa.RecordBatch) -> Columns:
    candidate_docs = chunk.filter(
        pc.match_substring_regex(chunk["text"], PII_PREFILTER_PATTERN)
    ).to_pylist()
    rows = [
        (doc["doc_id"], *mention)
        for doc in candidate_docs
        for mention in find_mentions(doc["text"])
    ]
    return [[row[column] for row in rows] for column in range(1 + len(Mention._fields))]


def _generate_candidates(
    chunk: pa.RecordBatch, secret: str, attempts: range
) -> Columns:
    candidates = [
        [
            generate_surrogate(secret, entity["kind"], entity["value"], attempt)
            for attempt in attempts
        ]
        for entity in chunk.to_pylist()
    ]
    return chunk["kind"], chunk["value"], candidates


def _rewrite(chunk: pa.RecordBatch) -> Columns:
    rewritten = map(_apply_edits, chunk["text"].to_pylist(), chunk["edits"].to_pylist())
    texts, entities = map(list, zip(*rewritten, strict=True))
    return chunk["doc_id"], texts, list(map(len, entities)), entities


def _apply_edits(
    text: str | None, edits: list[dict] | None
) -> tuple[str | None, list[tuple]]:
    if not edits:
        return text, []
    parts = []
    entities = []
    input_offset = 0
    output_offset = 0
    for edit in edits:
        start = edit["start"]
        end = edit["end"]
        kind = edit["kind"]
        parts += text[input_offset:start], match_mention_format(
            text[start:end], kind, edit["surrogate"]
        )
        input_offset = end
        output_offset = output_offset + len(parts[-2]) + len(parts[-1])
        entities.append((kind, output_offset - len(parts[-1]), output_offset))
    return "".join(parts) + text[input_offset:], entities
