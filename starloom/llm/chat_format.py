"""Deduplicate chat logs and render them as training text.

A chat service logs the full conversation with every reply, so most logged conversations are
prefixes of a longer one. A rolling hash identifies each prefix of turns, and an anti-join drops
conversations whose hash matches a prefix of another. That step uses only hashes; the text is
shuffled once, for rendering. Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    collect_set,
    concat,
    count,
    expr,
    isnull,
    length,
    lit,
    lower,
    nullif,
    replace,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from starloom.llm.corpus import DIGEST_COLUMNS, broadcast_if_small, digest
from starloom.operators.joins import anti_join
from starloom.operators.ordered import count_before, sum_before, with_running
from starloom.runtime.scratch import materialize, scratch_scope

UNKNOWN_ROLE = "unknown"

_BYTES_PER_SORT_KEY = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: ``start``, role, newline, text, ``end``, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    *,
    turns_per_part: int = 1000,
) -> DataFrame:
    """Render the conversations that are not a prefix of a longer one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Conversations are compared by their
    sequence of roles and texts, regardless of turn numbering. Among duplicates, the smallest
    ``conv_id`` is kept. Returns ``conv_id``, ``part``, the conversation's ``n_turns`` and
    ``n_copies``, the rendered ``text``, and ``trained_spans``: the 0-based ``start`` and ``end``
    character offsets of each reply, including its end token. Conversations with more than
    ``turns_per_part`` turns are split across rows; concatenate them by ``part`` for the full text.

    Roles are trimmed and lowercased; null or blank roles become "unknown". Null text becomes an
    empty string, and text is never truncated. Template tokens in the input are escaped by inserting
    a space. A null ``turn`` sorts last, ties are broken by content hash, and duplicate rows count
    once. Rows with a null ``conv_id`` are dropped, extra columns are ignored, and empty input
    produces empty output.
    """
    turns = _normalize_turns(turns)
    with scratch_scope(turns.sparkSession) as retain:
        turn_keys = materialize(turns.select("conv_id", "place").distinct())
        indexed_turns = with_running(
            turn_keys, ["conv_id"], ["place"], position=count_before()
        )
        indexed_turns = materialize(indexed_turns)
        conversations = retain(_drop_prefix_conversations(indexed_turns))
        overflow = retain(
            indexed_turns.where(F.col("position") >= turns_per_part).selectExpr(
                "conv_id", "place", f"position div {turns_per_part} AS part"
            )
        )
    parts = (
        turns.join(
            broadcast_if_small(overflow, _BYTES_PER_SORT_KEY),
            ["conv_id", "place"],
            "left",
        )
        .fillna({"part": 0})
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_set(struct("place", "role", "text"))).alias("turns"))
    )
    part_index = expr(f"explode(sequence(0L, (n_turns - 1) div {turns_per_part}))")
    template = template or ChatTemplate()
    return parts.join(
        conversations.withColumn("part", part_index), ["conv_id", "part"]
    ).select(
        *("conv_id", "part", "n_turns", "n_copies"),
        *_render_turns(F.col("turns"), template),
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    """Normalize roles and text, and add a ``place`` sort key that includes the content digest."""
    role = coalesce(nullif(lower(trim("role")), lit("")), lit(UNKNOWN_ROLE))
    text = coalesce(F.col("text").cast("string"), lit(""))
    sort_key = struct(isnull("turn").alias("unnumbered"), "turn", *digest(role, text))
    return turns.where("conv_id IS NOT NULL").select(
        "conv_id", sort_key.alias("place"), role.alias("role"), text.alias("text")
    )


def _drop_prefix_conversations(indexed_turns: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies``, excluding prefixes of longer conversations.

    A prefix hash is the exact sum of its turns' hashes, each salted with the turn's position.
    Extending it takes one addition, and very long conversations can be summed in chunks.
    """
    hashes = digest("position", *[F.col("place")[name] for name in DIGEST_COLUMNS])
    terms = dict(
        zip(DIGEST_COLUMNS, (col.cast("decimal(20)") for col in hashes), strict=True)
    )
    hash_casts = {name: F.col(name).cast("decimal(38)") for name in DIGEST_COLUMNS}

    prefix_sums = {name: sum_before(term) for name, term in terms.items()}
    prefixes = with_running(
        indexed_turns, ["conv_id"], ["position"], **prefix_sums
    ).where("position > 0")
    conversations = (
        indexed_turns.groupBy("conv_id")
        .agg(
            count("*").alias("n_turns"),
            *[F.sum(terms[name]).alias(name) for name in DIGEST_COLUMNS],
        )
        .groupBy("n_turns", *DIGEST_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
    )
    conversations = conversations.withColumns(hash_casts)
    prefixes = prefixes.withColumns(hash_casts)
    return anti_join(conversations, prefixes, DIGEST_COLUMNS).drop(*DIGEST_COLUMNS)


def _render_turns(turns: Column, template: ChatTemplate) -> list[Column]:
    def escape_special_tokens(text: Column) -> Column:
        for token in (template.start, template.end):
            text = replace(text, lit(token), lit(f"{token[:1]} {token[1:]}"))
        return text

    def render_header(turn: Column) -> Column:
        return concat(lit(template.start), escape_special_tokens(turn.role), lit("\n"))

    def render_body(turn: Column) -> Column:
        return concat(escape_special_tokens(turn.text), lit(template.end))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.length + length(render_header(turn))
        end = start + length(render_body(turn))
        extended = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn.role == template.trained_role, extended).otherwise(acc.spans)
        return struct((end + 1).alias("length"), spans.alias("spans"))

    lines = transform(
        turns, lambda turn: concat(render_header(turn), render_body(turn), lit("\n"))
    )
    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_acc = struct(lit(0).alias("length"), empty_spans.alias("spans"))
    return [
        array_join(lines, "").alias("text"),
        aggregate(turns, initial_acc, accumulate_spans).spans.alias("trained_spans"),
    ]
