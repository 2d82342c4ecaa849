"""Exact edit distance self-join that uses blocking to avoid comparing all pairs.

If a string is split into ``k + 1`` segments, ``k`` edits leave at least one intact, at nearly the
same position in the other string (Li, Deng, Wang and Feng, "Pass-Join", 2011). Segments therefore
serve as blocking keys. A frequent segment, such as a city name, produces an oversized block.
Matching strings must still be similar with that segment removed, so the block is recursively split
on the remainders until every block is small. Edit positions and string lengths are unrestricted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    least,
    length,
    levenshtein,
    lit,
    nullif,
    reverse,
    split,
    zip_with,
)

from starloom.operators.frames import union_all
from starloom.operators.joins import lookup
from starloom.runtime.scratch import materialize

# Compare a block pairwise once its anchor or probe side has at most this many strings. That many
# comparisons per string cost about as much as one more split.
SMALL_BLOCK_THRESHOLD = 32


def find_similar_pairs(
    texts: DataFrame, max_edits: int, small_side: int = SMALL_BLOCK_THRESHOLD
) -> DataFrame:
    """Return the pairs ``id_a < id_b`` whose Levenshtein ``distance`` is at most ``max_edits``.

    ``texts`` has two columns: a unique id and a string. Deduplicate the strings beforehand.
    """
    texts = materialize(texts.toDF("id", "text"))
    candidates = []
    pending_blocks = _block_by_length(texts, max_edits)
    while True:
        blocks = materialize(
            _flag_small_blocks(
                _block_by_segment(pending_blocks, max_edits), max_edits, small_side
            )
        )
        candidates.append(_compare_within_blocks(blocks.where("is_small"), max_edits))
        if blocks.where("NOT is_small").isEmpty():
            break
        pending_blocks = _strip_common_affixes(blocks.where("NOT is_small"))

    pairs = lookup(
        union_all(candidates).distinct(), texts.toDF("id_a", "text_a"), "id_a", "inner"
    )
    pairs = lookup(pairs, texts.toDF("id_b", "text_b"), "id_b", "inner")
    distance = levenshtein("text_a", "text_b", max_edits)
    return pairs.select("id_a", "id_b", distance.alias("distance")).where(
        "distance >= 0"
    )


def _block_by_length(texts: DataFrame, max_edits: int) -> DataFrame:
    """Build initial blocks of equal-length anchors and probes up to ``max_edits`` longer."""
    roles = ", ".join(
        ["true, 0", *(f"false, {extra}" for extra in range(max_edits + 1))]
    )
    return texts.selectExpr(
        "id", "text AS rest", f"stack({max_edits + 2}, {roles}) AS (is_anchor, extra)"
    ).withColumn("block", expr("bigint(length(rest) - extra)"))


def _block_by_segment(blocks: DataFrame, max_edits: int) -> DataFrame:
    """Split blocks by each anchor segment and remove that segment from the strings.

    Probes are expanded to every offset at which the segment could be the first unedited one.
    """
    num_segments = max_edits + 1
    remaining_edits = f"({max_edits} - part)"
    shifts = f"sequence(greatest(-part, extra - {remaining_edits}), least(part, extra + {remaining_edits}))"
    return (
        blocks.withColumn("span", expr("length(rest) - extra"))
        .withColumn("part", explode(lit(list(range(num_segments)))))
        .withColumn("shift", expr(f"explode(if(is_anchor, array(0), {shifts}))"))
        .withColumns(
            {
                "start": expr(f"int(part * span div {num_segments}) + shift"),
                "width": expr(
                    f"int((part + 1) * span div {num_segments} - part * span div {num_segments})"
                ),
            }
        )
        .where("start >= 0 AND start + width <= span + extra")
        .selectExpr(
            "xxhash64(block, part, substr(rest, start + 1, width)) AS block",
            "id",
            "is_anchor",
            "extra",
            "span - width AS span",
            "left(rest, start) || substr(rest, start + width + 1) AS rest",
        )
    )


def _flag_small_blocks(blocks: DataFrame, max_edits: int, small_side: int) -> DataFrame:
    """Keep blocks with a candidate pair, setting ``is_small`` if they need no further split."""
    min_side_count = least(count_if("is_anchor"), count_if(~col("is_anchor")))
    block_flags = blocks.groupBy("block").agg(
        ((min_side_count > 0) & (F.min("id") < F.max("id"))).alias("has_pair"),
        ((min_side_count <= small_side) | (F.min("span") <= max_edits)).alias(
            "is_small"
        ),
    )
    return lookup(
        blocks, block_flags.where("has_pair").drop("has_pair"), "block", "inner"
    )


def _compare_within_blocks(blocks: DataFrame, max_edits: int) -> DataFrame:
    anchors = blocks.where("is_anchor").selectExpr(
        "block", "id AS anchor_id", "rest AS anchor"
    )
    # Equal-length strings appear as both anchor and probe, so compare in one direction only.
    is_match = expr(
        f"if(extra > 0 OR anchor_id < id, levenshtein(anchor, rest, {max_edits}) >= 0, false)"
    )
    return lookup(
        blocks.where("NOT is_anchor"), anchors, "block", "inner", is_match
    ).selectExpr("least(id, anchor_id) AS id_a", "greatest(id, anchor_id) AS id_b")


def _strip_common_affixes(blocks: DataFrame) -> DataFrame:
    """Strip each block's common prefix and suffix, which preserves edit distances."""
    prefix_len = _common_prefix_length(col("rest"))
    suffix_len = least(
        _common_prefix_length(reverse("rest")), F.min("span") - prefix_len
    )
    affix_lengths = blocks.groupBy("block").agg(
        prefix_len.alias("head"), suffix_len.alias("tail")
    )
    strip_expr = "substr(rest, head + 1, length(rest) - head - tail) AS rest"
    return lookup(blocks, affix_lengths, "block", "inner").selectExpr(
        "block", "id", "is_anchor", "extra", strip_expr
    )


def _common_prefix_length(text: Column) -> Column:
    """Compute a group's common prefix length from its lexicographic minimum and maximum."""
    min_text, max_text = F.min(text), F.max(text)
    matches = zip_with(
        split(min_text, ""), split(max_text, ""), lambda a, b: a.eqNullSafe(b)
    )
    mismatch_pos = nullif(array_position(matches, False), lit(0))
    return coalesce(mismatch_pos - 1, length(min_text)).cast("int")
