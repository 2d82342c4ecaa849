"""Best-fit bin packing of pieces into sequences, in bulk-synchronous steps.

A gap is the unused space at the end of a sequence. Each step processes all pending pieces and all
gaps at once:

1. Range-sort pieces and gaps together by descending size, with gaps before pieces of equal size.
   A piece's best fit is then the nearest preceding gap.
2. Resolve contention for a gap by rank, with the remaining pieces falling back to the next larger
   gaps. This is bracket matching, where gaps open and pieces close. A row's nesting depth is
   derived from its rank, so each depth can be processed independently on any executor.
3. Assign offsets to the matched pieces and shrink the gaps.

Only the counts per size, at most twice the capacity in rows, are collected to the driver. They give
a lower bound on the number of new sequences needed, and only that many are opened. About ten steps
suffice at any scale.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from starloom.operators.frames import literal_frame, union_all
from starloom.operators.ordered import with_row_number
from starloom.runtime.scratch import materialize, scratch_scope

# Open new sequences only for pieces within this factor of the longest one; defer the rest.
_OPENING_RANGE = 4
_KEY_COLUMN_TYPES = ("int", "bigint", "string")
_SIZE_CLASS_SCHEMA = "is_gap boolean, size int, n_slots int, others_before long"


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, aiming for the fewest sequences.

    ``pieces`` must have a ``length`` column. Existing ``sequence_id`` and ``offset`` columns are
    replaced, and all others are passed through. Pieces are contiguous from offset 0, and no
    sequence exceeds ``capacity``. Ties in length are broken by a hash of the integer and string
    columns, so the result does not depend on partitioning. Duplicate rows are separate pieces.
    A piece whose length is null, below 1 or above the capacity gets nulls. Empty input gives
    empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    key_columns = [
        pieces[i]
        for i, (_, dtype) in enumerate(pieces.dtypes)
        if dtype in _KEY_COLUMN_TYPES
    ]
    pieces_with_id = materialize(
        pieces.select(
            monotonically_increasing_id().alias("id"),
            xxhash64("length", *key_columns).alias("tie"),
            when(col("length").between(1, capacity), col("length").cast("int")).alias(
                "size"
            ),
            struct("*").alias("piece"),
        )
    )
    with scratch_scope(pieces.sparkSession) as keep:
        pending = pieces_with_id.where("size IS NOT NULL").select("id", "tie", "size")
        placements = keep(_place_pieces(pending, capacity))
    return pieces_with_id.join(placements, "id", "left").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Combine pieces into one row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed_pieces.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


@dataclass(frozen=True)
class _Census:
    """Histograms of pending pieces and gaps, indexed by size up to the capacity."""

    pieces: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, state: DataFrame, capacity: int) -> "_Census":
        counts = np.zeros((2, capacity + 1), np.int64)
        for is_gap, size, count in state.groupBy("is_gap", "size").count().collect():
            counts[int(is_gap), size] = count
        return cls(*counts)

    def sequences_needed(self) -> int:
        """Return a lower bound on new sequences for the longest pieces, by total size and count."""
        capacity = len(self.pieces) - 1
        lengths = np.flatnonzero(self.pieces)
        cumulative_pieces = _reverse_cumsum(self.pieces)
        cumulative_gaps = _reverse_cumsum(self.gaps)
        cumulative_excess = _reverse_cumsum(
            (self.pieces - self.gaps) * np.arange(capacity + 1)
        )
        lower_bound = 0
        for length in lengths[lengths * _OPENING_RANGE > lengths[-1]]:
            n_overflow = (
                cumulative_pieces[length] - cumulative_gaps[length::length].sum()
            )
            count_bound = -(-n_overflow // (capacity // length))
            lower_bound = max(
                lower_bound, count_bound, -(-cumulative_excess[length] // capacity)
            )
        return int(lower_bound)

    def size_classes(self) -> list[dict]:
        """Return one record per distinct piece size and gap size.

        ``n_slots`` is the number of rows each piece or gap occupies in the sort order, and
        ``others_before`` is the number of preceding rows of the other kind. A gap gets one slot
        for each piece it is guaranteed to hold, limited by the pieces available. Gaps too small
        for any pending piece are omitted.
        """
        slots = np.zeros_like(self.gaps)
        max_piece_size = n_unassigned = n_eligible = 0
        for size in np.flatnonzero(self.pieces + self.gaps):
            if self.pieces[size]:
                n_eligible += self.pieces[size]
                max_piece_size, n_unassigned = size, n_eligible
            if self.gaps[size] and max_piece_size:
                slots[size] = np.clip(
                    -(-n_unassigned // self.gaps[size]), 1, size // max_piece_size
                )
                n_unassigned -= slots[size] * self.gaps[size]
        kinds = (
            (False, np.sign(self.pieces), _reverse_cumsum(slots * self.gaps)),
            (True, slots, _reverse_cumsum(self.pieces) - self.pieces),
        )
        return [
            dict(
                is_gap=is_gap,
                size=size,
                n_slots=int(slot_counts[size]),
                others_before=int(others_before[size]),
            )
            for is_gap, slot_counts, others_before in kinds
            for size in np.flatnonzero(slot_counts).tolist()
        ]


def _reverse_cumsum(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts[::-1])[::-1]


def _place_pieces(pending: DataFrame, capacity: int) -> DataFrame:
    """Return the ``sequence_id`` and ``offset`` of each pending piece, keyed by ``id``."""
    spark = pending.sparkSession
    state = pending.withColumn("is_gap", lit(False))
    placements = [
        state.selectExpr("id", "id AS sequence_id", "id AS offset").where("false")
    ]
    n_sequences = 0
    while (size_counts := _Census.of(state, capacity)).pieces.any():
        size_counts.gaps[capacity] += (n_new := size_counts.sequences_needed())
        new_gaps = spark.range(n_sequences, n_sequences + n_new).selectExpr(
            "id", "id AS tie", f"{capacity} AS size", "true AS is_gap"
        )
        n_sequences += n_new
        step_result = materialize(
            _fill_gaps(
                _match_pieces_to_gaps(state.unionByName(new_gaps), size_counts),
                capacity,
            )
        )
        placements.append(
            step_result.where("offset IS NOT NULL").select(
                "id", "sequence_id", "offset"
            )
        )
        state = step_result.where("offset IS NULL AND size > 0").select(*state.columns)
    return union_all(placements)


def _match_pieces_to_gaps(state: DataFrame, size_counts: _Census) -> DataFrame:
    """Return gaps and pieces, each piece with its matched gap's ``sequence_id`` and ``room``."""
    schema = StructType.fromDDL(_SIZE_CLASS_SCHEMA)
    size_classes = literal_frame(state.sparkSession, size_counts.size_classes(), schema)
    slots = state.join(broadcast(size_classes), ["is_gap", "size"]).withColumn(
        "slot", explode(sequence(lit(1), "n_slots"))
    )
    sort_keys = [desc("size"), desc("is_gap"), "tie", "id", "slot"]
    ranked = with_row_number(slots.drop("n_slots"), sort_keys, "rank")
    depth = expr("IF(is_gap, rank - 2 * others_before, 2 * others_before - rank + 1)")
    gap = expr("IF(is_gap, struct(id AS sequence_id, size AS room), NULL)")
    # Within each depth, gaps and pieces alternate, with at most one of each per size.
    matched_gap = coalesce(
        gap, lag(gap).over(Window.partitionBy(depth).orderBy("rank"))
    )
    return (
        ranked.withColumn("gap", matched_gap)
        .where("slot = 1")
        .select(*state.columns, "rank", "gap.*")
    )


def _fill_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign each matched piece an ``offset`` and subtract its size from its gap."""
    unmatched_id = when(col("sequence_id").isNull(), col("id"))
    sequence_window = Window.partitionBy("sequence_id", unmatched_id).orderBy(
        "is_gap", "rank"
    )
    used_space = F.sum(expr("IF(is_gap, 0, size)")).over(sequence_window)
    return matched.withColumn("free", col("room") - used_space).selectExpr(
        *("id", "tie", "is_gap", "sequence_id"),
        "IF(is_gap, int(free), size) AS size",
        f"IF(is_gap, NULL, {capacity} - free - size) AS offset",
    )
