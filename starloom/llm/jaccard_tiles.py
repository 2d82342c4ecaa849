"""Per-tile step of the Jaccard join: filter group pairs, expand them and verify their members."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.tasks import Columns

TILE_RESULT_SCHEMA = "node long, root long, n_links long"

_CELLS_PER_SLAB = 2**22


@dataclass(frozen=True)
class Threshold:
    """A Jaccard similarity threshold, stored as a fraction to avoid rounding errors."""

    numerator: int
    denominator: int

    def is_met(self, overlap, size, other_size):
        """Check whether the overlap and set sizes meet the threshold. Accepts arrays or Columns."""
        return (
            overlap * (self.numerator + self.denominator)
            >= (size + other_size) * self.numerator
        )


def verify_tile(tile: pa.Table, threshold: Threshold) -> Columns:
    """Find the links between two blocks of sets, or within one block.

    Instead of individual links, returns one row per linked ``node`` with the ``root`` of its
    component within the tile and the number of documents represented by its neighbours.
    """
    sizes = tile["n_shingles"].to_numpy()
    sets = tile["shared"].combine_chunks()
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == tile[side][0].as_py())
        for side in "ab"
    )
    candidates = _build_candidate_mask(tile, left, right, threshold) & (
        left[:, None] != right
    )
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(left, right)] = candidates

    left = left[candidates.any(axis=1)]
    right = right[candidates.any(axis=0)]
    overlaps = _compute_intersection_sizes(sets.take(left), sets.take(right))
    adjacency[np.ix_(left, right)] &= threshold.is_met(
        overlaps, sizes[left, None], sizes[right]
    )
    adjacency |= adjacency.T

    linked_rows = np.flatnonzero(adjacency.any(axis=1))
    nodes = tile["node"].to_numpy()
    n_links = np.einsum(
        "ij,j->i", adjacency[linked_rows], tile["n_documents"].to_numpy()
    )
    return (
        nodes[linked_rows],
        nodes[_find_component_roots(adjacency, linked_rows)[linked_rows]],
        n_links,
    )


def _build_candidate_mask(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, threshold: Threshold
) -> np.ndarray:
    """Build a mask of candidate member pairs, evaluated once per group pair and then expanded.

    A group pair passes if its prefixes intersect and the upper bound on its overlap meets the
    threshold. Beyond the prefix that ends first, only that set's suffix can add to the overlap.
    """
    groups = tile["group_id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    prefixes = tile["prefix"].combine_chunks()
    n_shared = pc.list_value_length(tile["shared"]).to_numpy()
    n_suffix = n_shared - pc.list_value_length(prefixes).to_numpy()

    def deduplicate_by_group(members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, first_indices, inverse = np.unique(
            groups[members], return_index=True, return_inverse=True
        )
        return members[first_indices], inverse

    (a, left_inverse), (b, right_inverse) = deduplicate_by_group(
        left
    ), deduplicate_by_group(right)
    prefix_overlap = _compute_intersection_sizes(prefixes.take(a), prefixes.take(b))
    max_overlap = np.minimum(
        prefix_overlap + np.maximum.outer(n_suffix[a], n_suffix[b]),
        np.minimum.outer(n_shared[a], n_shared[b]),
    )
    group_mask = (prefix_overlap > 0) & threshold.is_met(
        max_overlap, sizes[a, None], sizes[b]
    )
    return group_mask[np.ix_(left_inverse, right_inverse)]


def _compute_intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise set intersection sizes by multiplying incidence matrices."""
    values = pc.unique(left.flatten())
    common = values.filter(pc.is_in(values, right.flatten()))
    width = min(_CELLS_PER_SLAB // max(len(left), len(right), 1), len(common)) or 1

    def iter_incidence_slices(sets: pa.ListArray):
        rows = pc.list_parent_indices(sets).to_numpy()
        columns = pc.index_in(sets.flatten(), common).fill_null(-1).to_numpy()
        for start in range(0, len(common), width):
            in_slice = (columns >= start) & (columns < start + width)
            incidence = np.zeros((len(sets), width), np.float32)
            incidence[rows[in_slice], columns[in_slice] - start] = 1
            yield incidence

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for left_slice, right_slice in zip(
        iter_incidence_slices(left), iter_incidence_slices(right), strict=True
    ):
        overlaps += (left_slice @ right_slice.T).astype(np.int64)
    return overlaps


def _find_component_roots(adjacency: np.ndarray, start_nodes: np.ndarray) -> np.ndarray:
    """Label each node reachable from ``start_nodes`` with its component's root, using BFS."""
    roots = np.full(len(adjacency), -1)
    for start in start_nodes:
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
