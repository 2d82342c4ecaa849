"""Threshold retrieval from an inverted index using block-max WAND (Ding and Suel, 2011).

Cursors for all queries in a chunk advance in lockstep, so each step is a few vectorized operations.
"""

from dataclasses import dataclass

import numpy as np

POSTINGS_PER_BLOCK = 32

# The score threshold is 1, minus a tolerance for floating-point rounding error.
_THRESHOLD_FACTOR = 1 - 1e-6


@dataclass(frozen=True)
class InvertedIndex:
    """Concatenated posting lists, each sorted by item and ending in the sentinel ``n_items``."""

    n_items: int
    terms: np.ndarray
    list_max: np.ndarray
    keys: np.ndarray
    weights: np.ndarray
    block_last_keys: np.ndarray
    block_max: np.ndarray

    @classmethod
    def of(
        cls, terms: np.ndarray, items: np.ndarray, weights: np.ndarray
    ) -> "InvertedIndex":
        """Build an index from one or more postings with 0-based item ids."""
        n_items = int(items.max()) + 1
        vocabulary, list_ids = np.unique(terms, return_inverse=True)
        list_bases = np.arange(len(vocabulary)) * (n_items + 1)
        keys = np.concatenate([list_bases[list_ids] + items, list_bases + n_items])
        order = np.argsort(keys)
        keys = keys[order]
        weights = np.concatenate([weights, np.zeros(len(vocabulary))])[order]

        list_starts = np.searchsorted(keys, list_bases)
        offsets = np.arange(len(keys)) - list_starts[keys // (n_items + 1)]
        block_starts = np.flatnonzero(offsets % POSTINGS_PER_BLOCK == 0)
        return cls(
            n_items=n_items,
            terms=vocabulary,
            list_max=np.maximum.reduceat(weights, list_starts),
            keys=keys,
            weights=weights,
            block_last_keys=keys[np.append(block_starts[1:], len(keys)) - 1],
            block_max=np.maximum.reduceat(weights, block_starts),
        )

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's posting list id, or -1 if the term is not indexed."""
        indices = np.searchsorted(self.terms, terms).clip(max=len(self.terms) - 1)
        return np.where(self.terms[indices] == terms, indices, -1)

    def retrieve(
        self, queries: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return query, item and score arrays for matches whose term weights sum to at least 1.

        The arguments are parallel arrays with one unique (query, posting list) pair per cursor.
        """
        stride = self.n_items + 1
        results = [(queries[:0], list_ids[:0], self.weights[:0])]
        items = self.keys[self._seek(list_ids, 0)] % stride
        while len(queries):
            order = np.lexsort((items, queries))
            queries = queries[order]
            list_ids = list_ids[order]
            items = items[order]
            is_query_start = np.diff(queries, prepend=-1) != 0
            starts = np.flatnonzero(is_query_start)
            query_idx = np.cumsum(is_query_start) - 1

            # The pivot is the first item whose cumulative score upper bound reaches the threshold.
            upper_bounds = np.cumsum(self.list_max[list_ids])
            upper_bounds -= (upper_bounds[starts] - self.list_max[list_ids[starts]])[
                query_idx
            ]
            pivot_candidates = np.where(
                upper_bounds >= _THRESHOLD_FACTOR, items, self.n_items
            )
            pivots = np.minimum.reduceat(pivot_candidates, starts)
            pivot = pivots[query_idx]
            up_to_pivot = items <= pivot

            # Score the pivot only if its block-max upper bound also reaches the threshold.
            blocks = np.searchsorted(self.block_last_keys, list_ids * stride + pivot)
            can_match = (
                np.add.reduceat(self.block_max[blocks] * up_to_pivot, starts)
                >= _THRESHOLD_FACTOR
            )
            to_score = up_to_pivot & can_match[query_idx]
            indices = self._seek(list_ids[to_score], pivot[to_score])
            on_pivot = self.keys[indices] % stride == pivot[to_score]
            scores = np.bincount(
                query_idx[to_score], self.weights[indices] * on_pivot, len(starts)
            )
            hits = scores >= _THRESHOLD_FACTOR
            results.append((queries[starts[hits]], pivots[hits], scores[hits]))

            # Otherwise skip ahead: the bound is constant until a block ends or another list enters.
            boundaries = np.where(
                up_to_pivot, self.block_last_keys[blocks] % stride + 1, items
            )
            targets = np.where(
                can_match, pivots + 1, np.minimum.reduceat(boundaries, starts)
            )[query_idx]
            active = (targets < self.n_items) & (items < self.n_items)
            queries = queries[active]
            list_ids = list_ids[active]
            items = (
                self.keys[self._seek(list_ids, np.maximum(items, targets)[active])]
                % stride
            )
        return tuple(np.concatenate(column) for column in zip(*results, strict=True))

    def _seek(self, list_ids: np.ndarray, items: np.ndarray | int) -> np.ndarray:
        """Return the index of each list's first posting at or after the given item."""
        return np.searchsorted(self.keys, list_ids * (self.n_items + 1) + items)
