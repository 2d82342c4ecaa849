"""Invertible Bloom lookup tables (IBLTs; Goodrich and Mitzenmacher, 2011), vectorized over sets.

A table has one row of cells per hash function, and each element is inserted into one cell per row.
A cell stores two sums modulo 2**64: one of its elements, and one of their packed count-checksums
(a 32-bit checksum in the high bits and a count of 1 in the low bits). Subtracting two tables
cancels their common elements. An array of tables has shape (sets, cells, 2).
"""

import numpy as np

from starloom.llm.words import Ragged, mix64

HASH_FUNCTIONS = 4

_SEEDS = mix64(np.arange(1, HASH_FUNCTIONS + 1, dtype=np.uint64))


def build_iblts(sets: Ragged, n_cells: int) -> np.ndarray:
    """Build an IBLT with ``n_cells`` cells for each set of unsigned 64-bit elements."""
    if n_cells < 1 or n_cells % HASH_FUNCTIONS:
        raise ValueError(
            f"the number of cells must be a positive multiple of {HASH_FUNCTIONS}"
        )
    tables = np.zeros((len(sets), n_cells, 2), np.uint64)
    _apply(np.add, tables, sets.rows, sets.values)
    return tables


def peel_iblts(differences: np.ndarray) -> tuple[Ragged, Ragged, np.ndarray]:
    """Decode IBLT differences by peeling.

    Returns the elements only in the first set, those only in the second, and whether each table
    was fully decoded.

    A cell is pure (holds one element) if its count-checksum matches its element sum. Removing that
    element may make other cells pure. This repeats until the table is empty or no cell is pure.
    """
    tables = differences.copy()
    decoded = {np.subtract: [], np.add: []}
    for _ in range(tables.shape[1]):
        for inverse_op, pairs in decoded.items():
            signed = tables if inverse_op is np.subtract else -tables
            rows, cells = np.nonzero(
                signed[..., 1] == _compute_count_checksums(signed[..., 0])
            )
            pairs.append(_deduplicate_pairs(rows, signed[rows, cells, 0]))
            _apply(inverse_op, tables, *pairs[-1])
        if not any(len(pairs[-1][0]) for pairs in decoded.values()):
            break
    set_differences = []
    for pairs in decoded.values():
        rows, elements = _deduplicate_pairs(
            *map(np.concatenate, zip(*pairs, strict=True))
        )
        set_differences.append(
            Ragged(elements, np.searchsorted(rows, np.arange(len(tables) + 1)))
        )
    return *set_differences, ~tables.any(axis=(1, 2))


def _compute_count_checksums(elements: np.ndarray) -> np.ndarray:
    return mix64(elements) << 32 | 1


def _apply(
    operation: np.ufunc, tables: np.ndarray, rows: np.ndarray, elements: np.ndarray
) -> None:
    width = tables.shape[1] // HASH_FUNCTIONS
    sums = tables.reshape(-1)
    count_checksums = _compute_count_checksums(elements)
    for hash_idx, seed in enumerate(_SEEDS):
        columns = (mix64(elements ^ seed) % width).astype(np.int64)
        indices = 2 * ((rows * HASH_FUNCTIONS + hash_idx) * width + columns)
        operation.at(sums, indices, elements)
        operation.at(sums, indices + 1, count_checksums)


def _deduplicate_pairs(
    rows: np.ndarray, elements: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((elements, rows))
    rows, elements = rows[order], elements[order]
    is_first = np.ones(len(rows), bool)
    is_first[1:] = (rows[1:] != rows[:-1]) | (elements[1:] != elements[:-1])
    return rows[is_first], elements[is_first]
