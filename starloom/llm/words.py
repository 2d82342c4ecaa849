"""Vectorized 64-bit hashing of words and word n-grams, without a Python object per word."""

import string
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    source = string.ascii_uppercase + separators
    return bytes.maketrans(
        source.encode(), string.ascii_lowercase.ljust(len(source)).encode()
    )


_NOT_ALPHANUMERIC = "".join(char for char in map(chr, range(128)) if not char.isalnum())

WHITESPACE_BYTE_MAP = _build_translation_table(string.whitespace)
ALPHANUMERIC_BYTE_MAP = _build_translation_table(_NOT_ALPHANUMERIC)
ALPHABETIC_BYTE_MAP = _build_translation_table(_NOT_ALPHANUMERIC + string.digits)


@dataclass(frozen=True)
class Ragged:
    """A ragged array with one row per text. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values with a boolean mask."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select rows by index."""
        sizes = self.sizes[rows]
        indices = np.repeat(self.offsets[rows], sizes) + positions_in_runs(sizes)
        return Ragged(self.values[indices], np.concatenate([[0], np.cumsum(sizes)]))

    def distinct(self) -> "Ragged":
        """Return the sorted, deduplicated values of each row."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in range(len(self)):
            sorted_rows[row].sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1])

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow array with one list per row."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Apply NFKC normalization and case folding, and replace non-ASCII punctuation with spaces.

    In scripts written without spaces, each character becomes a separate word.
    """
    folded = [
        unicodedata.normalize("NFKC", text or "").casefold()
        for text in texts.to_pylist()
    ]
    cleaned = pc.replace_substring_regex(
        pa.array(folded, pa.string()), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    return pc.replace_substring_regex(
        cleaned, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
    )


def to_padded_bytes(texts: pa.Array, byte_map: bytes) -> Ragged:
    """Return each text's translated UTF-8 bytes, padded with spaces. Null is treated as empty."""
    padded = pc.binary_join_element_wise("", texts.cast(pa.string()).fill_null(""), " ")
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(padded).to_numpy())])
    content = padded.buffers()[2][: offsets[-1]].to_pybytes().translate(byte_map)
    return Ragged(np.frombuffer(content + b" " * 8, np.uint8), offsets)


def hash_words(
    texts: pa.Array, byte_map: bytes, max_bytes: int | None = None
) -> Ragged:
    """Hash each word of each text, using only the word's first ``max_bytes`` bytes if set."""
    content = to_padded_bytes(texts, byte_map)
    in_word = content.values != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = (boundaries[1::2] - boundaries[::2]).clip(0, max_bytes)
    uint64_windows = np.ndarray(len(in_word) - 7, "<u8", content.values, strides=(1,))

    def hash_lanes(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        lanes = uint64_windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(lanes + remaining.astype(np.uint64) * _HASH_MULTIPLIER)

    hashes = hash_lanes(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    lane_counts = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, lane_counts)
    offsets = 8 + 8 * positions_in_runs(lane_counts)
    np.add.at(
        hashes,
        word_idx,
        hash_lanes(starts[word_idx] + offsets, lengths[word_idx] - offsets),
    )
    return Ragged(hashes.view(np.int64), np.searchsorted(starts, content.offsets))


def hash_ngrams(words: Ragged, n: int) -> Ragged:
    """Hash the word n-grams of each text, in order."""
    count = max(len(words.values) - n + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for shift in range(n):
        hashes *= _HASH_MULTIPLIER
        hashes += words.values[shift : shift + count].view(np.uint64)
    rows = words.rows
    return Ragged(hashes.view(np.int64), words.offsets).where(
        rows[:count] == rows[n - 1 :]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
