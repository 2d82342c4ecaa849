"""Batched unigram segmentation of pre-tokens, using the Viterbi algorithm over a shared trie.

The best segmentation of a prefix does not depend on what follows it, so each trie node stores the
forward score and token count of its prefix. A shared prefix is scored only once, and a pre-token's
count is stored at its terminal node.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

# As in SentencePiece, an unknown character scores this much below the rarest piece.
_UNKNOWN_PENALTY = 10
_CODE_POINT_BITS = 21
# The first code points that take 1, 2, 3 and 4 bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0, 0x80, 0x800, 0x10000)


class Vocabulary:
    """Pieces and their log probabilities, stored as an Aho-Corasick automaton.

    The state after reading a text is its longest suffix that is a prefix of some piece, which
    identifies all pieces ending at that position. An unknown character counts as one token, or as
    one token per byte with ``byte_fallback``.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool = False):
        self.scores = dict(scores)
        self.byte_fallback = byte_fallback
        prefixes = sorted(
            {piece[:end] for piece in scores for end in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}

        self.ending_scores = np.full((len(states), max(map(len, scores))), -np.inf)
        self._fallbacks = np.zeros(len(states), np.int64)
        for prefix, state in states.items():
            for length in range(1, len(prefix) + 1):
                self.ending_scores[state, length - 1] = scores.get(
                    suffix := prefix[-length:], -np.inf
                )
                if suffix != prefix and suffix in states:
                    self._fallbacks[state] = states[suffix]
        self.ends_unknown = np.isinf(self.ending_scores[:, 0])
        self.ending_scores[self.ends_unknown, 0] = (
            min(scores.values()) - _UNKNOWN_PENALTY
        )

        edges = [
            states[prefix[:-1]] << _CODE_POINT_BITS | ord(prefix[-1])
            for prefix in prefixes[1:]
        ]
        self._edges = np.sort(edges)
        self._targets = np.argsort(edges) + 1

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a SentencePiece model file.

        A unigram model provides its own probabilities. A BPE model has only ranks, which are
        converted to probabilities using Zipf's law, so token counts only approximate those of BPE.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        if np.all(scores == np.round(scores)):
            zipf_weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        has_bytes = any(map(model.is_byte, range(len(model))))
        return cls(
            dict(zip(model.id_to_piece(ids), scores.tolist(), strict=True)), has_bytes
        )

    def advance(self, states: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, character) pair."""
        next_states = np.zeros_like(states)
        pending = np.arange(len(states))
        while len(pending):
            edges = states << _CODE_POINT_BITS | chars[pending]
            indices = self._edges[:-1].searchsorted(edges)
            found = self._edges[indices] == edges
            next_states[pending] = self._targets[indices] * found
            needs_fallback = ~found & (states > 0)
            pending = pending[needs_fallback]
            states = self._fallbacks[states[needs_fallback]]
        return next_states


class TrieLevel:
    """The trie nodes at a single depth.

    Column 0 of ``scores`` and ``counts`` holds the node's own values. Later columns hold those of
    its ancestors, up to the maximum piece length, so each level depends only on the previous one.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._states = np.zeros(1, np.int64)
        self.scores = np.zeros((1, 1))
        self.counts = np.zeros((1, 1), np.int32)

    def descend(self, parents: np.ndarray, chars: np.ndarray) -> None:
        """Advance in place to the given child nodes, breaking ties in favor of the longer piece."""
        vocabulary = self._vocabulary
        nodes = np.arange(len(parents))
        states = self._states = vocabulary.advance(self._states[parents], chars)
        scores = self.scores.take(parents, axis=0)
        counts = self.counts.take(parents, axis=0)
        lookback = scores.shape[1]
        max_ancestors = vocabulary.ending_scores.shape[1] - 1

        split_scores = scores + vocabulary.ending_scores[states, :lookback]
        best = lookback - 1 - split_scores[:, ::-1].argmax(axis=1)
        n_tokens = counts[nodes, best] + 1
        if vocabulary.byte_fallback:
            is_unknown = (best == 0) & vocabulary.ends_unknown[states]
            n_tokens[is_unknown] += (
                np.searchsorted(_UTF8_LENGTH_BOUNDARIES, chars[is_unknown], "right") - 1
            )
        self.scores = np.concatenate(
            [split_scores[nodes, best, None], scores[:, :max_ancestors]], axis=1
        )
        self.counts = np.concatenate(
            [n_tokens[:, None], counts[:, :max_ancestors]], axis=1
        )


def segment(
    pretokens: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and log probability of each non-empty pre-token.

    All pre-tokens are inserted into the trie together, one character per step. Sorting makes those
    that share a node adjacent, so a new node starts wherever the parent or the character changes.
    """
    counts = np.zeros(len(pretokens), np.int64)
    scores = np.zeros(len(pretokens))
    code_points = np.frombuffer(
        "".join(pretokens.to_numpy(False)).encode("utf-32-le"), "<u4"
    )
    offsets = np.concatenate([[0], np.cumsum(pc.utf8_length(pretokens).to_numpy())])
    active = pc.sort_indices(pretokens).to_numpy().astype(np.int64)
    positions, ends, nodes = offsets[active], offsets[active + 1], np.zeros_like(active)
    level = TrieLevel(vocabulary)
    while len(active):
        chars = code_points[positions]
        is_new = np.ones(len(active), bool)
        is_new[1:] = (nodes[1:] != nodes[:-1]) | (chars[1:] != chars[:-1])
        level.descend(nodes[is_new], chars[is_new])
        nodes, positions = is_new.cumsum() - 1, positions + 1
        if (done := positions == ends).any():
            counts[active[done]] = level.counts[nodes[done], 0]
            scores[active[done]] = level.scores[nodes[done], 0]
            active, nodes, positions, ends = (
                arr[~done] for arr in (active, nodes, positions, ends)
            )
    return counts, scores
