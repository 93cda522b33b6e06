"""Vectorized forward-backward algorithm over all word-piece segmentations of a batch of words."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from reelshelf.llm.arrays import lengths_to_offsets

MIN_PROBABILITY = 1e-8
# Bytes between rescalings, few enough that the forward sums cannot underflow a double.
_RESCALE_INTERVAL = 16


class PieceTrie:
    """A prefix trie of word pieces. Node 0 is the root. Pieces must not contain a zero byte."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = sorted(
            {piece[:size] for piece in pieces for size in range(len(piece) + 1)}
        )
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        self.size = len(pieces)
        self.edges = pd.Index(
            [node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self.piece_at = np.full(len(prefixes), -1, np.int32)
        self.piece_at[[node_ids[piece] for piece in pieces]] = range(len(pieces))

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for its next byte, or 0 if there is no such edge."""
        return self.edges.get_indexer(nodes << 8 | next_bytes) + 1


class Lattice:
    """A segmentation lattice with one arc per piece match in `words`, each prefixed with a space.

    All words are processed together, one byte position at a time. The sums are periodically
    rescaled to avoid underflow, so a word may have any length.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        word_bytes = words.to_numpy(zero_copy_only=False)
        data = np.frombuffer(b" " + b"\0 ".join(word_bytes) + b"\0", np.uint8)
        offsets = lengths_to_offsets([len(word) + 2 for word in word_bytes])
        self._starts = offsets[:-1]
        self._ends = offsets[1:] - 1
        self._places = len(data)
        self._shortest_first = np.argsort(np.diff(offsets))
        self._lengths = np.diff(offsets)[self._shortest_first] - 1

        arcs_by_length, sources = [], np.flatnonzero(data)
        nodes = np.zeros(len(sources), np.int64)
        while len(sources):
            nodes = trie.step(nodes, data[sources + len(arcs_by_length)])
            active = np.flatnonzero(nodes)
            sources, nodes = sources[active], nodes[active]
            pieces = trie.piece_at[nodes]
            matched = sources[pieces >= 0]
            arcs_by_length.append(
                (matched, matched + len(arcs_by_length) + 1, pieces[pieces >= 0])
            )
        self._longest_arc = len(arcs_by_length)

        # Sort arcs by depth, the offset from the word's start. Targets are unique within a depth.
        arcs = [np.concatenate(column) for column in zip(*arcs_by_length)]
        depths = (np.arange(len(data)) - np.repeat(self._starts, np.diff(offsets)))[
            arcs[0]
        ]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        self._arcs = [column[order] for column in arcs]
        self._first_arcs = lengths_to_offsets(np.bincount(depths))

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's unigram log-likelihood, marginalised over its segmentations.

        If `probabilities` has one column per model, so does the result.
        """
        forward, scales = self._forward(probabilities)
        log_likelihoods = np.log(forward[self._ends])
        for depth, scale in scales.items():
            log_likelihoods[self._longer_than(depth)] += np.log(scale[:, 0])
        return log_likelihoods

    def expected_counts(
        self, probabilities: np.ndarray, occurrences: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by posterior probability."""
        forward, scales = self._forward(probabilities)
        backward = np.zeros(self._places)
        counts = np.zeros(len(probabilities))
        backward[self._ends] = occurrences / forward[self._ends]
        for depth in reversed(range(len(self._first_arcs) - 1)):
            sources, targets, pieces = self._arcs_at(depth)
            arc_scores = probabilities[pieces] * backward[targets]
            np.add.at(backward, sources, arc_scores)
            np.add.at(counts, pieces, forward[sources] * arc_scores)
            if depth in scales:
                backward[self._ahead_of(depth)] /= scales[depth]
        return counts

    def _forward(
        self, probabilities: np.ndarray
    ) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Return the forward sum at each position and the rescaling divisors, keyed by depth."""
        forward = np.zeros((self._places, *probabilities.shape[1:]))
        scales = {}
        forward[self._starts] = 1
        for depth in range(len(self._first_arcs) - 1):
            if depth and not depth % _RESCALE_INTERVAL:
                frontier = self._ahead_of(depth)
                scales[depth] = forward[frontier].max(axis=1, keepdims=True)
                forward[frontier] /= scales[depth]
            sources, targets, pieces = self._arcs_at(depth)
            arc_scores = forward.take(sources, axis=0) * probabilities.take(
                pieces, axis=0
            )
            forward[targets] = forward.take(targets, axis=0) + arc_scores
        return forward, scales

    def _arcs_at(self, depth: int) -> list[np.ndarray]:
        arc_slice = slice(self._first_arcs[depth], self._first_arcs[depth + 1])
        return [column[arc_slice] for column in self._arcs]

    def _longer_than(self, depth: int) -> np.ndarray:
        return self._shortest_first[
            np.searchsorted(self._lengths, depth, side="right") :
        ]

    def _ahead_of(self, depth: int) -> np.ndarray:
        """Return the positions at or after `depth` that earlier arcs can reach.

        The result has one row per word longer than `depth`.
        """
        words = self._longer_than(depth)[:, None]
        positions = self._starts[words] + depth + np.arange(self._longest_arc)
        return np.minimum(positions, self._ends[words])
