"""A unigram subword model that marginalizes over all segmentations of a word.

The pieces of an existing vocabulary that occur in a word form a lattice, and the word's probability
is the sum over all paths through it (Kudo, "Subword Regularization"). The forward algorithm
computes that sum in log space, vectorized across words.

If two adjacent bytes never occur consecutively in any piece, every path passes through the node
between them, so the sum factorizes over the sections between such nodes. Long text without spaces,
such as Chinese or encoded data, thus splits into many short lattices with no segmentation lost.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from filingpulse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lookup_sorted,
    flatten_bytes,
    parent_indices,
    slice_by_budget,
    segment_sum,
)

# Initial end-of-text probability, used until one is learned.
_END_PROBABILITY = 1e-3
# Standard Zipf-Mandelbrot offset, used to convert ranks to probabilities.
_RANK_OFFSET = 2.7
# Input bytes per graph, which limits the number of edges in memory at once.
_GRAPH_BYTES = 1 << 17


@dataclass(frozen=True)
class PieceModel:
    """A byte-level trie of subword pieces, with their natural ``log_probabilities``.

    ``moves`` holds the sorted transition keys ``256 * node + byte``, and ``targets`` their
    destination nodes. ``piece_at`` maps each node to its piece ID, or -1. The last probability is
    for end of text. ``adjacent[a, b]`` is true if byte ``b`` directly follows ``a`` in any piece.
    """

    moves: np.ndarray
    targets: np.ndarray
    piece_at: np.ndarray
    adjacent: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def of(cls, scores: Mapping[bytes, float]) -> PieceModel:
        """Build a model from pieces and their log weights. A leading space marks a word start.

        Missing single-byte pieces are added with the lowest weight, so that every word has a path.
        """
        min_score = min(scores.values(), default=0.0)
        scores = {bytes([byte]): min_score for byte in range(256)} | dict(scores)
        trie: dict[int, int] = {}
        terminal_nodes, byte_pairs = [], set()
        for piece in scores:
            node = 0
            for byte in piece:
                node = trie.setdefault(256 * node + byte, len(trie) + 1)
            terminal_nodes.append(node)
            byte_pairs.update(zip(piece, piece[1:]))
        adjacent = np.zeros((256, 256), bool)
        for pair in byte_pairs:
            adjacent[pair] = True
        piece_at = np.full(len(trie) + 1, -1, np.int32)
        piece_at[terminal_nodes] = np.arange(len(scores))
        transition_keys, targets = np.array(sorted(trie.items()), np.int32).T.copy()
        log_weights = np.array(list(scores.values()))
        log_weights += np.log1p(-_END_PROBABILITY) - np.logaddexp.reduce(log_weights)
        log_probabilities = np.append(log_weights, np.log(_END_PROBABILITY))
        return cls(transition_keys, targets, piece_at, adjacent, log_probabilities)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load pieces and scores from a SentencePiece model file.

        Unigram scores are log-probabilities. BPE scores are integers that only rank the pieces, so
        they are converted to probabilities using Zipf's law.
        """
        sp = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(len(sp)) if not (sp.is_control(i) or sp.is_unknown(i))]
        scores = np.array([-np.inf if sp.is_byte(i) else sp.get_score(i) for i in ids])
        if (scores == np.round(scores)).all():
            scores = -np.log(
                np.argsort(np.argsort(-scores, kind="stable")) + _RANK_OFFSET
            )
        pieces = (sp.id_to_piece(i).replace("▁", " ").encode() for i in ids)
        entries = zip(ids, pieces, scores)
        return cls.of(
            {piece: score for i, piece, score in entries if not sp.is_byte(i)}
        )


class Lattice:
    """Lattices for a batch of words, split into sections. Each distinct section is computed once."""

    def __init__(self, words: pa.Array, model: PieceModel) -> None:
        # Prefix each word with a space, the word-start marker.
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(b" ", words.cast(pa.binary()), b"")
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~model.adjacent[data[:-1], data[1:]]
        is_boundary[offsets] = True
        section_offsets = np.flatnonzero(is_boundary)
        encoded = to_binary_array(data, section_offsets).dictionary_encode()
        self._sections = encoded.dictionary
        self._numbers = encoded.indices.to_numpy()
        self._bounds = np.searchsorted(section_offsets, offsets)
        self._model = model

    def _graphs(self) -> Iterator[tuple[slice, _SectionGraph]]:
        for chunk in slice_by_budget(
            pc.binary_length(self._sections).to_numpy(), _GRAPH_BYTES
        ):
            yield chunk, _SectionGraph(self._sections[chunk], self._model)

    def log_likelihoods(self) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all segmentations."""
        section_log_probs = np.concatenate(
            [graph.log_likelihoods() for _, graph in self._graphs()]
        )
        return segment_sum(section_log_probs[self._numbers], self._bounds)

    def expected_counts(self, word_counts: np.ndarray, vocab_size: int) -> np.ndarray:
        """Return the expected count of each piece, weighting each path by its posterior."""
        counts = np.bincount(
            self._numbers, np.repeat(word_counts, np.diff(self._bounds))
        )
        return sum(
            graph.expected_counts(counts[chunk], vocab_size)
            for chunk, graph in self._graphs()
        )


class _SectionGraph:
    """The lattice graph for a batch of sections. Nodes are byte boundaries and edges are pieces."""

    def __init__(self, sections: pa.Array, model: PieceModel) -> None:
        # Append a sentinel byte, which never occurs in UTF-8, to represent each section's end node.
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(sections, b"\xff", b"")
        )
        self._firsts = offsets[:-1]
        self._lasts = offsets[1:] - 1
        self._owners = parent_indices(offsets)
        sources, targets, pieces = self._match(data, model)
        steps = targets - self._firsts[self._owners[targets]]
        order = np.argsort(steps.astype(np.min_scalar_type(steps.max())), kind="stable")
        self._sources = sources[order]
        self._targets = targets[order]
        self._pieces = pieces[order]
        self._weights = model.log_probabilities[self._pieces]
        step_offsets = lengths_to_offsets(np.bincount(steps)).tolist()
        self._steps = list(map(slice, step_offsets[1:], step_offsets[2:]))

    @staticmethod
    def _match(data: np.ndarray, model: PieceModel) -> list[np.ndarray]:
        """Traverse the trie from all positions at once; return each match's start, end and piece."""
        starts = np.flatnonzero(data != 0xFF)
        ends = starts
        nodes = np.zeros(len(starts), np.int32)
        edges = []
        while len(starts):
            found, transition_indices = lookup_sorted(
                model.moves, 256 * nodes + data[ends]
            )
            starts = starts[found]
            ends = ends[found] + 1
            nodes = model.targets[transition_indices]
            pieces = model.piece_at[nodes]
            is_piece = pieces >= 0
            has_next = data[ends] != 0xFF
            edges.append((starts[is_piece], ends[is_piece], pieces[is_piece]))
            starts = starts[has_next]
            ends = ends[has_next]
            nodes = nodes[has_next]
        return [np.concatenate(arrays) for arrays in zip(*edges)]

    def _sum_paths(
        self,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: list[slice],
    ) -> np.ndarray:
        """Return the log of the total weight of all paths to each node from its start node."""
        log_sums = np.full(len(self._owners), -np.inf)
        log_sums[start_nodes] = 0
        for edges in steps:
            np.logaddexp.at(
                log_sums,
                targets[edges],
                log_sums[sources[edges]] + self._weights[edges],
            )
        return log_sums

    def _forward(self) -> np.ndarray:
        return self._sum_paths(self._firsts, self._sources, self._targets, self._steps)

    def log_likelihoods(self) -> np.ndarray:
        return self._forward()[self._lasts]

    def expected_counts(
        self, section_counts: np.ndarray, vocab_size: int
    ) -> np.ndarray:
        forward = self._forward()
        backward = self._sum_paths(
            self._lasts, self._targets, self._sources, self._steps[::-1]
        )
        section_ids = self._owners[self._sources]
        edge_log_probs = (
            forward[self._sources] + self._weights + backward[self._targets]
        )
        posteriors = np.exp(edge_log_probs - forward[self._lasts][section_ids])
        return np.bincount(
            self._pieces, posteriors * section_counts[section_ids], vocab_size
        )
