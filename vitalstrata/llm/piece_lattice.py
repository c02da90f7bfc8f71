"""A subword segmentation lattice for a batch of texts, with the Viterbi and forward-backward algorithms."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitalstrata.llm.batches import lengths_to_offsets
from vitalstrata.llm.merge_order import MergeOrder
from vitalstrata.llm.piece_vocabulary import NO_PIECE, PieceVocabulary

Nodes = np.ndarray | int
Arcs = Iterator[tuple[Nodes, Nodes, Nodes]]

_MIN_VECTORIZED_WIDTH = 8


class Lattice:
    """A lattice with a node at each byte boundary and an arc for each occurrence of a piece.

    As in SentencePiece, non-empty texts are prefixed with a space. Every segmentation must split between two bytes
    that are never adjacent within a piece, so texts decompose into independent spans, mostly words. Each distinct
    span is processed once, and the computation is vectorised across spans, one byte position at a time.
    """

    def __init__(self, vocabulary: PieceVocabulary, texts: pa.Array):
        self._automaton = vocabulary.automaton
        self._piece_lengths = vocabulary.lengths
        texts = texts.cast(pa.binary())
        prefixed = pc.if_else(
            pc.equal(texts, b""), texts, pc.binary_join_element_wise(b" ", texts, b"")
        )
        data, text_byte_offsets = _bytes_and_offsets(prefixed)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._automaton.adjoin[data[:-1], data[1:]]
        is_boundary[text_byte_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        spans = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        self._spans = spans.indices.to_numpy()
        self._text_offsets = np.searchsorted(offsets, text_byte_offsets)

        data, offsets = _bytes_and_offsets(spans.dictionary)
        self._first = offsets[:-1] + np.arange(len(offsets) - 1)
        self._last = self._first + np.diff(offsets)
        self._byte_before = np.insert(data, offsets[:-1], 0)
        self._states = np.zeros(
            len(self._byte_before), self._automaton.transitions.dtype
        )

    def best_paths(
        self, scores: np.ndarray, merge_order: MergeOrder | None = None
    ) -> pa.ListArray:
        """Return the piece ids of each text's best segmentation (Viterbi). Ties prefer the longer final piece.

        With ``merge_order``, an arc is relaxed only if its piece may follow the best piece at its start node.
        """
        best_scores = self._values(self._first, 0.0)
        best_pieces = np.full(len(self._states), NO_PIECE)
        for starts, ends, pieces in self._arcs():
            candidate_scores = best_scores[starts] + scores[pieces]
            is_better = candidate_scores > best_scores[ends]
            if isinstance(ends, int):
                if is_better and (
                    not merge_order
                    or merge_order.allows_one(best_pieces[starts], pieces)
                ):
                    best_scores[ends], best_pieces[ends] = candidate_scores, pieces
                continue
            if merge_order:
                is_better[is_better.nonzero()] = merge_order.allows(
                    best_pieces[starts[is_better]], pieces[is_better]
                )
            best_scores[ends[is_better]], best_pieces[ends[is_better]] = (
                candidate_scores[is_better],
                pieces[is_better],
            )

        on_path = np.zeros(len(best_pieces), bool)
        nodes = self._last
        while len(nodes := nodes[best_pieces[nodes] != NO_PIECE]):
            on_path[nodes] = True
            nodes = nodes - self._piece_lengths[best_pieces[nodes]]
        ends = np.flatnonzero(on_path)
        span_offsets = np.append(np.searchsorted(ends, self._first), len(ends))
        paths = pa.ListArray.from_arrays(
            span_offsets, best_pieces[ends].astype(np.int32)
        ).take(self._spans)
        return pa.ListArray.from_arrays(
            paths.offsets.take(self._text_offsets), paths.values
        )

    def log_marginals(self, scores: np.ndarray) -> np.ndarray:
        """Return each text's log marginal probability over all segmentations, using the forward algorithm."""
        span_log_probs = self._forward(scores)[self._last][self._spans]
        return np.bincount(
            self._owners(), span_log_probs, len(self._text_offsets) - 1
        ).astype(float)

    def expected_counts(self, scores: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return each piece's expected count using forward-backward. ``weights`` holds each text's frequency."""
        forward = self._forward(scores)
        counts = np.zeros(len(scores))
        span_weights = np.bincount(self._spans, weights[self._owners()])
        backward = self._values(self._last, np.log(span_weights) - forward[self._last])
        for nodes in self._nodes(direction=-1):
            for starts, ends, pieces in self._arcs_into(nodes):
                suffix_scores = scores[pieces] + backward[ends]
                backward[starts] = np.logaddexp(backward[starts], suffix_scores)
                np.add.at(counts, pieces, np.exp(forward[starts] + suffix_scores))
        return counts

    def _forward(self, scores: np.ndarray) -> np.ndarray:
        forward = self._values(self._first, 0.0)
        for starts, ends, pieces in self._arcs():
            forward[ends] = np.logaddexp(
                forward[ends], forward[starts] + scores[pieces]
            )
        return forward

    def _arcs(self) -> Arcs:
        """Advance the automaton byte by byte, yielding ``(starts, ends, pieces)`` for the matched arcs."""
        for nodes in self._nodes(direction=1):
            self._states[nodes] = self._automaton.transitions[
                self._states[nodes - 1], self._byte_before[nodes]
            ]
            yield from self._arcs_into(nodes)

    def _arcs_into(self, ends: Nodes) -> Arcs:
        """Yield each node's incoming arcs, longest piece first, by following the output links."""
        pieces = self._automaton.longest[self._states[ends]]
        is_scalar = isinstance(ends, int)
        while pieces != NO_PIECE if is_scalar else len(pieces):
            yield ends - self._piece_lengths[pieces], ends, pieces
            pieces = self._automaton.output_link[pieces]
            if not is_scalar:
                ends = ends[pieces != NO_PIECE]
                pieces = pieces[pieces != NO_PIECE]

    def _nodes(self, direction: int) -> Iterator[Nodes]:
        """Iterate over the nodes after each byte: arrays of one node per span, scalars for the longest spans' tails."""
        order = np.argsort(self._last - self._first)
        starts = self._first[order]
        lengths = (self._last - self._first)[order]
        depth = (
            lengths[-_MIN_VECTORIZED_WIDTH]
            if len(lengths) >= _MIN_VECTORIZED_WIDTH
            else 0
        )
        node_batches = (
            starts[np.searchsorted(lengths, step) :] + step
            for step in range(1, depth + 1)[::direction]
        )
        long_spans = zip(starts[lengths > depth], lengths[lengths > depth], strict=True)
        tails = [
            range(start + depth + 1, start + length + 1)[::direction]
            for start, length in long_spans
        ]
        return chain.from_iterable([node_batches, *tails][::direction])

    def _values(self, nodes: np.ndarray, initial: np.ndarray | float) -> np.ndarray:
        values = np.full(len(self._states), -np.inf)
        values[nodes] = initial
        return values

    def _owners(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self._text_offsets) - 1), np.diff(self._text_offsets)
        )


def _bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets (including the end offset) of a newly built, unsliced binary array."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    return np.frombuffer(values.buffers()[2] or b"", np.uint8, offsets[-1]), offsets
