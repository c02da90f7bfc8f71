"""Determine which pieces can be adjacent in a byte-pair encoding (BPE).

BPE repeatedly merges the best-ranked adjacent pair, leftmost first on ties, until no merge applies. A piece sequence
is a valid BPE output if and only if re-encoding each adjacent pair from its characters yields the same two pieces.
A Viterbi search restricted to such pairs therefore reproduces BPE in a single pass.
"""

from functools import lru_cache
from itertools import pairwise

import numpy as np

_PAIR_CACHE_SIZE = 2**16


class MergeOrder:
    """The merge history of each piece: the next merge's rank and the first and last symbols at every step.

    ``ranks`` is infinite for pieces that do not take part in merges. These pieces, like the start-of-text
    sentinel (-1), may be adjacent to any piece that BPE can produce.
    """

    def __init__(self, texts: list[bytes], ranks: np.ndarray):
        ids = {
            texts[piece].decode(): piece
            for piece in np.flatnonzero(np.isfinite(ranks)).tolist()
        }
        rank_by_text = {text: float(ranks[piece]) for text, piece in ids.items()}
        self._size = len(texts) + 1
        shape = (self._size, max(map(len, ids)))
        self._next_rank, self._can_arise = np.full(shape, np.inf), np.ones(
            self._size, bool
        )
        self._first, self._last = np.full((2, *shape), len(texts))
        merges = {self._size**2: np.inf}
        for text, piece in ids.items():
            splits = ((text[:pos], text[pos:]) for pos in range(1, len(text)))
            merges |= {
                ids[a] * self._size + ids[b]: rank_by_text[text]
                for a, b in splits
                if a in ids and b in ids
            }
            symbols = list(text)
            for step in range(len(text)):
                self._first[piece, step] = ids.get(symbols[0], len(texts))
                self._last[piece, step] = ids.get(symbols[-1], len(texts))
                pairs = [
                    (rank_by_text.get(a + b, np.inf), pos)
                    for pos, (a, b) in enumerate(pairwise(symbols))
                ]
                rank, pos = min(pairs, default=(np.inf, 0))
                if rank == np.inf:
                    break
                self._next_rank[piece, step], symbols[pos : pos + 2] = rank, [
                    symbols[pos] + symbols[pos + 1]
                ]
            self._can_arise[piece] = len(symbols) == 1
        self._pairs, self._pair_ranks = map(np.array, zip(*sorted(merges.items())))
        self.allows_one = lru_cache(_PAIR_CACHE_SIZE)(
            lambda left, right: self.allows(*np.array([[left], [right]]))[0]
        )

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return, per pair, whether both pieces are fully merged before any merge across their boundary applies."""
        pairs, inverse = np.unique(
            left % self._size * self._size + right, return_inverse=True
        )
        left, right = np.divmod(pairs, self._size)
        allowed = self._can_arise[right]
        rows = np.arange(len(pairs))
        left_step, right_step = np.zeros((2, len(pairs)), np.intp)
        while len(rows):
            left_rank = self._next_rank[left[rows], left_step]
            right_rank = self._next_rank[right[rows], right_step]
            boundary_pair = (
                self._last[left[rows], left_step] * self._size
                + self._first[right[rows], right_step]
            )
            pair_index = np.searchsorted(self._pairs, boundary_pair)
            boundary_rank = np.where(
                self._pairs[pair_index] == boundary_pair,
                self._pair_ranks[pair_index],
                np.inf,
            )
            allowed[
                rows[(boundary_rank < left_rank) & (boundary_rank <= right_rank)]
            ] = False
            is_active = allowed[rows] & np.isfinite(np.minimum(left_rank, right_rank))
            left_first = left_rank <= right_rank
            rows, left_step, right_step = np.array(
                [rows, left_step + left_first, right_step + ~left_first]
            )[:, is_active]
        return allowed[inverse]
