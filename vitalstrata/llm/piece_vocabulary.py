"""A SentencePiece vocabulary as arrays, with an Aho-Corasick automaton that finds all its pieces in one pass."""

from collections import deque
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

from vitalstrata.llm.merge_order import MergeOrder

NO_PIECE = -1

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_RANK_OFFSET = 10
_BYTE_PENALTY = 10.0


class AhoCorasickAutomaton:
    """A byte-level Aho-Corasick (1975) automaton, with failure links compiled into a dense transition table.

    ``longest[state]`` is the longest piece ending at the current byte. ``output_link[piece]`` points to the next
    shorter match, so following the links enumerates them all. ``adjoin[a, b]`` is true if any piece contains byte a
    immediately followed by byte b.
    """

    def __init__(self, ids: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        piece_by_state = {}
        self.adjoin = np.zeros((256, 256), bool)
        for text, piece in ids.items():
            state = 0
            for byte in text:
                if byte not in children[state]:
                    children[state][byte] = len(children)
                    children.append({})
                state = children[state][byte]
            piece_by_state[state] = piece
            for pair in pairwise(text):
                self.adjoin[pair] = True

        self.transitions = np.zeros(
            (len(children), 256), np.min_scalar_type(len(children))
        )
        self.longest = np.full(len(children), NO_PIECE)
        self.output_link = np.full(max(ids.values()) + 1, NO_PIECE)
        queue = deque([(0, 0)])
        while queue:
            state, failure = queue.popleft()
            self.transitions[state] = self.transitions[failure]
            for byte, child in children[state].items():
                queue.append((child, self.transitions[state, byte]))
                self.transitions[state, byte] = child
            self.longest[state] = piece_by_state.get(state, self.longest[failure])
            if state in piece_by_state:
                self.output_link[piece_by_state[state]] = self.longest[failure]


@dataclass(frozen=True)
class PieceVocabulary:
    """The UTF-8 text and natural-log probability of each piece id, plus its merge rank for BPE models."""

    texts: list[bytes]
    scores: np.ndarray
    end_id: int
    merge_ranks: np.ndarray | None = None

    @classmethod
    def load(cls, model_path: str) -> "PieceVocabulary":
        """Load a model, which must have byte fallback so that it can encode any text. Control pieces get empty text.

        Unigram scores are already log-probabilities. BPE scores are integer ranks, which are converted to
        probabilities using Zipf's law. Fallback bytes score lower than every normal piece.
        """
        model = SentencePieceProcessor(model_file=model_path)
        ids = list(range(model.get_piece_size()))
        is_byte = np.array(model.is_byte(ids))
        scores = np.array(model.get_score(ids))
        if is_byte.sum() != 256 or model.eos_id() < 0:
            raise ValueError(
                f"{model_path} needs byte fallback and an end-of-text piece"
            )
        is_normal = ~(
            is_byte
            | model.is_control(ids)
            | model.is_unknown(ids)
            | model.is_unused(ids)
        )
        merge_ranks = None
        if not (scores % 1).any():
            merge_ranks = np.where(is_normal, -scores, np.inf)
            ranks = np.argsort(np.argsort(-scores[is_normal], kind="stable"))
            scores[is_normal] = -np.log(ranks + _RANK_OFFSET)
        scores[~is_normal] = scores[is_normal].min() - _BYTE_PENALTY

        def piece_to_bytes(piece: int) -> bytes:
            name = model.id_to_piece(piece)
            if is_byte[piece]:
                return bytes([int(name.strip("<>"), 16)])
            return name.replace(_SPACE_MARK, " ").encode() if is_normal[piece] else b""

        return cls(
            [piece_to_bytes(piece) for piece in ids],
            scores - np.logaddexp.reduce(scores),
            model.eos_id(),
            merge_ranks,
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each piece in bytes."""
        return np.array([len(text) for text in self.texts])

    @cached_property
    def automaton(self) -> AhoCorasickAutomaton:
        """The piece-matching automaton, built lazily. If ids share the same text, it matches the most probable."""
        ids_by_score = np.argsort(self.scores, kind="stable").tolist()
        return AhoCorasickAutomaton(
            {self.texts[piece]: piece for piece in ids_by_score if self.texts[piece]}
        )

    @cached_property
    def merge_order(self) -> MergeOrder | None:
        """The BPE adjacency constraints, built lazily, or ``None`` if the model is not BPE."""
        return (
            None
            if self.merge_ranks is None
            else MergeOrder(self.texts, self.merge_ranks)
        )
