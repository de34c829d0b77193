"""Single-pass segmentation of text into vocabulary pieces.

An Aho-Corasick automaton uses its output links to report every piece that ends at each position, and each match
relaxes the best score at that position (Viterbi). This is sufficient for a unigram model.

BPE scores are merge priorities, so summing them is meaningless. However, a sequence of pieces equals the BPE output
if and only if running BPE on each adjacent pair in isolation reproduces that pair. For BPE models, the same pass
therefore allows only those transitions. A single path then reaches each position, and it matches the BPE output.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import cache, lru_cache
from itertools import pairwise

import ahocorasick

_PAIR_CACHE_SIZE = 2**18


class Lattice:
    """Segmentation lattice. ``pieces`` maps each piece to its ID and score. Set ``by_merges`` for BPE scores."""

    def __init__(
        self, pieces: Mapping[str, tuple[int, float]], by_merges: bool
    ) -> None:
        self._automaton = ahocorasick.Automaton()
        for piece, (piece_id, score) in pieces.items():
            self._automaton.add_word(
                piece, (piece, piece_id, len(piece), 0.0 if by_merges else score)
            )
        self._automaton.make_automaton()
        merger = _BpeMerger({piece: score for piece, (_, score) in pieces.items()})
        self._may_follow = (
            lru_cache(_PAIR_CACHE_SIZE)(merger.stay_apart)
            if by_merges
            else lambda left, right: True
        )

    def best_path(self, text: str) -> list[int]:
        """Return the piece IDs of the best segmentation of ``text``.

        Every character must itself be a piece. Ties are broken in favour of the longer final piece.
        """
        best_scores = [0.0] + [-math.inf] * len(text)
        backpointers = [("", -1, 0, 0.0)] * (len(text) + 1)
        is_valid_transition = self._may_follow
        for position, entry in self._automaton.iter(text):
            piece, _, length, score = entry
            end = position + 1
            score += best_scores[end - length]
            if score > best_scores[end] and is_valid_transition(
                backpointers[end - length][0], piece
            ):
                best_scores[end], backpointers[end] = score, entry
        ids, end = [], len(text)
        while end:
            _, piece_id, length, _ = backpointers[end]
            if not length:
                raise ValueError(f"no piece ends in {text[end - 1]!r}")
            ids.append(piece_id)
            end -= length
        return ids[::-1]


class _BpeMerger:
    """Simulates BPE, which repeatedly merges the highest-scoring adjacent pair, taking the leftmost on ties."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._steps = cache(self._merge_steps)

    def stay_apart(self, left: str, right: str) -> bool:
        """Check that BPE on ``left + right`` yields exactly these pieces. ``left`` is empty at the start of a text."""
        right_steps = self._steps(right)
        if right_steps[-1][0] != right:
            return False
        if not left:
            return True
        left_iter = iter(self._steps(left))
        right_iter = iter(right_steps)
        (_, left_end, left_score), (right_start, _, right_score) = next(
            left_iter
        ), next(right_iter)
        while True:
            boundary_score = self._scores.get(left_end + right_start, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                _, left_end, left_score = next(left_iter)
            else:
                right_start, _, right_score = next(right_iter)

    def _merge_steps(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) before each merge in a piece and after the last one."""
        symbols, steps = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-math.inf)
            steps.append((symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return steps
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
