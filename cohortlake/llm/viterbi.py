"""Streaming Viterbi segmentation of characters into the pieces of a SentencePiece vocabulary."""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise
from operator import itemgetter
from sys import intern

# SentencePiece scores an out-of-vocabulary character this much below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_CACHE_SIZE = 2**18


class Lattice:
    """Single-pass decoder for the best path through a text's segmentation lattice.

    For a unigram model, the best path maximizes the sum of piece scores. A BPE model's scores are merge ranks
    instead, and its segmentation is the only one in which re-encoding any two adjacent pieces yields the same two
    pieces. All other transitions are therefore disallowed, which leaves exactly one valid path.
    """

    def __init__(self, scores: Mapping[str, float], is_bpe: bool):
        self._scores = scores
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._beginnings = {
            piece[:size] for piece in scores for size in range(1, len(piece) + 1)
        }
        self._longest = max(map(len, scores))
        self._best_piece = self._allowed_piece if is_bpe else self._likeliest_piece
        self._slide = lru_cache(_CACHE_SIZE)(self._live_end)
        self._stays_apart = lru_cache(_CACHE_SIZE)(self._merges_back)

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield pieces once all surviving paths agree on them.

        The only text buffered is the window that is still a prefix of some piece, so it is bounded by the longest
        piece. Backpointers are retained from the last boundary at which the paths converged.
        """
        window = ""
        backpointers = [""]
        path_scores = [0.0]
        slide_window = self._slide
        best_piece = self._best_piece
        next_check = self._longest
        for character in characters:
            window, pieces = slide_window(window + character)
            backpointers.append(
                best_piece(pieces, backpointers, path_scores) or character
            )
            if len(backpointers) > next_check:
                boundary = _find_convergence_point(backpointers, len(window))
                yield from _backtrack_path(boundary, backpointers)
                del backpointers[:boundary], path_scores[:boundary]
                next_check = max(self._longest, 2 * len(backpointers))
        yield from _backtrack_path(len(backpointers) - 1, backpointers)

    def _live_end(self, text: str) -> tuple[str, tuple[str, ...]]:
        """Return the longest suffix that is a prefix of some piece, and all suffixes that are pieces, longest first."""
        suffixes = [
            intern(suffix)
            for start in range(len(text))
            if (suffix := text[start:]) in self._beginnings
        ]
        return suffixes[0] if suffixes else "", tuple(
            suffix for suffix in suffixes if suffix in self._scores
        )

    def _likeliest_piece(
        self, pieces: tuple[str, ...], backpointers: list[str], path_scores: list[float]
    ) -> str | None:
        """Append the best path's score to ``path_scores`` and return its last piece (None for an unknown character)."""
        candidates = [
            (path_scores[-len(piece)] + self._scores[piece], piece) for piece in pieces
        ]
        best_score, piece = max(
            [*candidates, (path_scores[-1] + self._unknown_score, None)],
            key=itemgetter(0),
        )
        path_scores.append(best_score)
        return piece

    def _allowed_piece(
        self, pieces: tuple[str, ...], backpointers: list[str], path_scores: list[float]
    ) -> str | None:
        for piece in pieces:
            if len(piece) == 1 or self._stays_apart(backpointers[-len(piece)], piece):
                return piece
        return None

    def _merges_back(self, left: str, right: str) -> bool:
        """Check whether the BPE encoding of ``left + right`` ends with the piece ``right``.

        The highest-scoring pair is merged first, and ties go to the leftmost pair.
        """
        symbols = list(left + right)
        get_score = self._scores.get
        ranks = [
            get_score(first + second, -math.inf) for first, second in pairwise(symbols)
        ]
        while (best_rank := max(ranks, default=-math.inf)) > -math.inf:
            merge_index = ranks.index(best_rank)
            symbols[merge_index] += symbols.pop(merge_index + 1)
            del ranks[merge_index]
            for i in range(max(merge_index - 1, 0), min(merge_index + 1, len(ranks))):
                ranks[i] = get_score(symbols[i] + symbols[i + 1], -math.inf)
        return symbols[-1] == right


def _find_convergence_point(backpointers: list[str], window_size: int) -> int:
    """Return the latest boundary shared by the paths to every window position where a future piece may start."""
    heads = set(range(len(backpointers) - 1 - window_size, len(backpointers)))
    while len(heads) > 1:
        latest = max(heads)
        heads.remove(latest)
        heads.add(latest - len(backpointers[latest]))
    return heads.pop()


def _backtrack_path(boundary: int, backpointers: list[str]) -> list[str]:
    path = []
    while boundary:
        path.append(backpointers[boundary])
        boundary -= len(path[-1])
    return path[::-1]
