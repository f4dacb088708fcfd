"""BPE merging with dropout (Provilkov et al., "BPE-Dropout", ACL 2020).

Each adjacent symbol pair that forms a vocabulary piece is a candidate in a priority queue.
Candidates are popped lowest rank first, leftmost on a tie. A hash of the position's key and the
piece decides whether the merge is skipped. Otherwise the pair is merged, and the result forms new
candidates with its neighbours.

A merge cannot span two characters that are never adjacent in any piece. The text is split at these
boundaries into segments, mostly words, each with its own queue. Short segments are vectorized as
columns of a matrix. Long segments use a heap, which gives the same result.
"""

import heapq
from itertools import pairwise

import numpy as np

from shortlist.llm.piece_vocabulary import NO_PIECE, Vocabulary

ABSORBED = -2

_MATRIX_HEIGHTS = (1, 4, 8, 12, 16, 32, 128)
_SENTINEL_RANK = np.iinfo(np.int32).max
_UINT64_MASK = (1 << 64) - 1


class BpeMerger:
    """Applies BPE merges to a character sequence in place.

    After merging, ``symbols`` holds one entry per character: the piece starting at that position,
    ``ABSORBED`` if the character is inside a piece, or ``NO_PIECE`` if it is out of vocabulary.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        code_points: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ) -> None:
        self.symbols = vocabulary.piece_of_char.take(code_points, mode="clip").astype(
            np.int64
        )
        self._vocabulary, self._keys = vocabulary, keys
        self._skip_below = round(dropout * 2**32)
        self._next = np.arange(1, len(code_points) + 2)
        self._previous = np.arange(-1, len(code_points))
        self._candidate = np.empty(len(code_points), np.int64)

    def run(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Process all merge candidates in the given segments and return the symbols."""
        lengths = ends - starts
        for lower, height in pairwise(_MATRIX_HEIGHTS):
            in_bucket = (lengths > lower) & (lengths <= height)
            self._side_by_side(starts[in_bucket], ends[in_bucket], height)
        for segment in np.flatnonzero(lengths > _MATRIX_HEIGHTS[-1]):
            self._by_heap(starts[segment], ends[segment])
        return self.symbols

    def _side_by_side(self, starts: np.ndarray, ends: np.ndarray, height: int) -> None:
        """Merge short segments in vectorized steps, using one matrix column per segment.

        Each cell encodes the rank and row of the candidate starting at that position, so a
        column's minimum is its next candidate.
        """
        priorities = np.full((height, len(starts)), _SENTINEL_RANK, np.int32)
        symbols = self.symbols
        vocabulary = self._vocabulary

        def push_candidates(segment: np.ndarray, left: np.ndarray) -> None:
            piece = vocabulary.merges[
                symbols[left] * len(vocabulary) + symbols[self._next[left]]
            ]
            row = left - starts[segment]
            priority = vocabulary.ranks[piece] * height + row
            priorities[row, segment] = np.where(
                piece == NO_PIECE, _SENTINEL_RANK, priority
            )
            self._candidate[left] = piece

        segment, row = np.nonzero(np.arange(1, height) < (ends - starts)[:, None])
        push_candidates(segment, starts[segment] + row)
        while len(
            segment := np.flatnonzero(
                (best := priorities.min(axis=0)) != _SENTINEL_RANK
            )
        ):
            row = best[segment] % height
            priorities[row, segment] = _SENTINEL_RANK
            left = starts[segment] + row
            should_merge = self._goes_ahead(
                self._keys[left], self._candidate[left].view(np.uint64)
            )
            segment, left = segment[should_merge], left[should_merge]

            right, start = self._next[left], starts[segment]
            priorities[right - start, segment] = _SENTINEL_RANK
            symbols[left], symbols[right] = self._candidate[left], ABSORBED
            self._next[left] = successor = self._next[right]
            self._previous[successor] = left
            has_previous = left > start
            has_next = successor < ends[segment]
            push_candidates(
                np.concatenate([segment[has_previous], segment[has_next]]),
                np.concatenate([self._previous[left[has_previous]], left[has_next]]),
            )

    def _by_heap(self, start: int, end: int) -> None:
        symbols, next_index, prev_index = map(
            memoryview, (self.symbols, self._next, self._previous)
        )
        keys = memoryview(self._keys)
        ranks = memoryview(self._vocabulary.ranks)
        merges = self._vocabulary.merges.as_dict
        vocab_size = len(self._vocabulary)
        heap: list[tuple[int, int, int]] = []

        def lookup_merge(left: int) -> int | None:
            if left < start or next_index[left] >= end or symbols[left] == ABSORBED:
                return None
            return merges.get(symbols[left] * vocab_size + symbols[next_index[left]])

        def push_candidate(left: int) -> None:
            if (piece := lookup_merge(left)) is not None:
                heapq.heappush(heap, (ranks[piece], left, piece))

        for left in range(start, end):
            push_candidate(left)
        while heap:
            _, left, piece = heapq.heappop(heap)
            if lookup_merge(left) == piece and self._goes_ahead(keys[left], piece):
                right = next_index[left]
                symbols[left], symbols[right] = piece, ABSORBED
                next_index[left] = next_index[right]
                prev_index[next_index[right]] = left
                push_candidate(prev_index[left])
                push_candidate(left)

    def _goes_ahead[T: (int, np.ndarray)](self, key: T, piece: T) -> T:
        return keyed_hash(key, piece) >= self._skip_below


def keyed_hash[T: (int, np.ndarray)](key: T, piece: T) -> T:
    """Return a 32-bit hash of unsigned integer scalars or arrays, using SplitMix64 constants."""
    mixed = (key + piece * 0x9E3779B97F4A7C15) & _UINT64_MASK
    mixed = ((mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9) & _UINT64_MASK
    mixed = ((mixed ^ mixed >> 27) * 0x94D049BB133111EB) & _UINT64_MASK
    return mixed >> 32
