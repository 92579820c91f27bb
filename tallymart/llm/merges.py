"""Priority-queue BPE merging with BPE-dropout (Provilkov et al., 2020).

The queue holds adjacent symbol pairs that form a piece, ordered by merge rank and then position.
Each popped pair is either skipped or merged, and a merge enqueues the new pairs formed with its
neighbours. A keyed hash of the position and piece decides which, so the result is independent of
execution order.
"""

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tallymart.llm.arrays import mix64

MERGED_AWAY = -2
# Length buckets for vectorised merging. Runs in a bucket advance together, one merge per step.
WIDTHS = (4, 8, 16, 32)
NO_PAIR = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: id ``pairs`` (``left << 32 | right``), merged ``pieces`` and ``ranks``."""

    pairs: pd.Index
    pieces: np.ndarray
    ranks: np.ndarray


class MergeQueue:
    """Merges ``symbols`` in place, setting the right symbol of each merge to ``MERGED_AWAY``.

    Args:
        keys: a unique 64-bit key per symbol, which seeds its dropout decisions.
        dropout: the probability of skipping a candidate merge.
    """

    def __init__(
        self, table: MergeTable, symbols: np.ndarray, keys: np.ndarray, dropout: float
    ):
        self._table = table
        self._symbols = symbols
        self._keys = keys
        self._skip_below = round(dropout * 2**32)
        self._next = np.arange(1, len(symbols) + 2)
        self._previous = self._next - 2

    def merge(self, starts: np.ndarray, ends: np.ndarray) -> None:
        """Apply merges to each run of symbols until its queue is empty. No piece may span runs."""
        lengths = ends - starts
        for prev_width, width in zip((1, *WIDTHS), WIDTHS):
            in_bucket = (lengths > prev_width) & (lengths <= width)
            self._merge_together(starts[in_bucket], ends[in_bucket], width)
        for start, end in zip(starts[lengths > WIDTHS[-1]], ends[lengths > WIDTHS[-1]]):
            self._merge_alone(int(start), int(end))

    def _merge_together(self, starts: np.ndarray, ends: np.ndarray, width: int) -> None:
        """Merge short runs in one vectorised batch.

        Each run's queue is a matrix column whose minimum encodes the next pair's rank and position.
        """
        queues = np.full((width, len(starts)), NO_PAIR, np.int32)
        priorities = queues.reshape(-1)
        pieces = np.empty(queues.size, np.int32)

        def enqueue(run: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
            pair_idx = self._table.pairs.get_indexer(
                self._symbols[left] << 32 | self._symbols[right]
            )
            pos = left - starts[run]
            slot = pos * len(starts) + run
            priorities[slot] = np.where(
                pair_idx < 0, NO_PAIR, self._table.ranks[pair_idx] * width + pos
            )
            pieces[slot] = self._table.pieces[pair_idx]

        for pos in range(width - 1):
            run = np.flatnonzero(starts + pos + 1 < ends)
            left = starts[run] + pos
            enqueue(run, left, left + 1)

        while len(run := np.flatnonzero((heads := queues.min(axis=0)) != NO_PAIR)):
            pos = (heads[run] & (width - 1)).astype(np.int64)
            slot, left = pos * len(starts) + run, starts[run] + pos
            priorities[slot] = NO_PAIR
            piece = pieces[slot]
            accepted = np.flatnonzero(
                self._is_taken(self._keys[left], piece.astype(np.uint64))
            )
            run, left, slot = run[accepted], left[accepted], slot[accepted]

            right, pair_end = self._join(left, piece[accepted])
            priorities[slot + (right - left) * len(starts)] = NO_PAIR
            with_neighbour = np.flatnonzero(slot >= len(starts))
            enqueue(
                run[with_neighbour],
                self._previous[left[with_neighbour]],
                left[with_neighbour],
            )
            with_neighbour = np.flatnonzero(pair_end < ends[run])
            enqueue(run[with_neighbour], left[with_neighbour], pair_end[with_neighbour])

    def _merge_alone(self, start: int, end: int) -> None:
        """Merge one long run using a heap, since the matrix approach is quadratic in run length."""
        table = self._table
        symbols = self._symbols
        heap = []

        def enqueue(left: int, right: int) -> None:
            if left >= start and right < end:
                pair = int(symbols[left]) << 32 | int(symbols[right])
                if pair in table.pairs:
                    pair_idx = table.pairs.get_loc(pair)
                    pair_end = int(self._next[right])
                    heapq.heappush(
                        heap,
                        (
                            int(table.ranks[pair_idx]),
                            left,
                            pair_end,
                            int(table.pieces[pair_idx]),
                        ),
                    )

        for left in range(start, end - 1):
            enqueue(left, left + 1)
        while heap:
            _, left, pair_end, piece = heapq.heappop(heap)
            is_current = (
                symbols[left] != MERGED_AWAY
                and self._next[self._next[left]] == pair_end
            )
            if is_current and self._is_taken(int(self._keys[left]), piece):
                self._join(left, piece)
                enqueue(int(self._previous[left]), left)
                enqueue(left, pair_end)

    def _is_taken(self, key, piece):
        return mix64(key ^ piece << 40) >> 32 >= self._skip_below

    def _join(self, left, piece):
        """Merge symbols with their right neighbours; return the neighbours' starts and ends."""
        right = self._next[left]
        pair_end = self._next[right]
        self._symbols[left], self._symbols[right] = piece, MERGED_AWAY
        self._next[left], self._previous[pair_end] = pair_end, left
        return right, pair_end
