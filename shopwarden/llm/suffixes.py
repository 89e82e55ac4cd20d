"""Find squares (tandem repeats) using an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

A square at i with period d is branching if the next symbol breaks the period. The suffixes i and i + d then share
exactly d symbols, so they lie in different children of one LCP interval of depth d. Scanning only the smaller
side finds all of them in O(n log n) steps (Stoye and Gusfield, 2002), without building a suffix tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from shopwarden.llm.batches import positions_within_runs

_SUFFIX_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array (`order`) with its prefix-doubling rank tables.

    `ranks[k]` ranks the suffixes by their first 2**k symbols; `ranks[-1]` is the inverse suffix array.
    """

    order: np.ndarray
    ranks: list[np.ndarray]

    @classmethod
    def of(cls, symbols: np.ndarray) -> SuffixArray:
        """Build by prefix doubling, re-sorting only tied suffixes. The last symbol must be a unique sentinel."""
        size = len(symbols)
        order = np.arange(size)
        slots = np.arange(size)
        keys = symbols
        rank, ranks = np.zeros(size, np.int32), []
        while len(slots):
            sort_idx = np.argsort(keys)
            order[slots] = suffixes = order[slots[sort_idx]]
            is_group_start = np.diff(keys[sort_idx], prepend=-1) != 0
            rank = rank.copy()
            rank[suffixes] = np.maximum.accumulate(slots * is_group_start)
            is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
            slots = slots[is_tied]
            suffixes = suffixes[is_tied]
            keys = (
                rank[suffixes].astype(np.int64) * size
                + rank[suffixes + (1 << len(ranks))]
            )
            ranks.append(rank)
        return cls(order, ranks)

    def shared_after(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length starting at each pair of distinct positions."""
        length = np.zeros(len(first), np.int64)
        for level, rank in reversed(list(enumerate(self.ranks[:-1]))):
            length += (rank[first + length] == rank[second + length]) << level
        return length

    def shared_before(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the longest common suffix length before each pair of positions. Requires `first < second`."""
        length = np.zeros(len(first), np.int64)
        for level, rank in reversed(list(enumerate(self.ranks[:-1]))):
            lookback = length + (1 << level)
            is_match = rank.take(first - lookback, mode="clip") == rank.take(
                second - lookback, mode="clip"
            )
            length += (is_match & (lookback <= first)) << level
        return length

    def _child_boundaries(self) -> tuple[np.ndarray, ...]:
        """Return the depth and three suffix array indices for each boundary between children of an LCP interval.

        The indices are the start of the child before the boundary, the boundary itself, and the end of the interval.
        """
        boundary = np.flatnonzero(np.diff(self.ranks[0][self.order]) == 0) + 1
        depth = self.shared_after(self.order[boundary - 1], self.order[boundary])
        # For range minimum queries: sparse_table[k][i] is the minimum of the 2**k LCP values starting at i.
        sparse_table = [np.zeros(len(self.order) + 1, np.int32)]
        sparse_table[0][boundary] = depth
        while sparse_table[-1].any():
            sparse_table.append(
                np.minimum(
                    sparse_table[-1],
                    np.roll(sparse_table[-1], -(1 << len(sparse_table) - 1)),
                )
            )
        start, end = boundary.copy(), boundary + 1
        for level, min_lcp in reversed(list(enumerate(sparse_table[:-1]))):
            start -= (min_lcp.take(start - (1 << level), mode="clip") > depth) << level
            end += (min_lcp[end] >= depth) << level
        return depth, start - 1, boundary, end

    def branching_squares(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start and period of every branching square exactly once, in batches of bounded size."""
        depth, start, boundary, end = self._child_boundaries()
        left_is_smaller = boundary - start <= end - boundary
        small_start, small_end = np.where(
            left_is_smaller, [start, boundary], [boundary, end]
        )
        large_start, large_end = np.where(
            left_is_smaller, [boundary, end], [start, boundary]
        )
        sizes = small_end - small_start
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(sizes) // _SUFFIX_BATCH_SIZE)) + 1
        )
        for batch in np.split(np.arange(len(sizes)), split_points):
            idx = np.repeat(batch, sizes[batch])
            suffix = self.order[small_start[idx] + positions_within_runs(sizes[batch])]
            period = depth[idx]
            for candidate in (suffix + period, suffix - period):
                slot = self.ranks[-1].take(candidate, mode="clip")
                is_square = (
                    (candidate >= 0)
                    & (large_start[idx] <= slot)
                    & (slot < large_end[idx])
                )
                yield np.minimum(suffix, candidate)[is_square], period[is_square]
