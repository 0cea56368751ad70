"""Vectorised byte-pair merging using an inverted index from each pair to its positions.

All words are concatenated into one linked list. Merges are applied in ascending rank order, each
at all its positions at once, and newly formed pairs are added to their ranks' position lists.
Entries invalidated by a merge are deleted lazily: they are skipped when their rank is processed.
"""

import heapq
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np

from fleetfeed.llm.support import arrays

# Sentinel that separates words and replaces symbols merged into their left neighbour.
WORD_BOUNDARY = -1


class MergeTable:
    """BPE merge rules indexed by rank. Each rule combines `left` and `right` into `merged`."""

    def __init__(self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]):
        rules = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        self.left, self.right, self.merged = np.array(rules, np.int64).reshape(-1, 3).T
        creation_rank = np.full(max(vocabulary.values()) + 1, -1)
        np.maximum.at(creation_rank, self.merged, np.arange(len(rules)))
        if (
            np.maximum(creation_rank[self.left], creation_rank[self.right])
            >= np.arange(len(rules))
        ).any():
            raise ValueError("a merge uses a token that a later merge makes")
        keys = np.append(self.left << 32 | self.right, np.iinfo(np.int64).max)
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]

    def ranks(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and ranks of the pairs that have a merge rule."""
        keys = left << 32 | right
        key_indices = self._keys.searchsorted(keys)
        matches = np.flatnonzero(self._keys[key_indices] == keys)
        return matches, self._ranks[key_indices[matches]]


class PairIndex:
    """Index of mergeable pairs. `symbols` needs a `WORD_BOUNDARY` before and after each word."""

    def __init__(self, symbols: np.ndarray, table: MergeTable):
        self._symbols, self._table = symbols, table
        self._next = np.arange(1, len(symbols) + 1)
        self._previous = np.arange(-1, len(symbols) - 1)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        for batch_slice in arrays.iter_slices(len(symbols) - 1, 1 << 18):
            self._enter(np.arange(batch_slice.start, batch_slice.stop))

    def merge_all(self) -> np.ndarray:
        """Apply all merges, leaving each token at its start index and `WORD_BOUNDARY` elsewhere."""
        while self._active_ranks:
            self._apply(heapq.heappop(self._active_ranks))
        return self._symbols

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs that start at `positions`."""
        symbols = self._symbols
        matches, ranks = self._table.ranks(
            symbols[positions], symbols[self._next[positions]]
        )
        entries = np.sort(ranks << 32 | positions[matches])
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        bounds = arrays.run_bounds(ranks)
        for rank, span in zip(
            ranks[bounds[:-1]].tolist(), pairwise(bounds.tolist()), strict=True
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active_ranks, rank)
            self._positions[rank].append(positions[slice(*span)])

    def _apply(self, rank: int) -> None:
        symbols = self._symbols
        left = self._table.left[rank]
        right = self._table.right[rank]
        left_pos = np.concatenate(self._positions.pop(rank))
        left_pos = left_pos[
            (symbols[left_pos] == left) & (symbols[self._next[left_pos]] == right)
        ]
        if not len(left_pos):
            return
        if left == right:
            left_pos = self._leftmost_without_overlap(np.sort(left_pos))
        right_pos = self._next[left_pos]
        next_pos = self._next[right_pos]
        symbols[left_pos], symbols[right_pos] = self._table.merged[rank], WORD_BOUNDARY
        self._next[left_pos], self._previous[next_pos] = next_pos, left_pos
        # Deduplicate positions so the pair between two adjacent merges is indexed only once.
        affected = np.sort(np.concatenate([left_pos, self._previous[left_pos]]))
        self._enter(affected[arrays.run_start_mask(affected)])

    def _leftmost_without_overlap(self, positions: np.ndarray) -> np.ndarray:
        """Select every other pair in each run of a repeated symbol, starting from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]
