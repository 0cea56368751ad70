"""Build the suffix array and LCP array of a shard with external-memory induced sorting (SA-IS).

A suffix is *L-type* if it is larger than the next suffix, and *S-type* otherwise. An S-type suffix
that follows an L-type suffix is an *LMS* (leftmost S-type) suffix. Once the LMS suffixes are
sorted, an ascending pass induces the order of the L-type suffixes and a descending pass that of
the S-type suffixes. The LMS suffixes are sorted by recursing on a reduced text of at most half the
length (Nong, Zhang and Chan, 2009).

As in Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in external memory" (2013),
induced suffixes are held in a disk-backed priority queue, each with the length of its longest
common prefix (LCP) with its predecessor. Texts and results are memory-mapped spill files, so a
task allocates only a few blocks regardless of shard size.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from fleetfeed.llm.support.arrays import run_start_mask, stable_argsort, iter_slices
from fleetfeed.llm.support.files import AppendableDiskArray, disk_array

# Number of suffixes per block. A queue buffers up to `BUFFERED_BLOCKS` blocks in memory.
BLOCK = 1 << 16
BUFFERED_BLOCKS = 8

MAX_DEPTH = 30_000

# Row indices into a matrix of suffix tuples.
SYMBOL, POSITION, COMMON = range(3)


class SortedSuffixes(NamedTuple):
    """Sorted suffixes. `common[i]` is the LCP of suffixes i - 1 and i, and is 0 at both ends."""

    positions: np.ndarray
    common: np.ndarray

    def backwards(self) -> "SortedSuffixes":
        return SortedSuffixes(self.positions[::-1], self.common[::-1])


def sort_suffixes(text: np.ndarray, depth: int, block: int = BLOCK) -> SortedSuffixes:
    """Sort all suffixes of the bytes in `text` in ascending order, with LCPs capped at `depth`."""
    return _Level(text, 256, block).sorted_suffixes(depth)


class SuffixQueue:
    """A priority queue of suffix tuples keyed by symbol, with ties popped in FIFO order.

    The queue is a list of sorted runs. When the buffer is full, the in-memory runs are merged and
    spilled to disk as a single run.
    """

    def __init__(self, buffer_size: int, dtype: type):
        self._buffer_size = buffer_size
        self._dtype = dtype
        self._on_disk: list[np.ndarray] = []
        self._in_memory: list[np.ndarray] = []

    def push(self, run: np.ndarray) -> None:
        """Add a run of tuples that is already sorted by symbol."""
        self._in_memory.append(run.astype(self._dtype))
        if sum(run.shape[1] for run in self._in_memory) > self._buffer_size:
            merged = np.hstack(self._in_memory)
            spilled = disk_array(merged.size, self._dtype).reshape(merged.shape)
            spilled[:] = merged.take(stable_argsort(merged[SYMBOL]), axis=1)
            self._on_disk.append(spilled)
            self._in_memory.clear()

    def pop(self, limit: int, at_most: int) -> np.ndarray:
        """Pop up to `at_most` tuples with a symbol below `limit`, run by run, oldest run first."""
        popped = [np.zeros((3, 0), np.int64)]
        for runs in (self._on_disk, self._in_memory):
            for i, run in enumerate(runs):
                count = min(at_most, run[SYMBOL].searchsorted(self._dtype(limit)))
                if count:
                    popped.append(run[:, :count])
                    runs[i] = run[:, count:]
                    at_most -= count
            runs[:] = [run for run in runs if run.size]
        return np.hstack(popped)


class _Level:
    """One SA-IS recursion level, over a text with symbols from 0 to `n_symbols` - 1."""

    def __init__(self, text: np.ndarray, n_symbols: int, block: int):
        self.text = text
        self.n_symbols = n_symbols
        self.block = block
        self.index_type = np.int32 if len(text) < 2**31 - 1 else np.int64
        self.page_bounds = self._page_bounds()

    def sorted_suffixes(self, depth: int) -> SortedSuffixes:
        if not len(self.text):
            return _with_zero_lcp(self.text)
        lms = self._seeds()
        names, n_names = self._names(
            lms, self._induce(self._by_first_symbol(lms), depth=0)
        )
        if n_names < len(names):
            reduced_sa = _Level(names, n_names, self.block).sorted_suffixes(depth)
        else:
            reduced_sa = _with_zero_lcp(disk_array(len(names), self.index_type))
            for chunk in iter_slices(len(names), self.block):
                reduced_sa.positions[names[chunk]] = np.arange(chunk.start, chunk.stop)
        return self._induce(self._lifted(reduced_sa, lms, depth), depth)

    def new_queue(self) -> SuffixQueue:
        return SuffixQueue(BUFFERED_BLOCKS * self.block, self.index_type)

    def common_prefix(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        """Compute the LCP of each suffix pair by direct comparison, capped at `limit`."""
        limit = np.minimum(limit, len(self.text) - np.maximum(a, b))
        lengths = np.zeros(len(a), np.int64)
        active = np.flatnonzero(limit > 0)
        step = 0
        while len(active):
            active = active[self.text[a[active] + step] == self.text[b[active] + step]]
            lengths[active] = step = step + 1
            active = active[limit[active] > step]
        return lengths

    def _page_bounds(self) -> np.ndarray:
        """Partition the alphabet into pages that cover one symbol or less than a block of text."""
        counts = disk_array(self.n_symbols, np.int64)
        for chunk in iter_slices(len(self.text), self.block):
            np.add.at(counts, self.text[chunk], 1)
        bounds, total = [np.array([0, self.n_symbols])], 0
        for chunk in iter_slices(self.n_symbols, self.block):
            ends = total + np.cumsum(counts[chunk])
            crossings = np.flatnonzero(
                ends // self.block > (ends - counts[chunk]) // self.block
            )
            bounds += [chunk.start + crossings, chunk.start + crossings + 1]
            total = ends[-1]
        return np.unique(np.concatenate(bounds))

    def _seeds(self) -> np.ndarray:
        """Return the LMS positions, followed by the text length as a sentinel."""
        lms = AppendableDiskArray(self.index_type)
        pending = np.zeros((2, 0), np.int64)
        for chunk in iter_slices(len(self.text), self.block):
            diffs = np.diff(self.text[chunk.start : chunk.stop + 1].astype(np.int64))
            steps = np.flatnonzero(diffs)
            starts, delta = changes = np.hstack(
                [pending, [chunk.start + steps + 1, diffs[steps]]]
            )
            lms.append(starts[:-1][(delta[:-1] < 0) & (delta[1:] > 0)])
            pending = changes[:, -1:]
        lms.append(np.array([len(self.text)]))
        return lms.finished()

    def _by_first_symbol(self, lms: np.ndarray) -> SortedSuffixes:
        queue = self.new_queue()
        ordered = AppendableDiskArray(self.index_type)
        for chunk in iter_slices(len(lms) - 1, self.block):
            positions = lms[chunk][stable_argsort(self.text[lms[chunk]])]
            queue.push(
                np.stack([self.text[positions], positions, np.zeros_like(positions)])
            )
        for limit in self.page_bounds[1:]:
            while (page := queue.pop(limit, self.block)).size:
                ordered.append(page[POSITION][stable_argsort(page[SYMBOL])])
        return _with_zero_lcp(ordered.finished())

    def _induce(self, sorted_lms: SortedSuffixes, depth: int) -> SortedSuffixes:
        l_suffixes = _InductionPass(self, +1, depth).run(sorted_lms)
        return _InductionPass(self, -1, depth).run(l_suffixes.backwards()).backwards()

    def _names(
        self, lms: np.ndarray, presorted: SortedSuffixes
    ) -> tuple[np.ndarray, int]:
        """Name each LMS substring by its rank, given the substring order in `presorted`."""
        lms_lookup = disk_array(len(self.text), self.index_type)
        for chunk in iter_slices(len(lms) - 1, self.block):
            lms_lookup[lms[chunk]] = np.arange(chunk.start, chunk.stop) + 1
        names = disk_array(len(lms) - 1, self.index_type)
        n_names = 0
        starts = lengths = np.zeros(1, np.int64)
        for chunk in iter_slices(len(self.text), self.block):
            lms_idx = lms_lookup[presorted.positions[chunk]]
            lms_idx = lms_idx[lms_idx > 0] - 1
            starts = np.append(starts[-1], lms[lms_idx])
            lengths = np.append(lengths[-1], lms[lms_idx + 1] - starts[1:] + 1)
            limit = lengths[1:] * (lengths[1:] == lengths[:-1])
            is_new = self.common_prefix(starts[1:], starts[:-1], limit) < lengths[1:]
            names[lms_idx] = n_names + np.cumsum(is_new) - 1
            n_names += int(is_new.sum())
        return names, n_names

    def _lifted(
        self, reduced_sa: SortedSuffixes, lms: np.ndarray, depth: int
    ) -> SortedSuffixes:
        """Map the reduced suffix array to LMS positions, converting LCPs from names to symbols."""
        sorted_lms = _with_zero_lcp(
            disk_array(len(reduced_sa.positions), self.index_type)
        )
        starts = np.array([len(self.text)])
        for chunk in iter_slices(len(reduced_sa.positions), self.block):
            lms_idx = reduced_sa.positions[chunk]
            starts = np.append(starts[-1], lms[lms_idx])
            lcp = lms[lms_idx + reduced_sa.common[chunk]] - starts[1:]
            extension = self.common_prefix(
                starts[1:] + lcp, starts[:-1] + lcp, depth - lcp
            )
            sorted_lms.positions[chunk] = starts[1:]
            sorted_lms.common[chunk] = np.minimum(lcp + extension, depth)
        return sorted_lms


def _with_zero_lcp(positions: np.ndarray) -> SortedSuffixes:
    return SortedSuffixes(positions, disk_array(len(positions) + 1, np.int16))


class _InductionPass:
    """One pass over the alphabet that merges the input suffixes with the suffixes it induces.

    Each scanned suffix may induce its *child*, the suffix that starts one symbol earlier. A `sign`
    of -1 negates the symbols, so both passes scan in ascending order. Each page is processed as a
    batch: children that fall within the page are computed up front, and only the rest are queued.
    """

    def __init__(self, level: _Level, sign: int, depth: int):
        self._level = level
        self._sign = sign
        self._depth = depth
        self._queue = level.new_queue()
        self._last_position = len(level.text)
        # A logical clock counts the scanned suffixes. Two tables record when a child was last
        # induced for each symbol, and when each LCP value was last seen.
        self._clock = 0
        self._induced_at = disk_array(level.n_symbols, level.index_type)
        self._seen_at = np.zeros(depth + 1, level.index_type)

    def run(self, suffixes: SortedSuffixes) -> SortedSuffixes:
        """Induce L-type suffixes from LMS (ascending), or all suffixes from L-type (descending)."""
        positions = AppendableDiskArray(self._level.index_type)
        lcp = AppendableDiskArray(np.int16)
        if self._sign > 0:
            self._queue.push(self._tuples(np.array([len(self._level.text) - 1])))
        for queued, inputs, cutoff in self._pages(suffixes):
            page, is_input = self._pass(queued, inputs, cutoff)
            selected = ~is_input if self._sign > 0 else slice(None)
            positions.append(page[POSITION][selected])
            lcp.append(page[COMMON][selected])
        lcp.append(np.zeros(1))
        return SortedSuffixes(positions.finished(), lcp.finished())

    def _tuples(self, positions: np.ndarray, lcp: np.ndarray | int = 0) -> np.ndarray:
        tuples = np.empty((3, len(positions)), np.int64)
        tuples[POSITION], tuples[COMMON] = positions, lcp
        tuples[SYMBOL] = self._level.text[tuples[POSITION]]
        tuples[SYMBOL] *= self._sign
        return tuples

    def _pages(
        self, suffixes: SortedSuffixes
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield queued tuples, input tuples and the exclusive symbol cutoff for in-page children.

        A single-symbol page can be of any size, so it is yielded in blocks, queued tuples first.
        """
        text = self._level.text
        block = self._level.block
        bounds = self._level.page_bounds
        start = 0
        for low, high in pairwise(
            (bounds if self._sign > 0 else 1 - bounds[::-1]).tolist()
        ):
            is_single_symbol = high - low == 1
            end = bisect_left(
                suffixes.positions, high, start, key=lambda p: self._sign * int(text[p])
            )
            while (queued := self._queue.pop(high, block)).size or start < end:
                stop = (
                    start
                    if is_single_symbol and queued.size
                    else min(end, start + block)
                )
                inputs = self._tuples(
                    suffixes.positions[start:stop], suffixes.common[start:stop]
                )
                yield queued, inputs, low if is_single_symbol else high
                start = stop

    def _children(
        self, page: np.ndarray, is_input: np.ndarray | bool
    ) -> tuple[np.ndarray, ...]:
        """Return the indices of tuples that induce a child in this pass, and the child symbols."""
        preceding = self._level.text[page[POSITION] - 1].astype(np.int64) * self._sign
        parents = np.flatnonzero(
            (preceding >= page[SYMBOL] + is_input) & (page[POSITION] > 0)
        )
        return parents, preceding[parents]

    def _pass(
        self, queued: np.ndarray, inputs: np.ndarray, cutoff: int
    ) -> tuple[np.ndarray, ...]:
        """Sort a page, enqueue its children, and return it with a mask of the input tuples."""
        page, is_input, in_page = self._ordered(queued, inputs, cutoff)
        parents, symbols = self._children(page, is_input)
        parents = parents[stable_argsort(symbols)]
        children = self._tuples(page[POSITION][parents] - 1)
        if self._depth:
            children[COMMON] = self._induced_common(
                page, is_input, in_page, parents, children[SYMBOL]
            )
        self._queue.push(children[:, len(in_page) :])
        return page, is_input

    def _ordered(
        self, queued: np.ndarray, inputs: np.ndarray, cutoff: int
    ) -> tuple[np.ndarray, ...]:
        """Return the sorted page with in-page descendants, the input mask and descendant indices.

        Within a symbol, queued tuples sort first, then descendants in the order of their parents,
        then input tuples.
        """
        generations = [np.hstack([queued, inputs])]
        priority = [np.repeat([0, 2], [queued.shape[1], inputs.shape[1]])]
        ancestors = [np.arange(len(priority[0]))]
        offset = 0
        while len(priority[-1]):
            parents, symbols = self._children(generations[-1], priority[-1] == 2)
            parents = parents[symbols < cutoff]
            ancestors.append(offset + parents)
            offset += len(priority[-1])
            generations.append(self._tuples(generations[-1][POSITION][parents] - 1))
            priority.append(np.ones(len(parents), np.int64))
        page, priority, ancestor = map(np.hstack, (generations, priority, ancestors))

        order = stable_argsort(3 * page[SYMBOL] + priority)
        priority = priority[order]
        in_page = np.flatnonzero(priority == 1)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        keys = page[SYMBOL][order[in_page]]
        while not (is_first := run_start_mask(keys)).all():
            members = order[in_page]
            rank[members] = np.maximum.accumulate(in_page * is_first)
            keys = rank[members] * len(rank) + rank[ancestor[members]]
            by_ancestor = stable_argsort(keys)
            order[in_page], keys, ancestor = (
                members[by_ancestor],
                keys[by_ancestor],
                ancestor[ancestor],
            )
        return page.take(order, axis=1), priority == 2, in_page

    def _induced_common(
        self,
        page: np.ndarray,
        is_input: np.ndarray,
        in_page: np.ndarray,
        parents: np.ndarray,
        symbols: np.ndarray,
    ) -> np.ndarray:
        """Fill in the page's missing LCP values and return those of its children.

        The LCP of two adjacent suffixes with the same first symbol is one more than that of their
        parents, which is the minimum of the LCP values scanned between the parents.
        """
        lcp = page[COMMON]
        positions = np.append(self._last_position, page[POSITION])
        boundaries = np.flatnonzero(is_input & (lcp == 0))
        boundary_pairs = positions[boundaries], positions[boundaries + 1]
        lcp[boundaries] = self._level.common_prefix(*boundary_pairs, self._depth)

        is_first = run_start_mask(symbols)
        range_starts = np.where(is_first, 0, np.roll(parents, 1) + 1)
        upper_bound = np.full(len(parents), self._depth - 1)
        last_induced_at = self._induced_at[symbols[is_first]]
        min_lcp_since = np.maximum.accumulate(self._seen_at).searchsorted(
            last_induced_at, "right"
        )
        upper_bound[is_first] = np.minimum(min_lcp_since, self._depth - 1)
        has_predecessor = np.ones(len(parents), bool)
        has_predecessor[is_first] = last_induced_at > 0
        if self._sign > 0:
            has_predecessor |= symbols == self._level.text[-1]

        def compute_lcp(chunk: slice) -> np.ndarray:
            parent_lcp = _range_minima(lcp, range_starts[chunk], parents[chunk])
            return (1 + np.minimum(parent_lcp, upper_bound[chunk])) * has_predecessor[
                chunk
            ]

        lcp[in_page] = self._depth
        while len(in_page) and not np.array_equal(
            updated := compute_lcp(slice(len(in_page))), lcp[in_page]
        ):
            lcp[in_page] = updated

        times = self._clock + 1 + np.arange(len(lcp), dtype=self._level.index_type)
        np.maximum.at(self._induced_at, symbols, times[parents])
        np.maximum.at(self._seen_at, lcp, times)
        self._clock += len(lcp)
        self._last_position = positions[-1]
        return compute_lcp(slice(None))


def _range_minima(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the minimum of `values` over each inclusive range, using a sparse table."""
    power = np.frexp(last - first + 1)[1].astype(np.int64) - 1
    table = np.empty((power.max(initial=0) + 1, len(values)), np.int16)
    table[0] = values
    for row in range(1, len(table)):
        half = 1 << (row - 1)
        np.minimum(
            table[row - 1, :-half], table[row - 1, half:], out=table[row, :-half]
        )
    offsets = power * len(values)
    return np.minimum(
        table.take(offsets + first), table.take(offsets + last + 1 - (1 << power))
    )
