"""Elias-Fano encoding of non-decreasing integers, searchable without decompression.

Each value takes about 2 + log2(max / count) bits. Its low bits are stored verbatim. Its high bits
identify a bucket, and a bit vector has a zero at the start of every bucket and a one for every
value in it. All queries are vectorised and read only the parts of the encoding they need.
"""

import numpy as np

from fleetfeed.llm.support import arrays

# Cumulative popcounts of the bit vector are precomputed at intervals of this many bits.
BLOCK_BITS = 512


def encode(values: np.ndarray) -> bytes:
    """Encode `values` for reading with `EliasFano`, padded to a multiple of eight bytes."""
    max_value = int(values.max(initial=0))
    low_width = min(max((max_value // max(len(values), 1)).bit_length() - 1, 0), 56)
    # Add an empty sentinel bucket, terminated by a zero, for queries above the maximum value.
    n_buckets = (max_value >> low_width) + 2
    high_bits = np.zeros(
        ((len(values) + n_buckets) // BLOCK_BITS + 1, BLOCK_BITS), bool
    )
    high_bits.ravel()[(values >> low_width) + np.arange(len(values)) + 1] = True
    ones_before = arrays.lengths_to_offsets(np.count_nonzero(high_bits, axis=1))

    value_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
    low_bits = np.unpackbits(value_bytes, axis=1, count=low_width, bitorder="little")
    low_bytes = np.packbits(low_bits, bitorder="little").tobytes()
    header = np.append(
        [len(values), low_width, n_buckets, len(high_bits)], ones_before
    ).astype("<i8")
    return (
        header.tobytes()
        + np.packbits(high_bits).tobytes()
        + low_bytes
        + bytes(8 + -len(low_bytes) % 8)
    )


class EliasFano:
    """Zero-copy reader for an encoded sequence. The buffer may be memory-mapped."""

    def __init__(self, data: np.ndarray):
        int64_view = data.view("<i8")
        self.length, self._width, self._n_buckets, n_blocks = int64_view[:4].tolist()
        ones_before = int64_view[4 : 5 + n_blocks]
        self._before = [BLOCK_BITS * np.arange(n_blocks + 1) - ones_before, ones_before]
        high, low = np.split(data[8 * (5 + n_blocks) :], [n_blocks * BLOCK_BITS // 8])
        self._high = high.reshape(n_blocks, -1)
        self._low = arrays.overlapping_int_view(low, "<i8")

    def at(self, indexes: np.ndarray) -> np.ndarray:
        buckets = self._select(1, indexes) - indexes - 1
        return buckets << self._width | self._low_bits(indexes)

    def successor(
        self, values: np.ndarray, begin: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first index in each range with an element >= the value, and whether it is equal.

        The index is `end` if the range has no such element.
        """
        bucket = np.minimum(values >> self._width, self._n_buckets - 1)
        bucket_bounds = np.stack([bucket, bucket + 1])
        left, stop = np.clip(self._select(0, bucket_bounds) - bucket_bounds, begin, end)
        target_low = values & ((1 << self._width) - 1)
        right = stop.copy()
        active = np.flatnonzero(left < right)
        while len(active):
            mid = (left[active] + right[active]) >> 1
            is_below = self._low_bits(mid) < target_low[active]
            left[active] = np.where(is_below, mid + 1, left[active])
            right[active] = np.where(is_below, right[active], mid)
            active = active[left[active] < right[active]]
        return left, (left < stop) & (self._low_bits(left) == target_low)

    def _low_bits(self, indexes: np.ndarray) -> np.ndarray:
        offsets = indexes * self._width
        return self._low[offsets >> 3] >> (offsets & 7) & ((1 << self._width) - 1)

    def _select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the bit vector position of the zero or one with each rank (select0/select1)."""
        block_ranks = self._before[bit]
        block = block_ranks.searchsorted(ranks, "right") - 1
        is_queried = np.zeros(len(self._high), bool)
        is_queried[block] = True
        queried_blocks = self._high[is_queried]
        positions = np.flatnonzero(
            np.unpackbits(queried_blocks if bit else ~queried_blocks).view(bool)
        )
        n_skipped = block_ranks - arrays.lengths_to_offsets(
            np.diff(block_ranks) * is_queried
        )
        return block * BLOCK_BITS + (
            positions[ranks - n_skipped[block]] & (BLOCK_BITS - 1)
        )
