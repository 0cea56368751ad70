"""Array helpers for the work inside tasks."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Where items of these lengths start if laid end to end, followed by the end of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs from the row before it."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, followed by the end of the last."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """The indexes that sort integers and leave ties in their order.

    Numpy sorts values several times faster than indexes, so an index rides in its key's low bits
    wherever both fit.
    """
    index_bits = len(keys).bit_length()
    if (
        max(int(keys.max(initial=0)), -int(keys.min(initial=0))).bit_length()
        + index_bits
        > 62
    ):
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)


def group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct integers, the `stable_order` of all, and the bounds of each one's run in it."""
    order = stable_argsort(keys)
    bounds = run_bounds(keys[order])
    return keys[order[bounds[:-1]]], order, bounds


def iter_slices(length: int, size: int) -> Iterator[slice]:
    """Consecutive slices of up to `size` items."""
    return (slice(start, min(start + size, length)) for start in range(0, length, size))


def iter_weighted_slices(offsets: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices of items that together span at most `budget`, or else of a single item."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1, int(offsets.searchsorted(offsets[start] + budget, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each integer: the finaliser of SplitMix64."""
    state = values.astype(np.uint64)
    state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
    state = (state ^ (state >> 27)) * 0x94D049BB133111EB
    return state ^ (state >> 31)


def overlapping_int_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """A view of the overlapping integers that start at each byte."""
    length = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray(length, dtype, data, strides=1)


def binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an array of binary values, without a copy, and the values' offsets in them."""
    wide = values.cast(pa.large_binary())
    _, index, data = wide.buffers()
    offsets = np.frombuffer(index, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes between neighbouring offsets as binary values, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The values between neighbouring offsets as lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_bytes(values: pa.Array, n_bytes: int) -> Iterator[pa.Array]:
    """Binary values in slices of about `n_bytes`. A value is never cut."""
    return (
        values[part]
        for part in iter_weighted_slices(binary_buffers(values)[1], n_bytes)
    )
