"""Compact encoding for shuffling large numbers of small rows of non-negative integers.

A task packs all its rows for one shuffle key into a *parcel*: a binary value of LEB128 varints
(seven data bits per byte). Packing and unpacking are vectorised across a whole batch, so the cost
scales with the number of rows rather than the number of keys.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from fleetfeed.llm.support import arrays

_PACK_BATCH_SIZE = 1 << 15


def pack_rows(row_offsets: np.ndarray, *columns: np.ndarray) -> pa.Array:
    """Varint-encode the rows between each pair of consecutive `row_offsets` as one parcel."""
    buffers = [np.zeros(0, np.uint8)]
    for batch_slice in arrays.iter_slices(
        len(columns[0]), _PACK_BATCH_SIZE // len(columns)
    ):
        remaining = np.stack(
            [column[batch_slice] for column in columns], axis=1
        ).ravel()
        width = max((int(remaining.max()).bit_length() + 6) // 7, 1)
        varints = np.empty((len(remaining), width), np.uint8)
        is_used = np.ones(len(remaining) * width, bool)
        for i in range(width):
            varints[:, i] = (
                remaining.astype(np.uint8) & 127 | (remaining > 127).view(np.uint8) << 7
            )
            remaining = remaining >> 7
        is_used[1:] = varints.ravel()[:-1] > 127
        is_used[::width] = True
        buffers.append(varints.ravel().take(np.flatnonzero(is_used)))
    data = np.concatenate(buffers)
    byte_offsets = np.append(
        0, np.flatnonzero(data < 128)[len(columns) - 1 :: len(columns)] + 1
    )
    return arrays.binary_array(data, byte_offsets[row_offsets]).cast(pa.binary())


def unpack_rows(parcels: pa.Array, n_columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode `parcels` and return the concatenated columns and per-parcel row offsets."""
    data, byte_offsets = arrays.binary_buffers(parcels)
    varint_ends = np.flatnonzero(data < 128)
    values = data[varint_ends].astype(np.int64)
    for batch_slice in arrays.iter_slices(len(varint_ends), _PACK_BATCH_SIZE):
        # The first varint's backward scan wraps to the last byte, which is always a terminator.
        batch = values[batch_slice]
        positions = varint_ends[batch_slice] - 1
        active = np.arange(len(batch))
        while len(continuing := np.flatnonzero(data[positions] > 127)):
            active = active[continuing]
            positions = positions[continuing]
            batch[active] = batch[active] << 7 | data[positions] & 127
            positions -= 1
    return (
        values.reshape(-1, n_columns).T,
        varint_ends.searchsorted(byte_offsets) // n_columns,
    )


def delta_encode(values: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
    """Delta-encode a column sorted ascending within each parcel to reduce its encoded size."""
    deltas = np.diff(values, prepend=0)
    deltas[row_offsets[:-1]] = values[row_offsets[:-1]]
    return deltas


def delta_decode(deltas: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
    prefix_sums = arrays.lengths_to_offsets(deltas)
    return prefix_sums[1:] - np.repeat(
        prefix_sums[row_offsets[:-1]], np.diff(row_offsets)
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch to at most `max_bytes` of binary `column`. An oversized row gets its own batch."""
    pending, pending_bytes = [], 0
    for batch in batches:
        _, offsets = arrays.binary_buffers(batch[column])
        # Add a per-row overhead so empty values still count towards the limit.
        offsets = offsets + 8 * np.arange(len(offsets))
        for batch_slice in arrays.iter_weighted_slices(offsets, max_bytes):
            slice_bytes = offsets[batch_slice.stop] - offsets[batch_slice.start]
            if pending and pending_bytes + slice_bytes > max_bytes:
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
            pending.append(batch[batch_slice])
            pending_bytes += slice_bytes
    if pending:
        yield pa.concat_batches(pending)
