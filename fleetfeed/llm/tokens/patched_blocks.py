"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores `BLOCK` values as deltas from the block minimum:

    minimum        4 bytes
    width          1 byte: bit width needed for a chosen percentile of the deltas
    n_exceptions   1 byte: number of deltas that need more than `width` bits
    patch_size     1 byte: bytes needed for the high bits of the largest exception
    planes         `width` bit planes of `BLOCK` bits: bit 0 of all deltas, then bit 1, and so on
    exceptions     for each, its index in 1 byte and its high bits in `patch_size` bytes

All integers are little-endian.
"""

import math

import numpy as np

BLOCK = 128

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("n_exceptions", "u1"), ("patch_size", "u1")]
)
_EXCEPTION_DTYPE = np.dtype([("place", "u1"), ("high", "<u4")])


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` and return the bytes and each block's byte size. The last block is padded."""
    blocks = np.pad(values.astype("<u4"), (0, -len(values) % BLOCK), "edge").reshape(
        -1, BLOCK
    )
    sorted_blocks = np.sort(blocks, axis=1)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = sorted_blocks[:, 0]
    headers["width"] = _bit_length(
        sorted_blocks[:, math.ceil(BLOCK * percentile / 100) - 1] - sorted_blocks[:, 0]
    )
    deltas = blocks - sorted_blocks[:, :1]
    high_bits = deltas >> headers["width"][:, None].astype(np.uint32)
    block_idx, value_idx = np.divmod(np.flatnonzero(high_bits > 0), BLOCK)
    headers["n_exceptions"] = np.bincount(block_idx, minlength=len(blocks))
    headers["patch_size"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    records, is_used = _allocate_records(headers)
    for bit in range(headers["width"].max()):
        if bit % 8 == 0:
            byte_plane = (deltas >> bit).astype(np.uint8)
        records["planes"][:, bit] = np.packbits(byte_plane & (1 << bit % 8)).reshape(
            len(blocks), -1
        )
    slot_idx = (
        np.arange(len(block_idx))
        - block_idx.searchsorted(np.arange(len(blocks)))[block_idx]
    )
    records["exceptions"]["place"][block_idx, slot_idx] = value_idx
    records["exceptions"]["high"][block_idx, slot_idx] = high_bits[block_idx, value_idx]
    return records.view(np.uint8)[is_used.ravel()], is_used.sum(axis=1)


def decode_blocks(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks starting at `block_offsets`, which together must cover all of `data`."""
    headers = (
        data[block_offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    records, is_used = _allocate_records(headers)
    records.view(np.uint8)[is_used.ravel()] = data

    values = np.zeros(len(headers) * BLOCK, "<u4")
    max_width = int(headers["width"].max())
    for low_bit in range(0, max_width, 8):
        byte_plane = np.zeros(len(values), np.uint8)
        for bit in reversed(range(low_bit, min(low_bit + 8, max_width))):
            byte_plane += byte_plane
            byte_plane += np.unpackbits(records["planes"][:, bit].ravel())
        values.view(np.uint8)[low_bit // 8 :: 4] = byte_plane
    blocks = values.reshape(-1, BLOCK)
    block_idx, slot_idx = np.nonzero(records["exceptions"]["high"])
    patches = records["exceptions"][block_idx, slot_idx]
    blocks[block_idx, patches["place"]] |= (
        patches["high"] << headers["width"][block_idx]
    )
    blocks += headers["minimum"][:, None]
    return values


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _allocate_records(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-size records that fit any block, and a mask of the bytes each block uses."""
    max_width = int(headers["width"].max())
    max_exceptions = int(headers["n_exceptions"].max())
    fields = [
        ("planes", "u1", (max_width, BLOCK // 8)),
        ("exceptions", _EXCEPTION_DTYPE, (max_exceptions,)),
    ]
    records = np.zeros(len(headers), [("head", _HEADER_DTYPE), *fields])
    records["head"] = headers
    plane_mask = np.arange(max_width) < headers["width"][:, None]
    slot_mask = np.arange(max_exceptions) < headers["n_exceptions"][:, None]
    slot_byte_mask = (
        np.arange(_EXCEPTION_DTYPE.itemsize) <= headers["patch_size"][:, None]
    )
    byte_masks = [
        np.ones((len(headers), _HEADER_DTYPE.itemsize), bool),
        plane_mask.repeat(BLOCK // 8, axis=1),
        slot_mask.repeat(_EXCEPTION_DTYPE.itemsize, axis=1)
        & np.tile(slot_byte_mask, max_exceptions),
    ]
    return records, np.hstack(byte_masks)
