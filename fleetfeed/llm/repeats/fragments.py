"""Split texts into fragments so that identical windows always land in the same shard.

A *window* is a substring of the minimum duplicate length. Its *anchor* is the hash of a shorter
substring (a minimizer), selected using only the window's content. Adjacent windows usually select
the same substring, and a *fragment* is the text covered by such a run of windows.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from fleetfeed.llm.support import arrays

WINDOW_BATCH_SIZE = 1 << 15

# Length of the byte n-grams whose hashes select a window's anchor.
_MINIMIZER_BYTES = 7
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# A span is a byte range in a document. `place` is the document id and `text_key` a hash of its text.
SPANS_SCHEMA = pa.schema(
    dict.fromkeys(["place", "text_key", "start", "stop"], pa.int64())
)

# A row with null `content` is a span that is already known to be a duplicate.
FRAGMENTS_SCHEMA = SPANS_SCHEMA.append(pa.field("route", pa.int32())).append(
    pa.field("content", pa.binary())
)


class Runs(NamedTuple):
    """Runs of windows, each with a text index, byte offset in the batch, window count and anchor."""

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray

    def take(self, selector: np.ndarray | slice) -> "Runs":
        return Runs(*(column[selector] for column in self))


def _hash_substrings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` bytes at each offset in `starts`, eight bytes at a time."""
    words = arrays.overlapping_int_view(data, "<u8")
    state = np.uint64(0)
    for offset in (*range(0, length - 8, 8), length - 8):
        state = (state ^ words[offset:][starts]) * np.uint64(_HASH_MULTIPLIER)
        state ^= state >> 29
    return arrays.mix64(state)


def _anchor_starts(data: np.ndarray, n_windows: int, n_candidates: int) -> np.ndarray:
    """Return the start offset of each window's anchor, within its first `n_candidates` bytes.

    The anchor is selected by the position of the window's minimum n-gram hash, modulo
    `n_candidates`. This gives long anchors, which rarely match by chance, while keeping runs long
    (Groot Koerkamp and Pibiri, "The mod-minimizer", 2024).
    """
    ngrams = (
        arrays.overlapping_int_view(np.append(data, np.uint8(0)), "<u8")
        << 64 - 8 * _MINIMIZER_BYTES
    )
    rolling_min = ngrams * np.uint64(_HASH_MULTIPLIER) >> 16 << 16 | np.arange(
        len(ngrams), dtype=np.uint64
    )
    width = 1
    while width < 2 * n_candidates:
        step = min(width, 2 * n_candidates - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    position = (rolling_min[:n_windows] & 0xFFFF).astype(np.int32)
    return position - np.int32(n_candidates) * (
        position - np.arange(n_windows, dtype=np.int32) >= n_candidates
    )


def build_anchor_runs(data: np.ndarray, offsets: np.ndarray, window: int) -> Runs:
    """Group all windows of the texts delimited by `offsets` into bounded runs sharing an anchor."""
    n_candidates = (window - _MINIMIZER_BYTES + 1) // 2
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for window_slice in arrays.iter_slices(len(data) - window + 1, WINDOW_BATCH_SIZE):
        chunk = data[window_slice.start : window_slice.stop + window - 1]
        anchor_offsets = _anchor_starts(
            chunk, window_slice.stop - window_slice.start, n_candidates
        )
        first, last = offsets.searchsorted([window_slice.start, window_slice.stop])
        is_text_start = np.zeros(len(anchor_offsets), bool)
        is_text_start[offsets[first:last] - window_slice.start] = True
        boundaries = np.flatnonzero(
            arrays.run_start_mask(anchor_offsets) | is_text_start
        )
        hashes = _hash_substrings(
            chunk, anchor_offsets[boundaries], n_candidates + _MINIMIZER_BYTES
        )
        is_run_start = arrays.run_start_mask(hashes) | is_text_start[boundaries]
        starts.append(window_slice.start + boundaries[is_run_start])
        anchors.append(hashes[is_run_start])
    start = np.concatenate(starts)
    anchor = np.concatenate(anchors)

    text_index = np.repeat(
        np.arange(len(offsets) - 1), np.diff(start.searchsorted(offsets))
    )
    stop = np.minimum(
        np.append(start[1:], len(data)), offsets[text_index + 1] - window + 1
    )
    # Split runs longer than `n_candidates` windows, which only occur in periodic text.
    n_splits = np.maximum(-((start - stop) // n_candidates), 0)
    run_index = np.repeat(np.arange(len(start)), n_splits)
    start = start[run_index] + n_candidates * arrays.concat_ranges(
        np.zeros_like(n_splits), n_splits
    )
    return Runs(
        text_index[run_index],
        start,
        np.minimum(stop[run_index] - start, n_candidates),
        anchor[run_index],
    )


def split_into_windows(runs: Runs, data: np.ndarray, window: int) -> Runs:
    """Split runs into single windows, each anchored by its full hash, to reduce hot-anchor skew."""
    start = arrays.concat_ranges(runs.start, runs.n_windows)
    anchor = _hash_substrings(data, start, window)
    return Runs(
        np.repeat(runs.text, runs.n_windows), start, np.ones_like(start), anchor
    )


def extract_run_bytes(runs: Runs, data: np.ndarray, window: int) -> pa.Array:
    """Return the bytes each run covers. `data` needs `window` bytes of padding after its last text."""
    lengths = runs.n_windows + window - 1
    rows = sliding_window_view(data, lengths.max())[runs.start]
    run_mask = (
        np.arange(rows.shape[1], dtype=np.int32) < lengths.astype(np.int32)[:, None]
    )
    return arrays.binary_array(rows[run_mask], arrays.lengths_to_offsets(lengths)).cast(
        pa.binary()
    )


def deduplicate_fragments(
    fragments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Pre-aggregate by content, returning the earliest document's fragments and the duplicate spans."""
    codes = fragments["content"].dictionary_encode().indices.to_numpy()
    doc_id = fragments["place"].to_numpy()
    min_doc_id = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_id, codes, doc_id)
    is_duplicate = min_doc_id[codes] < doc_id
    return fragments.filter(~is_duplicate), merge_spans(
        fragments.select(SPANS_SCHEMA.names).filter(is_duplicate)
    )


def merge_spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Merge consecutive rows of a document where each span extends the previous one without a gap."""
    doc_id, text_key, start, stop = (column.to_numpy() for column in spans.columns)
    is_first = arrays.run_start_mask(doc_id, text_key)
    is_first[1:] |= (
        (start[1:] > stop[:-1]) | (start[1:] < start[:-1]) | (stop[1:] < stop[:-1])
    )
    is_last = np.roll(is_first, -1)
    return pa.record_batch(
        [doc_id[is_first], text_key[is_first], start[is_first], stop[is_last]],
        SPANS_SCHEMA,
    )
