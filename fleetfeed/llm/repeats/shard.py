"""Find the repeated windows in a shard using its suffix array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fleetfeed.llm.repeats.fragments import (
    SPANS_SCHEMA,
    merge_spans,
    deduplicate_fragments,
)
from fleetfeed.llm.repeats.induced_sort import SortedSuffixes, sort_suffixes
from fleetfeed.llm.support import arrays
from fleetfeed.llm.support.files import AppendableDiskArray, disk_array

# Sentinel document rank for byte offsets in the shard where no window starts.
NO_DOCUMENT = np.iinfo(np.int64).max


def repeated_spans(
    batches: Iterator[pa.RecordBatch], window: int, block: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of a shard's fragments covered by a window seen in an earlier document.

    Fragments must arrive sorted by route. They are streamed to disk and concatenated, so only
    blocks of them are ever held in memory.
    """
    text = AppendableDiskArray(np.uint8)
    doc_ranks = AppendableDiskArray(np.int64)
    metadata = AppendableDiskArray(np.int64)
    for batch in batches:
        yield batch.filter(batch["content"].is_null()).select(SPANS_SCHEMA.names)
        fragments, duplicate_spans = deduplicate_fragments(batch.drop_null())
        yield duplicate_spans

        # Drop a fragment if it is the only one left for its route: it has nothing to match.
        is_route_start = arrays.run_start_mask(fragments["route"].to_numpy())
        is_singleton = is_route_start & np.roll(is_route_start, -1)
        is_singleton[:1] = is_singleton[-1:] = False
        fragments = fragments.filter(~is_singleton)

        encoded = fragments["content"].dictionary_encode()
        data, offsets = arrays.binary_buffers(encoded.dictionary)
        doc_rank, text_key, start, stop = (
            fragments[name].to_numpy() for name in SPANS_SCHEMA.names
        )
        offset = offsets[encoded.indices.to_numpy()]
        n_windows = stop - start - window + 1
        rank_by_offset = np.full(len(data), NO_DOCUMENT)
        rank_by_offset[arrays.concat_ranges(offset, n_windows)] = np.repeat(
            doc_rank, n_windows
        )
        metadata.append(
            np.c_[doc_rank, text_key, start, text.length + offset, n_windows].ravel()
        )
        doc_ranks.append(rank_by_offset)
        text.append(data)

    suffixes = sort_suffixes(text.finished(), window, block)
    rank_by_offset = doc_ranks.finished()
    is_repeat = disk_array(len(rank_by_offset), bool)
    for order in (suffixes, suffixes.backwards()):
        _mark_repeats(order, rank_by_offset, is_repeat, window, block)

    fragments = metadata.finished().reshape(-1, 5)
    for chunk in arrays.iter_slices(len(fragments), max(block // window, 1)):
        doc_rank, text_key, start, offset, n_windows = fragments[chunk].T
        repeat_mask = is_repeat[arrays.concat_ranges(offset, n_windows)]
        fragment_idx = np.repeat(np.arange(len(doc_rank)), n_windows)[repeat_mask]
        starts = arrays.concat_ranges(start, n_windows)[repeat_mask]
        columns = [
            doc_rank[fragment_idx],
            text_key[fragment_idx],
            starts,
            starts + window,
        ]
        yield merge_spans(pa.record_batch(columns, SPANS_SCHEMA))


def _mark_repeats(
    order: SortedSuffixes,
    rank_by_offset: np.ndarray,
    is_repeat: np.ndarray,
    window: int,
    block: int,
) -> None:
    """Mark windows also found in an earlier document, in the same or a prior block of `order`.

    Identical windows are adjacent in the suffix array, with an LCP of the full window length.
    """
    min_rank = np.array([NO_DOCUMENT])
    for chunk in arrays.iter_slices(len(rank_by_offset), block):
        positions = order.positions[chunk]
        doc_ranks = rank_by_offset[positions]
        group_ids = np.cumsum(order.common[chunk] < window)
        min_rank = np.append(min_rank[-1], np.full(group_ids[-1], NO_DOCUMENT))
        np.minimum.at(min_rank, group_ids, doc_ranks)
        is_repeat[positions[min_rank[group_ids] < doc_ranks]] = True
