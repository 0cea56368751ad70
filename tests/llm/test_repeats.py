import random
import re
import tracemalloc
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetfeed.llm.repeats import dedup
from fleetfeed.llm.repeats.dedup import remove_duplicate_substrings, repeat_removals
from fleetfeed.llm.repeats.fragments import build_anchor_runs
from fleetfeed.llm.repeats.induced_sort import SuffixQueue, sort_suffixes
from fleetfeed.llm.support.arrays import lengths_to_offsets, concat_ranges
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_input_preserved,
    make_documents_df,
    generate_prose,
)
from tests.support.compare import collect_rows


def brute_force_remove_repeats(rows, length=50):
    """Yield each document's ID, size in bytes, retained bytes and removed spans."""
    docs = [
        (doc_id, (doc_id is None, doc_id), (text or "").encode())
        for doc_id, text in rows
    ]
    first_doc_by_window = {}
    for _, doc_key, data in sorted(docs, key=lambda doc: (doc[1][0], doc[0] or 0)):
        for start in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[start : start + length], doc_key)
    for doc_id, doc_key, data in docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_doc_by_window[data[start : start + length]] != doc_key:
                removal_mask[start : start + length] = b"\1" * length
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(data), kept_bytes, tuple(
            match.span() for match in re.finditer(b"\1+", removal_mask)
        )


def assert_matches_brute_force(spark, rows, length=50, **options):
    result = collect_rows(
        remove_duplicate_substrings(make_documents_df(spark, rows), length, **options)
    )
    assert_input_preserved(result, rows)
    actual = (
        (
            r["doc_id"],
            r["n_bytes"],
            r["kept_bytes"],
            tuple((*s.values(),) for s in r["removed"]),
        )
        for r in result
    )
    assert Counter(actual) == Counter(brute_force_remove_repeats(rows, length))
    assert all(
        (r["text"] or "") == r["kept_bytes"].decode(errors="ignore") for r in result
    )
    assert sum(r["text"] is None for r in result) == sum(
        text is None for _, text in rows
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    unit=st.lists(st.sampled_from(b"ab\0\xff"), max_size=30).map(bytes),
    repeats=st.integers(1, 4),
    depth=st.sampled_from([1, 5, 200]),
    block=st.sampled_from([3, 16, 1000]),
)
def test_induced_sort_returns_suffix_and_lcp_arrays(unit, repeats, depth, block):
    text = unit * repeats
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    lcp_array = [
        min(depth, len(commonprefix([text[a:], text[b:]])))
        for a, b in pairwise(suffix_array)
    ]
    actual = sort_suffixes(np.frombuffer(text, np.uint8), depth, block)
    assert actual.positions.tolist() == suffix_array
    assert actual.common.tolist() == ([0, *lcp_array, 0] if text else [0])


def test_shard_sort_peak_memory_is_below_suffix_array_size():
    text = generate_prose(1, 100_000).encode()
    tracemalloc.start()
    result = sort_suffixes(np.frombuffer(text, np.uint8), 50, block=2048)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < result.positions.nbytes
    assert np.array_equal(np.sort(result.positions), np.arange(len(text)))
    assert all(
        text[a : a + 60] < text[b : b + 60]
        for a, b in pairwise(result.positions.tolist())
    )


def test_suffix_queue_preserves_tie_order_when_spilling_to_disk():
    queue = SuffixQueue(buffer_size=5, dtype=np.int32)
    for push_index in range(10):
        queue.push(np.array([[1, 2], [push_index, push_index], [0, 0]]))
    assert queue.pop(limit=2, at_most=7)[:2].tolist() == [
        [1] * 7,
        [0, 1, 2, 3, 4, 5, 6],
    ]
    assert queue.pop(limit=2, at_most=7)[:2].tolist() == [[1] * 3, [7, 8, 9]]
    assert queue.pop(limit=3, at_most=99)[1].tolist() == list(range(10))


def test_runs_cover_each_window_once_and_equal_windows_share_anchor():
    texts = [
        generate_prose(1, 9000).encode(),
        b"",
        b"short",
        b"x" * 500,
        b"." + generate_prose(1, 9000).encode(),
    ]
    data = b"".join(texts)
    offsets = lengths_to_offsets([*map(len, texts)])
    runs = build_anchor_runs(np.frombuffer(data, np.uint8), offsets, 50)
    starts = concat_ranges(runs.start, runs.n_windows)
    anchors = np.repeat(runs.anchor, runs.n_windows)
    assert starts.tolist() == [
        s for a, b in pairwise(offsets) for s in range(a, b - 49)
    ]
    windows = [data[start : start + 50] for start in starts]
    assert len(set(zip(windows, anchors, strict=True))) == len(set(windows))


def test_bucket_finds_shared_anchors_across_batches_and_ignores_duplicates(monkeypatch):
    monkeypatch.setattr(dedup, "BYTES_AT_ONCE", 1)
    texts = {1: generate_prose(1), 2: generate_prose(2), 3: generate_prose(1) + "!"}
    batches = (
        pa.record_batch({"text_key": [key] * 20, "content": [texts[key].encode()] * 20})
        for key in (1, 2, 3)
    )
    anchor_batches = dedup.post_anchors(batches, n_buckets=1, window=50)
    matches = pa.Table.from_batches(dedup.compare_anchors(anchor_batches)).to_pylist()
    labels_1, labels_2, labels_3 = (
        [r["label"] for r in matches if r["text_key"] == n] for n in texts
    )
    assert len(labels_1) == len(set(labels_1)) > len(texts[1]) / 30
    assert set(labels_1) == set(labels_3) and not labels_2


def test_repeat_removals_matches_brute_force(spark, corpus, corpus_documents):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(removed_spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, kept_bytes, removed_spans in brute_force_remove_repeats(
            corpus_documents
        )
    ]
    assert sorted(map(tuple, repeat_removals(spark, str(corpus)).collect())) == sorted(
        expected
    )


def test_handles_edge_case_rows_and_boundary_conditions(spark):
    min_length_text = "".join(map(str, range(10, 35)))
    rows = [
        (100, f"<{min_length_text}>"),
        (101, f"({min_length_text})"),
        (102, f"[{min_length_text[:49]}]"),
        (103, min_length_text + min_length_text),
        (104, "x" * 40 + min_length_text[:25]),
        (105, min_length_text[25:] + "y" * 40),
        (106, min_length_text[::-1] + "é"),
        (107, min_length_text[::-1] + "è and a character that loses its first byte"),
        (108, generate_prose(9) * 3),
        (109, generate_prose(5, 40_000)[1000:200_000]),
    ]
    assert_matches_brute_force(spark, EDGE_CASE_DOCUMENTS + rows)


def test_handles_frequent_passages_and_exact_duplicates(spark, as_on_large_data):
    passage = generate_prose(0, 30)
    rows = [
        (n, generate_prose(n, 8) + passage + generate_prose(-n, 8)[::-1])
        for n in range(1, 1500)
    ]
    rows += [(n, generate_prose(5000, 40)) for n in range(2000, 2700)]
    assert_matches_brute_force(spark, rows)


def test_handles_dense_short_repeats_in_multi_block_shards(spark):
    rng = random.Random(3)
    rows = [
        (n % 90, "".join(rng.choices("abé", k=rng.randrange(120)))) for n in range(100)
    ]
    assert_matches_brute_force(spark, rows, length=11, block=64)


def test_accepts_empty_input_and_rejects_too_small_min_length(spark):
    assert_matches_brute_force(spark, [])
    with pytest.raises(ValueError, match="bytes long"):
        remove_duplicate_substrings(make_documents_df(spark, []), min_length=3)
