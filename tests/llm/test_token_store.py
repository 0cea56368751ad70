import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetfeed.errors import OutputExistsError
from fleetfeed.llm.support.arrays import lengths_to_offsets
from fleetfeed.llm.tokens.patched_blocks import BLOCK, decode_blocks, encode_blocks
from fleetfeed.llm.tokens.store import (
    TokenFile,
    read_token_store,
    stored_tokens,
    write_token_store,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df
from tests.support.compare import collect_rows


def encode_token_bytes(tokenizer, text) -> bytes:
    token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*token_ids, 1], "<u4").tobytes()


@settings(deadline=None, database=None)
@given(
    values=st.lists(
        st.integers(0, 40) | st.integers(0, 2**32 - 1), min_size=1, max_size=60
    ),
    repeats=st.integers(1, 70),
    percentile=st.sampled_from([0.1, 50, 90, 100]),
)
def test_encode_and_decode_blocks_round_trip(values, repeats, percentile):
    original = np.repeat(np.array(values, np.uint32), repeats)
    encoded, block_sizes = encode_blocks(original, percentile)
    assert np.array_equal(
        decode_blocks(encoded, lengths_to_offsets(block_sizes)[:-1])[: len(original)],
        original,
    )


def test_outlier_is_patched_without_increasing_block_bit_width():
    values = 1000 + np.arange(BLOCK) % 4
    values[8] = 1000 + (0x0102 << 2)
    header = bytes([0xE8, 3, 0, 0, 2, 1, 2])
    bit_planes = b"\x55" * 16 + b"\x33" * 16
    assert encode_blocks(values, 90)[0].tobytes() == header + bit_planes + bytes(
        [8, 2, 1]
    )


def test_stored_tokens_matches_reference_tokenizer(
    spark, corpus, corpus_documents, word_tokenizer
):
    expected, start = [], 0
    for doc_id, text in sorted(corpus_documents):
        token_bytes = encode_token_bytes(word_tokenizer, text)
        expected.append((doc_id, start, len(token_bytes) // 4, zlib.crc32(token_bytes)))
        start += len(token_bytes) // 4
    assert sorted(map(tuple, stored_tokens(spark, str(corpus)).collect())) == expected


def test_stores_edge_case_rows_in_order_and_supports_range_reads(
    spark, tmp_path, word_tokenizer
):
    store_dir = tmp_path / "a store"
    write_token_store(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), str(store_dir), n_files=3
    )
    stored_rows = sorted(
        collect_rows(read_token_store(spark, str(store_dir))),
        key=lambda row: row["start"],
    )
    expected = [
        (doc_id, encode_token_bytes(word_tokenizer, text))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(
        (row["doc_id"], row["packed_ids"]) for row in stored_rows
    ) == Counter(expected)
    sorted_ids = sorted(
        doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS if doc_id is not None
    )
    assert [row["doc_id"] for row in stored_rows] == [*sorted_ids, None, None, None]
    assert [r["start"] for r in stored_rows] == lengths_to_offsets(
        [r["n_tokens"] for r in stored_rows]
    )[:-1].tolist()

    all_token_bytes = b"".join(row["packed_ids"] for row in stored_rows)
    first_file_bytes = min(store_dir.glob("*.bin")).read_bytes()
    assert (
        TokenFile(pa.BufferReader(first_file_bytes)).read(100, 300).tobytes()
        == all_token_bytes[400:1200]
    )
    with pytest.raises(ValueError, match="not a whole"):
        TokenFile(pa.BufferReader(first_file_bytes[:-1]))


def test_empty_store_is_readable_and_rejects_overwrite(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    write_token_store(make_documents_df(spark, []), store_dir)
    assert read_token_store(spark, store_dir).isEmpty()
    with pytest.raises(OutputExistsError):
        write_token_store(make_documents_df(spark, []), store_dir)
