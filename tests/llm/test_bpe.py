import json
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from fleetfeed.llm.support.arrays import lengths_to_offsets
from fleetfeed.llm.tokens.bpe import BpeCodec, bpe_round_trips, decode_ids, encode_texts
from fleetfeed.llm.tokens.chunks import LibraryEncoder, unpack_ids
from fleetfeed.llm.tokens.merging import MergeTable
from fleetfeed.operators.rows import local_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_input_preserved,
    make_documents_df,
)
from tests.support.compare import collect_rows

EDGE_CASE_FRAGMENTS = [
    *"aeAS'sll1.!< \n\t\u00a0 \u0301\u0338éΣİ",
    "<|endoftext|>",
    "<|",
    "aaaa",
    "  ",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=40
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codecs(request, tokenizer_folder) -> tuple[Tokenizer, BpeCodec, LibraryEncoder]:
    definition = (tokenizer_folder / request.param).read_text()
    return (
        Tokenizer.from_str(definition),
        BpeCodec(definition),
        LibraryEncoder(definition),
    )


def ids_by(encoder, texts) -> list[list[int]]:
    ids, offsets = unpack_ids(
        encoder.encode(pa.array([t.encode() for t in texts], pa.binary()))
    )
    return [part.tolist() for part in np.split(ids, offsets[1:])[:-1]]


@settings(max_examples=150, deadline=None, database=None)
@given(texts=st.lists(TEXTS, max_size=8))
def test_encode_matches_reference_for_arbitrary_text(codecs, texts):
    reference, *encoders = codecs
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert all(ids_by(encoder, texts) == expected for encoder in encoders)


def test_encode_matches_reference_for_all_latin_character_pairs(codecs):
    reference, _, encoder = codecs
    texts = [
        " ".join(chr(first) + chr(n) for n in range(0x110)) for first in range(0x110)
    ]
    expected = reference.encode_batch_fast(texts, add_special_tokens=False)
    assert ids_by(encoder, texts) == [encoding.ids for encoding in expected]


def test_decode_matches_reference_for_arbitrary_ids(codecs):
    reference, codec, _ = codecs
    rng = random.Random(4)
    vocab_size = reference.get_vocab_size()
    id_pool = [
        *range(300),
        *range(vocab_size - 20, vocab_size + 20),
        *rng.sample(range(vocab_size), 300),
    ]
    id_lists = [rng.choices(id_pool, k=rng.randrange(12)) for _ in range(500)]
    decoded = codec.decode(
        np.array(sum(id_lists, [])), lengths_to_offsets([*map(len, id_lists)])
    )
    assert decoded.to_pylist() == reference.decode_batch(
        id_lists, skip_special_tokens=False
    )


def test_merges_apply_by_rank_then_left_to_right():
    vocabulary = {
        token: n for n, token in enumerate(["a", "b", "ab", "aa", "aaaa", "abab"])
    }
    merges = [("a", "b"), ("a", "a"), ("aa", "aa"), ("ab", "ab")]
    reference = Tokenizer(models.BPE(vocabulary, merges))
    reference.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    texts = ["aaa", "aab", "aaaaaaa", "ababab", "a a", "a?b"]
    expected = [[3, 0], [0, 2], [4, 3, 0], [5, 2], [0, 0], [2]]
    assert ids_by(BpeCodec(reference.to_str()), texts) == expected
    assert [reference.encode(text).ids for text in texts] == expected


def test_rejects_unsupported_tokenizers(tokenizer_folder):
    spec = json.loads((tokenizer_folder / "word_bpe_49k.json").read_text())
    spec["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        BpeCodec(json.dumps(spec))
    with pytest.raises(ValueError, match="later merge"):
        MergeTable({"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")])


def test_bpe_round_trips_match_reference(
    spark, corpus, corpus_documents, word_tokenizer
):
    expected = []
    for doc_id, text in corpus_documents:
        ids = word_tokenizer.encode(text, add_special_tokens=False).ids
        decoded = word_tokenizer.decode(ids, skip_special_tokens=False).encode()
        digests = (sha256(data).hexdigest() for data in (np.array(ids, "<u4"), decoded))
        expected.append((doc_id, len(ids), *digests))
    assert sorted(map(tuple, bpe_round_trips(spark, str(corpus)).collect())) == sorted(
        expected
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows(spark, word_tokenizer, rows):
    result = collect_rows(decode_ids(encode_texts(make_documents_df(spark, rows))))
    assert_input_preserved(result, rows)
    for row in result:
        ids = word_tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == word_tokenizer.decode(ids, skip_special_tokens=False)


def test_decode_skips_null_and_out_of_vocabulary_ids(spark, tokenizer_folder):
    ids_df = local_table(
        spark, [[None], [[]], [[64, None, -3, 10**6, 65]]], "token_ids array<int>"
    )
    decoded = decode_ids(ids_df, str(tokenizer_folder / "byte_bpe_50k.json"))
    assert [row["decoded"] for row in collect_rows(decoded)] == ["", "", "ab"]
