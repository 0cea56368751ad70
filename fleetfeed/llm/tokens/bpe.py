"""Byte-pair encoding and decoding of a corpus, matching the output of the `tokenizers` library.

Each task deduplicates the words in its partition and applies merges to all of them through a pair
occurrence index (see `merging`). The library handles only normalisation and pre-tokenization, so
that its Unicode tables apply; its models and decoders are not used.
"""

import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.llm.support import arrays
from fleetfeed.llm.support.columns import (
    pack_carry_columns,
    read_texts,
    text_bytes,
    unpack_carry_columns,
)
from fleetfeed.llm.support.tasks import make_arrow_udf
from fleetfeed.llm.tokens.chunks import (
    BYTE_TO_CHAR,
    BYTES_AT_ONCE,
    CONTEXT_OPTIONS,
    ChunkEncoder,
    unpack_ids,
)
from fleetfeed.llm.tokens.merging import WORD_BOUNDARY, MergeTable, PairIndex

# Bytes of text per pair index. Larger partitions are indexed in batches to bound task memory.
BYTES_PER_INDEX = 1 << 24

_CHAR_TO_BYTE = {char: byte for byte, char in BYTE_TO_CHAR.items()}
_ROUND_TRIP_TYPE = pa.struct({"packed_ids": pa.binary(), "decoded": pa.string()})


def encode_texts(docs_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add `token_ids` by encoding `text` with the BPE tokenizer JSON at `tokenizer_path`.

    No special tokens are added, but any that appear literally in the text map to their ids. Null
    and empty texts produce no ids. There is no truncation or padding. Rows are encoded
    independently, so duplicate rows and ids need no special handling. Empty input returns no rows.
    Other columns are preserved.
    """
    codec = BpeCodec.shared(docs_df.sparkSession, tokenizer_path)

    def encode(texts: pa.Array) -> Iterator[pa.Array]:
        return (
            arrays.list_array(*unpack_ids(batch))
            for batch in codec.value.encoded_parts(texts)
        )

    encode_udf = make_arrow_udf(docs_df.sparkSession, encode, pa.list_(pa.int32()))
    return docs_df.withColumn("token_ids", encode_udf(text_bytes()))


def decode_ids(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column, keeping special tokens.

    A null or empty list decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    Other edge cases are handled as in `encode_texts`.
    """
    codec = BpeCodec.shared(df.sparkSession, tokenizer_path)

    def decode(id_lists: pa.Array) -> Iterator[pa.Array]:
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        for batch_slice in arrays.iter_weighted_slices(
            arrays.lengths_to_offsets(lengths), BYTES_AT_ONCE // 4
        ):
            ids = id_lists[batch_slice].flatten().fill_null(-1).to_numpy()
            yield codec.value.decode(
                ids, arrays.lengths_to_offsets(lengths[batch_slice])
            )

    decode_udf = make_arrow_udf(df.sparkSession, decode, pa.string())
    return df.withColumn("decoded", decode_udf(F.col("token_ids")))


def encode_and_decode(
    docs_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Run the equivalent of `encode_texts` and `decode_ids` in a single pass.

    Adds `packed_ids` (little-endian unsigned 32-bit integers) and `decoded`.
    """
    codec = BpeCodec.shared(docs_df.sparkSession, tokenizer_path)

    def round_trip(texts: pa.Array) -> Iterator[pa.Array]:
        for packed_ids in codec.value.encoded_parts(texts):
            decoded = codec.value.decode(*unpack_ids(packed_ids))
            yield pa.StructArray.from_arrays(
                [packed_ids, decoded], _ROUND_TRIP_TYPE.names
            )

    round_trip_col = make_arrow_udf(docs_df.sparkSession, round_trip, _ROUND_TRIP_TYPE)(
        text_bytes()
    )
    return unpack_carry_columns(
        pack_carry_columns(docs_df, both=round_trip_col).select("row", "both.*"),
        *_ROUND_TRIP_TYPE.names,
    )


def bpe_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its ids and decoded text."""
    return encode_and_decode(read_texts(spark, sf_dir)).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


class BpeCodec(ChunkEncoder):
    """BPE codec supporting an optional end-of-word suffix and an optional ByteLevel decoder."""

    def __init__(self, definition: str):
        super().__init__(definition)
        spec = json.loads(definition)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        self._decoder = (spec["decoder"] or {}).get("type")
        options = "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
        unsupported = [option for option in options if model.get(option)]
        unsupported += [
            option for option in CONTEXT_OPTIONS if any(t[option] for t in added_tokens)
        ]
        if (
            unsupported
            or model["type"] != "BPE"
            or self._decoder not in (None, "ByteLevel")
        ):
            raise ValueError(
                f"not a plain BPE tokenizer: {unsupported or 'its model or decoder'}"
            )
        self._vocabulary: dict[str, int] = model["vocab"]
        self._special = {token["content"]: token["id"] for token in added_tokens}
        self._word_end = model.get("end_of_word_suffix") or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTable(self._vocabulary, merges)

    def encoded_parts(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Encode `texts` and yield their packed ids in size-limited batches, preserving order."""
        for batch in arrays.slice_by_bytes(texts, BYTES_PER_INDEX):
            yield from arrays.slice_by_bytes(self.encode(batch), BYTES_AT_ONCE)

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words, chunk_offsets, special_ids = self._words(chunks)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        boundaries = arrays.lengths_to_offsets(lengths + 1)
        code_points = np.frombuffer(
            " ".join(["", *words, ""]).encode("utf-32-le"), "<u4"
        )
        char_ids, word_end_ids = self._alphabets
        symbols = char_ids.take(code_points, mode="clip")
        symbols[boundaries[1:] - 1] = word_end_ids.take(
            code_points[boundaries[1:] - 1], mode="clip"
        )
        symbols[boundaries] = WORD_BOUNDARY

        # Drop out-of-vocabulary characters, which allows their neighbours to merge.
        keep_mask = symbols != WORD_BOUNDARY
        keep_mask[boundaries] = True
        symbols[keep_mask] = PairIndex(symbols[keep_mask], self._merges).merge_all()
        symbols[boundaries[list(special_ids)]] = list(special_ids.values())
        token_positions = np.flatnonzero(symbols != WORD_BOUNDARY)
        return symbols[token_positions], token_positions.searchsorted(
            boundaries[chunk_offsets]
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the ids between each pair of consecutive offsets into a string."""
        token_bytes = self._spellings.take(
            np.minimum(ids.astype(np.uint64), len(self._spellings) - 1)
        )
        if token_bytes.null_count:
            offsets = arrays.lengths_to_offsets(np.asarray(token_bytes.is_valid()))[
                offsets
            ]
        tokens = arrays.list_array(token_bytes.drop_null(), offsets)
        if self._decoder is None:
            return pc.binary_join(tokens, b" ").view(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _words(self, chunks: list[str]) -> tuple[list[str], list[int], dict[int, int]]:
        """Pre-tokenize into words, per-chunk word offsets and special token ids by word index.

        Each special token is represented by an empty placeholder in the word list.
        """
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        longest_first = sorted(self._special, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        words, chunk_offsets, special_ids = [], [0], {}
        for chunk in chunks:
            for segment in special_pattern.split(chunk):
                if segment in self._special:
                    special_ids[len(words)] = self._special[segment]
                    words.append("")
                    continue
                text = normalizer.normalize_str(segment) if normalizer else segment
                pre_tokens = (
                    pre_tokenizer.pre_tokenize_str(text)
                    if pre_tokenizer
                    else [(text, None)]
                )
                words += [word for word, _ in pre_tokens]
            chunk_offsets.append(len(words))
        return words, chunk_offsets, special_ids

    @cached_property
    def _alphabets(self) -> list[np.ndarray]:
        """Lookup tables from code point to token id, for non-final and word-final characters.

        Both end in `WORD_BOUNDARY`, the fallback for out-of-range code points.
        """
        alphabets = []
        for suffix in ("", self._word_end):
            ids = {
                ord(t[0]): i
                for t, i in self._vocabulary.items()
                if t and t[1:] == suffix
            }
            alphabets.append(np.full(max(ids, default=0) + 2, WORD_BOUNDARY))
            alphabets[-1][list(ids)] = list(ids.values())
        return alphabets

    @cached_property
    def _spellings(self) -> pa.Array:
        """Lookup table from token id to bytes. Unassigned ids and a trailing sentinel are null."""
        tokens = {
            i: token for token, i in (*self._vocabulary.items(), *self._special.items())
        }
        to_bytes = _token_to_bytes if self._decoder else str.encode
        ids = range(max(tokens) + 2)
        return pa.array(
            [to_bytes(tokens[i]) if i in tokens else None for i in ids], pa.binary()
        )


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if set(token) <= _CHAR_TO_BYTE.keys()
        else token.encode()
    )
