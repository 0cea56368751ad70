"""Batch tokenization that encodes each distinct word only once.

Texts are split into *chunks* at positions guaranteed to be token boundaries. Token ids are stored
*packed*: as binary values of little-endian unsigned 32-bit integers.
"""

import json
import os
import re
import string
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Token, Tokenizer

from fleetfeed.llm.support import arrays
from fleetfeed.llm.support.tasks import make_arrow_udf, ship_library
from fleetfeed.storage import Storage

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Limits for the per-worker cache of short chunks' ids. Frequent words tend to be cached first.
CACHE_ENTRIES = 500_000
CACHE_CHUNK_BYTES = 32

BYTES_AT_ONCE = 1 << 22

# The two tokenizer configs with known token boundaries. Any other config receives unsplit texts.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL | {"use_regex": False},
]
_SPACE_DROPPING_CONFIG = (
    {"type": "Sequence", "normalizers": _WORD_NORMALIZERS},
    {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS},
)
_SPACE_PRESERVING_CONFIG = (None, _BYTE_LEVEL | {"use_regex": True})

# Options that make special token matching depend on the surrounding text.
CONTEXT_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and above.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_TO_CHAR = {byte: chr(byte) for byte in _PRINTABLE} | {
    byte: chr(0x100 + n)
    for n, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}

_LATIN_WORD = re.compile("[ \n]?([A-Za-zÀ-ÖØ-öø-ÿ]+)").fullmatch
_HAS_MARK = re.compile(r"[^\w\s]").search
_LOWERCASE_BYTE_CHARS = [
    "".join(map(BYTE_TO_CHAR.get, chr(n).lower().encode())) for n in range(256)
]


class ChunkEncoder(ABC):
    """Base class for chunk encoders. `definition` holds the contents of a tokenizer JSON file."""

    def __init__(self, definition: str):
        self.definition = definition
        self._known: dict[bytes, bytes] = {}

    @classmethod
    def shared(cls, spark: SparkSession, path: str | None = None) -> Broadcast:
        """Load and broadcast an encoder. `path` defaults to the tokenizer in TOKENIZER_DIR."""
        if path is None:
            path = f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER}"
        ship_library(spark)
        return spark.sparkContext.broadcast(
            cls(Storage(spark, str(path)).read_text(str(path)))
        )

    @abstractmethod
    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode `chunks` and return the concatenated token ids and per-chunk offsets."""

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _set_up(self) -> tuple | None:
        """The normaliser and pre-tokenizer config, or None if special tokens depend on context."""
        spec = json.loads(self.definition)
        if not any(
            token[option]
            for token in spec["added_tokens"]
            for option in CONTEXT_OPTIONS
        ):
            return spec["normalizer"], spec["pre_tokenizer"]
        return None

    @cached_property
    def _special_texts(self) -> list[str]:
        return [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _may_cut(self) -> np.ndarray:
        """Lookup table of safe split points, indexed by byte pair as a little-endian uint16."""
        can_split = np.zeros((256, 256), bool)
        if self._set_up in (_SPACE_DROPPING_CONFIG, _SPACE_PRESERVING_CONFIG):
            letters = list(string.ascii_letters.encode())
            can_split[np.ix_(letters, np.setdiff1d(range(128), letters))] = True
            before_space = (
                range(256)
                if self._set_up == _SPACE_DROPPING_CONFIG
                else range(0x21, 0x7F)
            )
            can_split[np.ix_(before_space, list(string.whitespace.encode()))] = True
        for text in self._special_texts:
            for pair in pairwise(text.encode()):
                can_split[pair] = False
        return can_split.T.ravel()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as packed token ids."""
        data, offsets = arrays.binary_buffers(texts)
        byte_pairs = arrays.overlapping_int_view(data, "<u2")
        is_boundary = np.zeros(len(data) + 1, bool)
        for batch_slice in arrays.iter_slices(len(byte_pairs), 1 << 16):
            is_boundary[batch_slice.start + 1 : batch_slice.stop + 1] = (
                self._may_cut.take(byte_pairs[batch_slice])
            )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = arrays.binary_array(data, boundaries).dictionary_encode()
        packed_ids = self._packed(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = arrays.binary_buffers(packed_ids.take(chunks.indices))
        return arrays.binary_array(ids, id_offsets[boundaries.searchsorted(offsets)])

    def _packed(self, chunks: list[bytes]) -> pa.Array:
        packed_ids = list(map(self._known.get, chunks))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        ids, offsets = self.encode_chunks(
            [chunks[i].decode(errors="replace") for i in cache_misses]
        )
        id_bytes = ids.astype("<u4").tobytes()
        for i, (start, stop) in zip(
            cache_misses, pairwise((4 * offsets).tolist()), strict=True
        ):
            packed_ids[i] = id_bytes[start:stop]
        for i in cache_misses[: CACHE_ENTRIES - len(self._known)]:
            if len(chunks[i]) <= CACHE_CHUNK_BYTES:
                self._known[chunks[i]] = packed_ids[i]
        return pa.array(packed_ids, pa.large_binary())


class LibraryEncoder(ChunkEncoder):
    """Chunk encoder that delegates to the `tokenizers` library."""

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lengths, ids = [], [np.zeros(0, np.uint32)]
        for batch_slice in arrays.iter_slices(len(chunks), 256):
            id_lists = list(map(self._ids, chunks[batch_slice]))
            lengths += map(len, id_lists)
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
        return np.concatenate(ids), arrays.lengths_to_offsets(lengths)

    @cached_property
    def _word_model(self) -> Callable[[str], list[Token]] | None:
        """The model's `tokenize` function if Latin-1 words only need lowercasing, otherwise None.

        This fast path skips normalisation and pre-tokenization, about 75% of the library's runtime.
        """
        if self._set_up == _SPACE_DROPPING_CONFIG and all(
            map(_HAS_MARK, self._special_texts)
        ):
            return self.tokenizer.model.tokenize
        return None

    def _ids(self, chunk: str) -> list[int]:
        if self._word_model and (match := _LATIN_WORD(chunk)):
            return [
                token.id
                for token in self._word_model(match[1].translate(_LOWERCASE_BYTE_CHARS))
            ]
        return self.tokenizer.encode(chunk, add_special_tokens=False).ids


def packed_ids(
    spark: SparkSession, text_col: Column, tokenizer_path: str | None = None
) -> Column:
    """Encode a column of UTF-8 bytes as packed token ids using the `tokenizers` library."""
    encoder = LibraryEncoder.shared(spark, tokenizer_path)

    def encode(texts: pa.Array) -> Iterator[pa.Array]:
        return map(encoder.value.encode, arrays.slice_by_bytes(texts, BYTES_AT_ONCE))

    return make_arrow_udf(spark, encode, pa.binary())(text_col)


def unpack_ids(packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into concatenated token ids and per-value offsets."""
    data, offsets = arrays.binary_buffers(packed_ids)
    return data.view("<u4"), offsets // 4
