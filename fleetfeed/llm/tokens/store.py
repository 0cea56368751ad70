"""Store a tokenized corpus in binary files that support random access to any token range.

A store is a directory. Each file holds a range of documents, sorted by ascending document id:

    blocks         the concatenated token ids of all its documents (see `patched_blocks`)
    block index    the byte offset of each block, plus the end offset of the last block
    documents      each document's id, token count and a flag for whether the id is non-null
    trailer        the block count, the document count and `MAGIC`

All metadata integers are 64-bit little-endian. The Parquet table `manifest` is written last. It
lists each file with `start`, the offset of its first token in the corpus.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.llm.support import arrays, files
from fleetfeed.llm.support.columns import read_texts, text_bytes
from fleetfeed.llm.support.tasks import checkpoint_and_clean_shuffles, map_batches
from fleetfeed.llm.tokens.chunks import BYTES_AT_ONCE, LibraryEncoder, unpack_ids
from fleetfeed.llm.tokens.patched_blocks import BLOCK, decode_blocks, encode_blocks
from fleetfeed.session import resolve_output_folder, get_shuffle_partitions
from fleetfeed.storage import Storage

MAGIC = b"PFORIDS1"
TOKEN_BATCH_SIZE = 2048 * BLOCK

_TRAILER = struct.Struct("<qq8s")
_WRITE_STATS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
        "n_bytes": pa.int64(),
    }
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "packed_ids": pa.binary(),
    }
)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    eos_id: int = 1,
    percentile: float = 90,
    n_files: int | None = None,
) -> None:
    """Tokenize `docs` with the `tokenizers` library and write them to a new store at `folder`.

    Every document ends with `eos_id`. Each block is packed at the bit width that fits `percentile`
    percent of its token ids. At most `n_files` files are written, by default one per shuffle
    partition. Task retries are idempotent, and a file only becomes visible once it is complete.

    Null and empty texts encode to just `eos_id`. Texts are not truncated and rows are not
    deduplicated. Rows with the same `doc_id` are ordered by text hash, and null ids sort last.
    Empty input produces a store with no token files. Other columns are ignored.
    """
    if not 0 < percentile <= 100:
        raise ValueError("the percentile must be above 0 and at most 100")
    spark = docs.sparkSession
    storage = Storage(spark, folder)
    storage.require_absent(folder)
    uri = storage.uri(folder)
    encoder = LibraryEncoder.shared(spark, tokenizer)

    def encode_batch(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for doc_slice in arrays.iter_weighted_slices(
            arrays.binary_buffers(batch["content"])[1], BYTES_AT_ONCE
        ):
            token_ids, offsets = unpack_ids(
                encoder.value.encode(batch["content"][doc_slice])
            )
            yield batch["doc_id"][doc_slice], np.diff(offsets) + 1, np.insert(
                token_ids, offsets[1:], eos_id
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chain.from_iterable(map(encode_batch, batches))
        if first_chunk := next(chunks, None):
            file_name = f"tokens-{TaskContext.get().partitionId():08d}.bin"
            with files.published(f"{uri}/{file_name}") as stream:
                stats = _write_file(stream, chain([first_chunk], chunks), percentile)
            yield pa.record_batch(
                [[value] for value in (file_name, *stats)], _WRITE_STATS_SCHEMA
            )

    # Sort before tokenizing, because token ids take more space in a shuffle than the text does.
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("content")]
    sorted_docs = (
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("content")
        )
        .repartitionByRange(n_files or get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    start = F.expr("sum(n_tokens) OVER (ORDER BY file) - n_tokens")
    manifest = checkpoint_and_clean_shuffles(
        map_batches(sorted_docs, write_partition, _WRITE_STATS_SCHEMA)
    ).withColumn("start", start)
    manifest.write.parquet(f"{folder}/manifest")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `doc_id`, `start`, `n_tokens` and `packed_ids` of each stored document.

    `start` is the document's token offset in the store. `packed_ids` holds its token ids as
    little-endian unsigned 32-bit integers.
    """
    uri = Storage(spark, folder).uri(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with files.open_file(f"{uri}/{entry['file']}") as stream:
                token_file = TokenFile(stream)
                for doc_slice in arrays.iter_weighted_slices(
                    token_file.offsets, TOKEN_BATCH_SIZE
                ):
                    offsets = token_file.offsets[doc_slice.start : doc_slice.stop + 1]
                    token_ids = token_file.read(offsets[0], offsets[-1])
                    packed_ids = arrays.binary_array(
                        token_ids, 4 * (offsets - offsets[0])
                    ).cast(pa.binary())
                    span_cols = [entry["start"] + offsets[:-1], np.diff(offsets)]
                    yield pa.record_batch(
                        [token_file.doc_ids[doc_slice], *span_cols, packed_ids],
                        _DOCUMENTS_SCHEMA,
                    )

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    return map_batches(
        manifest.repartition(max(manifest.count(), 1)),
        read_partition,
        _DOCUMENTS_SCHEMA,
    )


def stored_tokens(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents to a token store and read back each one's offset, length and checksum."""
    folder = f"{resolve_output_folder(spark, output)}/tokens"
    write_token_store(read_texts(spark, sf_dir), folder)
    return read_token_store(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(packed_ids) AS ids_crc32"
    )


class TokenFile:
    """Reader for one token store file, exposing its `doc_ids` and their token `offsets`."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        trailer_offset = stream.size() - _TRAILER.size
        n_blocks, n_documents, magic = _TRAILER.unpack(
            stream.read_at(_TRAILER.size, trailer_offset)
        )
        if magic != MAGIC:
            raise ValueError("this is not a whole token file")
        metadata_size = 8 * (n_blocks + 1 + 3 * n_documents)
        metadata = np.frombuffer(
            stream.read_at(metadata_size, trailer_offset - metadata_size), "<i8"
        )
        self._block_starts = metadata[: n_blocks + 1]
        doc_ids, lengths, has_id = metadata[n_blocks + 1 :].reshape(-1, 3).T
        self.doc_ids = pa.array(doc_ids, mask=has_id == 0)
        self.offsets = arrays.lengths_to_offsets(lengths)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, reading only the blocks that contain them."""
        if not 0 <= start < stop <= self.offsets[-1]:
            raise IndexError(f"the file has no ids from {start} to {stop}")
        bounds = self._block_starts[start // BLOCK : (stop - 1) // BLOCK + 2]
        data = np.frombuffer(
            self._stream.read_at(bounds[-1] - bounds[0], bounds[0]), np.uint8
        )
        return decode_blocks(data, bounds[:-1] - bounds[0])[start % BLOCK :][
            : stop - start
        ]


def _write_file(
    stream: pa.NativeFile,
    chunks: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    percentile: float,
) -> tuple[int, int, int]:
    """Write `(doc_ids, lengths, token_ids)` chunks and return document, token and byte counts."""
    doc_entries = []
    block_sizes = []
    remainder = np.zeros(0, np.uint32)

    def write_blocks(token_ids: np.ndarray) -> None:
        for batch_slice in arrays.iter_slices(len(token_ids), TOKEN_BATCH_SIZE):
            data, sizes = encode_blocks(token_ids[batch_slice], percentile)
            stream.write(data)
            block_sizes.append(sizes)

    for doc_ids, lengths, token_ids in chunks:
        doc_entries.append(np.c_[doc_ids.fill_null(0), lengths, doc_ids.is_valid()])
        token_ids = np.concatenate([remainder, token_ids])
        full_blocks, remainder = np.split(token_ids, [len(token_ids) // BLOCK * BLOCK])
        write_blocks(full_blocks)
    write_blocks(remainder)

    block_index = arrays.lengths_to_offsets(np.concatenate(block_sizes))
    doc_table = np.vstack(doc_entries)
    stream.write(np.append(block_index, doc_table).astype("<i8").tobytes())
    stream.write(_TRAILER.pack(len(block_index) - 1, len(doc_table), MAGIC))
    return len(doc_table), int(doc_table[:, 1].sum()), stream.tell()
