"""Encode texts as blocks of word ids using a distributed vocabulary.

A token is either a word delimited by ASCII whitespace, with A to Z lowercased, or the end-of-text
marker. Each task dictionary-encodes a block of texts locally. Only the local dictionaries are
shuffled, grouped by hash bucket, to aggregate counts and look up global ids. Ids are assigned in
descending order of frequency.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfeed.llm.support import arrays, parcels
from fleetfeed.llm.support.columns import text_bytes
from fleetfeed.llm.support.tasks import (
    make_arrow_udf,
    checkpoint_and_clean_shuffles,
    map_batches,
)
from fleetfeed.operators.ordering import number_rows
from fleetfeed.session import get_checkpoint_folder, get_shuffle_partitions
from fleetfeed.storage import Storage

# End-of-text token, also used as the start-of-text context. It is empty, so no word can collide with it.
END, END_SPELLING = 0, b""
UNKNOWN_WORD_ID = 1
FIRST_WORD_ID = 2

BYTES_PER_BLOCK = 1 << 23

_WORD_BUCKET_TYPE = pa.struct(
    {
        "bucket": pa.int64(),
        "words": pa.list_(pa.binary()),
        "counts": pa.list_(pa.int32()),
    }
)
_DOCUMENT_FIELDS = {
    "doc_ids": pa.list_(pa.int64()),
    "held_out": pa.list_(pa.bool_()),
    "lengths": pa.list_(pa.int64()),
}
_LOCAL_BLOCKS_SCHEMA = pa.schema(
    _DOCUMENT_FIELDS | {"codes": pa.binary(), "parcels": pa.list_(_WORD_BUCKET_TYPE)}
)


@dataclass(frozen=True)
class WordCounts:
    """Training counts per word id, run-length encoded: `counts[i]` applies from `first_ids[i]` on.

    N tokens have at most sqrt(2 N) distinct counts, so this stays small for any corpus.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    n_tokens: int
    n_types: int

    def count(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[self.first_ids.searchsorted(ids, "right") - 1]

    def probability(self, ids: np.ndarray) -> np.ndarray:
        """Return add-0.5 smoothed probabilities, treating all unknown words as one extra type."""
        return (self.count(ids) + 0.5) / (self.n_tokens + 0.5 * (self.n_types + 1))


class Block(NamedTuple):
    """Dictionary-encoded texts: `codes` index into `ids`, the block's sorted distinct token ids."""

    number: int
    held_out: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray
    codes: np.ndarray

    @classmethod
    def all_in(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["Block"]:
        for batch in batches:
            for row_index, block_id in enumerate(batch["block"].to_pylist()):
                row = batch.slice(row_index, 1)
                doc_columns = (
                    np.asarray(row[name].flatten()) for name in ("held_out", "lengths")
                )
                ids = np.cumsum(_unpack_integers(row["ids"]))
                yield cls(block_id, *doc_columns, ids, _unpack_integers(row["codes"]))


@contextmanager
def tokenised(docs: DataFrame, held_out: Column) -> Iterator["DraftCorpus"]:
    """Stage tokenised texts in the checkpoint folder. The data is large, so it is deleted on exit."""
    spark = docs.sparkSession
    folder = get_checkpoint_folder(spark)
    n_buckets = get_shuffle_partitions(spark)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        text_bytes().alias("content"),
    )
    local_blocks = map_batches(
        texts, partial(_encode_local_blocks, n_buckets=n_buckets), _LOCAL_BLOCKS_SCHEMA
    )
    local_blocks = local_blocks.withColumn("block", F.monotonically_increasing_id())
    with Storage(spark, folder).staging_folder(folder) as staging:
        local_blocks.write.option("parquet.enable.dictionary", False).parquet(
            f"{staging}/drafts"
        )
        yield DraftCorpus(spark.read.parquet(f"{staging}/drafts"), n_buckets)


class DraftCorpus:
    """Tokenised texts that have not yet been mapped to global word ids."""

    def __init__(self, local_blocks: DataFrame, n_buckets: int):
        self._drafts = local_blocks
        self._n_buckets = n_buckets
        self._parcels = local_blocks.select("block", F.inline("parcels"))

    def vocabulary(self) -> DataFrame:
        """Return each `word` with its `count` and `word_id`, excluding held-out texts."""
        word_counts = checkpoint_and_clean_shuffles(
            self._parcels.groupBy("bucket").applyInArrow(
                _count_words, "word binary, count long"
            )
        )
        is_end = F.col("word") == F.lit(END_SPELLING)
        with_sort_key = word_counts.filter(~is_end).selectExpr("*", "-count AS rarity")
        ranked = number_rows(with_sort_key, [], ["rarity", "word"])
        words = ranked.selectExpr(
            "word", "count", f"position - 1 + {FIRST_WORD_ID} AS word_id"
        )
        return words.unionByName(
            word_counts.filter(is_end).withColumn("word_id", F.lit(END))
        )

    def coded(self, vocabulary: DataFrame) -> DataFrame:
        """Encode the blocks with `vocabulary` ids and checkpoint them for `Block.all_in` to read."""
        entries = vocabulary.drop("count").withColumn(
            "bucket", F.crc32("word") % self._n_buckets
        )
        ids_by_block = (
            self._parcels.drop("counts")
            .groupBy("bucket")
            .cogroup(entries.groupBy("bucket"))
            .applyInArrow(_look_up_word_ids, "block long, bucket long, ids binary")
            .groupBy("block")
            .agg(F.expr("sort_array(collect_list(struct(bucket, ids))).ids AS ids"))
        )
        result_type = pa.struct({"ids": pa.binary(), "codes": pa.binary()})
        recode_udf = make_arrow_udf(vocabulary.sparkSession, _recode, result_type)
        return checkpoint_and_clean_shuffles(
            self._drafts.drop("parcels")
            .join(checkpoint_and_clean_shuffles(ids_by_block).hint("merge"), "block")
            .withColumn("recoded", recode_udf(F.struct("ids", "codes")))
            .select("block", *_DOCUMENT_FIELDS, "recoded.*")
        )


def summarise_word_counts(vocabulary: DataFrame) -> WordCounts:
    """Collect a vocabulary's word counts in run-length encoded form."""
    count_runs = (
        vocabulary.groupBy("count", F.col("word_id") == END)
        .agg(F.min("word_id").alias("first_id"), F.count("*").alias("n_types"))
        .toArrow()
    )
    counts, _, first_ids, n_types = (column.to_numpy() for column in count_runs.columns)
    totals = int(counts @ n_types), int(n_types.sum())
    first_ids, order = np.unique(
        np.append(first_ids, [END, UNKNOWN_WORD_ID]), return_index=True
    )
    return WordCounts(first_ids, np.append(counts, [0, 0])[order], *totals)


def _encode_local_blocks(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in arrays.iter_weighted_slices(
            arrays.binary_buffers(batch["content"])[1], BYTES_PER_BLOCK
        ):
            yield _encode_local_block(batch[row_slice], n_buckets)


def _encode_local_block(texts: pa.RecordBatch, n_buckets: int) -> pa.RecordBatch:
    # Append a space so the split ends with an empty string, which is the end-of-text token.
    text = pc.cast(texts["content"], pa.string(), safe=False)
    padded = pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(text, "", " "))
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(padded))
    lengths = tokens.value_lengths().to_numpy()
    encoded = tokens.flatten().dictionary_encode()
    words = encoded.dictionary.cast(pa.binary())
    codes = encoded.indices.to_numpy()
    is_training = np.repeat(~np.asarray(texts["held_out"]), lengths)
    counts = np.bincount(codes[is_training], minlength=len(words)).astype(np.int32)

    bucket = (
        np.fromiter(map(crc32, words.to_numpy(zero_copy_only=False)), np.int64)
        % n_buckets
    )
    buckets, order, bounds = arrays.group_by_key(bucket)
    list_columns = (
        arrays.list_array(values, bounds)
        for values in (words.take(order), counts[order])
    )
    word_buckets = pa.StructArray.from_arrays(
        [buckets, *list_columns], type=_WORD_BUCKET_TYPE
    )

    def to_single_row_list(values: pa.Array | np.ndarray) -> pa.Array:
        return arrays.list_array(values, np.array([0, len(values)]))

    doc_columns = map(
        to_single_row_list,
        (texts["doc_id"], texts["held_out"], lengths.astype(np.int64)),
    )
    packed_codes = _pack_integers(arrays.stable_argsort(order)[codes])
    return pa.record_batch(
        [*doc_columns, packed_codes, to_single_row_list(word_buckets)],
        _LOCAL_BLOCKS_SCHEMA,
    )


def _count_words(bucket: pa.Table) -> pa.Table:
    rows = pa.table(
        {name: pc.list_flatten(bucket[f"{name}s"]) for name in ("word", "count")}
    )
    totals = rows.group_by("word", use_threads=False).aggregate([("count", "sum")])
    totals = totals.rename_columns({"count_sum": "count"})
    return totals.filter(pc.greater(totals["count"], 0))


def _look_up_word_ids(asked: pa.Table, entries: pa.Table) -> pa.Table:
    words = asked["words"].combine_chunks()
    entry_indices = pc.index_in(words.flatten(), entries["word"].combine_chunks())
    ids = entries["word_id"].take(entry_indices).fill_null(UNKNOWN_WORD_ID).to_numpy()
    packed_ids = parcels.pack_rows(
        arrays.lengths_to_offsets(words.value_lengths().to_numpy()), ids
    )
    return asked.select(["block", "bucket"]).append_column("ids", packed_ids)


def _recode(blocks: pa.StructArray) -> Iterator[pa.Array]:
    """Renumber each block's codes in word id order, so that frequent words get small codes."""
    for row_index in range(len(blocks)):
        packed_ids, codes = blocks.slice(row_index, 1).flatten()
        ids, code_mapping = np.unique(
            _unpack_integers(packed_ids.flatten()), return_inverse=True
        )
        columns = np.diff(ids, prepend=0), code_mapping[_unpack_integers(codes)]
        yield pa.StructArray.from_arrays(
            [*map(_pack_integers, columns)], ["ids", "codes"]
        )


def _pack_integers(numbers: np.ndarray) -> pa.Array:
    return parcels.pack_rows(np.array([0, len(numbers)]), numbers)


def _unpack_integers(packed: pa.Array) -> np.ndarray:
    (numbers,), _ = parcels.unpack_rows(packed, 1)
    return numbers
