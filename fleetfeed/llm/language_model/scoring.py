"""Train the trigram model on all n-grams of a corpus and use it to score documents.

The model grows with the corpus, so it is never broadcast. Trigrams are sharded by their last two
words, and each shard is written as one trie file. Scoring shuffles tokens by the same key; each
task memory-maps its shard's file and returns one partial sum per document.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.llm.language_model.trie import (
    QUANTISATION_UNIT,
    Smoothing,
    Trie,
    Trigrams,
    build_trie,
)
from fleetfeed.llm.language_model.vocabulary import (
    END,
    UNKNOWN_WORD_ID,
    Block,
    WordCounts,
    tokenised,
    summarise_word_counts,
)
from fleetfeed.llm.support import arrays, files, parcels
from fleetfeed.llm.support.columns import read_texts
from fleetfeed.llm.support.tasks import checkpoint_and_clean_shuffles, map_batches
from fleetfeed.session import resolve_output_folder, get_shuffle_partitions
from fleetfeed.storage import Storage

# Per-task batch limits: trigrams packed at a time, and bytes of packed rows unpacked at a time.
TRIGRAM_BATCH_SIZE = 1 << 19
MAX_BATCH_BYTES = 5 << 20

_PACKED_TRIGRAMS_SCHEMA = pa.schema(
    dict.fromkeys(["shard", "lane", "block"], pa.int64()) | {"rows": pa.binary()}
)
_SHARD_COSTS_SCHEMA = pa.schema({"block": pa.int64(), "costs": pa.binary()})
_BIGRAMS_SCHEMA = pa.schema(
    {"word": pa.int64(), "before": pa.int64(), "count": pa.int64()}
)
_BASE_SCORES_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "n_known": pa.list_(pa.int64()),
        "base_score": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class Sharding:
    """Hash partitioner that assigns trigrams to shards.

    `split_bigrams` holds the count of each hot (word, before) key that alone would overflow a
    shard. There are fewer of these than shards. Their trigrams are salted by the `earlier` word.
    """

    n_shards: int
    shard_tokens: int
    split_bigrams: dict[tuple[int, int], int]

    def shards(self, trigrams: Trigrams) -> np.ndarray:
        hashes = _bigram_hash(trigrams.word, trigrams.before)
        shards = hashes % self.n_shards
        if self.split_bigrams:
            split_hashes, word, prev_word, n_parts = self._splits
            match = np.minimum(split_hashes.searchsorted(hashes), len(word) - 1)
            hot_idx = np.flatnonzero(
                (word[match] == trigrams.word) & (prev_word[match] == trigrams.before)
            )
            shards[hot_idx] = (
                shards[hot_idx] + trigrams.earlier[hot_idx] % n_parts[match[hot_idx]]
            ) % self.n_shards
        return shards

    def split_bigrams_in(self, shard: int) -> dict[tuple[int, int], int]:
        hashes, word, prev_word, n_parts = self._splits
        in_shard = (shard - hashes) % self.n_shards < n_parts
        bigrams = zip(
            word[in_shard].tolist(), prev_word[in_shard].tolist(), strict=True
        )
        return {bigram: self.split_bigrams[bigram] for bigram in bigrams}

    @cached_property
    def _splits(self) -> np.ndarray:
        """The hash, word ids and part count of each split bigram, sorted by hash."""
        rows = [
            (*bigram, math.ceil(n / self.shard_tokens))
            for bigram, n in self.split_bigrams.items()
        ]
        word, prev_word, n_parts = np.array(rows, np.int64).reshape(-1, 3).T
        hashes = _bigram_hash(word, prev_word)
        return np.stack([hashes, word, prev_word, n_parts]).take(
            np.argsort(hashes), axis=1
        )


def _bigram_hash(word: np.ndarray, prev_word: np.ndarray) -> np.ndarray:
    return (arrays.mix64(word * 0x1_0000_000F + prev_word) >> 1).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model stored under `uri` as a vocabulary table, trie files and `model.json`."""

    uri: str
    words: WordCounts
    sharding: Sharding
    smoothing: Smoothing

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        storage = Storage(spark, model_dir)
        metadata = json.loads(storage.read_text(f"{model_dir}/model.json"))
        split_bigrams = {
            (word, prev_word): count
            for word, prev_word, count in metadata["split_bigrams"]
        }
        return cls(
            storage.uri(model_dir),
            summarise_word_counts(spark.read.parquet(f"{model_dir}/vocabulary")),
            Sharding(metadata["n_shards"], metadata["shard_tokens"], split_bigrams),
            Smoothing(**metadata["smoothing"]),
        )

    def description(self) -> str:
        split_bigrams = [
            (*bigram, count) for bigram, count in self.sharding.split_bigrams.items()
        ]
        settings = asdict(self.sharding) | {"smoothing": self.smoothing._asdict()}
        return json.dumps(settings | {"split_bigrams": split_bigrams})

    def trie_uri(self, shard: int) -> str:
        return f"{self.uri}/tries/shard-{shard:08d}.bin"


def train_and_score(
    docs: DataFrame,
    model_dir: str,
    held_out: Column,
    smoothing: Smoothing = Smoothing(),
    shard_tokens: int = 1 << 19,
) -> DataFrame:
    """Train on documents not `held_out`, save to a new `model_dir`, and score all documents.

    Returns `doc_id`, `held_out`, `n_tokens` (words plus one end token), `n_known` (tokens seen in
    training), `train_tokens`, `base_score` (unigram log10 probability), `score` (trigram log10
    probability) and `perplexity`. No n-grams are pruned. Each shard covers about `shard_tokens`
    training tokens; this setting does not affect the result.

    Null and empty texts consist of just the end token. Texts are never truncated. Duplicate rows
    are all counted and returned, regardless of id. Rows with a null `held_out` are used for
    training. With no training data all scores are zero, and empty input returns no rows. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    storage = Storage(spark, model_dir)
    storage.require_absent(model_dir)
    with tokenised(docs, held_out) as corpus:
        corpus.vocabulary().write.parquet(f"{model_dir}/vocabulary")
        vocabulary_df = spark.read.parquet(f"{model_dir}/vocabulary")
        blocks_df = corpus.coded(vocabulary_df)
        word_counts = summarise_word_counts(vocabulary_df)

    n_shards = max(math.ceil(word_counts.n_tokens / shard_tokens), 1)
    sharding = Sharding(
        n_shards,
        shard_tokens,
        _count_frequent_bigrams(blocks_df, word_counts, shard_tokens),
    )
    model = LanguageModel(storage.uri(model_dir), word_counts, sharding, smoothing)
    _build_tries(blocks_df, model)
    storage.write_text(f"{model_dir}/model.json", model.description())
    return _score_blocks(blocks_df, model)


def score_documents(docs: DataFrame, model_dir: str) -> DataFrame:
    """Score documents with the model in `model_dir`, as `train_and_score` scores held-out rows."""
    spark = docs.sparkSession
    with tokenised(docs, F.lit(True)) as corpus:
        blocks_df = corpus.coded(spark.read.parquet(f"{model_dir}/vocabulary"))
    return _score_blocks(blocks_df, LanguageModel.load(spark, model_dir))


def document_scores(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return each document's log probability under a model trained on 80% of the corpus."""
    held_out = F.expr("crc32(string(doc_id)) % 5 = 1")
    model_dir = f"{resolve_output_folder(spark, output)}/language_model"
    return train_and_score(read_texts(spark, sf_dir), model_dir, held_out)


def _iter_trigrams(
    batches: Iterator[pa.RecordBatch], training_only: bool
) -> Iterator[tuple[int, Trigrams]]:
    """Yield (block number, trigram batch), with each trigram's document index in `number`."""
    for block in Block.all_in(batches):
        doc_idx = np.repeat(
            np.arange(len(block.lengths), dtype=np.int32), block.lengths
        )
        token_filter = ~block.held_out[doc_idx] if training_only else slice(None)
        word_ids = np.append([END, END], block.ids[block.codes[token_filter]])
        doc_idx = doc_idx[token_filter]
        for batch_slice in arrays.iter_slices(len(doc_idx), TRIGRAM_BATCH_SIZE):
            word, prev_word, prev2_word = (
                word_ids[offset:][batch_slice] for offset in (2, 1, 0)
            )
            prev2_word = np.where(prev_word == END, END, prev2_word)
            yield block.number, Trigrams(
                word, prev_word, prev2_word, doc_idx[batch_slice]
            )


def _count_frequent_bigrams(
    blocks_df: DataFrame, word_counts: WordCounts, threshold: int
) -> dict[tuple, int]:
    """Return exact bigram counts above `threshold`. Both word counts must also exceed it."""
    if word_counts.counts.max() <= threshold:
        return {}
    is_rare = (word_counts.counts <= threshold) & (
        word_counts.first_ids > UNKNOWN_WORD_ID
    )
    first_rare_id = word_counts.first_ids[is_rare].min(initial=np.iinfo(np.int64).max)

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, trigrams in _iter_trigrams(batches, training_only=True):
            word, prev_word, *_ = trigrams.take(
                np.maximum(trigrams.word, trigrams.before) < first_rare_id
            )
            word, prev_word, _, n = Trigrams(
                word, prev_word, 0 * word, np.ones_like(word)
            ).summed()
            yield pa.record_batch([word, prev_word, n], _BIGRAMS_SCHEMA)

    totals_df = (
        map_batches(blocks_df, count_bigrams, _BIGRAMS_SCHEMA)
        .groupBy("word", "before")
        .sum("count")
    )
    return {
        (word, prev_word): n
        for word, prev_word, n in totals_df.filter(totals_df[2] > threshold).collect()
    }


def _parcels(
    trigrams: Trigrams,
    delta_field: str,
    sharding: Sharding,
    block: int,
    n_tasks: int = 1,
) -> pa.RecordBatch:
    """Pack one payload per shard, salting via `lane` any shard that exceeds a task's share of rows.

    The trigrams must be sorted by `delta_field`, which is delta-encoded.
    """
    shards, order, bounds = arrays.group_by_key(sharding.shards(trigrams))
    n_salts = np.ceil(n_tasks * np.diff(bounds) / len(order)).astype(np.int64)
    trigrams = trigrams.take(order)
    trigrams = trigrams._replace(
        **{delta_field: parcels.delta_encode(getattr(trigrams, delta_field), bounds)}
    )
    key_columns = [
        shards,
        _bigram_hash(shards, block) % n_salts,
        np.full(len(shards), block),
    ]
    return pa.record_batch(
        [*key_columns, parcels.pack_rows(bounds, *trigrams)], _PACKED_TRIGRAMS_SCHEMA
    )


def _partition_by_shard(packed_df: DataFrame) -> DataFrame:
    n_tasks = get_shuffle_partitions(packed_df.sparkSession)
    return packed_df.repartition(n_tasks, "shard", "lane").sortWithinPartitions("shard")


def _iter_shard_batches(
    batches: Iterator[pa.RecordBatch], delta_field: str
) -> Iterator[tuple[int, Iterator[tuple[np.ndarray, Trigrams]]]]:
    """Yield each shard with its `_parcels` unpacked into bounded (block ids, trigrams) batches."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            shards = batch["shard"].to_numpy()
            for start, stop in pairwise(arrays.run_bounds(shards)):
                yield int(shards[start]), batch[start:stop]

    def unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, Trigrams]:
        columns, bounds = parcels.unpack_rows(batch["rows"], len(Trigrams._fields))
        trigrams = Trigrams(*np.ascontiguousarray(columns))
        trigrams = trigrams._replace(
            **{
                delta_field: parcels.delta_decode(
                    getattr(trigrams, delta_field), bounds
                )
            }
        )
        return np.repeat(batch["block"].to_numpy(), np.diff(bounds)), trigrams

    for shard, chunks in groupby(iter_runs(), itemgetter(0)):
        yield shard, map(
            unpack_batch,
            parcels.rebatch_by_bytes(
                map(itemgetter(1), chunks), "rows", MAX_BATCH_BYTES
            ),
        )


def _build_tries(blocks_df: DataFrame, model: LanguageModel) -> None:
    """Write a trie file for every shard, including empty shards."""

    def pack_trigram_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, trigrams in _iter_trigrams(batches, training_only=True):
            trigram_counts = trigrams._replace(
                number=np.ones_like(trigrams.word)
            ).summed()
            yield _parcels(trigram_counts, "word", model.sharding, block)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in _iter_shard_batches(batches, "word"):
            # A split bigram must appear in all its shards, even those with none of its trigrams.
            split_bigrams = model.sharding.split_bigrams_in(shard)
            trigram_counts = (
                np.array(
                    [(*bigram, UNKNOWN_WORD_ID, 0) for bigram in split_bigrams],
                    np.int64,
                )
                .reshape(-1, 4)
                .T
            )
            for _, trigrams in shard_batches:
                trigram_counts = Trigrams(
                    *np.hstack([trigram_counts, trigrams])
                ).summed()
            with files.published(model.trie_uri(shard)) as stream:
                stream.write(
                    build_trie(
                        trigram_counts, model.words, split_bigrams, model.smoothing
                    )
                )
            yield pa.record_batch({"shard": [shard]})

    shards_df = blocks_df.sparkSession.range(model.sharding.n_shards)
    placeholders_df = shards_df.selectExpr(
        "id AS shard", "0L AS lane", "0L AS block", "X'' AS rows"
    )
    packed_df = map_batches(
        blocks_df, pack_trigram_counts, _PACKED_TRIGRAMS_SCHEMA
    ).unionByName(placeholders_df)
    checkpoint_and_clean_shuffles(
        map_batches(
            _partition_by_shard(packed_df),
            write_shards,
            pa.schema({"shard": pa.int64()}),
        )
    )


def _score_blocks(blocks_df: DataFrame, model: LanguageModel) -> DataFrame:
    n_tasks = get_shuffle_partitions(blocks_df.sparkSession)
    word_counts = model.words

    def pack_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, trigrams in _iter_trigrams(batches, training_only=False):
            yield _parcels(trigrams, "number", model.sharding, block, n_tasks)

    def compute_shard_costs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in _iter_shard_batches(batches, "number"):
            trie = Trie(files.memory_map_file(model.trie_uri(shard)))
            for block, trigrams in shard_batches:
                yield _pack_costs(
                    block,
                    trigrams.number,
                    trie.costs(trigrams, word_counts, model.smoothing),
                )

    def compute_unigram_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in Block.all_in(batches):
            starts = arrays.lengths_to_offsets(block.lengths)[:-1]
            n_known = np.add.reduceat(
                (word_counts.count(block.ids) > 0)[block.codes], starts, dtype=int
            )
            base_scores = np.add.reduceat(
                np.log10(word_counts.probability(block.ids))[block.codes], starts
            )
            yield pa.record_batch(
                [[block.number], [n_known], [base_scores]], _BASE_SCORES_SCHEMA
            )

    costs_df = (
        map_batches(
            _partition_by_shard(
                map_batches(blocks_df, pack_trigrams, _PACKED_TRIGRAMS_SCHEMA)
            ),
            compute_shard_costs,
            _SHARD_COSTS_SCHEMA,
        )
        .groupBy("block")
        .applyInArrow(_sum_shard_costs, "block long, cost array<long>")
    )
    columns = "doc_ids", "held_out", "lengths", "n_known", "base_score", "cost"
    return (
        blocks_df.join(
            map_batches(blocks_df, compute_unigram_scores, _BASE_SCORES_SCHEMA), "block"
        )
        .join(costs_df, "block")
        .select(F.inline(F.arrays_zip(*columns)))
        .withColumn("score", F.least(-F.col("cost"), F.lit(0)) * QUANTISATION_UNIT)
        .selectExpr(
            "doc_ids AS doc_id",
            "held_out",
            "lengths AS n_tokens",
            "n_known",
            f"{word_counts.n_tokens}L AS train_tokens",
            "base_score",
            "score",
            "pow(10, -score / lengths) AS perplexity",
        )
    )


def _pack_costs(
    block: np.ndarray, doc_idx: np.ndarray, costs: np.ndarray
) -> pa.RecordBatch:
    """Sum costs per document and pack the zigzag-encoded sums into one payload per block."""
    starts = arrays.run_bounds(block, doc_idx)[:-1]
    sums = np.add.reduceat(costs, starts)
    bounds = arrays.run_bounds(block[starts])
    payload = parcels.pack_rows(bounds, doc_idx[starts], sums << 1 ^ sums >> 63)
    return pa.record_batch([block[starts[bounds[:-1]]], payload], _SHARD_COSTS_SCHEMA)


def _sum_shard_costs(answers: pa.Table) -> pa.Table:
    """Sum one block's document costs across shards. Every document has a token, so all appear."""
    (doc_idx, zigzag_costs), _ = parcels.unpack_rows(
        answers["costs"].combine_chunks(), 2
    )
    totals = np.zeros(doc_idx.max() + 1, np.int64)
    np.add.at(totals, doc_idx, zigzag_costs >> 1 ^ -(zigzag_costs & 1))
    return pa.table({"block": answers["block"][:1], "cost": [totals]})
