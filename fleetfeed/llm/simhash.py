"""Detect near-duplicate documents with SimHash, filtering candidates by the pigeonring principle.

Split the 64 bits into m segments arranged in a ring. If two fingerprints differ in at most t bits,
there is a starting segment from which every chain of l consecutive segments contains at most
l * t / m differing bits (Qin and Xiao, "Pigeonring", VLDB 2018). With m = t + 1, the first segment
of that chain matches exactly and the second differs in at most one bit. These two form the shuffle
key; longer chains prune the candidates within a bucket before the full Hamming distance check.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetfeed.llm.support import arrays
from fleetfeed.llm.support.columns import (
    pack_carry_columns,
    read_texts,
    text_bytes,
    unpack_carry_columns,
)
from fleetfeed.llm.support.linking import find_local_roots, with_component_id
from fleetfeed.llm.support.tasks import make_arrow_udf, map_batches
from fleetfeed.operators.lookup import LookupTable
from fleetfeed.session import materialize

SEED = 42

# Number of parts a chain's second segment is split into. Each bucket key omits one part.
SECOND_SEGMENT_PARTS = 4

SHINGLE_BATCH_SIZE = 1 << 15
FINGERPRINT_BATCH_SIZE = 1 << 13

_BUCKET_KEY = ["start", "mask", "key"]
_LINKS_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 1024,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Link every pair of documents whose fingerprints are within Hamming distance `max_distance`.

    Adds `fingerprint` (a 64-bit long), `component_id` (the minimum `doc_id` in the row's connected
    component) and `kept` (true for exactly one row per component, which has that id). A task never
    holds more than `bucket_size` fingerprints per bucket, regardless of the corpus.

    Null and empty texts have fingerprint zero and are linked like any other. Long texts are never
    truncated. Only one of a set of duplicate rows is kept. A null id is never the minimum; a
    component with only null ids has a null `component_id` and keeps one row per fingerprint. Empty
    input returns no rows. The columns in `carry` (all by default) are passed through.
    """
    if shingle_words < 1 or not 0 <= max_distance < 16:
        raise ValueError("shingles need a word, and the distance must be from 0 to 15")

    def fingerprint_batch(texts: pa.Array) -> Iterator[pa.Array]:
        yield pa.array(
            [compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    fingerprint = make_arrow_udf(docs.sparkSession, fingerprint_batch, pa.int64())(
        text_bytes()
    )
    df = pack_carry_columns(
        docs, carry, id=F.col("doc_id").cast("long"), node=fingerprint
    )
    df = materialize(df.withColumn("row_no", F.monotonically_increasing_id()))
    distinct_fingerprints = materialize(
        df.groupBy("node")
        .agg(F.expr("min(struct(id IS NULL, id, row_no)) AS first"))
        .selectExpr("node", "first.id AS first_id", "first.row_no AS first_row")
    )
    components = LookupTable.of(
        link_fingerprints(distinct_fingerprints, max_distance, bucket_size).drop(
            "first_id"
        )
    )
    return unpack_carry_columns(
        components.attach(df, ["node"], spread_by="row_no"),
        fingerprint=F.col("node"),
        component_id=F.col("component_id"),
        kept=F.expr("row_no = first_row AND id <=> component_id"),
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Add `component_id`, the minimum reachable `first_id`, to each distinct fingerprint `node`."""
    links = _find_links(
        fingerprints.select("node"), _SegmentRing(max_distance), bucket_size
    )
    return with_component_id(fingerprints, links)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    return group_near_duplicates(
        read_texts(spark, sf_dir), carry=["doc_id"]
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: a bit is set if it is set in more than half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    length = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(length)), strict=False)
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for chunk in arrays.iter_slices(len(hashes), SHINGLE_BATCH_SIZE):
        bit_counts += (
            np.unpackbits(hashes[chunk].view(np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _bitmask(bits: np.ndarray) -> int:
    """Return a long with only the given bit positions set."""
    return int(np.bitwise_or.reduce(1 << bits))


@dataclass(frozen=True)
class _SegmentRing:
    """The pigeonring segments and chain filter for a given `max_distance`."""

    max_distance: int

    def _segments_from(self, start: int) -> list[np.ndarray]:
        segments = np.array_split(np.arange(64), self.max_distance + 1)
        return segments[start:] + segments[:start]

    def keys(self) -> Iterator[tuple[int, int]]:
        """Yield (chain start, mask) pairs. Near duplicates match under a mask of their chain."""
        for start in range(self.max_distance + 1):
            first, second, *_ = self._segments_from(start) * 2
            for part in np.array_split(second, SECOND_SEGMENT_PARTS):
                yield start, _bitmask(first) | _bitmask(second) & ~_bitmask(part)

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a spanning forest of the near-duplicate links within each bucket."""
        n_segments = self.max_distance + 1
        rings = map(self._segments_from, range(n_segments))
        chain_masks = np.array(
            [list(accumulate(map(_bitmask, ring))) for ring in rings]
        ).T
        for batch in batches:
            offsets = arrays.lengths_to_offsets(
                batch["members"].value_lengths().to_numpy()
            )
            for chunk in arrays.iter_weighted_slices(offsets, FINGERPRINT_BATCH_SIZE):
                yield self._forest(batch[chunk], chain_masks)

    def _forest(
        self, buckets: pa.RecordBatch, chain_masks: np.ndarray
    ) -> pa.RecordBatch:
        sizes = buckets["members"].value_lengths().to_numpy()
        members = buckets["members"].flatten().to_numpy()
        start = np.repeat(buckets["start"].to_numpy(), sizes)
        bucket_end = np.repeat(np.cumsum(sizes), sizes)
        nodes, node_idx = np.unique(members, return_inverse=True)
        active, pairs = np.arange(len(members)), []
        for step in range(1, sizes.max()):
            candidates = active = active[active + step < bucket_end[active]]
            diff_bits = members[candidates] ^ members[candidates + step]
            # The last chain covers the whole ring, so it checks the full Hamming distance.
            for length, masks in enumerate(chain_masks[1:], 2):
                distance = np.bitwise_count(
                    (diff_bits & masks[start[candidates]]).view(np.uint64)
                )
                within_threshold = distance <= length * self.max_distance // len(
                    chain_masks
                )
                candidates = candidates[within_threshold]
                diff_bits = diff_bits[within_threshold]
            pairs.append((node_idx[candidates], node_idx[candidates + step]))
        roots = nodes[find_local_roots(len(nodes), *np.hstack(pairs))]
        return pa.record_batch([nodes, roots], _LINKS_SCHEMA).filter(nodes != roots)


def _find_links(
    fingerprints: DataFrame, ring: _SegmentRing, bucket_size: int
) -> DataFrame:
    """Find enough edges (`a`, `b`) between distinct fingerprints to connect all near duplicates."""
    keys = (
        F.struct(F.lit(start).alias("start"), F.lit(mask).cast("long").alias("mask"))
        for start, mask in dict.fromkeys(ring.keys())
    )
    members = fingerprints.select("node", F.inline(F.array(*keys)))
    members = _split_oversized_buckets(
        members.selectExpr("*", "node & mask AS key"), ring, bucket_size
    )
    buckets = (
        members.repartition(*_BUCKET_KEY)
        .groupBy(*_BUCKET_KEY)
        .agg(F.collect_list("node").alias("members"))
        .filter("size(members) > 1")
    )
    # A retried task may pick a different forest. Materialize so no shuffle mixes the attempts.
    return materialize(
        map_batches(buckets.select("start", "members"), ring.link, _LINKS_SCHEMA)
    )


def _split_oversized_buckets(
    members: DataFrame, ring: _SegmentRing, bucket_size: int
) -> DataFrame:
    """Split oversized buckets until none remain.

    A bucket's unmasked bits are assigned round-robin to `max_distance` + 1 parts, so two near
    duplicates match in at least one part. Each part is added to the mask to form a sub-bucket.
    """
    n_parts = ring.max_distance + 1
    refined_masks = f"""transform(sequence(0, {n_parts - 1}), part -> aggregate(
        filter(
            filter(sequence(0, 63), bit -> getbit(mask, bit) = 0),
            (bit, place) -> place % {n_parts} = part),
        mask, (finer, bit) -> finer | shiftleft(1L, bit))) AS finer"""
    while True:
        oversized = LookupTable.of(
            members.groupBy(*_BUCKET_KEY)
            .count()
            .filter(f"count > {bucket_size} AND bit_count(~mask) >= {n_parts}")
            .selectExpr(*_BUCKET_KEY, refined_masks),
            n_buckets=F.count("*"),
        )
        if not oversized.measures["n_buckets"]:
            return members
        members = materialize(
            oversized.attach(members, _BUCKET_KEY, spread_by="node")
            .selectExpr(
                "node", "start", "explode(coalesce(finer, array(mask))) AS mask"
            )
            .selectExpr("*", "node & mask AS key")
        )
