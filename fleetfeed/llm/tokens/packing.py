"""Packing documents into training sequences of fixed length, keeping conflicting ones apart.

Pieces are placed longest first, each into the bin with the least room that is enough and holds
nothing it conflicts with. Bins are ordered by their room, and carry bitmaps of their sources and
duplicate clusters, so the search goes from successor to successor until a bin is compatible.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.llm.support.columns import read_table, text_bytes
from fleetfeed.llm.support.tasks import ship_library
from fleetfeed.llm.tokens.chunks import packed_ids
from fleetfeed.operators.ordering import number_rows
from fleetfeed.session import materialize

_PIECE_COLUMNS = ["doc_id", "piece", "start", "n_tokens", "source", "cluster"]


def pack_sequences(
    docs: DataFrame, capacity: int = 2048, per_source: int = 1, group_size: int = 8192
) -> DataFrame:
    """Assign rows of `doc_id`, `n_tokens`, `source` and `cluster` to bins of `capacity` tokens.

    A bin holds at most one piece of a cluster and `per_source` pieces of a source. Gives one row
    per piece: `doc_id`, `piece` (from 0), `start` (in the document), `n_tokens`, `source`,
    `cluster`, `bin_id` and `bin_offset`. Pieces are dealt by hash into groups of `group_size`,
    which are packed independently; every group thus gets its share of a hot source or cluster, and
    the result does not depend on the partitioning.

    A document is cut only if it is longer than a bin, and loses nothing. One whose length is null
    or not positive gives a piece of no tokens in no bin. A null source or cluster conflicts with
    nothing. Repeated rows and rows without an id are packed like any others. Of equally tight bins
    the one that has waited longest is taken. An empty table gives no rows. Other columns are
    ignored.
    """
    if min(capacity, per_source, group_size) < 1:
        raise ValueError("capacity, per_source and group_size must be positive")
    ship_library(docs.sparkSession)
    length = F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("length")
    pieces = (
        materialize(docs.select("doc_id", "source", "cluster", length))
        .selectExpr(
            "*",
            f"posexplode(sequence(0L, greatest(length - 1, 0), {capacity})) AS (piece, start)",
        )
        .withColumn("n_tokens", F.expr(f"least(length - start, {capacity})"))
        .select(*_PIECE_COLUMNS)
    )
    dealt = number_rows(
        pieces.withColumn("draw", F.xxhash64(*_PIECE_COLUMNS)),
        [],
        ["draw", *_PIECE_COLUMNS],
    )

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("n_tokens", "descending"), ("position", "ascending")])
        bins = _Bins(
            capacity, per_source, first_id=group["group"][0].as_py() * group_size
        )
        wishes = (
            group["n_tokens"].to_pylist(),
            _assign_conflict_bits(group["source"]),
            _assign_conflict_bits(group["cluster"]),
        )
        ids, offsets = zip(*map(bins.place, *wishes), strict=True)
        placed = group.select(_PIECE_COLUMNS).append_column(
            "bin_id", pa.array(ids, pa.int64())
        )
        return placed.append_column("bin_offset", pa.array(offsets, pa.int64()))

    result = pieces.selectExpr(
        "*", "bigint(NULL) AS bin_id", "bigint(NULL) AS bin_offset"
    ).schema
    grouped = dealt.withColumn(
        "group", F.expr(f"(position - 1) DIV {group_size}")
    ).groupBy("group")
    return grouped.applyInArrow(pack, result)


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = 2048,
    per_source: int = 1,
) -> DataFrame:
    """Apply `pack_sequences` to rows of `doc_id`, `text` and `source`.

    A document takes its tokens and one end token, also if its text is null or empty. Documents with
    the same tokens form a cluster.
    """
    ids = packed_ids(docs.sparkSession, text_bytes(), tokenizer)
    sized = docs.select("doc_id", "source", ids.alias("ids")).selectExpr(
        "doc_id",
        "source",
        "length(ids) DIV 4 + 1 AS n_tokens",
        "xxhash64(ids) AS cluster",
    )
    return pack_sequences(sized, capacity, per_source)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies among sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"))


def _assign_conflict_bits(values: pa.ChunkedArray) -> list[int]:
    """A bit for each value that occurs twice. Nulls and lone values cannot conflict and get 0."""
    codes = (
        values.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy() + 1
    )
    can_conflict = np.bincount(codes) > 1
    can_conflict[0] = False
    numbers = (np.cumsum(can_conflict) * can_conflict)[codes]
    return [1 << number if number else 0 for number in numbers.tolist()]


@dataclass(slots=True)
class _Bin:
    """`sources[n]` is the bitmap of the sources of which the bin holds more than n pieces."""

    id: int
    room: int
    sources: list[int]
    clusters: int = 0


class _Bins:
    """The bins of one group, ordered by their room."""

    def __init__(self, capacity: int, per_source: int, first_id: int):
        self._capacity = capacity
        self._per_source = per_source
        self._next_id = first_id
        self._by_room: dict[int, dict[int, _Bin]] = defaultdict(dict)
        # Bit n is set if some bin has room for exactly n more tokens.
        self._rooms = 0

    def place(
        self, size: int, source: int, cluster: int
    ) -> tuple[int | None, int | None]:
        """Put a piece into its bin. Gives the bin's id and the piece's offset in it."""
        if not size:
            return None, None
        chosen = self._take_tightest(size, source, cluster) or self._new_bin()
        offset = self._capacity - chosen.room
        chosen.room -= size
        chosen.clusters |= cluster
        level = next(n for n, held in enumerate(chosen.sources) if not held & source)
        chosen.sources[level] |= source
        self._by_room[chosen.room][chosen.id] = chosen
        self._rooms |= 1 << chosen.room
        return chosen.id, offset

    def _take_tightest(self, size: int, source: int, cluster: int) -> _Bin | None:
        room = size - 1
        while larger := self._rooms >> (room + 1):
            room += (larger & -larger).bit_length()
            waiting = self._by_room[room]
            for candidate in waiting.values():
                if not (candidate.sources[-1] & source or candidate.clusters & cluster):
                    if len(waiting) == 1:
                        self._rooms ^= 1 << room
                    return waiting.pop(candidate.id)
        return None

    def _new_bin(self) -> _Bin:
        self._next_id += 1
        return _Bin(self._next_id - 1, self._capacity, [0] * self._per_source)
