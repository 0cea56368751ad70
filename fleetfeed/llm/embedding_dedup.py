"""Find near-duplicate embeddings with an exact range join using pivot-based partitioning.

For unit vectors, a cosine similarity of at least t means a distance of at most sqrt(2 - 2t). Each
vector is assigned to the cell of its nearest pivot, and probes another cell only if the triangle
inequality cannot rule out a match there. Cells are then joined independently. The choice of pivots
affects performance only, never which links are found.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.llm.support import arrays
from fleetfeed.llm.support.columns import (
    pack_carry_columns,
    read_table,
    unpack_carry_columns,
)
from fleetfeed.llm.support.linking import find_local_roots, with_component_id
from fleetfeed.llm.support.tasks import make_arrow_udf, map_batches
from fleetfeed.operators.lookup import LookupTable
from fleetfeed.session import materialize, materialize_with_metrics

SAMPLE_PER_PIVOT = 16
PIVOT_REFINEMENTS = 4

# Probe vectors are replicated to every block of a cell, so leave headroom to avoid splitting cells.
CELL_FILL_FACTOR = 0.8

# A vector is shuffled once per block it probes, so blocks are as large as comfortably fits in a
# task's memory. This many vector components take 32 MB.
COMPONENTS_PER_BLOCK = 1 << 22

# Compare TILE_ROWS vectors at a time with all pivots, or with TILE_BUILD_ROWS build-side vectors.
TILE_ROWS = 512
TILE_BUILD_ROWS = 2048

# Added to the pruning bounds so that rounding errors can only cause an extra probe.
TOLERANCE = 1e-6

_CELL_ASSIGNMENT_TYPE = pa.struct({"cell": pa.int64(), "distance": pa.float64()})
_LOCAL_COMPONENTS_SCHEMA = pa.schema(
    {"node": pa.int64(), "root": pa.int64(), "n_links": pa.int64()}
)

_IS_VALID_EMBEDDING = """coalesce(
    forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0), false)"""


def link_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    cell_size: int | None = None,
    max_pivots: int = 4096,
) -> DataFrame:
    """Link rows whose `embedding`s have a double-precision cosine similarity >= `threshold`.

    Adds `n_links` (number of other rows linked directly), `component_id` (the smallest `vec_id` in
    the row's connected component) and `kept` (whether the row has that id). Uses enough pivots, up
    to `max_pivots`, for one cell per core and fewer than `cell_size` distinct vectors per cell (by
    default, `COMPONENTS_PER_BLOCK` vector components). Pivots are fitted on `SAMPLE_PER_PIVOT`
    vectors each. Oversized cells are split into blocks of `cell_size`.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different dimensions never link. Duplicate rows count separately and link to each
    other. Null ids are ignored when picking the smallest; a component with only null ids is kept,
    with a null `component_id`. Empty input returns no rows. Other columns are passed through.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    if max_pivots < 1 or (cell_size is not None and cell_size < 1):
        raise ValueError("cell_size and max_pivots must be positive")
    digest = F.when(
        F.expr(_IS_VALID_EMBEDDING),
        F.unhex(F.sha2(F.col("embedding").cast("string"), 256)),
    )
    packed_df = pack_carry_columns(
        vectors,
        id=F.col("vec_id").cast("long"),
        vector=F.col("embedding"),
        digest=digest,
    )
    distinct_df, metrics = materialize_with_metrics(
        packed_df.filter("digest IS NOT NULL")
        .groupBy("digest", "vector")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n_copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        n_classes=F.count("*"),
        width=F.avg(F.size("vector")),
    )
    cell_size = cell_size or math.ceil(COMPONENTS_PER_BLOCK / (metrics["width"] or 1))
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_cells = max(
        math.ceil(metrics["n_classes"] / (CELL_FILL_FACTOR * cell_size)), n_cores
    )
    pivots = _fit_pivots(distinct_df, min(n_cells, max_pivots, metrics["n_classes"]))
    links_df = materialize(_range_join(distinct_df, pivots, threshold, cell_size))

    degrees_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_df = distinct_df.drop("vector").join(degrees_df, "node", "left")
    linked_df = linked_df.filter("n_links > 0 OR n_copies > 1")
    components_df = with_component_id(
        linked_df, links_df.selectExpr("node AS a", "root AS b")
    ).selectExpr(
        "digest", "coalesce(n_links, 0) + n_copies - 1 AS n_links", "component_id"
    )
    component_id = F.coalesce("component_id", "id")
    # Key invalid vectors by id to avoid skew from null join keys.
    keyed_df = packed_df.withColumn(
        "digest", F.coalesce("digest", F.unhex(F.hex("id")))
    )
    return unpack_carry_columns(
        LookupTable.of(components_df).attach(keyed_df, ["digest"], spread_by="id"),
        n_links=F.coalesce("n_links", F.lit(0)),
        component_id=component_id,
        kept=component_id.eqNullSafe(F.col("id")),
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the link count and near-duplicate component of each embedding."""
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    return link_embeddings(vectors).drop("embedding")


def _matrices_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indexes and matrix.

    Rows are scaled by a power of two, which is exact and prevents overflow when squaring.
    """
    dims, order, bounds = arrays.group_by_key(vectors.value_lengths().to_numpy())
    for dim, indexes in zip(dims, np.split(order, bounds[1:-1]), strict=True):
        matrix = (
            vectors.take(indexes).flatten().to_numpy().astype(float).reshape(-1, dim)
        )
        yield indexes, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def _to_unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Normalise vectors, then zero-pad or truncate to `dim`, which never increases a distance."""
    points = np.zeros((len(vectors), dim))
    for indexes, matrix in _matrices_by_dimension(vectors):
        unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        points[indexes, : unit.shape[1]] = unit[:, :dim]
    return points


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _fit_pivots(distinct_df: DataFrame, n_pivots: int) -> np.ndarray:
    """Pick initial pivots by hash and refine them with k-means iterations on a bounded sample."""
    sample_df = (
        distinct_df.orderBy("digest")
        .limit(SAMPLE_PER_PIVOT * n_pivots)
        .select("vector")
    )
    sample = sample_df.toArrow()["vector"].combine_chunks()
    if not len(sample):
        return np.zeros((1, 1))
    points = _to_unit_vectors(sample, int(np.median(sample.value_lengths())))
    pivots = points[:n_pivots]
    for _ in range(PIVOT_REFINEMENTS):
        sums, counts = pivots.copy(), np.ones(n_pivots)
        for tile in arrays.iter_slices(len(points), TILE_ROWS):
            nearest = _pivot_distances(points[tile], pivots).argmin(axis=1)
            np.add.at(sums, nearest, points[tile])
            np.add.at(counts, nearest, 1)
        pivots = sums / counts[:, None]
    return pivots


def _range_join(
    distinct_df: DataFrame, pivots: np.ndarray, threshold: float, block_size: int
) -> DataFrame:
    """Return the `root` and `n_links` for every block-local component that each `node` links to."""
    spark = distinct_df.sparkSession
    assign_cell_udf = make_arrow_udf(
        spark, partial(_assign_cells, pivots), _CELL_ASSIGNMENT_TYPE
    )
    assigned_df = materialize(
        distinct_df.withColumn("home", assign_cell_udf(F.col("vector"))).selectExpr(
            "node", "n_copies", "vector", "home.*"
        )
    )
    radii = np.full(len(pivots), -np.inf)
    n_blocks = np.zeros(len(pivots), int)
    cell_stats_df = assigned_df.groupBy("cell").agg(F.max("distance"), F.count("*"))
    for cell, radius, count in cell_stats_df.collect():
        radii[cell], n_blocks[cell] = radius, math.ceil(count / block_size)

    cell_index = CellIndex(
        pivots, radii, arrays.lengths_to_offsets(n_blocks), math.sqrt(2 - 2 * threshold)
    )
    vector_type = assigned_df.schema["vector"].dataType.simpleString()
    routed_df = assigned_df.mapInArrow(
        cell_index.route,
        f"node long, n_copies long, vector {vector_type}, block long, visits boolean",
    )
    partitioned_df = routed_df.repartitionById(
        max(int(n_blocks.sum()), 1), F.col("block").cast("int")
    )
    sorted_df = partitioned_df.sortWithinPartitions("block", "visits")
    return map_batches(
        sorted_df, partial(_join_blocks, threshold), _LOCAL_COMPONENTS_SCHEMA
    )


def _assign_cells(pivots: np.ndarray, vectors: pa.Array) -> Iterator[pa.Array]:
    for tile in arrays.iter_slices(len(vectors), TILE_ROWS):
        distances = _pivot_distances(
            _to_unit_vectors(vectors[tile], pivots.shape[1]), pivots
        )
        yield pa.StructArray.from_arrays(
            [distances.argmin(1), distances.min(1)], type=_CELL_ASSIGNMENT_TYPE
        )


def _should_probe(source: np.ndarray, target: np.ndarray | int) -> np.ndarray:
    """Pick exactly one probe direction per pair of distinct cells or blocks, balancing the load."""
    return np.where((source + target) % 2 == 1, source < target, source > target)


@dataclass(frozen=True)
class CellIndex:
    """Routing index holding the pivot, radius and first block of each cell."""

    pivots: np.ndarray
    radii: np.ndarray
    first_block: np.ndarray
    reach: float

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route each vector to its assigned block and to every block it must probe."""
        for batch in batches:
            assigned_cell = batch["cell"].to_numpy()
            node_hash = (arrays.mix64(batch["node"].to_numpy()) >> 1).astype(np.int64)
            assigned_block = (
                self.first_block[assigned_cell]
                + node_hash % np.diff(self.first_block)[assigned_cell]
            )
            tiles = arrays.iter_slices(len(batch), TILE_ROWS)
            probe_mask = np.vstack(
                [self._visited(batch["vector"][t], assigned_cell[t]) for t in tiles]
            )
            payload = batch.select(["node", "n_copies", "vector"])
            for cell, block_range in enumerate(pairwise(self.first_block)):
                candidates = np.flatnonzero(
                    probe_mask[:, cell] | (assigned_cell == cell)
                )
                for block in range(*block_range) if len(candidates) else ():
                    selected = candidates[
                        (assigned_cell[candidates] != cell)
                        | ~_should_probe(block, assigned_block[candidates])
                    ]
                    rows = payload.take(selected).append_column(
                        "block", pa.repeat(block, len(selected))
                    )
                    yield rows.append_column(
                        "visits", pa.array(assigned_block[selected] != block)
                    )

    def _visited(self, vectors: pa.Array, assigned_cell: np.ndarray) -> np.ndarray:
        """Return a mask of the other cells that each vector must probe for matches.

        Cells are pruned by two lower bounds: the distance to the cell's pivot minus its radius
        (triangle inequality), and the distance to the hyperplane halfway between the two pivots.
        """
        distances = _pivot_distances(
            _to_unit_vectors(vectors, self.pivots.shape[1]), self.pivots
        )
        assigned_distance = np.take_along_axis(
            distances, assigned_cell[:, None], axis=1
        )
        inter_pivot_distances = _pivot_distances(
            self.pivots[assigned_cell], self.pivots
        )
        return (
            (distances <= self.radii + self.reach + TOLERANCE)
            & (
                distances**2 - assigned_distance**2
                <= 2 * self.reach * inter_pivot_distances + TOLERANCE
            )
            & _should_probe(assigned_cell[:, None], np.arange(len(self.pivots)))
        )


def _join_blocks(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Join each block by holding its build side in memory and streaming its probe side."""

    def iter_runs() -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
        for batch in batches:
            block = np.asarray(batch["block"])
            is_probe = np.asarray(batch["visits"])
            for start, stop in pairwise(arrays.run_bounds(block, is_probe)):
                yield (block[start], is_probe[start]), batch[start:stop]

    build_sides: dict[tuple[int, int], _BuildSideVectors] = {}
    for (block, is_probe), run in groupby(iter_runs(), itemgetter(0)):
        chunks = map(itemgetter(1), run)
        if not is_probe:
            build_sides = {}
            chunks = [pa.concat_batches(list(chunks))]
        for chunk in chunks:
            nodes = chunk["node"].to_numpy()
            n_copies = chunk["n_copies"].to_numpy()
            for indexes, matrix in _matrices_by_dimension(chunk["vector"]):
                key = block, matrix.shape[1]
                if not is_probe:
                    build_sides[key] = _BuildSideVectors(
                        nodes[indexes], n_copies[indexes], matrix, threshold
                    )
                    yield build_sides[key].link_among_themselves()
                elif key in build_sides:
                    yield from build_sides[key].link_visitors(
                        nodes[indexes], n_copies[indexes], matrix
                    )


def _norms_and_directions(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's L2 norm and its single-precision unit vector."""
    norms = np.linalg.norm(matrix, axis=1)
    return norms, (matrix / norms[:, None]).astype(np.float32)


class _BuildSideVectors:
    """A block's build-side vectors of one dimension. Counts links without storing an edge list."""

    def __init__(
        self,
        nodes: np.ndarray,
        n_copies: np.ndarray,
        matrix: np.ndarray,
        threshold: float,
    ):
        self._nodes = nodes
        self._n_copies = n_copies
        self._matrix = matrix
        self._least = threshold
        self._norms, self._rough = _norms_and_directions(matrix)
        self._roots = np.arange(len(nodes))

    def _pairs(
        self, probe_matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the probe-side and build-side indexes of matching pairs, one tile at a time.

        The single-precision prefilter only drops vectors that miss the threshold by more than its
        rounding error. Every match is verified in double precision.
        """
        norms, directions = _norms_and_directions(probe_matrix)
        prefilter_threshold = self._least - (probe_matrix.shape[1] + 4) * float(
            np.finfo(np.float32).eps
        )
        for probe_tile, build_tile in product(
            arrays.iter_slices(len(probe_matrix), TILE_ROWS),
            arrays.iter_slices(len(self._nodes), TILE_BUILD_ROWS),
        ):
            is_candidate = (
                directions[probe_tile] @ self._rough[build_tile].T
                >= prefilter_threshold
            )
            if not is_candidate.any():
                continue
            probe_idx = probe_tile.start + np.flatnonzero(is_candidate.any(axis=1))
            build_idx = build_tile.start + np.flatnonzero(is_candidate.any(axis=0))
            cosines = (
                probe_matrix[probe_idx]
                @ self._matrix[build_idx].T
                / np.outer(norms[probe_idx], self._norms[build_idx])
            )
            probe_matches, build_matches = np.nonzero(cosines >= self._least)
            yield probe_idx[probe_matches], build_idx[build_matches]

    def link_among_themselves(self) -> pa.RecordBatch:
        n_links = np.zeros(len(self._nodes), np.int64)
        for a, b in self._pairs(self._matrix):
            np.add.at(n_links, a, self._n_copies[b] * (a != b))
            self._roots = find_local_roots(
                len(n_links), self._roots[a], self._roots[b]
            )[self._roots]
        return self._report(n_links)

    def link_visitors(
        self, nodes: np.ndarray, n_copies: np.ndarray, matrix: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        build_size = len(self._nodes)
        n_links = np.zeros(build_size, np.int64)
        for probe_idx, build_idx in self._pairs(matrix):
            np.add.at(n_links, build_idx, n_copies[probe_idx])
            pair_keys, inverse = np.unique(
                probe_idx * build_size + self._roots[build_idx], return_inverse=True
            )
            counts = np.bincount(inverse, self._n_copies[build_idx]).astype(np.int64)
            roots = self._nodes[pair_keys % build_size]
            yield pa.record_batch(
                [nodes[pair_keys // build_size], roots, counts],
                _LOCAL_COMPONENTS_SCHEMA,
            )
        yield self._report(n_links)

    def _report(self, n_links: np.ndarray) -> pa.RecordBatch:
        batch = pa.record_batch(
            [self._nodes, self._nodes[self._roots], n_links], _LOCAL_COMPONENTS_SCHEMA
        )
        return batch.filter(n_links > 0)
