import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetfeed.llm.embedding_dedup import (
    CellIndex,
    embedding_duplicates,
    link_embeddings,
)
from fleetfeed.operators.rows import local_table
from fleetfeed.statements import statement_of
from tests.llm.corpus import CLASHING_COLUMNS, with_clashing_columns
from tests.support.compare import assert_same_table, query, collect_rows

SCHEMA = "vec_id long, embedding array<double>"


def run_embedding_dedup(spark, rows, **options) -> Counter:
    df = with_clashing_columns(local_table(spark, rows, SCHEMA).repartition(3))
    result = collect_rows(link_embeddings(df, **options))
    assert all(row[name] == name for row in result for name in CLASHING_COLUMNS)
    return Counter(
        (r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in result
    )


def brute_force_dedup(vectors: np.ndarray) -> Counter:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency, labels = normalized @ normalized.T >= 0.9, np.arange(len(vectors))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(labels)).min(axis=1), labels
    ):
        labels = min_labels
    return Counter(
        (n, adjacency[n].sum() - 1, labels[n], labels[n] == n)
        for n in range(len(labels))
    )


def test_embedding_duplicates_matches_reference_sql(spark, sample):
    expected = query(sample, statement_of(embedding_duplicates))
    assert_same_table(embedding_duplicates(spark, str(sample)), expected)


def test_finds_all_links_across_cells_and_blocks_of_skewed_cell(spark, either_size):
    rng = np.random.default_rng(1)
    random_vectors = rng.normal(size=(400, 6))
    near_duplicates = random_vectors[0] + rng.normal(scale=0.15, size=(200, 6))
    vectors = rng.permutation(
        np.vstack(
            [random_vectors, near_duplicates, np.tile(random_vectors[1], (200, 1))]
        )
    )
    actual = run_embedding_dedup(
        spark, enumerate(vectors.tolist()), cell_size=25, max_pivots=12
    )
    assert actual == brute_force_dedup(vectors)


def test_finds_all_links_across_tiles_of_large_block(spark):
    vectors = np.random.default_rng(2).normal(size=(5000, 10))
    assert run_embedding_dedup(
        spark, enumerate(vectors.tolist()), max_pivots=2
    ) == brute_force_dedup(vectors)


def test_classifies_similarities_within_float32_epsilon_of_threshold(spark):
    basis = np.linalg.qr(np.random.default_rng(3).normal(size=(400, 400)))[0]
    cosines = 0.9 + np.tile([1e-12, -1e-12], 100)[:, None]
    vectors = np.vstack(
        [basis[:200], cosines * basis[:200] + np.sqrt(1 - cosines**2) * basis[200:]]
    )
    actual = run_embedding_dedup(spark, enumerate(vectors.tolist()))
    assert sorted(vec_id for vec_id, n_links, *_ in actual if n_links) == list(
        range(0, 400, 2)
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (22, [1e-300, 0.0]),
        (23, [1.0, 0.0, 0.0]),
        (24, [-1.0, 0.0]),
        (None, [-2.0, 0.0]),
        (None, [0.0, 1.0]),
    ]
    assert run_embedding_dedup(spark, rows) == Counter(
        [
            *((n, 0, n, True) for n in range(12)),
            *((n, 3, 20, n == 20) for n in (20, 20, 21, 22)),
            (23, 0, 23, True),
            (24, 1, 24, True),
            (None, 1, 24, False),
            (None, 0, None, True),
        ]
    )


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0, 0, 0]), (2, [9.0, 3, 3, 1]), (3, [9.0, -3, -3, -1.000001])]
    assert run_embedding_dedup(spark, rows) == Counter(
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    )


def test_replicates_only_vectors_near_cell_boundary():
    cell_index = CellIndex(np.eye(2), np.ones(2), np.arange(3), reach=math.sqrt(0.2))
    batch = pa.record_batch(
        {
            "node": [1, 2],
            "n_copies": [1, 1],
            "vector": [[1.0, 0], [1.0, 0.9]],
            "cell": [0, 0],
        }
    )
    routed = pa.Table.from_batches(cell_index.route([batch])).to_pylist()
    assert sorted((r["node"], r["block"], r["visits"]) for r in routed) == [
        (1, 0, False),
        (2, 0, False),
        (2, 1, True),
    ]


def test_accepts_empty_input_and_rejects_invalid_options(spark):
    assert not run_embedding_dedup(spark, [])
    with pytest.raises(ValueError, match="cosine"):
        run_embedding_dedup(spark, [], threshold=1.5)
    with pytest.raises(ValueError, match="positive"):
        run_embedding_dedup(spark, [], cell_size=0)
