import random
from collections import Counter

import pytest

from fleetfeed.llm.tokens.packing import pack_sequences, packed_sequences
from fleetfeed.operators.rows import local_table
from tests.llm.corpus import with_clashing_columns
from tests.support.compare import assert_same_rows, group_rows, collect_rows

SCHEMA = "doc_id long, n_tokens long, source string, cluster long"


def run_packing(spark, rows, n_partitions=3, **options) -> list[dict]:
    df = with_clashing_columns(
        local_table(spark, rows, SCHEMA).repartition(n_partitions)
    )
    return collect_rows(pack_sequences(df, **options))


def fits_in_bin(piece, bin_pieces, capacity, per_source) -> bool:
    match_counts = Counter(
        name for other in bin_pieces for name in piece if piece[name] == other[name]
    )
    return (
        sum(p["n_tokens"] for p in [piece, *bin_pieces]) <= capacity
        and (piece["source"] is None or match_counts["source"] < per_source)
        and (piece["cluster"] is None or not match_counts["cluster"])
    )


def assert_valid_packing(pieces, lengths, capacity, per_source=1):
    """Assert that bins have no gaps or conflicts and that pieces cover their documents exactly."""
    for bin_pieces in group_rows(
        (piece for piece in pieces if piece["n_tokens"]), "bin_id"
    ).values():
        bin_pieces.sort(key=lambda piece: piece["bin_offset"])
        for n, piece in enumerate(bin_pieces):
            assert piece["bin_offset"] == sum(
                previous["n_tokens"] for previous in bin_pieces[:n]
            )
            assert fits_in_bin(piece, bin_pieces[:n], capacity, per_source)
    assert Counter(
        (p["doc_id"], p["piece"], p["start"], p["n_tokens"]) for p in pieces
    ) == Counter(
        (doc_id, start // capacity, start, min(capacity, length - start))
        for doc_id, length in lengths
        for start in range(0, max(length, 1), capacity)
    )


def test_best_fit_skips_conflicting_bins(spark):
    rows = [(1, 80, "a", 1), (2, 70, "b", 2), (3, 60, "c", 3), (4, 55, "d", 4)]
    rows += [(5, 20, "a", 2), (6, 19, "e", 6), (7, 1, "e", 7)]
    pieces = run_packing(spark, rows, capacity=100)
    placements = {
        piece["doc_id"]: (piece["bin_id"], piece["bin_offset"]) for piece in pieces
    }
    assert [placements[n] for n in (1, 2, 3, 4)] == [(0, 0), (1, 0), (2, 0), (3, 0)]
    assert [placements[n] for n in (5, 6, 7)] == [(2, 60), (0, 80), (2, 80)]


@pytest.mark.parametrize("per_source", [1, 2])
def test_assigns_each_piece_to_best_fit_compatible_bin(spark, per_source):
    rng = random.Random(6)
    sizes = rng.sample(range(1, 700), 300)
    rows = [
        (n, size, rng.choice("aaabcde"), rng.randrange(12))
        for n, size in enumerate(sizes)
    ]
    pieces = run_packing(spark, rows, capacity=1000, per_source=per_source)
    bins = {}
    assert_valid_packing(pieces, enumerate(sizes), 1000, per_source)
    for piece in sorted(pieces, key=lambda piece: -piece["n_tokens"]):
        compatible_bins = (
            bin_pieces
            for bin_pieces in bins.values()
            if fits_in_bin(piece, bin_pieces, 1000, per_source)
        )
        max_fill = max(
            (sum(p["n_tokens"] for p in bin_pieces) for bin_pieces in compatible_bins),
            default=0,
        )
        assert piece["bin_offset"] == max_fill
        bins.setdefault(piece["bin_id"], []).append(piece)


def test_packs_edge_case_and_skewed_rows_in_groups_regardless_of_partitioning(
    spark, as_on_large_data
):
    rows = [(1, None, "a", 1), (2, 0, "a", 1), (3, -5, None, None), (4, 100, "a", 1)]
    rows += [(5, 101, None, None), (6, 12_345, "b", 2), (None, 7, None, 2)]
    rows += [(7, 30, "hot", 7)] * 200 + [
        (n, n % 60, None, None) for n in range(100, 400)
    ]
    pieces = run_packing(spark, rows, capacity=100, group_size=64)
    assert_valid_packing(
        pieces, [(doc_id, max(n or 0, 0)) for doc_id, n, *_ in rows], 100
    )
    assert all(
        (piece["bin_id"] is None) == (piece["n_tokens"] == 0) for piece in pieces
    )
    assert_same_rows(
        pieces, run_packing(spark, rows[::-1], 5, capacity=100, group_size=64)
    )


def test_empty_input_returns_no_rows(spark):
    assert not run_packing(spark, [])


def test_packed_sequences_packs_all_tokens_with_high_fill_rate(
    spark, corpus, corpus_documents, word_tokenizer
):
    pieces = collect_rows(packed_sequences(spark, str(corpus)))
    lengths = [
        (doc_id, len(word_tokenizer.encode(text)) + 1)
        for doc_id, text in corpus_documents
    ]
    assert_valid_packing(pieces, lengths, 2048)
    assert sum(length for _, length in lengths) > 0.97 * 2048 * len(
        group_rows(pieces, "bin_id")
    )
