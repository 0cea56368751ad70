"""Test track matching against a brute-force pairwise comparison."""

import math
import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from fleetfeed.feeds import TAXI
from fleetfeed.operators import track_matching
from fleetfeed.operators.rows import local_table
from fleetfeed.plans.quality.copies import similar_tracks
from tests.support import model
from tests.support.runs import parametrize_runs


def make_tracks_with_duplicates_and_hot_items():
    """Build tracks where items 0 to 5 are hot keys and a third of the tracks are identical."""
    rng = random.Random(6)
    tracks = {}
    for day in range(3):
        for i in range(120):
            track_items = set(rng.sample(range(10, 400), rng.randint(0, 14)))
            if i % 3 == 0:
                track_items = set(range(1000, 1012))
            elif i % 3 == 1 and day:
                track_items = {
                    item for item in tracks[0, f"t{i}"] if rng.random() < 0.9
                }
            else:
                track_items |= set(rng.sample(range(6), rng.randint(1, 6)))
            tracks[day, f"t{i}"] = track_items
    return {track: items for track, items in tracks.items() if items}


def make_items_df(spark, tracks):
    rows = [(*track, item) for track, items in tracks.items() for item in items]
    return local_table(spark, rows + rows[:50], "day int, id string, item int")


def assert_finds_similar_pairs(actual, tracks):
    eligible_tracks = sorted(
        track for track, items in tracks.items() if len(items) >= 10
    )
    similarities = {
        (*a, *b): len(tracks[a] & tracks[b]) / len(tracks[a] | tracks[b])
        for a, b in combinations(eligible_tracks, 2)
        if a[0] < b[0]
    }
    expected = {(*pair, value) for pair, value in similarities.items() if value >= 0.7}
    rows = [tuple(row) for row in actual]
    assert len(rows) == len(set(rows)) and set(rows) <= expected
    assert len(expected) - len(rows) <= math.ceil(
        sum(row[-1] < 1 for row in expected) / 100
    )


def make_skewed_fleet(size, n_items):
    """Build two days of tracks with 3 items shared by all and `n_items` shared by about 100."""
    rng = random.Random(size)
    item_pool = range(3, 3 + size * n_items // 50)
    return {
        (day, f"t{i}"): {0, 1, 2, *rng.sample(item_pool, n_items)}
        for day in range(2)
        for i in range(size)
    }


def assert_finds_best_matches(spark, tracks):
    expected = {}
    for a, b in combinations(sorted(tracks), 2):
        n_shared = len(tracks[a] & tracks[b])
        if a[0] < b[0] and n_shared > expected.get((*a, b[0]), (None, 2))[1]:
            expected[*a, b[0]] = (b[1], n_shared, len(tracks[a]), len(tracks[b]))

    df = track_matching.find_best_later_matches(make_items_df(spark, tracks), 3)
    rows = df.select(
        "day_a", "id_a", "day_b", "id_b", "n_shared", "size_a", "size_b"
    ).collect()
    assert sorted(map(tuple, rows)) == sorted(
        key + match for key, match in expected.items()
    )


def test_best_matches_are_exact_with_hot_items(spark, either_size):
    assert_finds_best_matches(spark, make_tracks_with_duplicates_and_hot_items())


def test_best_matches_are_exact_with_mixed_track_lengths_and_zipf_items(
    spark, monkeypatch
):
    monkeypatch.setattr(track_matching, "CROWD_SIZE", 4)
    monkeypatch.setattr(track_matching, "FEW_ITEMS", 5)
    rng = random.Random(7)
    tracks = {
        (day, f"t{i}"): {0}
        | {item for item in range(1, 200) if rng.random() < 1.3 / item}
        for day in range(3)
        for i in range(150)
    }
    assert_finds_best_matches(spark, tracks)


@pytest.mark.parametrize("n_marks", [4, 7])
def test_candidate_count_scales_roughly_linearly_with_fleet_size(
    spark, monkeypatch, n_marks
):
    original_best = track_matching._best
    n_candidates = []

    def best_spy(pairs_df, keys):
        n_candidates[-1] += pairs_df.count()
        return original_best(pairs_df, keys)

    monkeypatch.setattr(track_matching, "_best", best_spy)
    for size in (500, 1000):
        n_candidates.append(0)
        assert_finds_best_matches(spark, make_skewed_fleet(size, n_marks))
    assert n_candidates[1] < 2.5 * n_candidates[0]


def test_similar_pairs_with_many_duplicate_tracks(spark, either_size):
    tracks = make_tracks_with_duplicates_and_hot_items()
    df = track_matching.find_similar_pairs(make_items_df(spark, tracks), 0.7, 10)
    assert_finds_similar_pairs(df.collect(), tracks)


@pytest.mark.parametrize("similarity", [0.01, 0.3, 0.7, 0.95, 1])
@pytest.mark.parametrize("length", [1, 3, 5])
def test_lsh_band_count_bounds_false_negative_rate(length, similarity):
    n_bands = track_matching.compute_num_bands(similarity, length)
    assert (1 - Decimal(similarity) ** length) ** n_bands <= track_matching.MISS_RATE


def test_similar_pairs_with_long_bands(spark):
    tracks = make_tracks_with_duplicates_and_hot_items()
    df = track_matching.find_similar_pairs(
        make_items_df(spark, tracks), 0.7, 10, band_length=8
    )
    assert_finds_similar_pairs(df.collect(), tracks)


def test_unrelated_tracks_do_not_affect_similar_pairs(spark):
    pairs_df = spark.range(1500).selectExpr("id", "explode(array(0, 1)) AS day")
    at_threshold_df = pairs_df.selectExpr(
        "day",
        "id",
        "explode(sequence(20 * id + 3 * day, 20 * id + 3 * day + 16)) AS item",
    )
    unrelated_df = spark.range(-200_000, -20).selectExpr(
        "0 AS day", "id DIV 20", "id AS item"
    )
    baseline_pairs, pairs_with_unrelated = (
        set(track_matching.find_similar_pairs(items_df, 0.7, 10).collect())
        for items_df in (at_threshold_df, at_threshold_df.union(unrelated_df))
    )
    assert baseline_pairs == pairs_with_unrelated and 1485 <= len(baseline_pairs) < 1500


@parametrize_runs(similar_tracks)
def test_similar_taxi_tracks(run):
    tracks = defaultdict(set)
    for report in model.reports(run.archive, TAXI):
        values = report["values"]
        if report["file_day"] and model.is_fix(values):
            cells = (
                math.floor(model.parse_decimal(values[axis]) * 100)
                for axis in ("lon", "lat")
            )
            tracks[report["file_day"], values["id"]].add(
                (values["time"][11:15], *cells)
            )
    assert_finds_similar_pairs(run.tuples, tracks)
