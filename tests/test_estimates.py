"""Tests that estimates stay within error bounds, even for fleets far larger than the sketches."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations, pairwise

import pytest

from fleetfeed.feeds import ALL_FEEDS
from fleetfeed.plans.quality import estimates
from tests.support import model
from tests.support.compare import group_rows
from tests.support.runs import parametrize_runs

ARCHIVES = ["sample", "odd", "empty", "large_fleet"]


def index_results_by_key(run, key_length):
    rows = run.tuples
    rows_by_key = {row[:key_length]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


@parametrize_runs(estimates.approx_fleet_size, on=ARCHIVES)
def test_approx_fleet_size(run):
    vehicles_by_period = defaultdict(list)
    for feed in ALL_FEEDS:
        days = group_rows(
            (r for r in model.reports(run.archive, feed) if r["file_day"]), "file_day"
        )
        for day, reports in days.items():
            period_starts = {
                "day": day,
                "week": day - timedelta(day.weekday()),
                "all": min(days),
            }
            for period, start in period_starts.items():
                vehicles_by_period[feed.name, period, start] += [
                    r["vehicle"] for r in reports
                ]

    actual = index_results_by_key(run, 3)
    assert actual.keys() == vehicles_by_period.keys()
    for key, vehicles in vehicles_by_period.items():
        assert actual[key].n_reports == len(vehicles)
        assert actual[key].vehicles_estimate == pytest.approx(
            len(set(vehicles)), rel=0.05, abs=2
        )


def test_estimates_fleet_size_for_date_range_from_stored_sketches(
    spark, large_fleet, tmp_path
):
    estimates.approx_fleet_size(spark, large_fleet, tmp_path)
    date_range = {"first_day": date(2016, 12, 11), "last_day": date(2016, 12, 12)}
    (row,) = estimates.fleet_size_between(spark, tmp_path, **date_range).collect()
    assert row.vehicles_estimate == pytest.approx(90003, rel=0.05)


@parametrize_runs(estimates.approx_fleet_overlap, on=ARCHIVES)
def test_approx_fleet_overlap(run):
    expected = {}
    for feed in ALL_FEEDS:
        fleets = model.fleets(run.archive, feed, "file_day")
        for a, b in combinations(sorted(filter(None, fleets)), 2):
            expected[feed.name, a, b] = len(fleets[a] & fleets[b]) / len(
                fleets[a] | fleets[b]
            )

    actual = index_results_by_key(run, 3)
    overlaps = {key: row.overlap_estimate for key, row in actual.items()}
    assert overlaps == pytest.approx(expected, abs=0.05)
    assert all(
        row.days_apart == (row.day_b - row.day_a).days for row in actual.values()
    )


@parametrize_runs(estimates.approx_heavy_senders, on=ARCHIVES)
def test_approx_heavy_senders(run):
    actual = index_results_by_key(run, 2)
    for feed in ALL_FEEDS:
        counts = Counter(
            report["vehicle"] for report in model.reports(run.archive, feed)
        )
        total = counts.total()
        for vehicle, count in counts.items():
            if row := actual.pop((feed.name, vehicle), None):
                assert count >= total / 200 and row.feed_reports == total
                assert abs(row.reports_estimate - count) <= total / 800
            else:
                assert count < total / 100
    assert not actual


@parametrize_runs(estimates.approx_report_gaps, on=ARCHIVES)
def test_approx_report_gaps(run):
    gaps = defaultdict(list)
    for feed in ALL_FEEDS:
        tracks = group_rows(model.reports(run.archive, feed), "src_file", "vehicle")
        for (name, _), rows in tracks.items():
            for a, b in pairwise(
                sorted({datetime.fromisoformat(row["time"]) for row in rows})
            ):
                gaps[feed.name, name].append((b - a).total_seconds())

    actual = index_results_by_key(run, 2)
    assert actual.keys() == gaps.keys()
    for key, row in actual.items():
        ordered = sorted(gaps[key])
        assert row.n_gaps == len(ordered)
        for q, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            low = max(math.floor((q - 0.005) * row.n_gaps), 1)
            assert (
                ordered[low - 1]
                <= estimate
                <= ordered[math.ceil((q + 0.005) * row.n_gaps) - 1]
            )
