"""Tests that evaluate the models on held-out data."""

import json
from collections import Counter
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.regression import LinearRegressionModel

from fleetfeed.feeds import FRAMED, TAXI, feed_named
from fleetfeed.plans.models.resampling import resampled_track_detector
from fleetfeed.plans.models.shifts import shift_clusters
from fleetfeed.plans.models.speeds import taxi_speed_fill
from fleetfeed.plans.models.volumes import hourly_volume_forecast
from tests.support import model
from tests.support.archives import compact_json, framed_line, taxi_line, write_archive
from tests.support.compare import group_rows
from tests.support.runs import parametrize_runs


def read_report(folder):
    return json.loads((folder / "report.json").read_text())


def is_held_out(record):
    return int(record["time"][14:16]) % 5 == 0


def split_known_speeds(archive):
    """Split speeds into prediction targets (held out or missing) and training data, by line id."""
    targets, training = {}, {}
    for record in model.reports(archive, TAXI):
        if model.is_fix(record["values"]):
            speed = model.parse_decimal(record["values"]["speed"])
            split = targets if speed is None or is_held_out(record) else training
            split[record["line_id"]] = None if speed is None else float(speed)
    return targets, training


@parametrize_runs(taxi_speed_fill)
def test_predicts_all_missing_and_held_out_speeds(run):
    rows = run.tuples
    assert sorted(row[:2] for row in rows) == sorted(
        split_known_speeds(run.archive)[0].items()
    )
    assert all(0 <= row.predicted_speed <= 200 for row in rows)


@parametrize_runs(taxi_speed_fill, on=["sample"])
def test_speed_model_outperforms_mean_baseline(run):
    rows = [row for row in run.tuples if row.known_speed is not None]
    training_mean = fmean(split_known_speeds(run.archive)[1].values())
    mae = fmean(abs(row.predicted_speed - row.known_speed) for row in rows)
    assert mae < 0.3 * fmean(abs(training_mean - row.known_speed) for row in rows)
    assert read_report(run.output / "speed_model")["mean_error_kmh"] == pytest.approx(
        mae
    )
    assert LinearRegressionModel.load(
        str(run.output / "speed_model" / "model")
    ).numFeatures


def test_held_out_speeds_do_not_leak_into_predictions(spark, sample, tmp_path):
    def predict_with_held_out_speed(speed):
        files = {
            name: [
                compact_json(r["values"] | ({"speed": speed} if is_held_out(r) else {}))
                for r in records
            ]
            for name, records in group_rows(
                model.reports(sample, TAXI), "src_file"
            ).items()
        }
        result = taxi_speed_fill(spark, write_archive(tmp_path / speed, taxi=files))
        return dict(result.select("line_id", "predicted_speed").collect())

    assert predict_with_held_out_speed("1.5") == predict_with_held_out_speed("99")


@pytest.mark.parametrize(
    ("training", "expected"), [([], 0), (["20"], 20), (["0", "0"], 0)]
)
def test_predicts_speeds_with_little_or_no_training_data(
    spark, tmp_path, training, expected
):
    lines = [taxi_line("a", "2016-06-01 08:01:00", speed=speed) for speed in training]
    source = write_archive(tmp_path, taxi={"file": [*lines, taxi_line("alone")]})
    assert [
        row.predicted_speed for row in taxi_speed_fill(spark, source).collect()
    ] == [expected]


@parametrize_runs(shift_clusters)
def test_shift_clusters(run):
    rows = run.tuples
    expected = []
    for key, records in group_rows(
        model.reports(run.archive, TAXI), "src_file", "vehicle"
    ).items():
        if records[0]["file_day"] and len(records) >= 10:
            bucket_counts = Counter(
                int(record["time"][11:13]) // 4 for record in records
            )
            expected.append(
                (
                    *key,
                    len(records),
                    [bucket_counts[i] / len(records) for i in range(6)],
                )
            )
    assert sorted(row[:4] for row in rows) == sorted(expected)
    if not rows:
        return

    profiles = np.array([r.profile for r in rows])
    clusters = np.array([r.cluster for r in rows])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array([profiles[clusters == i].mean(axis=0) for i in range(4)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert ((profiles - centroids[clusters]) ** 2).sum() <= 0.7 * total_sum_of_squares
    saved_centroids = KMeansModel.load(
        str(run.output / "shift_model" / "model")
    ).clusterCenters()
    assert np.allclose(saved_centroids, centroids, atol=0.02)


def test_single_profile_yields_one_cluster(spark, tmp_path):
    source = write_archive(tmp_path, taxi={"FCDGPS_01-06-16.txt": [taxi_line()] * 10})
    assert [row.cluster for row in shift_clusters(spark, source).collect()] == [0]


@parametrize_runs(resampled_track_detector)
def test_scores_recorded_and_resampled_track_per_device_on_even_days(run):
    rows = run.rows
    segments = model.reports(run.archive, FRAMED)
    held_out = [s for s in segments if s["file_day"] and s["file_day"].day % 2 == 0]
    sizes = Counter((segment["src_file"], segment["vehicle"]) for segment in held_out)

    by_kind = group_rows(rows, "kind")
    assert {
        (r["src_file"], r["device_id"]): r["n_segments"] for r in by_kind["recorded"]
    } == sizes
    assert sorted(
        (r["src_file"], r["device_id"]) for r in by_kind["resampled"]
    ) == sorted(sizes)
    for name, tracks in group_rows(by_kind["resampled"], "src_file").items():
        assert (
            sum(track["n_segments"] for track in tracks)
            == model.count_by_file(held_out)[name]
        )
    assert all(0 <= row["score"] <= 1 for row in rows)


@parametrize_runs(resampled_track_detector, on=["sample"])
def test_resampled_tracks_score_higher_than_recorded_ones(run):
    by_kind = group_rows((row for row in run.rows if row["n_segments"] >= 5), "kind")
    auc = fmean(
        a["score"] > b["score"]
        for a in by_kind["resampled"]
        for b in by_kind["recorded"]
    )
    folder = run.output / "resampling_model"
    assert auc >= 0.95
    assert read_report(folder)["area_under_roc"] == pytest.approx(auc, abs=0.01)
    assert LogisticRegressionModel.load(str(folder / "model")).numFeatures


def test_track_scores_default_to_half_without_training_data(spark, tmp_path):
    files = {"FcdBusProxyMessage.2016-12-08.log": [framed_line(*"abcdefgh")]}
    rows = resampled_track_detector(
        spark, write_archive(tmp_path, framed=files)
    ).collect()
    assert [row.score for row in rows] == [0.5] * 16
    assert min(row.n_segments for row in rows) == 0


def test_forecast_learns_weekly_seasonality_despite_incomplete_days(spark, tmp_path):
    def get_volume(day, hour):
        return 4 + hour % 3 if day.weekday() >= 5 else 3 + 8 * (hour in range(7, 19))

    files = {}
    for day in (date(2016, 6, 1) + timedelta(offset) for offset in range(22)):
        hours = {2: range(5), 9: [*range(8), *range(10, 24)]}.get(day.day, range(24))
        times = (
            f"{day} {hour:02}:30:00"
            for hour in hours
            for _ in range(get_volume(day, hour))
        )
        files[f"FCDGPS_{day:%d-%m-%y}.txt"] = [taxi_line(time=time) for time in times]
    dates = [("taxi", "2016-12-01"), ("taxi", "2016-12-04"), ("bus", "x")]
    run_dates = [(i, feed, day, None) for i, (feed, day) in enumerate(dates)]
    source = write_archive(tmp_path / "in", taxi=files, run_dates=run_dates)

    rows = hourly_volume_forecast(spark, source, tmp_path / "out").collect()
    assert len(rows) == len({(row.target_date, row.hour_of_day) for row in rows}) == 48
    for row in rows:
        assert row.forecast_reports == row.template_reports == get_volume(*row[1:3])
    (metrics,) = read_report(tmp_path / "out" / "volume_model")["last_day"]
    assert metrics["mean_error"] == 0 < metrics["mean_error_of_flat_forecast"]


@parametrize_runs(hourly_volume_forecast)
def test_forecast_covers_every_hour_of_each_target_date(run):
    days = group_rows(run.rows, "feed", "target_date")
    assert (
        days.keys()
        == model.read_listed_dates(run.archive, "taxi", "bus", "framed").keys()
    )
    for (feed, _), hourly_rows in days.items():
        assert sorted(row["hour_of_day"] for row in hourly_rows) == list(range(24))
        (template,) = {row["template_file"] for row in hourly_rows}
        assert template in model.templates(run.archive, feed_named(feed))
        assert all(row["forecast_reports"] >= 0 for row in hourly_rows)
