"""Tests that compare resampled logs with the pure-Python reference model."""

import json
from collections import Counter
from operator import itemgetter

import pytest

from fleetfeed.errors import BadLinesError, OutputExistsError
from fleetfeed.feeds import FRAMED
from fleetfeed.plans.synthesis.resample import (
    framed_log_resample,
    framed_trajectory_export,
)
from tests.support import model
from tests.support.archives import (
    framed_line,
    list_part_files,
    write_archive,
    read_output_lines,
)
from tests.support.compare import group_rows, collect_rows
from tests.support.runs import parametrize_runs


def group_interior_segments(segments):
    """Drop each device's first and last segment and group the rest by their new header."""
    interior = []
    for track in group_rows(segments, "vehicle").values():
        for segment in sorted(track, key=itemgetter("time", "line_id", "segment_no"))[
            1:-1
        ]:
            interior.append(
                segment
                | {"header": "2016-12-02" + segment["raw_line"].split("*")[0][10:]}
            )
    return group_rows(
        sorted(interior, key=itemgetter("line_id", "segment_no")), "header"
    )


def rebuild_line(header, segments, ids):
    parts = zip((segment["fields"] for segment in segments), ids, strict=True)
    return header + "".join(
        f"*{','.join([f[0], new_id, *f[2:-1]])}#" for f, new_id in parts
    )


@parametrize_runs(framed_log_resample)
def test_resampled_logs_match_reference_model(run):
    results = group_rows(run.rows, "src_file")
    files = group_rows(model.reports(run.archive, FRAMED), "src_file")
    folder = run.output / "resampled" / "2016-12-02"
    inputs = json.loads((folder / "_SYNTHETIC").read_text())["inputs"]
    assert set(results) <= set(files)

    for name, segments in files.items():
        devices = {segment["vehicle"] for segment in segments}
        assert {
            "src_file": name,
            "n_segments": len(segments),
            "n_devices": len(devices),
        } in inputs
        expected = group_interior_segments(segments)
        rows = sorted(results[name], key=itemgetter("line_no"))
        assert [(r["line_no"], r["new_header"]) for r in rows] == [
            *enumerate(sorted(expected), 1)
        ]
        for row in rows:
            header = row["new_header"]
            interior = expected[row["new_header"]]
            sampled_ids = [
                part[:-1].split(",")[1] for part in row["out_line"].split("*")[1:]
            ]
            assert set(sampled_ids) <= devices and row["n_segments"] == len(interior)
            assert row["out_line"] == rebuild_line(header, interior, sampled_ids)
            assert row["bare_line"] == rebuild_line(
                header, interior, [""] * len(interior)
            )
        assert len(list_part_files(folder / f"src_file={name}")) == 1
        assert read_output_lines(folder / f"src_file={name}") == [
            row["out_line"] for row in rows
        ]


def test_sampling_is_uniform_over_all_devices_and_reproducible(spark, tmp_path):
    lines = [framed_line("vanishes"), framed_line(*["busy"] * 3000, *["quiet"] * 4)]
    source = write_archive(
        tmp_path, framed={"1.log": lines, "2.log": [framed_line("other")]}
    )

    def resample_ids(**options):
        (row,) = framed_log_resample(
            spark, source, files=["1.log"], **options
        ).collect()
        return [part.split(",")[1] for part in row.out_line.split("*")[1:]]

    sampled_ids = resample_ids(seed=1)
    assert (
        set(sampled_ids) == {"vanishes", "busy", "quiet"} and len(sampled_ids) == 3000
    )
    assert all(abs(count - 1000) < 100 for count in Counter(sampled_ids).values())
    assert resample_ids(seed=1) == sampled_ids != resample_ids(seed=2)
    assert len(resample_ids(drop_ends=False)) == 3005


def test_resampling_fails_on_bad_lines_and_existing_output(spark, odd, tmp_path):
    with pytest.raises(BadLinesError):
        framed_log_resample(spark, odd, tmp_path, files=["2.log"], on_bad="fail")
    framed_log_resample(spark, odd, tmp_path, files=["1.log"], on_bad="fail")
    with pytest.raises(OutputExistsError):
        framed_log_resample(spark, odd, tmp_path, files=["1.log"])


def test_hourly_trajectories_concatenate_to_full_trajectories(spark, odd, tmp_path):
    full_rows = collect_rows(framed_trajectory_export(spark, odd, tmp_path))
    hourly_rows = collect_rows(
        framed_trajectory_export(spark, odd, by_hour=True).orderBy("first_time")
    )
    hourly_groups = group_rows(hourly_rows, "src_file", "device_id")
    assert len(hourly_rows) > len(full_rows) == len(hourly_groups)
    for row in full_rows:
        parts = hourly_groups[row["src_file"], row["device_id"]]
        assert row["trajectory"] == "@".join(part["trajectory"] for part in parts)
    for name, rows in group_rows(full_rows, "src_file").items():
        written = read_output_lines(tmp_path / "trajectories" / f"src_file={name}")
        assert sorted(written) == sorted(row["trajectory"] for row in rows)
