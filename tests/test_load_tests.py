"""Tests comparing replay schedules and fleet overlays with the pure Python reference model."""

import json
import re
from datetime import datetime
from operator import itemgetter

import pytest
from pyspark.sql import DataFrameWriter

from fleetfeed.errors import OutputExistsError
from fleetfeed.feeds import ALL_FEEDS
from fleetfeed.plans.synthesis import load_tests
from fleetfeed.plans.synthesis.load_tests import day_replay_schedule, fleet_overlay_day
from tests.support import model
from tests.support.archives import (
    compact_json,
    taxi_line,
    write_archive,
    read_output_lines,
)
from tests.support.compare import group_rows
from tests.support.runs import parametrize_runs


def new_time(line):
    if "segments" in line:
        return "2016-12-02" + line["raw_line"][10:23]
    day, time = line["values"]["time"].split(" ")
    return (
        f"2016-12-02 {time}" if day == str(line["file_day"]) else f"2016-12-01 {time}"
    )


@parametrize_runs(day_replay_schedule)
def test_replay_preserves_line_order_and_sends_at_sorted_event_times(run):
    schedules = group_rows(
        sorted(run.rows, key=itemgetter("line_no")), "feed", "src_file"
    )
    for feed in ALL_FEEDS:
        lines = sorted(model.good_lines(run.archive, feed), key=itemgetter("line_id"))
        for (name, day), file_lines in group_rows(
            lines, "src_file", "file_day"
        ).items():
            rows = schedules.pop((feed.name, name), [])
            times = [
                datetime.fromisoformat(new_time(line)) for line in file_lines if day
            ]
            send_times = (max(time, datetime(2016, 12, 2)) for time in sorted(times))
            assert [
                (row["line_no"], (row["line_time"], row["send_time"])) for row in rows
            ] == list(enumerate(zip(times, send_times, strict=True), 1))
            output_lines = read_output_lines(
                run.output / feed.name / f"2016-12-02_from_{day}", gzipped=True
            )
            assert [row["out_line"] for row in rows] == output_lines
            partition_dir = (
                run.output / f"schedule/2016-12-02/feed={feed.name}/src_file={name}"
            )
            assert partition_dir.exists() == bool(rows)
    assert not schedules


def test_multi_block_schedule_shuffles_line_text_once(
    spark, tmp_path, monkeypatch, capsys
):
    minutes = [i * 7 % 11 for i in range(23)]
    lines = [taxi_line(time=f"2016-06-01 08:{minute:02}:00") for minute in minutes]
    source = write_archive(tmp_path, taxi={"FCDGPS_01-06-16.txt": lines})
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path, **options):
        if "/schedule/" in path:
            writer._df.explain("formatted")
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    monkeypatch.setattr(load_tests, "LINES_PER_BLOCK", 4)
    rows = day_replay_schedule(spark, source).orderBy("line_no").collect()
    assert [
        (row.line_time - rows[0].line_time).seconds // 60 for row in rows
    ] == minutes
    assert [row.send_time for row in rows] == sorted(row.line_time for row in rows)
    assert (
        len(re.findall(r"\) Exchange\nInput .*out_line", capsys.readouterr().out)) == 1
    )


@parametrize_runs(fleet_overlay_day)
def test_overlay_assigns_unused_id_per_template_and_vehicle(run):
    rows_by_feed = group_rows(sorted(run.rows, key=itemgetter("line_no")), "feed")
    for feed in ALL_FEEDS:
        templates, rows = model.templates(run.archive, feed), rows_by_feed[feed.name]
        fleets = {name: model.fleets(run.archive, feed)[name] for name in templates}
        mapping = model.as_mapping(
            ((row["template_file"], old), new)
            for row in rows
            for old, new in zip(row["old_ids"], row["new_ids"], strict=True)
        )
        pairs = {(name, old) for name, fleet in fleets.items() for old in fleet}
        assert set(mapping) == {
            pair for pair in pairs if feed.is_json or len(pair[1]) >= 10
        }
        unused_ids = set(mapping.values()).difference(*fleets.values())
        assert len(mapping) == sum(
            bool(re.fullmatch("[0-9]{10}", new)) for new in unused_ids
        )

        lines = [
            line
            for line in model.good_lines(run.archive, feed)
            if line["src_file"] in fleets
        ]
        lines.sort(key=lambda line: (new_time(line), line["line_id"]))
        for line_no, (row, line) in enumerate(zip(rows, lines, strict=True), 1):
            id_map = {
                old: new
                for (name, old), new in mapping.items()
                if name == line["src_file"]
            }
            if feed.is_json:
                new_id = id_map[line["values"][feed.vehicle]]
                id_fields = dict.fromkeys([*feed.identity, "vehicleNo"], new_id)
                text = compact_json(
                    line["values"] | id_fields | {"time": new_time(line)}
                )
            else:
                text = (
                    "2016-12-02"
                    + model.replace_ids(line["raw_line"], id_map, 10)[1][10:]
                )
            actual = itemgetter("line_no", "line_id", "new_time", "out_line")(row)
            assert actual == (line_no, line["line_id"], new_time(line), text)

        folder = run.output / "overlay" / "2016-12-02" / feed.name
        assert read_output_lines(folder) == [row["out_line"] for row in rows]
        assert json.loads((folder / "_SYNTHETIC").read_text())[
            "template_files"
        ] == sorted(fleets)


@parametrize_runs(day_replay_schedule, fleet_overlay_day, on=["odd"])
def test_fails_if_output_exists(spark, run):
    with pytest.raises(OutputExistsError):
        run.job(spark, run.archive, run.output)
