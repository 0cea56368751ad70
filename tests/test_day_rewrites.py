"""Tests comparing single synthetic days line by line with the pure Python reference model."""

import json
from datetime import date

import pytest

from fleetfeed.errors import (
    BadLinesError,
    CheckFailedError,
    FleetFeedError,
    OutputExistsError,
)
from fleetfeed.feeds import ALL_FEEDS, BUS, FRAMED, TAXI
from fleetfeed.operators import rewrite
from fleetfeed.operators.rows import local_table
from fleetfeed.plans.synthesis import days
from fleetfeed.plans.synthesis.reconciliation import reconcile, rewrite_reconciliation
from fleetfeed.sinks.quarantine import quarantine_table
from fleetfeed.sources.archive import LINE_SCHEMA
from tests.support import model
from tests.support.archives import (
    compact_json,
    framed_line,
    make_line_rows,
    list_part_files,
    snapshot_files,
    taxi_line,
    write_archive,
    write_text_files,
    read_output_lines,
)
from tests.support.compare import assert_same_rows, group_rows, collect_rows
from tests.support.runs import parametrize_runs

NEW_DATE = date(2016, 12, 2)


def join_rewrites_by_template(rows, archive, feed, output):
    """Join each dated file's valid lines to their rewrites and verify the written output."""
    rewrites = {row["line_id"]: row for row in rows}
    lines = [line for line in model.good_lines(archive, feed) if line["file_day"]]
    assert len(rows) == len(lines) and all(row["synthetic"] for row in rows)
    rows_by_day = group_rows(
        (line | rewrites[line["line_id"]] for line in lines), "file_day"
    )
    for day, file_rows in rows_by_day.items():
        folder = output / feed.name / f"2016-12-02_from_{day}"
        file_rows.sort(key=lambda row: row["line_id"])
        assert read_output_lines(folder) == [row["out_line"] for row in file_rows]
        marker = json.loads((folder / "_SYNTHETIC").read_text())
        assert (
            marker["synthetic"] and marker["template_file"] == file_rows[0]["src_file"]
        )
    return rows_by_day.values()


def expected_new_time(row):
    day, time = row["values"]["time"].split(" ")
    return f"2016-12-02 {time}" if day == str(row["file_day"]) else f"2016-12-01 {time}"


def bus_identities(row):
    old_identity = tuple(row["values"][field] for field in BUS.identity)
    return old_identity, (row["new_no"], row["new_id"], row["new_code"])


@parametrize_runs(days.taxi_day_rewrite)
def test_taxi_day_rewrite(run):
    for rows in join_rewrites_by_template(run.rows, run.archive, TAXI, run.output):
        mapping = model.as_mapping((row["old_id"], row["new_id"]) for row in rows)
        model.assert_derangement(mapping, {row["values"]["id"] for row in rows})
        for row in rows:
            new_id = mapping[row["values"]["id"]]
            changes = {
                "id": new_id,
                "vehicleNo": new_id,
                "time": expected_new_time(row),
            }
            assert row["new_time"] == changes["time"]
            assert row["out_line"] == compact_json(row["values"] | changes)


@parametrize_runs(days.bus_day_rewrite)
def test_bus_day_rewrite(run):
    for rows in join_rewrites_by_template(run.rows, run.archive, BUS, run.output):
        pairs = [bus_identities(row) for row in rows]
        by_plate = model.as_mapping((old[0], new) for old, new in pairs)
        assert len(set(by_plate.values())) == len(by_plate)
        assert set(by_plate.values()) <= {old for old, _ in pairs}
        for row in rows:
            changes = dict(zip(BUS.identity, by_plate[row["old_no"]], strict=True))
            changes["time"] = expected_new_time(row)
            assert row["new_time"] == changes["time"]
            assert row["out_line"] == compact_json(row["values"] | changes)


def test_whole_identity_distinguishes_identities_sharing_a_plate(spark, odd, tmp_path):
    result = days.make_day(
        spark,
        odd,
        tmp_path,
        feed=BUS,
        new_date=NEW_DATE,
        template="all",
        whole_identity=True,
    )
    for rows in join_rewrites_by_template(collect_rows(result), odd, BUS, tmp_path):
        mapping = model.as_mapping(map(bus_identities, rows))
        model.assert_derangement(mapping, set(mapping))


@parametrize_runs(days.framed_day_rewrite)
def test_framed_day_rewrite(run):
    for rows in join_rewrites_by_template(run.rows, run.archive, FRAMED, run.output):
        pairs = (
            pair
            for row in rows
            for pair in zip(row["old_ids"], row["new_ids"], strict=True)
        )
        mapping = model.as_mapping(pairs)
        ids = {fields[1] for row in rows for fields in row["segments"]}
        model.assert_derangement(
            mapping, {device for device in ids if len(device) >= 10}
        )
        for row in rows:
            matched_ids, text = model.replace_ids(row["raw_line"], mapping, 10)
            assert (row["old_ids"], row["out_line"]) == (
                matched_ids,
                "2016-12-02" + text[10:],
            )
            assert row["new_time"] == row["out_line"][:23]


def test_swaps_untruncated_framed_ids_with_custom_width(spark, tmp_path):
    name = "FcdBusProxyMessage.2016-12-07.log"
    source = write_archive(
        tmp_path, framed={name: [framed_line("abc", "uvwxyz", "ab")]}
    )
    result = days.make_day(
        spark,
        source,
        feed=FRAMED,
        new_date=NEW_DATE,
        template=name,
        id_width=3,
        cut_ids=False,
    )
    expected = framed_line("uvwxyz", "abc", "ab", time="2016-12-02 08:00:00.000")
    assert result.first().out_line == expected


@pytest.mark.parametrize("feed", ALL_FEEDS, ids=lambda feed: feed.name)
def test_make_day_selects_listed_template_and_does_not_overwrite(
    spark, sample, tmp_path, feed
):
    result = days.make_day(
        spark, sample, tmp_path, feed=feed, new_date=NEW_DATE, seed=3
    )
    (template_row,) = result.select("src_file").distinct().collect()
    assert template_row.src_file in model.templates(sample, feed)

    before = snapshot_files(tmp_path)
    with pytest.raises(OutputExistsError):
        days.make_day(spark, sample, tmp_path, feed=feed, new_date=NEW_DATE, seed=3)
    assert snapshot_files(tmp_path) == before


def test_part_files_preserve_template_order(
    spark, odd, as_on_large_data, monkeypatch, tmp_path
):
    monkeypatch.setattr(rewrite, "MOST_REPORTS_PER_TASK", 100)
    options = {"new_date": NEW_DATE, "template": "FCDGPS_02-06-16.txt"}
    result = days.make_day(spark, odd, tmp_path, feed=TAXI, **options).orderBy(
        "line_id"
    )
    assert read_output_lines(tmp_path / "taxi") == [
        row.out_line for row in result.collect()
    ]
    assert len(list_part_files(tmp_path / "taxi")) > 1


@pytest.mark.parametrize("template", [None, "FCDGPS_01-06-16.txt"])
def test_make_day_fails_on_missing_template(spark, empty, template):
    with pytest.raises(FleetFeedError):
        days.make_day(spark, empty, feed=TAXI, new_date=NEW_DATE, template=template)


def test_bad_line_in_text_file_raises_or_is_quarantined(spark, tmp_path):
    name = "FCDGPS_01-06-16.txt"
    lines = [taxi_line("a"), "noise", taxi_line("b", "2016-05-31 23:59:00")]
    write_text_files(tmp_path / "in" / "taxi", {name: lines})
    options = {
        "feed": TAXI,
        "new_date": NEW_DATE,
        "prev_date": date(2016, 1, 9),
        "template": name,
    }

    with pytest.raises(BadLinesError, match="noise"):
        days.make_day(
            spark, tmp_path / "in", tmp_path / "out", on_bad="fail", **options
        )
    assert not (tmp_path / "out").exists()

    days.make_day(spark, tmp_path / "in", tmp_path / "out", **options)
    assert read_output_lines(tmp_path / "out" / "taxi") == [
        taxi_line("b", "2016-12-02 08:00:00", vehicleNo="b"),
        taxi_line("a", "2016-01-09 23:59:00", vehicleNo="a"),
    ]
    (bad_row,) = quarantine_table(spark, tmp_path / "out").read().collect()
    assert (bad_row.src_file, bad_row.reason, bad_row.raw_line) == (
        name,
        "not_object",
        "noise",
    )


@parametrize_runs(rewrite_reconciliation)
def test_reconciliation_counts_values_lost_in_rewrite(run):
    expected = []
    reports_by_file = group_rows(
        model.reports(run.archive, TAXI), "src_file", "file_day"
    )
    for (name, day), rows in reports_by_file.items():
        if day:
            n_restored = sum(
                (day - model.parse_strict_date(row["time"][:10])).days in (0, 1)
                for row in rows
            )
            expected.append(
                {"src_file": name, "n_records": len(rows), "n_written": len(rows)}
                | {"n_ids": len({row["vehicle"] for row in rows})}
                | {"n_restored": n_restored, "n_dates_lost": len(rows) - n_restored}
                | {
                    "n_plates_lost": sum(
                        r["values"]["vehicleNo"] != r["vehicle"] for r in rows
                    )
                }
            )
    assert_same_rows(run.rows, expected)


@pytest.mark.parametrize(
    "written",
    [
        [],
        [taxi_line("b", "2016-12-02 08:00:00")] * 2,
        [taxi_line("b", "2016-12-02 08:00:00", speed="31.0")],
        [taxi_line("c", "2016-12-02 08:00:00")],
        [taxi_line("b", "2016-12-01 08:00:00")],
    ],
    ids=["lost", "doubled", "changed", "unknown id", "wrong date"],
)
def test_reconciliation_fails_on_incorrect_rewrite(spark, written):
    name = "FCDGPS_01-06-16.txt"
    template_df = local_table(
        spark, make_line_rows({name: [taxi_line("a")]}), LINE_SCHEMA
    )
    map_df = local_table(
        spark, [(name, "a", "b")], "src_file string, old_id string, new_id string"
    )
    output_df = local_table(spark, make_line_rows({name: written}), LINE_SCHEMA)
    with pytest.raises(CheckFailedError):
        reconcile(template_df, output_df, map_df, NEW_DATE)
